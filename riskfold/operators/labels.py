"""Default labels from the silver ledger.

The standard label tests the loan's state at a fixed month on book: 1 when
days past due reach the threshold at that month, else 0 (NULL gives 0).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.functions import delinquency

LABEL_COLUMNS = ["loan_id", "Customer_ID", "label", "label_def", "snapshot_date"]


def label_store(silver: DataFrame, dpd: int = 30, mob: int = 6) -> DataFrame:
    """Rows at exactly ``mob`` months on book, labelled against ``dpd``.

    A loan with no row at that month gets no label; repeats stay.
    """
    return silver.where(F.col("mob") == mob).select(
        "loan_id",
        "Customer_ID",
        delinquency.default_label("dpd", dpd).alias("label"),
        F.lit(delinquency.label_definition(dpd, mob)).alias("label_def"),
        "snapshot_date",
    )


def label_grid(silver: DataFrame, dpds: Iterable[int], mobs: Iterable[int]) -> DataFrame:
    """Labels for every (dpd, mob) definition in one pass over the silver ledger.

    Rows at any requested mob are read once and fanned out to one row per
    threshold; the result is the union of the single-definition stores.
    """
    dpds, mobs = sorted(set(dpds)), sorted(set(mobs))
    thresholds = F.array(*[F.lit(d) for d in dpds])
    fanned = silver.where(F.col("mob").isin(mobs)).select(
        "loan_id", "Customer_ID", "snapshot_date", "dpd", "mob",
        F.explode(thresholds).alias("threshold"),
    )
    return fanned.select(
        "loan_id",
        "Customer_ID",
        F.when(F.col("dpd") >= F.col("threshold"), 1).otherwise(0).cast("int").alias("label"),
        F.concat(
            F.col("threshold").cast("string"), F.lit("dpd_"), F.col("mob").cast("string"), F.lit("mob")
        ).alias("label_def"),
        "snapshot_date",
    )


def ever_late_label(silver: DataFrame, dpd: int = 30, mob: int = 6) -> DataFrame:
    """Label rows at ``mob`` with 1 when the loan was ever ``dpd`` days past due by then.

    Any row of the same loan with months on book from 1 to ``mob`` counts;
    NULL days past due never does. One window per loan, no join.
    """
    hit = F.when(F.col("mob").between(1, mob) & (F.col("dpd") >= dpd), 1).otherwise(0)
    w = Window.partitionBy("loan_id")
    return (
        silver.select("loan_id", "Customer_ID", "snapshot_date", "mob", F.max(hit).over(w).alias("hit"))
        .where(F.col("mob") == mob)
        .select(
            "loan_id",
            "Customer_ID",
            F.col("hit").cast("int").alias("label"),
            F.lit(f"{dpd}dpd_ever_{mob}mob").alias("label_def"),
            "snapshot_date",
        )
    )


def default_rate_by_month(labels: DataFrame) -> DataFrame:
    return (
        labels.groupBy("snapshot_date")
        .agg(F.count(F.lit(1)).alias("labelled"), F.sum("label").cast("bigint").alias("defaults"))
        .select("snapshot_date", "labelled", "defaults",
                (F.col("defaults") / F.col("labelled")).alias("default_rate"))
    )


def preview(labels: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` label rows in a fixed order, for inspection."""
    return labels.orderBy(
        F.col("snapshot_date").asc_nulls_first(),
        F.col("loan_id").asc_nulls_first(),
        F.col("Customer_ID").asc_nulls_first(),
        F.col("label").asc_nulls_first(),
    ).limit(n)


def stratified_sample(labels: DataFrame, fractions: dict[int, float], seed: int) -> DataFrame:
    """Keep each row with its label's probability; the draw depends on ``seed`` and the row alone.

    Equal rows are numbered, so each copy is drawn on its own.
    """
    columns = labels.columns
    copies = labels.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns, "_copy"), 11) / float(1 << 53)
    share = F.lit(0.0)
    for label, fraction in fractions.items():
        share = F.when(F.col("label") == label, F.lit(float(fraction))).otherwise(share)
    return numbered.where(draw < share).select(*columns)
