"""Data-quality and drift monitoring across the layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.operators.latest import latest_per_key

SHARE_FLOOR = 0.0001


def key_presence(keys: DataFrame, **tables: DataFrame) -> DataFrame:
    """Flag, for each key of ``keys``, whether it appears in each named table.

    Each table is reduced to its distinct keys before a left join, so the
    joins carry one row per key on both sides and no key can be hot.
    """
    out = keys
    for name, df in tables.items():
        present = df.select("Customer_ID").distinct().withColumn(f"in_{name}", F.lit(True))
        out = out.join(present, "Customer_ID", "left").withColumn(
            f"in_{name}", F.coalesce(F.col(f"in_{name}"), F.lit(False))
        )
    return out


def orphan_customers(ledger: DataFrame, attributes: DataFrame, financials: DataFrame,
                     clickstream: DataFrame) -> DataFrame:
    """Ledger customers missing from at least one customer-feature table, with ledger rows."""
    counts = (
        ledger.where(F.col("Customer_ID").isNotNull())
        .groupBy("Customer_ID")
        .agg(F.count(F.lit(1)).alias("ledger_rows"))
    )
    flagged = key_presence(counts, attributes=attributes, financials=financials, clickstream=clickstream)
    return flagged.where(~(F.col("in_attributes") & F.col("in_financials") & F.col("in_clickstream"))).select(
        "Customer_ID", "in_attributes", "in_financials", "in_clickstream", "ledger_rows"
    )


def label_coverage(labels: DataFrame, feature_keys: DataFrame, click_keys: DataFrame) -> DataFrame:
    """Per month, labelled rows whose customer has features, and has clickstream.

    Labels are first counted per (month, customer), so the joins to the key
    sets see one row per customer and month however many loans it has.
    """
    per_customer = labels.groupBy("snapshot_date", "Customer_ID").agg(F.count(F.lit(1)).alias("n"))
    feats = feature_keys.select("Customer_ID").distinct().withColumn("_f", F.lit(1))
    clicks = click_keys.select("Customer_ID").distinct().withColumn("_c", F.lit(1))
    joined = per_customer.join(feats, "Customer_ID", "left").join(clicks, "Customer_ID", "left")
    return (
        joined.groupBy("snapshot_date")
        .agg(
            F.sum("n").cast("bigint").alias("labelled"),
            F.coalesce(F.sum(F.when(F.col("_f") == 1, F.col("n"))), F.lit(0)).cast("bigint").alias("with_features"),
            F.coalesce(F.sum(F.when(F.col("_c") == 1, F.col("n"))), F.lit(0)).cast("bigint").alias("with_clickstream"),
        )
        .withColumn("coverage", F.col("with_features") / F.col("labelled"))
    )


def population_stability(values: DataFrame, baseline_year: int, monitored_year: int,
                         floor: float = SHARE_FLOOR) -> DataFrame:
    """PSI of each category column per monitored month against a baseline year.

    ``values`` holds (column_name, value, snapshot_date); NULL is a category.
    psi = sum over values seen in either period of (p - q) * ln(p / q), with
    shares floored at ``floor``. Baseline-only values are added through a
    per-column constant, so no values-by-months grid is ever built.
    """
    year = F.year("snapshot_date")
    base = values.where(year == baseline_year).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    base_total = base.groupBy("column_name").agg(F.sum("n").alias("tot"))
    q = base.join(base_total, "column_name").select(
        "column_name", "value", F.greatest(F.col("n") / F.col("tot"), F.lit(floor)).alias("q")
    )
    f_q = (F.lit(floor) - F.col("q")) * F.log(F.lit(floor) / F.col("q"))
    baseline_only = q.groupBy("column_name").agg(F.sum(f_q).alias("absent_all"))

    month = values.where(year == monitored_year).groupBy("column_name", "snapshot_date", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    month_total = month.groupBy("column_name", "snapshot_date").agg(F.sum("n").alias("tot"))
    p = month.join(month_total, ["column_name", "snapshot_date"]).select(
        "column_name", "snapshot_date", "value", F.greatest(F.col("n") / F.col("tot"), F.lit(floor)).alias("p")
    )
    matched = p.alias("p").join(
        q.alias("q"),
        (F.col("p.column_name") == F.col("q.column_name")) & F.col("p.value").eqNullSafe(F.col("q.value")),
        "left",
    )
    q_or_floor = F.coalesce(F.col("q.q"), F.lit(floor))
    term = (F.col("p.p") - q_or_floor) * F.log(F.col("p.p") / q_or_floor)
    present_fq = F.when(
        F.col("q.q").isNotNull(), (F.lit(floor) - F.col("q.q")) * F.log(F.lit(floor) / F.col("q.q"))
    ).otherwise(F.lit(0.0))
    per_month = matched.groupBy(F.col("p.column_name").alias("column_name"), F.col("p.snapshot_date").alias("snapshot_date")).agg(
        F.sum(term - present_fq).alias("_s")
    )
    return per_month.join(baseline_only, "column_name", "left").select(
        "column_name", "snapshot_date", (F.col("_s") + F.coalesce(F.col("absent_all"), F.lit(0.0))).alias("psi")
    )


def upsert_latest(current: DataFrame | None, updates: DataFrame, keys: Sequence[str],
                  order: Sequence[str]) -> DataFrame:
    """Merge ``updates`` into a keyed table, the greatest row by ``order`` winning per key.

    The result does not depend on the order updates arrive in: merging is a
    ``max`` per key, which is associative and commutative.
    """
    merged = updates if current is None else current.unionByName(updates)
    return latest_per_key(merged, keys, order)
