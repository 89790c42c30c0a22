"""Monthly backfill of the label branch: bronze slices, silver ledger, label store.

Each layer is one Spark job over the whole month range (not one job per
month): the ledger is scanned once, rows are routed to month partitions, and
the listed months are replaced atomically per job. A manifest records for each
layer and month when a write began, when it committed, which write of the layer
before it was read, and the label definition. A restarted backfill re-runs every
month whose newest write did not commit, or whose source has changed since. For
the first layer, checksums tell which months of the ledger have changed.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold import schemas
from riskfold.functions import calendar, delinquency
from riskfold.operators import labels as label_ops
from riskfold.operators import ledger as ledger_ops
from riskfold.operators.latest import latest_per_key
from riskfold.sources import stores

MANIFEST = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("rows", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("source_id", T.StringType()),
    T.StructField("label_def", T.StringType()),
    T.StructField("recorded_ns", T.LongType()),
])
CHECKSUMS = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("checksum", T.StringType()),
])
SOURCES = {"silver": "bronze", "gold": "silver"}


@dataclass(frozen=True)
class LabelBranch:
    """Folders of the label branch under one datamart root."""

    root: str

    @property
    def bronze(self) -> str:
        return os.path.join(self.root, "bronze", "loan_daily")

    @property
    def silver(self) -> str:
        return os.path.join(self.root, "silver", "loan_daily")

    @property
    def gold(self) -> str:
        return os.path.join(self.root, "gold", "label_store")

    @property
    def manifest(self) -> str:
        return os.path.join(self.root, "_manifest", "label_branch")

    @property
    def checksums(self) -> str:
        return os.path.join(self.root, "_manifest", "landed_checksums")

    def layer(self, name: str) -> str:
        return {"bronze": self.bronze, "silver": self.silver, "gold": self.gold}[name]


def _newest_writes(spark: SparkSession, branch: LabelBranch, layer: str) -> dict[dt.date, Row]:
    """The newest manifest entry of each month of ``layer``; ``rows`` is NULL until the write commits."""
    try:
        entries = spark.read.schema(MANIFEST).parquet(branch.manifest)
    except AnalysisException:  # no manifest yet
        return {}
    newest = latest_per_key(entries.where(F.col("layer") == layer), ["snapshot_date"], ["recorded_ns"])
    return {r["snapshot_date"]: r for r in newest.collect()}  # one row per month


def _recorded(
    spark: SparkSession, branch: LabelBranch, layer: str, months: list[dt.date],
    write: Callable[[], dict[dt.date, int]], label_def: str | None = None,
) -> dict[dt.date, int]:
    """Run ``write`` between a manifest entry that it began and one that it committed."""
    run_id = uuid.uuid4().hex
    before = _newest_writes(spark, branch, SOURCES[layer]) if layer in SOURCES else {}

    def record(counts: dict[dt.date, int | None]) -> None:
        rows = [(layer, m, n, run_id, before[m]["run_id"] if m in before else None, label_def, time.time_ns())
                for m, n in counts.items()]
        spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append").parquet(branch.manifest)

    record(dict.fromkeys(months))
    counts = write()
    record(counts)
    return counts


def finished_months(
    spark: SparkSession, branch: LabelBranch, layer: str, label_def: str | None = None
) -> set[dt.date]:
    """Months whose newest ``layer`` write committed and used the newest write of the layer before it.

    Labels must also have the definition ``label_def``.
    """
    newest = _newest_writes(spark, branch, layer)
    done = {m for m, entry in newest.items() if entry["rows"] is not None and entry["label_def"] == label_def}
    if layer in SOURCES:
        source = _newest_writes(spark, branch, SOURCES[layer])
        done = {m for m in done if m in source and source[m]["rows"] is not None
                and source[m]["run_id"] == newest[m]["source_id"]}
    return done


def _landed_checksums(spark: SparkSession, branch: LabelBranch, months: list[dt.date]) -> dict[dt.date, str]:
    """Checksums of the landed rows of these months; each landed slice is read for it only once."""
    runs = {m: entry["run_id"] for m, entry in _newest_writes(spark, branch, "bronze").items() if m in months}
    try:
        entries = spark.read.schema(CHECKSUMS).parquet(branch.checksums).where(F.col("run_id").isin([*runs.values()]))
        known = {r["snapshot_date"]: r["checksum"] for r in entries.collect() if runs.get(r["snapshot_date"]) == r["run_id"]}
    except AnalysisException:  # none saved yet
        known = {}
    unread = [m for m in runs if m not in known]
    if unread:
        landed = read_bronze(spark, branch).where(F.col("snapshot_date").isin(unread))
        sums = {r["snapshot_date"]: r["checksum"] for r in ledger_ops.month_checksums(landed).collect()}
        fresh = [(m, runs[m], sums.get(m, "")) for m in unread]
        spark.createDataFrame(fresh, CHECKSUMS).coalesce(1).write.mode("append").parquet(branch.checksums)
        known |= {m: checksum for m, _, checksum in fresh}
    return known


def changed_months(ledger: DataFrame, branch: LabelBranch, months: list[dt.date]) -> set[dt.date]:
    """Landed months whose rows in ``ledger`` are no longer those that were landed.

    One aggregate over the ledger; one row per month reaches the driver.
    """
    if not months:
        return set()
    landed = _landed_checksums(ledger.sparkSession, branch, months)
    rows = ledger.where(F.col("snapshot_date").isin(months))
    now = {r["snapshot_date"]: r["checksum"] for r in ledger_ops.month_checksums(rows).collect()}
    return {m for m, checksum in landed.items() if now.get(m, "") != checksum}


def land_ledger(ledger: DataFrame, branch: LabelBranch, months: list[dt.date]) -> dict[dt.date, int]:
    """Bronze: ledger rows of each month start, unchanged, one partition per month."""
    if not months:
        return {}
    sliced = ledger_ops.month_slices(ledger, months[0], months[-1]).where(F.col("snapshot_date").isin(months))
    return _recorded(ledger.sparkSession, branch, "bronze", months,
                     lambda: stores.write_months(sliced, branch.bronze, months))


def read_bronze(spark: SparkSession, branch: LabelBranch) -> DataFrame:
    return stores.read_store(spark, branch.bronze, schemas.LOAN_DAILY)


def derive_silver(spark: SparkSession, branch: LabelBranch, months: list[dt.date]) -> dict[dt.date, int]:
    """Silver: typed ledger with mob, installments missed, first missed date and dpd."""
    if not months:
        return {}
    bronze = read_bronze(spark, branch).where(F.col("snapshot_date").isin(months))
    silver = ledger_ops.with_delinquency(ledger_ops.typed_ledger(bronze))
    return _recorded(spark, branch, "silver", months, lambda: stores.write_months(silver, branch.silver, months))


def read_silver(spark: SparkSession, branch: LabelBranch) -> DataFrame:
    return stores.read_store(spark, branch.silver, schemas.SILVER_LEDGER)


def derive_labels(
    spark: SparkSession, branch: LabelBranch, months: list[dt.date], dpd: int = 30, mob: int = 6
) -> dict[dt.date, int]:
    """Gold: label at ``mob`` months on book against ``dpd`` days past due."""
    if not months:
        return {}
    silver = read_silver(spark, branch).where(F.col("snapshot_date").isin(months))
    # Labels are a small share of the ledger: rebalance them so each month is
    # written as a few well-sized files instead of one sliver per silver task.
    labels = label_ops.label_store(silver, dpd, mob).hint("rebalance", "snapshot_date")
    return _recorded(spark, branch, "gold", months, lambda: stores.write_months(labels, branch.gold, months),
                     delinquency.label_definition(dpd, mob))


def read_labels(spark: SparkSession, branch: LabelBranch) -> DataFrame:
    return stores.read_store(spark, branch.gold, schemas.LABEL_STORE)


def run_label_backfill(
    ledger: DataFrame,
    branch: LabelBranch,
    start: str | dt.date,
    end: str | dt.date,
    dpd: int = 30,
    mob: int = 6,
    only_unfinished: bool = False,
) -> dict[str, dict[dt.date, int]]:
    """Run bronze, silver and gold for every month from ``start``'s month to ``end``.

    With ``only_unfinished`` each layer runs only the months that
    ``finished_months`` does not list and those whose ledger rows have changed
    since. This resumes a backfill that stopped part way, and brings a complete
    one up to date after late and corrected rows. Other months are not rewritten.
    """
    spark = ledger.sparkSession
    months = calendar.month_starts(start, end)

    def todo(layer: str) -> list[dt.date]:
        if not only_unfinished:
            return months
        done = finished_months(
            spark, branch, layer, delinquency.label_definition(dpd, mob) if layer == "gold" else None)
        if layer == "bronze":
            done -= changed_months(ledger, branch, [m for m in months if m in done])
        return [m for m in months if m not in done]

    return {
        "bronze": land_ledger(ledger, branch, todo("bronze")),
        "silver": derive_silver(spark, branch, todo("silver")),
        "gold": derive_labels(spark, branch, todo("gold"), dpd, mob),
    }


def refresh_label_branch(
    ledger: DataFrame, branch: LabelBranch, start: str | dt.date, end: str | dt.date, dpd: int = 30, mob: int = 6
) -> DataFrame:
    """Rebuild the months whose ledger rows have changed since they were landed, and report every month.

    ``changed`` tells whether the month was landed again, ``rows_before`` and ``rows_after`` count its landed rows,
    ``labels`` and ``defaults`` its rows in the label store afterwards.
    """
    spark = ledger.sparkSession
    months = calendar.month_starts(start, end)
    before = _newest_writes(spark, branch, "bronze")
    landed = run_label_backfill(ledger, branch, start, end, dpd, mob, only_unfinished=True)["bronze"]
    held = {m: (before[m]["rows"] or 0) if m in before else 0 for m in months}
    runs = spark.createDataFrame(
        [(m, m in landed, held[m], landed.get(m, held[m])) for m in months],
        "snapshot_date date, changed boolean, rows_before long, rows_after long")
    stored = read_labels(spark, branch).where(F.col("snapshot_date").isin(months)).groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("labels"), F.count_if(F.col("label") == 1).alias("defaults"))
    return runs.join(F.broadcast(stored), "snapshot_date", "left").na.fill(0, ["labels", "defaults"])


def layer_row_counts(spark: SparkSession, branch: LabelBranch, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Rows per layer and requested month as stored, months with no rows included as 0.

    Counts are partial aggregates per store, at most one row per requested
    month, so broadcasting them to the month list is bounded by construction.
    """
    spine = calendar.month_spine(spark, start, end)
    months = calendar.month_starts(start, end)
    parts = []
    for layer, schema in (("bronze", schemas.LOAN_DAILY), ("silver", schemas.SILVER_LEDGER),
                          ("gold", schemas.LABEL_STORE)):
        counted = (
            stores.read_store(spark, branch.layer(layer), schema)
            .where(F.col("snapshot_date").isin(months))
            .groupBy("snapshot_date")
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        parts.append(
            spine.join(F.broadcast(counted), "snapshot_date", "left").select(
                F.lit(layer).alias("layer"), "snapshot_date", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_label_grid(
    ledger: DataFrame, root: str, start: str | dt.date, end: str | dt.date,
    dpds: tuple[int, ...] = (30, 60, 90), mobs: tuple[int, ...] = (3, 6, 12),
) -> DataFrame:
    """Label stores for a grid of definitions, each under its own folder.

    One pass over the silver ledger fans every row out to all thresholds; the
    store is partitioned by label_def and month, so definitions never
    overwrite each other. Returns the union of all definitions, read back.
    """
    spark = ledger.sparkSession
    silver = ledger_ops.silver_rows(ledger, start, end)
    grid = label_ops.label_grid(silver, dpds, mobs).hint("rebalance", "label_def", "snapshot_date")
    months = calendar.month_starts(start, end)
    stores.write_months(grid, root, months, partition_by=["label_def", "snapshot_date"])
    schema = T.StructType([f for f in schemas.LABEL_STORE.fields])
    return stores.read_store(spark, root, schema)
