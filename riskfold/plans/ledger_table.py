"""Ledger tables kept on disk: newest versions by loan and snapshot, and quarantined rows."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold import schemas
from riskfold.operators import ledger as ledger_ops
from riskfold.sources import stores, workspace

MONTH = "ledger_month"


def read_ledger_table(table: DataFrame) -> DataFrame:
    return table.select(*ledger_ops.LEDGER_COLUMNS)


def upsert_ledger(updates: DataFrame, root: str) -> DataFrame:
    """Merge ``updates`` into the table at ``root``, one row per loan and snapshot; return it read back.

    The table is partitioned by calendar month, and only months that occur in
    ``updates`` are rewritten. The newest version wins whatever the order of
    arrival, so running an upsert again changes nothing.
    """
    spark = updates.sparkSession
    month = F.coalesce(F.date_format("snapshot_date", "yyyy-MM"), F.lit("undated"))
    schema = f"{schemas.LOAN_DAILY.simpleString()[7:-1].replace(':', ' ')}, {MONTH} string"
    newest = ledger_ops.latest_versions(updates).withColumn(MONTH, month)
    try:
        stored = spark.read.schema(schema).parquet(root)
    except AnalysisException:  # the first upsert makes the table
        newest.hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(root)
        return read_ledger_table(spark.read.schema(schema).parquet(root))
    staged = workspace.new_run_dir(spark, "ledger_upsert")
    newest.write.parquet(staged)
    newest = spark.read.schema(schema).parquet(staged)
    months = [r[0] for r in newest.select(MONTH).distinct().collect()]  # one row per month
    merged = os.path.join(staged + "_merged")
    ledger_ops.latest_versions(stored.where(F.col(MONTH).isin(months)).unionByName(newest)).withColumn(
        MONTH, month).write.parquet(merged)
    stores.replace_partitions(
        spark.read.schema(schema).parquet(merged).hint("rebalance", MONTH), root, MONTH, months)
    return read_ledger_table(spark.read.schema(schema).parquet(root))


def quarantine_ledger(ledger: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write rows that break a rule to ``<root>/quarantine`` and all others, unchanged, to ``<root>/passing``."""
    paths = [os.path.join(root, name) for name in ("quarantine", "passing")]
    for path, rows in zip(paths, (ledger_ops.quarantine(ledger), ledger_ops.passing_rows(ledger))):
        stores.write_table(rows, path)
    quarantined, passing = (ledger.sparkSession.read.parquet(path) for path in paths)
    return quarantined, passing
