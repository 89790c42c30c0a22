"""Streaming maintenance of the silver ledger and the label store.

The ledger feed is read as a file stream. Each micro-batch is merged into a table
of the newest version of every loan snapshot, partitioned by month and by a hash
bucket of the loan key. The silver ledger, laid out the same way, is rebuilt only
for the (month, bucket) pairs the batch touched, so a handful of re-sent or late
rows rewrites a handful of buckets, not whole months. The label store is
rebuilt for the touched months from silver, reading only rows at the label's
month on book. Late rows and re-sent versions always land in their own
month, and a later version replaces an earlier one whatever order they arrive
in.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold import schemas
from riskfold.operators import labels as label_ops
from riskfold.operators import ledger as ledger_ops
from riskfold.operators import portfolio
from riskfold.sources import stores
from riskfold.streaming import feeds


BUCKETED_SILVER = T.StructType(schemas.SILVER_LEDGER.fields + [T.StructField("bucket", T.IntegerType())])


def loan_bucket(buckets: int) -> F.Column:
    """Hash bucket of the loan key: a loan's snapshots of one month share a bucket."""
    return F.pmod(F.xxhash64(F.col("loan_id")), F.lit(buckets)).cast("int")


@dataclass(frozen=True)
class LedgerStreamStores:
    """Folders of a streamed label branch, and how finely silver is bucketed.

    ``buckets`` sets how many hash buckets of the loan key split each month of
    the versions and the silver ledger. More buckets mean smaller rewrites
    for sparse late or re-sent rows, but more files per month. Size them so a
    bucket of a month holds at least a few hundred megabytes.
    """

    root: str
    buckets: int = 4

    @property
    def versions(self) -> str:
        return os.path.join(self.root, "versions", "loan_daily")

    @property
    def silver(self) -> str:
        return os.path.join(self.root, "silver", "loan_daily")

    @property
    def gold(self) -> str:
        return os.path.join(self.root, "gold", "label_store")

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoints", "ledger")


def upsert_ledger_batch(
    batch: DataFrame, batch_id: int, out: LedgerStreamStores,
    start: str | dt.date, end: str | dt.date, dpd: int = 30, mob: int = 6,
) -> list[dt.date]:
    """Merge one micro-batch into the silver ledger and label store; returns months touched."""
    spark = batch.sparkSession
    rows = ledger_ops.month_slices(batch, start, end).withColumn("bucket", loan_bucket(out.buckets))
    # At most months x buckets pairs: bounded by the requested range, not the data.
    versions, touched = feeds.merge_batch(
        rows, batch_id, out.versions, ["snapshot_date", "bucket"],
        lambda df: ledger_ops.latest_versions(df).withColumn("bucket", loan_bucket(out.buckets)))
    if not touched:
        return []
    # Versions are stored in a few files for each pair, so silver is written task by task, without a shuffle.
    silver = ledger_ops.with_delinquency(ledger_ops.typed_ledger(versions, ["bucket"]), ["bucket"])
    (
        silver.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date", "bucket")
        .parquet(out.silver)
    )
    months = sorted({m for m, _ in touched})
    rebuilt = read_silver(spark, out).where(F.col("snapshot_date").isin(months))
    labels = label_ops.label_store(rebuilt, dpd, mob).hint("rebalance", "snapshot_date")
    stores.write_months(labels, out.gold, months)
    return months


def run_ledger_stream(
    spark: SparkSession, source: str, out: LedgerStreamStores,
    start: str | dt.date, end: str | dt.date, dpd: int = 30, mob: int = 6, files_per_batch: int | None = None,
) -> None:
    """Process every ledger file available at ``source``, then stop; resumable from the checkpoint."""
    stream = feeds.parquet_stream(spark, source, schemas.LOAN_DAILY, files_per_batch)
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: upsert_ledger_batch(batch, batch_id, out, start, end, dpd, mob)
    )
    feeds.run_available(writer, out.checkpoint)


def read_silver(spark: SparkSession, out: LedgerStreamStores) -> DataFrame:
    names = [f.name for f in schemas.SILVER_LEDGER.fields]
    return spark.read.schema(BUCKETED_SILVER).parquet(out.silver).select(*names)


def read_labels(spark: SparkSession, out: LedgerStreamStores) -> DataFrame:
    return stores.read_store(spark, out.gold, schemas.LABEL_STORE)


ARRIVALS = T.StructType([
    T.StructField("snapshot_month", T.DateType()),
    T.StructField("on_time_rows", T.LongType()),
    T.StructField("late_rows", T.LongType()),
])


def run_arrival_counts(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Running on-time and late row counts per snapshot month over the ledger stream.

    A stateful streaming aggregation without a watermark, so late rows are
    counted, never dropped; the state store in the checkpoint carries the
    counts across restarts. Each trigger replaces the result table.
    """
    stream = feeds.parquet_stream(spark, source, schemas.LOAN_DAILY, files_per_batch)
    counts = portfolio.arrival_counts(stream)
    result = os.path.join(root, "arrival_counts")
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        lambda batch, batch_id: stores.write_table(batch, result)
    )
    feeds.run_available(writer, os.path.join(root, "_checkpoints", "arrivals"))
    return stores.read_table(spark, result, ARRIVALS)
