"""Streaming maintenance of each customer's latest clickstream row.

The latest-clickstream table is partitioned into hash buckets of the
customer key. Each micro-batch is merged with the stored rows of the buckets it
touches, and only these buckets are rebuilt, so an older row arriving later
never replaces a newer one.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold import schemas
from riskfold.operators import features as feature_ops
from riskfold.sources import stores
from riskfold.streaming import feeds

BUCKETS = 64


def bucket(key: str = "Customer_ID", buckets: int = BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


@dataclass(frozen=True)
class LatestClickstreamStores:
    root: str

    @property
    def versions(self) -> str:
        return os.path.join(self.root, "versions", "clickstream_latest")

    @property
    def table(self) -> str:
        return os.path.join(self.root, "silver", "feature_clickstream_last")

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoints", "clickstream")


_BUCKETED = T.StructType(schemas.CLICKSTREAM.fields + [T.StructField("bucket", T.IntegerType())])


def upsert_clickstream_batch(batch: DataFrame, batch_id: int, out: LatestClickstreamStores) -> None:
    latest, touched = feeds.merge_batch(
        batch.withColumn("bucket", bucket()), batch_id, out.versions, ["bucket"],
        lambda df: feature_ops.latest_clickstream(df).withColumn("bucket", bucket()))
    stores.replace_partitions(latest.hint("rebalance", "bucket"), out.table, "bucket", [b for b, in touched])


def run_latest_clickstream(spark: SparkSession, source: str, out: LatestClickstreamStores,
                           files_per_batch: int | None = None) -> DataFrame:
    """Process every clickstream file available at ``source``, then stop; resumable."""
    stream = feeds.parquet_stream(spark, source, schemas.CLICKSTREAM, files_per_batch)
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: upsert_clickstream_batch(batch, batch_id, out)
    )
    feeds.run_available(writer, out.checkpoint)
    return read_latest(spark, out)


def read_latest(spark: SparkSession, out: LatestClickstreamStores) -> DataFrame:
    return spark.read.schema(_BUCKETED).parquet(out.table).select(*[f.name for f in schemas.CLICKSTREAM.fields])
