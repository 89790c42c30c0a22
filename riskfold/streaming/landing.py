"""Streaming ingestion of CSV files dropped into a landing folder.

Arriving files of any size are read in byte ranges. Their lines are numbered
from line counts per range, then parsed like a batch landing: well-formed lines go to a bronze table per file stem, malformed ones to the quarantine.
Every write goes to a folder named by the micro-batch id, and the file
stream's checkpoint records which files each batch read, so each file is
ingested exactly once across stops and restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators import landing
from riskfold.sources import file_parts
from riskfold.streaming import feeds


def ingest_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    lines = file_parts.numbered_lines(batch)
    parsed = landing.data_lines(lines)
    feeds.write_batch(landing.quarantined(parsed), os.path.join(root, "quarantine"), batch_id)
    for stem_name, names in sorted(landing.header_columns(lines).items()):
        rows = landing.typed_rows(parsed.where(F.col("stem") == stem_name), names)
        feeds.write_batch(rows, os.path.join(root, "bronze", stem_name), batch_id)


def run_landing_stream(spark: SparkSession, folder: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Ingest every file available in ``folder``, then stop; rows per stem over all batches."""
    files = feeds.text_line_stream(spark, folder, files_per_batch)
    writer = files.writeStream.foreachBatch(lambda batch, batch_id: ingest_batch(batch, batch_id, root))
    feeds.run_available(writer, os.path.join(root, "_checkpoints", "landing"))
    return landed_counts(spark, root)


def landed_counts(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed rows per stem across every ingested batch."""
    bronze = os.path.join(root, "bronze")
    if not feeds.is_directory(spark, bronze):
        return spark.createDataFrame([], "stem string, rows bigint")
    stems = feeds.list_folders(spark, bronze)
    parts = [
        spark.read.parquet(os.path.join(bronze, s)).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(s).alias("stem"), "rows"
        )
        for s in stems
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
