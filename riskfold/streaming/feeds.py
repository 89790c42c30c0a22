"""Streaming sources, and the upsert of micro-batches used by every streaming job.

Upserts are exactly-once without a transactional table format. The newest row of
every key is kept in a table of versions, which holds each partition twice, in
slots 0 and 1:

* a micro-batch is merged with the newer slot of the partitions it touches and
  written to their other slot, so a batch reads those partitions and no history;
* if the write stops part way, the slot it read is still whole. The replayed
  batch passes over slots that it wrote itself and merges with the same one again;
* the served table is then rebuilt for the touched partitions only.

A batch may rewrite every partition, so a run merges all files that have arrived
in one batch. With a batch for each file, the work would grow with the number of
files times the size of the table. ``files_per_batch`` bounds a batch where needed.

Progress (which input files were read by which batch) lives in the query's
checkpoint folder, so a restarted query neither skips nor re-reads a file.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from riskfold.sources import file_parts


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def _limited(reader: DataStreamReader, files_per_batch: int | None) -> DataStreamReader:
    return reader if files_per_batch is None else reader.option("maxFilesPerTrigger", files_per_batch)


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table as they arrive, oldest first.

    ``path`` may be a folder of files or one file; a single file is watched
    through its folder with a name filter.
    """
    reader = _limited(spark.readStream.schema(schema), files_per_batch)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or ".")


def text_line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the lines of the text files in a folder (recursively): (path, part, line), read in byte ranges."""
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    return file_parts.line_columns(_limited(reader, files_per_batch).load(folder))


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``<folder>/batch_id=<id>``, replacing a replay."""
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch_id={batch_id}")


def partition_filter(columns: list[str], values: Iterable[tuple]) -> Column:
    """Predicate on partition columns that selects the given combinations of their values."""
    last: dict[tuple, list] = {}
    for *outer, inner in values:
        last.setdefault(tuple(outer), []).append(inner)
    selected = F.lit(False)
    for outer, inner in last.items():
        same = [F.col(c) == F.lit(v) for c, v in zip(columns, outer)]
        selected = selected | reduce(Column.__and__, same, F.col(columns[-1]).isin(inner))
    return selected


def merge_batch(
    batch: DataFrame, batch_id: int, versions: str, partitions: list[str], newest: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, list[tuple]]:
    """Merge a micro-batch into the table ``versions``; return the partitions it touched, merged, and their values.

    ``newest`` keeps one row per key; the rows of a key share a partition. The number of partitions must be
    bounded, as their values are listed on the driver.
    """
    spark = batch.sparkSession
    schema = T.StructType([*batch.schema.fields, T.StructField("merged_batch", T.LongType()),
                           T.StructField("slot", T.IntegerType())])

    def write(merged: DataFrame, to_second: Column) -> None:
        (
            merged.withColumns({"merged_batch": F.lit(batch_id).cast("long"), "slot": to_second.cast("int")})
            .hint("rebalance", *partitions)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("slot", *partitions)
            .parquet(versions)
        )

    def values(rows: DataFrame) -> list[tuple]:
        return sorted(tuple(r) for r in rows.select(*partitions).distinct().collect())

    try:
        stored = spark.read.schema(schema).parquet(versions)
    except AnalysisException:  # the first batch: the folders it makes tell what it touched
        write(newest(batch), F.lit(False))
        written = spark.read.schema(schema).parquet(versions)
        return written.select(*batch.columns), values(written)
    touched = values(batch)
    if not touched:
        return batch, []
    newer: dict[tuple, tuple[int, int]] = {}  # partition: (batch that wrote its newer slot, that slot)
    slots = stored.where(partition_filter(partitions, touched)).groupBy(*partitions, "slot").agg(F.max("merged_batch"))
    for *key, slot, written in slots.collect():
        if written < batch_id:
            newer[tuple(key)] = max(newer.get(tuple(key), (-1, 0)), (written, slot))
    held = stored.where(partition_filter(["slot", *partitions], [(slot, *key) for key, (_, slot) in newer.items()]))
    target = {key: 1 - newer[key][1] if key in newer else 0 for key in touched}
    to_second = partition_filter(partitions, [key for key, slot in target.items() if slot == 1])
    write(newest(batch.unionByName(held.select(*batch.columns))), to_second)
    written = partition_filter(["slot", *partitions], [(slot, *key) for key, slot in target.items()])
    return spark.read.schema(schema).parquet(versions).where(written).select(*batch.columns), touched


def run_available(query_builder, checkpoint: str):
    """Start a streaming write that processes everything available, then stops."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (not recursive), skipping hidden ones."""
    fs, hpath = _hadoop_path(spark, path)
    return sorted(
        s.getPath().getName() for s in fs.listStatus(hpath)
        if s.isDirectory() and not s.getPath().getName().startswith(("_", "."))
    )
