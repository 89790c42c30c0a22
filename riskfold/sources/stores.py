"""Layer storage: month-partitioned Parquet stores and CSV exports.

A monthly store is a Parquet dataset partitioned by ``snapshot_date``.
Writing a set of months replaces exactly those months and leaves every other
month as it was (dynamic partition overwrite), so a re-run of the same months
is idempotent and a re-run of one month spares the rest. The commit protocol
stages new files and swaps whole partitions at job commit, so a job stopped
part way leaves no half-written month behind.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION = "snapshot_date"


def _partition_dir(root: str, column: str, month: dt.date) -> str:
    return f"{root.rstrip('/')}/{column}={month.isoformat()}"


def write_months(
    df: DataFrame,
    root: str,
    months: Sequence[dt.date],
    partition: str = PARTITION,
    partition_by: Sequence[str] | None = None,
) -> dict[dt.date, int]:
    """Replace the listed months of the store at ``root`` with ``df``'s rows of those months.

    One write job for all months. A listed month with no rows is emptied,
    not kept from an earlier run. Returns rows written per listed month, as
    observed during the write (no second scan).
    """
    months = list(months)
    spark = df.sparkSession
    if not months:
        return {}
    observation = Observation(f"months_{abs(hash(root)) % 10**9}")
    metrics = [F.count_if(F.col(partition) == F.lit(m)).alias(m.isoformat()) for m in months]
    rows = df.where(F.col(partition).isin(months)).observe(observation, *metrics)
    nested = bool(partition_by) and list(partition_by) != [partition]
    held = _nested_partitions(df, root, partition_by, months, partition) if nested else set()
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*(partition_by or [partition]))
        .parquet(root)
    )
    counts = {m: int(observation.get.get(m.isoformat(), 0) or 0) for m in months}
    empty = [m for m, n in counts.items() if n == 0]
    if held:
        fresh = df.where(F.col(partition).isin(months)).select(*partition_by).distinct().collect()
        _clear_nested(df, root, partition_by, held - {tuple(r) for r in fresh})
    elif empty and not nested:
        clear_months(spark, root, df.schema, empty, partition)
    return counts


def _nested_partitions(df: DataFrame, root: str, partition_by: Sequence[str], months: Sequence[dt.date],
                       partition: str) -> set[tuple]:
    """Folders of these months that hold rows, in a store that is partitioned by more than the month."""
    try:
        stored = df.sparkSession.read.schema(df.schema).parquet(root)
    except AnalysisException:  # no store yet
        return set()
    found = stored.where(F.col(partition).isin(list(months))).select(*partition_by).distinct()
    return {tuple(r) for r in found.collect()}


def _clear_nested(df: DataFrame, root: str, partition_by: Sequence[str], stale: set[tuple]) -> None:
    """Empty the partitions whose rows a write has not replaced."""
    inner = T.StructType([f for f in df.schema.fields if f.name not in partition_by])
    empty = df.sparkSession.createDataFrame([], inner)
    for values in stale:
        empty.write.mode("overwrite").parquet(
            "/".join([root.rstrip("/"), *(f"{c}={v}" for c, v in zip(partition_by, values))]))


def replace_partitions(df: DataFrame, root: str, column: str, values: Sequence) -> dict:
    """Replace the listed values' partitions of a table partitioned by ``column``.

    Partitions of other values are untouched; a listed value with no rows in
    ``df`` is emptied. Rows per value are observed during the write.
    """
    values = list(values)
    if not values:
        return {}
    observation = Observation(f"parts_{abs(hash((root, column))) % 10**9}")
    metrics = [F.count_if(F.col(column) == F.lit(v)).alias(f"v{i}") for i, v in enumerate(values)]
    rows = df.where(F.col(column).isin(values)).observe(observation, *metrics)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(root)
    counts = {v: int(observation.get.get(f"v{i}", 0) or 0) for i, v in enumerate(values)}
    missing = [v for v, n in counts.items() if n == 0]
    if missing:
        inner = T.StructType([f for f in df.schema.fields if f.name != column])
        empty = df.sparkSession.createDataFrame([], inner)
        for v in missing:
            empty.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{column}={v}")
    return counts


def clear_months(
    spark: SparkSession, root: str, schema: T.StructType, months: Sequence[dt.date], partition: str = PARTITION
) -> None:
    """Empty the given month partitions of a store (each becomes a folder with no rows)."""
    inner = T.StructType([f for f in schema.fields if f.name != partition])
    empty = spark.createDataFrame([], inner)
    for m in months:
        empty.write.mode("overwrite").parquet(_partition_dir(root, partition, m))


def read_store(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All months of a store as one table, with the declared schema and column order.

    Filters on ``snapshot_date`` prune partitions at planning time.
    """
    names = [f.name for f in schema.fields]
    return spark.read.schema(schema).parquet(root).select(*names)


def read_month(spark: SparkSession, root: str, schema: T.StructType, month: dt.date) -> DataFrame:
    """One month of a store; only that month's partition folder is listed and read."""
    return read_store(spark, root, schema).where(F.col(PARTITION) == F.lit(month))


def write_table(df: DataFrame, path: str) -> None:
    """Replace a whole (unpartitioned) Parquet table."""
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


# CSV that round-trips: NULL is an empty unquoted field, an empty string is a
# quoted empty field, quotes are doubled, and white space is kept.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as a folder of CSV files with a header, replacing any earlier export."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export back with a declared schema (no inference)."""
    return (
        spark.read.schema(schema)
        .options(**{k: v for k, v in CSV_OPTIONS.items() if k not in ("emptyValue", "lineSep")})
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
