"""Category vocabularies and integer encoding.

A vocabulary numbers each column's non-NULL values from 0, most frequent
first, ties in ascending binary order of the value. Encoding replaces a value
by its code; NULL and values outside the vocabulary get the vocabulary size.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.operators.positions import running_totals


def category_values(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into (column_name, value) rows, NULL values kept."""
    return df.select(
        *keep,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
        ).alias("_cv"),
    ).select(*keep, "_cv.column_name", "_cv.value")


def _numbered(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """(value, rows) counts with the place of each value in its group, from 0, as ``code``: most rows first."""
    order = [F.col("rows").desc(), F.col("value").asc()]
    placed = running_totals(counts.withColumn("_one", F.lit(1)), groups, order, "_one", "code")
    return placed.withColumn("code", (F.col("code") - 1).cast("int")).drop("_one")


def fit_vocabulary(values: DataFrame) -> DataFrame:
    """Vocabulary (column_name, value, code, rows) from (column_name, value) rows.

    Values are counted once. Their numbering is spread over all tasks, so a
    column may have any number of distinct values.
    """
    counts = (
        values.where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return _numbered(counts, ["column_name"]).select("column_name", "value", "code", "rows")


def vocabulary_by_month(values: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """Vocabularies as they stood in each of ``months``, from (column_name, value, snapshot_date) rows.

    Returns (as_of, column_name, value, code, rows), counting only rows dated at or before ``as_of``, so later rows
    change no earlier code. Rows are counted per value and month once; only these counts are carried into later months.
    """
    months = sorted(months)
    known_from = F.expr("filter(months, m -> m >= snapshot_date)")
    counts = (
        values.where(F.col("value").isNotNull() & (F.col("snapshot_date") <= F.lit(months[-1])))
        .withColumn("months", F.array(*map(F.lit, months)))
        .groupBy("column_name", "value", F.element_at(known_from, 1).alias("known_from"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("months", F.array(*map(F.lit, months)))
        .select("column_name", "value", "rows", F.explode(F.expr("filter(months, m -> m >= known_from)")).alias("as_of"))
        .groupBy("as_of", "column_name", "value")
        .agg(F.sum("rows").alias("rows"))
    )
    return _numbered(counts, ["as_of", "column_name"]).select("as_of", "column_name", "value", "code", "rows")


def encode_as_of(df: DataFrame, vocabularies: DataFrame, columns: Sequence[str], date: str) -> DataFrame:
    """Replace each column in place by its code in the vocabulary of the row's own month ``date``.

    NULL and values unknown by then get that vocabulary's size, as in ``encode``.
    """
    sizes = vocabularies.groupBy("as_of", "column_name").agg(F.count(F.lit(1)).cast("int").alias("_size"))
    out = df
    for c in columns:
        codes = vocabularies.where(F.col("column_name") == c).select(
            F.col("as_of").alias(date), F.col("value").alias(c), F.col("code").alias("_code"))
        size = sizes.where(F.col("column_name") == c).select(F.col("as_of").alias(date), "_size")
        out = out.join(codes, [date, c], "left").join(size, date, "left").withColumn(
            c, F.coalesce("_code", "_size", F.lit(0))).drop("_code", "_size")
    return out.select(*df.columns)


def vocabulary_sizes(vocabulary: DataFrame) -> dict[str, int]:
    """Number of values per column; a handful of rows, one per encoded column."""
    rows = vocabulary.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()
    return {r["column_name"]: int(r["n"]) for r in rows}


def encode(df: DataFrame, vocabulary: DataFrame, columns: Sequence[str],
           sizes: dict[str, int] | None = None) -> DataFrame:
    """Replace each column in place by its integer code, keeping the column order.

    Each lookup is an equi-join to that column's vocabulary, which Spark
    broadcasts when its measured size is under the broadcast threshold and
    shuffles otherwise.
    """
    if sizes is None:
        sizes = vocabulary_sizes(vocabulary)
    out = df
    order = df.columns
    for c in columns:
        codes = vocabulary.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_value_{c}"), F.col("code").alias(f"_code_{c}")
        )
        out = out.join(codes, out[c].cast("string") == codes[f"_value_{c}"], "left")
        out = out.withColumn(
            c, F.coalesce(F.col(f"_code_{c}"), F.lit(sizes.get(c, 0))).cast("int")
        ).drop(f"_value_{c}", f"_code_{c}")
    return out.select(*order)


def extend_vocabulary(saved: DataFrame, values: DataFrame) -> DataFrame:
    """Add values missing from a saved vocabulary without changing any saved code.

    New values of a column get codes size, size+1, ... in order of their row
    count in ``values`` (most first, ties ascending).
    """
    new_counts = (
        values.where(F.col("value").isNotNull())
        .join(saved.select("column_name", "value"), ["column_name", "value"], "left_anti")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    sizes = saved.groupBy("column_name").agg(F.count(F.lit(1)).alias("size"))
    added = _numbered(new_counts, ["column_name"]).join(sizes, "column_name", "left").select(
        "column_name", "value", (F.coalesce("size", F.lit(0)) + F.col("code")).cast("int").alias("code"), "rows")
    return saved.select("column_name", "value", "code", "rows").unionByName(added)
