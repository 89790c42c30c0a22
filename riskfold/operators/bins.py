"""Exact decile bins of numeric columns, and measures over them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.operators.monitoring import SHARE_FLOOR
from riskfold.operators.positions import running_totals


def numeric_values(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into (column_name, value) rows of doubles, NULL values kept."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]))
    return df.select(*keep, pairs.alias("_cv")).select(*keep, "_cv.column_name", "_cv.value")


def decile_edges(values: DataFrame) -> DataFrame:
    """(column_name, edges): the distinct values at positions ceil(k * n / 10), k = 1 to 9.

    Every column of ``values`` has a row; without any known value its edges are
    empty. Running totals pass over distinct values only, and are spread over all tasks.
    """
    totals = values.groupBy("column_name").agg(F.count("value").alias("total"))
    counts = values.where("value IS NOT NULL").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    placed = running_totals(counts, ["column_name"], [F.col("value").asc()], "n", "last").join(
        F.broadcast(totals), "column_name")
    position = "exists(sequence(1, 9), k -> (k * total + 9) div 10 BETWEEN last - n + 1 AND last)"
    edges = placed.where(F.expr(position)).groupBy("column_name").agg(F.collect_list("value").alias("edges"))
    return totals.join(edges, "column_name", "left").select(
        "column_name", F.coalesce("edges", F.array().cast("array<double>")).alias("edges"))


def binned(values: DataFrame, edges: DataFrame) -> DataFrame:
    """``values`` of the columns in ``edges``, each replaced by the number of edges below it; NULL stays."""
    below = F.expr("CASE WHEN value IS NOT NULL THEN size(filter(edges, e -> e < value)) END")
    return values.join(F.broadcast(edges), "column_name").withColumn("value", below.cast("string")).drop("edges")


def information_value(bins: DataFrame, floor: float = SHARE_FLOOR) -> DataFrame:
    """(column_name, iv) from (column_name, value, label): how far the labels' shares of the bins differ.

    NULL is a bin. The result is NULL where a label has no rows.
    """
    of = lambda label: F.count_if(F.col("label") == label)
    counts = bins.groupBy("column_name", "value").agg(of(0).alias("good"), of(1).alias("bad"))
    totals = counts.groupBy("column_name").agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
    share = lambda part, whole: F.greatest(F.try_divide(F.col(part), F.col(whole)), F.lit(floor))
    g, b = share("good", "all_good"), share("bad", "all_bad")
    value = F.when((F.col("all_good") > 0) & (F.col("all_bad") > 0), (g - b) * F.log(g / b))
    return counts.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(F.sum(value).alias("iv"))
