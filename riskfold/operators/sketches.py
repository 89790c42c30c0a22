"""Approximate, bounded-memory summaries of large tables.

* distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``);
* quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``),
  which returns values from the input;
* heavy hitters use Spark's frequent-items summary (``approx_top_k``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys: Sequence[Column | str], value: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``value`` per group (relative standard deviation ``rsd``)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias("estimate"))


def approx_quantiles(df: DataFrame, value: str, probabilities: Sequence[float],
                     keys: Sequence[str] = (), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``value`` (per group), one column per probability.

    Rank error is at most ``n / accuracy``; every result is an input value.
    """
    q = F.percentile_approx(value, list(probabilities), accuracy)
    out = df.groupBy(*keys).agg(q.alias("_q"))
    return out.select(*keys, *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probabilities))])


def heavy_hitters(df: DataFrame, key: str, share: float, k: int = 10000) -> DataFrame:
    """Keys holding at least ``share`` of all non-NULL rows, with estimated counts.

    One aggregation, with a summary of bounded size per task. No such key is
    missed. Spark's estimates exceed the true count by at most 3.5 / m of all
    rows, where m is at least 4/3 of the items tracked. That much is taken off,
    so a reported count is never above the true one and never below it by more
    than 1 / (k + 1) of all rows.
    """
    tracked, most = 4 * k, min(k, int(2 / share))  # fewer keys than ``most`` can hold the share
    found = df.where(F.col(key).isNotNull()).agg(
        F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(`{key}`, {most}, {tracked})").alias("top"))
    excess = F.floor(F.col("total") * (3.5 * 3 / 4 / tracked))
    return found.select("total", F.explode("top").alias("t")).where(F.col("t.count") >= share * F.col("total")).select(
        F.col("t.item").alias(key), (F.col("t.count") - excess).cast("bigint").alias("rows_estimate"))
