"""Exact places in a sorted table, without one task that sees a whole group.

A window over a group sorts all of it in one task. Here the rows are cut into
ranges of the sort order first, over all tasks. Each range adds up its own rows,
and starts from the sum of the ranges before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.sources import workspace


def running_totals(df: DataFrame, groups: Sequence[str], order: Sequence[Column], amount: str, total: str) -> DataFrame:
    """``df`` with a column ``total``: the sum of ``amount`` over the rows of its group up to this one, itself included.

    ``groups`` are never NULL, and no two rows of a group are equal in ``order``. The rows are written once to the
    session's shared folder with the number of their range, so ranges stay the same if a task runs again. The sums
    of the ranges number at most the tasks and the groups together.
    """
    path = workspace.new_run_dir(df.sparkSession, "positions")
    ranged = df.repartitionByRange(*groups, *order).withColumn("_range", F.spark_partition_id())
    ranged.write.parquet(path)
    ranged = df.sparkSession.read.schema(ranged.schema).parquet(path)
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(*groups, "_range").agg(F.sum(amount).alias("_sum")).select(
        *groups, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*groups, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.withColumn(total, F.sum(amount).over(within)).join(starts, [*groups, "_range"]).select(
        *df.columns, (F.col("_start") + F.col(total)).alias(total))
