"""As-of lookup: the newest fact of several sources at or before each probe time, per key.

Probes are first reduced to distinct (key, time) pairs, and each source to one
row per (key, time). One window per key then carries the newest fact of every
source forward over the time-ordered union of all of them, so all sources share
one shuffle and one sort. Each key's window holds at most one row per distinct
time and source, however many probe rows share it, so a hot key never lands
whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.operators.latest import latest_per_key


def as_of_lookup(
    probes: DataFrame, sources: dict[str, tuple[DataFrame, Sequence[str]]], key: str, time: str,
) -> DataFrame:
    """For each distinct (key, time) of ``probes``, the values of each source's newest row at that time or before.

    ``sources`` maps the name of a result column, which gets that row's ``time``, to a table and its value columns.
    Returns (key, time) and these columns for each source in turn, all NULL where no row is old enough. Of several
    rows at one time the greatest values win. Rows without a time never match.
    """
    dated = {
        name: latest_per_key(facts.where(F.col(time).isNotNull()), [key, time], list(values)).select(
            key, F.col(time).alias("_t"), F.struct(F.col(time).alias(name), *values).alias(name))
        for name, (facts, values) in sources.items()
    }
    merged = probes.select(key, F.col(time).alias("_t"), F.lit(True).alias("_probe")).where("_t IS NOT NULL").distinct()
    for facts in dated.values():
        merged = merged.unionByName(facts, allowMissingColumns=True)
    # The window takes in all rows of the probe's own time, so a fact dated on the probe day counts.
    upto = Window.partitionBy(key).orderBy("_t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    carried = merged.select(
        key, F.col("_t").alias(time), "_probe", *[F.last(name, ignorenulls=True).over(upto).alias(name) for name in sources])
    return carried.where("_probe").select(key, time, *[f"{name}.*" for name in sources])
