"""Top-1 per key: keep each key's best whole row.

``latest_per_key`` is an aggregation, not a window: each key keeps the row
whose ordering tuple is greatest, computed as ``max`` over a struct of the
ordering columns followed by the other columns. The keys themselves stay
grouping columns, so filters on them reach the scan. Spark aggregates it partially on
the map side, so a key that holds a third of all rows still sends only one
row per input partition through the shuffle, and NULLs order below every
value, as in Spark's struct ordering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
) -> DataFrame:
    """One row per distinct ``keys``: the row greatest by ``order``, then by all columns.

    ``order`` columns compare in the given sequence; NULL is below every
    value. Rows still tied compare on every remaining column, so the choice
    is deterministic and rows equal in all columns collapse to one.
    """
    named = list(dict.fromkeys(c for c in order if isinstance(c, str) and c not in keys))
    ranked = [F.col(c) if c in named else c.alias(f"_o{i}") for i, c in enumerate(order)
              if not isinstance(c, str) or c in named]
    rest = [c for c in df.columns if c not in keys and c not in named]
    if not ranked and not rest:
        return df.select(*df.columns).distinct()
    best = df.groupBy(*keys).agg(F.max(F.struct(*ranked, *rest)).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns])
