"""Joins in which a few keys may hold a large part of all rows.

A plain shuffle sends every row of a key to one task. Here the keys that hold
more than a given share of the rows are measured first. Their rows are then
dealt to several tasks, and the matching rows of the other side are copied to
each of these. All other keys are joined as usual.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def heavy_keys(df: DataFrame, keys: Sequence[str], share: float = 0.001) -> DataFrame:
    """(keys, pieces): keys, NULL included, with more than ``share`` of the rows, and into how many pieces each is cut.

    No piece holds more than about ``share`` of all rows. At most 1 / ``share`` keys can be this heavy, so the
    result is small whatever the size of ``df``. It is computed at once, from the key columns alone.
    """
    limit = max(df.count() * share, 1.0)
    heavy = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("pieces")).where(F.col("pieces") > limit)
    rows = heavy.select(*keys, F.ceil(F.col("pieces") / limit).cast("int").alias("pieces")).collect()
    schema = T.StructType([*[T.StructField(k, df.schema[k].dataType) for k in keys], T.StructField("pieces", T.IntegerType())])
    return df.sparkSession.createDataFrame(rows, schema)


def spread_join(df: DataFrame, other: DataFrame, keys: Sequence[str], heavy: DataFrame, how: str = "left") -> DataFrame:
    """``df`` joined to ``other`` on equal ``keys``, with the rows of ``heavy`` keys spread over several tasks.

    ``how`` is 'left' or 'inner', and the rows are those of a plain join, whichever keys are listed as heavy. The
    piece of a row follows from its values, so a task that runs again deals its rows in the same way; rows equal in
    all columns share a piece.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"cannot spread a join of kind {how!r}")
    listed = F.broadcast(heavy.select(*[F.col(k).alias(f"_heavy_{i}") for i, k in enumerate(keys)], F.col("pieces").alias("_pieces")))

    def with_pieces(side: DataFrame) -> DataFrame:
        same = [side[k].eqNullSafe(listed[f"_heavy_{i}"]) for i, k in enumerate(keys)]
        return side.join(listed, same, "left").drop(*[f"_heavy_{i}" for i in range(len(keys))]).withColumn(
            "_pieces", F.coalesce("_pieces", F.lit(1)))

    dealt = with_pieces(df).withColumn("_piece", F.pmod(F.xxhash64(*df.columns), F.col("_pieces")).cast("int")).drop("_pieces")
    copied = with_pieces(other).withColumn("_piece", F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))).drop("_pieces")
    return dealt.join(copied, [*keys, "_piece"], how).drop("_piece")
