"""The table of newest versions behind streaming upserts: bounded size, replays and stopped writes."""

import os

import pytest
from pyspark.sql import functions as F

from riskfold.operators.latest import latest_per_key
from riskfold.streaming import feeds

SCHEMA = "key string, version long, value string, part int"


def newest(df):
    return latest_per_key(df, ["key"], ["version"])


def merge(spark, root, batch_id, rows):
    frame = spark.createDataFrame([(k, v, f"{k}{v}", ord(k) % 2) for k, v in rows], SCHEMA)
    merged, touched = feeds.merge_batch(frame, batch_id, root, ["part"], newest)
    return sorted((r.key, r.version) for r in merged.collect()) if touched else []


def test_many_batches_keep_two_copies_at_most(spark, tmp_path):
    root = str(tmp_path)
    assert merge(spark, root, 0, []) == []
    for batch_id in range(1, 9):
        got = merge(spark, root, batch_id, [("a", batch_id), ("c", 9 - batch_id), ("a", 0)])
        assert got == [("a", batch_id), ("c", 8)]
        assert spark.read.parquet(root).count() <= 4
    assert merge(spark, root, 9, [("b", 1)]) == [("b", 1)]  # the other partition is left alone
    assert merge(spark, root, 10, [("b", 0), ("e", 1)]) == [("a", 8), ("b", 1), ("c", 8), ("e", 1)]


def test_first_batch_is_read_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def part(key):
        read.add(1)
        return ord(key) % 2

    frame = spark.createDataFrame([("a", 1, "x"), ("b", 1, "y")], "key string, version long, value string")
    merged, touched = feeds.merge_batch(frame.withColumn("part", part("key")), 0, str(tmp_path / "table"), ["part"], newest)
    assert touched == [(0,), (1,)]
    assert sorted(r.key for r in merged.collect()) == ["a", "b"]
    assert read.value == 2


@pytest.mark.parametrize("stopped", [False, True], ids=["written", "lost"])
def test_replayed_batch_gives_the_same_rows(spark, tmp_path, stopped):
    root = str(tmp_path)
    merge(spark, root, 0, [("a", 1), ("c", 1), ("b", 1)])
    merge(spark, root, 3, [("a", 2)])
    first = merge(spark, root, 4, [("c", 5)])
    assert first == [("a", 2), ("c", 5)]
    if stopped:  # the write ended after the old slot was dropped and before the new one was in place
        slot = spark.read.parquet(root).where("merged_batch = 4").first()["slot"]
        nothing = spark.createDataFrame([], "key string, version long, value string, merged_batch long")
        nothing.write.mode("overwrite").parquet(os.path.join(root, f"slot={slot}", "part=1"))
    assert merge(spark, root, 4, [("c", 5)]) == first
    assert merge(spark, root, 5, [("e", 1)]) == [*first, ("e", 1)]


def test_partition_filter_selects_whole_combinations(spark):
    rows = spark.range(9).select((F.col("id") % 3).alias("x"), F.floor(F.col("id") / 3).alias("y"))
    wanted = [(0, 1), (0, 2), (2, 0)]
    assert sorted(map(tuple, rows.where(feeds.partition_filter(["x", "y"], wanted)).collect())) == wanted
    assert rows.where(feeds.partition_filter(["x", "y"], [])).isEmpty()
