"""Hot keys and long sorted groups are spread over tasks, and give the rows of the plain way."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskfold.operators import hot_keys
from riskfold.operators.positions import running_totals


@pytest.fixture
def plain_partitions(spark):
    """Small partitions are not merged, and no side is small enough to be sent to every task."""
    wanted = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def skewed(spark):
    """A third of the rows under one key, a third without a key, the rest under keys of their own."""
    return spark.range(6000).select(
        F.expr("CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE concat('k', id) END").alias("key"), "id")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_spread_join_equals_a_plain_join(spark, how):
    df = skewed(spark)
    other = spark.createDataFrame([("hot", 1), ("hot", 2), ("k2", 3), (None, 4), ("unseen", 5)], "key string, v int")
    got = hot_keys.spread_join(df, other, ["key"], hot_keys.heavy_keys(df, ["key"], 0.01), how)
    want = df.join(other, "key", how)
    assert got.columns == want.columns
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_no_task_gets_a_whole_hot_key(spark, plain_partitions):
    df = skewed(spark)
    other = df.select("key").distinct().withColumn("v", F.lit(1))
    heavy = hot_keys.heavy_keys(df, ["key"], 0.01)
    assert {r.key: r.pieces for r in heavy.collect()} == {"hot": 34, None: 34}
    # The sum over v keeps the optimiser from leaving out the join.
    largest = lambda joined: joined.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.sum("v").alias("s")).agg(
        F.max("n"), F.max("s")).first()[0]
    assert largest(df.join(other, "key", "left")) > 1900
    assert largest(hot_keys.spread_join(df, other, ["key"], heavy)) < 1500


def test_heavy_keys_of_an_empty_table(spark):
    df = skewed(spark).limit(0)
    assert hot_keys.heavy_keys(df, ["key"]).count() == 0


def test_running_totals_equal_sums_in_order(spark, plain_partitions):
    draw = random.Random(3)
    rows = [(g, v, draw.randint(0, 9)) for g, n in (("long", 3000), ("short", 3)) for v in draw.sample(range(9999), n)]
    df = spark.createDataFrame(rows, "g string, v int, n int")
    placed = running_totals(df, ["g"], [F.col("v").desc()], "n", "upto")
    want, so_far = set(), Counter()
    for g, v, n in sorted(rows, key=lambda r: -r[1]):
        so_far[g] += n
        want.add((g, v, n, so_far[g]))
    assert set(map(tuple, placed.collect())) == want and placed.count() == len(rows)
    tasks = placed.where("g = 'long'").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 3 and max(r["count"] for r in tasks) < 2000
