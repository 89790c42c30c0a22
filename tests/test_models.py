"""Models: held-out accuracy on separable rows, exact global ranks."""

import random

from pyspark.sql import functions as F

from riskfold import schemas
from riskfold.operators import models


def synthetic_store(spark, n=2000, seed=5):
    """Made-up feature-store rows where fe_1 drives default and the rest is noise."""
    rng = random.Random(seed)
    fields = schemas.FEATURE_STORE.fields
    rows, labels = [], []
    for i in range(n):
        signal = rng.gauss(0, 1)
        values = {f.name: None for f in fields}
        values["Customer_ID"] = f"C{i}"
        for f in fields[2:]:
            values[f.name] = rng.randint(0, 9) if f.dataType.typeName() == "integer" else rng.random()
        values["fe_1"] = int(signal * 100)
        values["Age"] = None if i % 17 == 0 else values["Age"]
        rows.append(tuple(values[f.name] for f in fields))
        labels.append((f"L{i}", f"C{i}", int(signal > 0.5), "x", None))
    store = spark.createDataFrame(rows, schemas.FEATURE_STORE)
    label_df = spark.createDataFrame(labels, schemas.LABEL_STORE)
    return store, label_df


def test_default_model_learns_held_out(spark):
    store, label_df = synthetic_store(spark)
    data = models.training_set(label_df, store)
    train, test = data.randomSplit([0.8, 0.2], seed=1)
    model = models.fit_default_model(train)
    assert models.area_under_roc(model, test) > 0.95
    report = {name: v for kind, name, v in models.model_report(model, train, test) if kind == "metric"}
    assert report["train_rows"] + report["test_rows"] == 2000


def test_rank_descending_is_exact(spark):
    rows = [(f"C{i}", float((i * 37) % 101)) for i in range(500)]
    df = spark.createDataFrame(rows, "Customer_ID string, risk_score double").repartition(9)
    ranked = models.rank_descending(df, "risk_score", ["Customer_ID"]).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [(r.Customer_ID, r.risk_rank) for r in sorted(ranked, key=lambda r: r.risk_rank)] == [
        (c, i + 1) for i, (c, _) in enumerate(expected)
    ]


def test_segments_cover_every_customer(spark):
    rows = [(*[(i % 4) * 50 + j for j in range(20)], f"C{i}", None) for i in range(200)]
    clicks = spark.createDataFrame(rows, schemas.CLICKSTREAM)
    seg = models.segment_customers(clicks, k=4)
    assert seg.count() == 200
    assert seg.select(F.countDistinct("segment")).first()[0] == 4


def test_models_run_after_observed_writes(spark, tmp_path):
    import datetime as dt

    from pyspark.sql import types as T

    from riskfold.sources import stores

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("snapshot_date", T.DateType())])
    stores.write_months(spark.createDataFrame([("a", dt.date(2023, 1, 1))], schema), str(tmp_path / "s"),
                        [dt.date(2023, 1, 1)])
    store, label_df = synthetic_store(spark, n=400)
    data = models.training_set(label_df, store)
    model = models.fit_default_model(data)
    assert models.area_under_roc(model, data) > 0.9
    assert models.segment_customers(
        spark.createDataFrame([(*range(i, i + 20), f"C{i}", None) for i in range(40)], schemas.CLICKSTREAM), k=2
    ).count() == 40


def test_binned_auc_matches_pairwise_count(spark):
    class Fixed:
        """Stand-in model whose transform returns made-up probabilities."""

        def __init__(self, df):
            self.df = df

        def transform(self, data):
            from pyspark.ml.functions import array_to_vector

            return self.df.select("label", array_to_vector(F.array(1 - F.col("p"), F.col("p"))).alias("probability"))

    rows = [(0.0, 0.1), (0.0, 0.4), (1.0, 0.35), (1.0, 0.8), (0.0, 0.8), (1.0, 0.9)]
    df = spark.createDataFrame(rows, "label double, p double")
    pairs = [(p1 > p0) + 0.5 * (p1 == p0) for l1, p1 in rows if l1 == 1 for l0, p0 in rows if l0 == 0]
    assert abs(models.area_under_roc(Fixed(df), None, bins=1000) - sum(pairs) / len(pairs)) < 1e-9


def test_auc_by_group_matches_pairwise_count(spark):
    import datetime as dt

    store, label_df = synthetic_store(spark, n=600)
    data = models.training_set(label_df, store).withColumn(
        "snapshot_date", F.when(F.col("Customer_ID") < "C3", F.lit(dt.date(2024, 1, 1))).otherwise(F.lit(dt.date(2024, 2, 1)))
    )
    model = models.fit_default_model(data)
    got = {g: auc for g, _, _, auc in models.auc_by_group(model, data, "snapshot_date", bins=100000)}
    scored = model.transform(data).select("snapshot_date", "label", F.col("probability")).collect()
    for month, auc in got.items():
        rows = [(r.label, float(r.probability[1])) for r in scored if r.snapshot_date == month]
        pairs = [(p1 > p0) + 0.5 * (p1 == p0) for l1, p1 in rows if l1 == 1 for l0, p0 in rows if l0 == 0]
        assert abs(auc - sum(pairs) / len(pairs)) < 0.01
