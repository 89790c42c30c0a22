"""Models over the feature store, with Spark ML (distributed training and scoring).

Features are the store's numeric columns; NULLs are imputed with the
training mean and features are standardised before fitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold import schemas
from riskfold.operators.hot_keys import heavy_keys, spread_join
from riskfold.sources import workspace

# Numeric feature-store columns used as model inputs (codes included).
MODEL_FEATURES = [f.name for f in schemas.FEATURE_STORE.fields if f.name not in ("Customer_ID", "snapshot_date")]


def _as_double(df: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    return df.select(*keep, *[F.col(c).cast("double").alias(c) for c in columns])


def _prepare(columns: Sequence[str]) -> list:
    imputed = [f"{c}__i" for c in columns]
    return [
        Imputer(inputCols=list(columns), outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
    ]


def persisted(model: PipelineModel, spark, name: str) -> PipelineModel:
    """Save a fitted pipeline to the shared work folder and load it back.

    The loaded model carries no training summary, so scoring tasks never
    serialise the training DataFrames or their session with it.
    """
    path = workspace.new_run_dir(spark, name)
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def segment_customers(latest_click: DataFrame, k: int = 6, seed: int = 11) -> DataFrame:
    """Behaviour segment of each customer from its latest clickstream features (k-means)."""
    data = _as_double(latest_click, schemas.FEATURE_COLUMNS, ["Customer_ID"])
    fitted = Pipeline(stages=_prepare(schemas.FEATURE_COLUMNS) + [
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=40)
    ]).fit(data)
    model = persisted(fitted, latest_click.sparkSession, "segments_model")
    centres = model.stages[-1].clusterCenters()
    scored = model.transform(data)
    centre_arr = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    vec = vector_to_array("features")
    own = F.element_at(centre_arr, F.col("segment") + 1)
    dist = F.sqrt(F.aggregate(
        F.zip_with(vec, own, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
    ))
    return scored.select("Customer_ID", F.col("segment").cast("int").alias("segment"), dist.alias("distance"))


def training_set(labels: DataFrame, store: DataFrame) -> DataFrame:
    """Label rows joined by exact Customer_ID to the feature store (inner join).

    One customer may hold a large part of the labels; such rows are spread over several tasks.
    """
    feats = _as_double(store, MODEL_FEATURES, ["Customer_ID"])
    rows = labels.select("Customer_ID", F.col("label").cast("double").alias("label"), "loan_id", "snapshot_date")
    joined = spread_join(rows, feats, ["Customer_ID"], heavy_keys(labels, ["Customer_ID"]), "inner")
    return joined.drop("loan_id", "snapshot_date")


def fit_default_model(train: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Logistic regression of the label on the store's numeric columns, saved and reloaded."""
    stages = _prepare(MODEL_FEATURES) + [
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100)
    ]
    return persisted(Pipeline(stages=stages).fit(train), train.sparkSession, "default_model")


def _binned_auc(rows: list[tuple[int, float, float]]) -> float:
    """AUC from (bin, positives, negatives) rows; ties inside a bin count half."""
    rows = sorted(rows)
    positives = sum(p for _, p, _ in rows)
    negatives = sum(n for _, _, n in rows)
    if positives == 0 or negatives == 0:
        return float("nan")
    below, area = 0.0, 0.0
    for _, pos, neg in rows:
        area += pos * (below + 0.5 * neg)
        below += neg
    return area / (positives * negatives)


def _score_bins(model: PipelineModel, data: DataFrame, bins: int, keys: Sequence[str]) -> list:
    scored = model.transform(data).select(
        *keys,
        F.col("label").cast("double").alias("label"),
        vector_to_array("probability")[1].alias("p"),
    )
    return (
        scored.select(*keys, "label", F.least(F.floor(F.col("p") * bins), F.lit(bins - 1)).cast("int").alias("b"))
        .groupBy(*keys, "b")
        .agg(F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg"))
        .collect()
    )


def area_under_roc(model: PipelineModel, data: DataFrame, bins: int = 1000) -> float:
    """Area under the ROC curve of the model's default probability on ``data``.

    Scores are binned (``bins`` equal-width bins of the probability) and
    counted per bin with a partial aggregation; the curve is integrated over
    the bins with ties inside a bin counted half. Only one row per bin reaches
    the driver.
    """
    rows = _score_bins(model, data, bins, [])
    return _binned_auc([(r["b"], float(r["pos"] or 0), float(r["neg"] or 0)) for r in rows])


def auc_by_group(model: PipelineModel, data: DataFrame, key: str, bins: int = 1000) -> list[tuple]:
    """(group, rows, defaults, AUC) per value of ``key``; one aggregate over (group, bin)."""
    per: dict = {}
    for r in _score_bins(model, data, bins, [key]):
        per.setdefault(r[key], []).append((r["b"], float(r["pos"] or 0), float(r["neg"] or 0)))
    out = []
    for group, rows in sorted(per.items()):
        pos = sum(p for _, p, _ in rows)
        neg = sum(n for _, _, n in rows)
        out.append((group, int(pos + neg), int(pos), _binned_auc(rows)))
    return out


def model_report(model: PipelineModel, train: DataFrame, test: DataFrame) -> list[tuple[str, str, float]]:
    """(kind, name, value) rows: sizes, held-out and training AUC, coefficients."""
    lr = model.stages[-1]
    rows = [
        ("metric", "train_rows", float(train.count())),
        ("metric", "test_rows", float(test.count())),
        ("metric", "auc_train", area_under_roc(model, train)),
        ("metric", "auc_test", area_under_roc(model, test)),
        ("metric", "intercept", float(lr.intercept)),
    ]
    rows += [("coefficient", name, float(v)) for name, v in zip(MODEL_FEATURES, lr.coefficients.toArray())]
    return rows


REPORT_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.DoubleType()),
])


def score(model: PipelineModel, store: DataFrame) -> DataFrame:
    """Probability of default for every feature-store row."""
    feats = _as_double(store, MODEL_FEATURES, ["Customer_ID", "snapshot_date"]).withColumn("label", F.lit(0.0))
    scored = model.transform(feats)
    return scored.select(
        "Customer_ID", "snapshot_date", vector_to_array("probability")[1].alias("risk_score")
    )


def rank_descending(df: DataFrame, score_col: str, tie_cols: Sequence[str]) -> DataFrame:
    """Exact global rank 1..n by descending score, ties by ``tie_cols`` ascending.

    A distributed sort (range partitioning) tags each row with its partition
    and its position inside it; the tagged rows are written once so the
    numbering is fixed. Each partition's offset comes from a one-row-per-
    partition count, broadcast back. No task ever holds all rows, and no
    Python runs per row.
    """
    order = [F.col(score_col).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in tie_cols]]
    path = workspace.new_run_dir(df.sparkSession, "ranked")
    df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
    ).write.parquet(path)
    tagged = df.sparkSession.read.parquet(path)
    per_partition = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_partition.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return tagged.join(F.broadcast(offsets), "_pid").select(
        *df.columns, (F.col("_offset") + position + 1).alias("risk_rank")
    )
