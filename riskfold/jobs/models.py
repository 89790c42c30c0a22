"""Model jobs: behaviour segments, default classifier, risk scoring."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.functions import calendar
from riskfold.jobs import features as feature_jobs
from riskfold.jobs import ledger as ledger_jobs
from riskfold.operators import models
from riskfold.plans import scoring
from riskfold.sources import workspace

SPLIT_SEED = 17


def clickstream_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means behaviour segment per customer from the latest clickstream row."""
    latest = feature_jobs.latest_clickstream(spark, tables_dir)
    path = workspace.new_run_dir(spark, "latest_clickstream")  # every fitting step reads these rows again
    latest.write.parquet(path)
    return models.segment_customers(spark.read.schema(latest.schema).parquet(path))


def _train(spark: SparkSession, tables_dir: str):
    store = feature_jobs.feature_store_build(spark, tables_dir)
    data = models.training_set(ledger_jobs.label_rows(spark, tables_dir), store)
    root = workspace.new_run_dir(spark, "default_model")
    data_path = os.path.join(root, "training_set")
    data.write.mode("overwrite").parquet(data_path)
    data = spark.read.parquet(data_path)
    # All rows of a customer share their features, so they stand on the same side.
    held_out = F.pmod(F.xxhash64(F.lit(SPLIT_SEED), "Customer_ID"), F.lit(5)) == 0
    train, test = data.where(~held_out), data.where(held_out)
    return store, train, test, models.fit_default_model(train)


def default_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the default classifier; report sizes, held-out AUC and coefficients."""
    _, train, test, model = _train(spark, tables_dir)
    return spark.createDataFrame(models.model_report(model, train, test), models.REPORT_SCHEMA)


def default_risk_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every feature-store customer with the trained model; rank by risk."""
    store, _, _, model = _train(spark, tables_dir)
    scored = models.score(model, store)
    return models.rank_descending(scored, "risk_score", ["Customer_ID", "snapshot_date"])


OUT_OF_TIME_START = "2024-07-01"

EVALUATION_SCHEMA = "snapshot_date date, rows bigint, defaults bigint, auc double"


def default_model_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-time check of the default classifier on point-in-time features.

    Trains on label rows dated before July 2024, each joined to the features
    as they stood at its snapshot, and reports the held-out AUC of every later
    snapshot month, with its rows and defaults.
    """
    pit = feature_jobs.point_in_time_training_set(spark, tables_dir)
    data = pit.select(
        "snapshot_date", F.col("label").cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in models.MODEL_FEATURES],
    )
    path = os.path.join(workspace.new_run_dir(spark, "model_evaluation"), "point_in_time")
    data.write.mode("overwrite").parquet(path)
    data = spark.read.parquet(path)
    cutoff = F.lit(OUT_OF_TIME_START).cast("date")
    model = models.fit_default_model(data.where(F.col("snapshot_date") < cutoff))
    rows = models.auc_by_group(model, data.where(F.col("snapshot_date") >= cutoff), "snapshot_date")
    return spark.createDataFrame(rows, EVALUATION_SCHEMA)


def monthly_loan_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default scores of the loans opened in each month of 2024, by models that knew only earlier months."""
    tables = [job(spark, tables_dir) for job in (
        feature_jobs.clean_financials, feature_jobs.clean_attributes, feature_jobs.clean_clickstream)]
    return scoring.score_new_loans(
        spark, ledger_jobs.silver_ledger(spark, tables_dir), tables, workspace.new_run_dir(spark, "monthly_scoring"),
        calendar.month_starts("2024-01-01", "2024-12-01"))
