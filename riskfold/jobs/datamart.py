"""The whole datamart run as one job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold import schemas
from riskfold.jobs import landing
from riskfold.jobs.ledger import DPD, END, MOB, START
from riskfold.operators import landing as landing_ops
from riskfold.operators.customers import expired_customers
from riskfold.plans import datamart, purge
from riskfold.sources import tables, workspace

LEDGER_STEM = "lms_loan_daily"
KEEP_FROM = "2024-01-01"


def build_datamart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land, clean and derive both branches, build both stores, read the label store back."""
    return _build(spark, tables_dir, workspace.new_run_dir(spark, "datamart"))


def _build(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    feature_tables = {stem: tables.read_table(spark, tables_dir, name) for stem, name in schemas.STEM_TABLES.items()}
    return datamart.run_datamart(
        spark, tables.loan_daily(spark, tables_dir), feature_tables, root, START, END, DPD, MOB
    )


def datamart_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every table that a whole run writes, landed tables without cleaning rules included."""
    root = workspace.new_run_dir(spark, "datamart_report")
    stem = landing_ops.stem("file_name")
    lines = tables.landing_lines(spark, tables_dir).where(~stem.isin(*schemas.STEM_TABLES, LEDGER_STEM))
    landed = os.path.join(root, "landed")
    stems = [r["stem"] for r in landing.ingest_landing(spark, lines, landed).select("stem").collect()]
    feature_tables = {s: tables.read_table(spark, tables_dir, name) for s, name in schemas.STEM_TABLES.items()}
    feature_tables |= {s: spark.read.parquet(os.path.join(landed, "bronze", s)) for s in stems}
    datamart.run_datamart(spark, tables.loan_daily(spark, tables_dir), feature_tables, root, START, END, DPD, MOB)
    return spark.read.parquet(datamart.row_counts_path(root)).groupBy("layer", "table_name").agg(
        F.sum("rows").alias("rows"))


def expired_customer_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete customers without a ledger row since ``KEEP_FROM`` from a whole datamart; rows removed per store.

    Rows that cleaning had rejected are deleted too. They are no layer's table, so the report leaves them out.
    """
    root = workspace.new_run_dir(spark, "datamart")
    _build(spark, tables_dir, root)
    expired = expired_customers(tables.loan_daily(spark, tables_dir), KEEP_FROM)
    return purge.purge_customers(spark, root, expired).where(F.col("table_name") != purge.REJECTED)
