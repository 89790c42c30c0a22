"""Reading the raw tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskfold import schemas


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table ``<tables_dir>/<name>.parquet`` with its declared schema.

    No type inference: columns are projected to the declared types and names,
    so later filters and projections reach the Parquet scan as pushed filters
    and a pruned read schema.
    """
    schema = schemas.RAW_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def loan_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loan_daily")


def cust_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cust_attributes")


def cust_financials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cust_financials")


def clickstream_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "clickstream_features")


def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_lines")
