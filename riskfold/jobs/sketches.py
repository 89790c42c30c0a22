"""Approximate summaries of the ledger and the financials, each in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.functions import calendar
from riskfold.jobs import ledger as ledger_jobs
from riskfold.operators import cleaning, sketches
from riskfold.sources import tables

INCOME_PROBABILITIES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
OVERDUE_PROBABILITIES = [0.5, 0.9, 0.99]


def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct borrowers per snapshot month (about 1% standard error)."""
    ledger = tables.loan_daily(spark, tables_dir).where(F.col("Customer_ID").isNotNull())
    month = calendar.month_start("snapshot_date").alias("snapshot_month")
    return sketches.approx_distinct(ledger, [month], "Customer_ID", 0.01).select(
        "snapshot_month", F.col("estimate").cast("bigint").alias("customers")
    )


def approx_heavy_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers holding at least 1% of ledger rows, with estimated row counts."""
    ledger = tables.loan_daily(spark, tables_dir).where(F.col("Customer_ID").isNotNull())
    return sketches.heavy_hitters(ledger, "Customer_ID", share=0.01, k=10000)


def approx_income_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of cleaned annual income."""
    fin = cleaning.clean_financials(tables.cust_financials(spark, tables_dir)).where(
        F.col("Annual_Income").isNotNull()
    )
    q = sketches.approx_quantiles(fin, "Annual_Income", INCOME_PROBABILITIES)
    pairs = F.explode(F.arrays_zip(
        F.array(*[F.lit(p) for p in INCOME_PROBABILITIES]).alias("p"),
        F.array(*[F.col(f"q{i}") for i in range(len(INCOME_PROBABILITIES))]).alias("value"),
    ))
    return q.select(pairs.alias("_pv")).select(
        F.col("_pv.p").cast("double").alias("p"), F.col("_pv.value").cast("double").alias("value")
    )


def approx_overdue_quantiles_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of positive arrears per month."""
    silver = ledger_jobs.silver_ledger(spark, tables_dir).where(F.col("overdue_amt") > 0)
    q = sketches.approx_quantiles(silver, "overdue_amt", OVERDUE_PROBABILITIES, ["snapshot_date"])
    return q.select(
        "snapshot_date",
        F.col("q0").alias("p50"), F.col("q1").alias("p90"), F.col("q2").alias("p99"),
    )
