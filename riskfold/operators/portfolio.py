"""Portfolio reports over the de-duplicated silver ledger.

Every report aggregates with Spark's partial (map-side) aggregation before
its shuffle, so a customer holding a large share of the ledger costs no more
than any other key. Windows run only over already aggregated rows or over a
loan's own rows, which are few.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.functions import calendar, delinquency
from riskfold.operators import ledger as ledger_ops


def customer_exposure(silver: DataFrame) -> DataFrame:
    """Per customer and month: loans, total balance, total arrears, worst dpd."""
    return (
        silver.where(F.col("Customer_ID").isNotNull())
        .groupBy("Customer_ID", "snapshot_date")
        .agg(
            F.count_distinct("loan_id").alias("loans"),
            F.sum("balance").alias("total_balance"),
            F.sum("overdue_amt").alias("total_overdue"),
            F.max("dpd").alias("max_dpd"),
        )
    )


def dpd_bucket_distribution(silver: DataFrame) -> DataFrame:
    """Share of loans in each days-past-due bucket per snapshot month."""
    counts = silver.groupBy("snapshot_date", delinquency.dpd_bucket("dpd").alias("bucket")).agg(
        F.count(F.lit(1)).alias("loans")
    )
    month_total = F.sum("loans").over(Window.partitionBy("snapshot_date"))
    return counts.select("snapshot_date", "bucket", "loans", (F.col("loans") / month_total).alias("share"))


def roll_rates(silver: DataFrame) -> DataFrame:
    """Month-to-month bucket transitions of loans seen in two consecutive months."""
    w = Window.partitionBy("loan_id").orderBy("snapshot_date")
    steps = silver.select(
        "snapshot_date",
        F.lag("snapshot_date").over(w).alias("prev_date"),
        F.lag(delinquency.dpd_bucket("dpd")).over(w).alias("from_bucket"),
        delinquency.dpd_bucket("dpd").alias("to_bucket"),
    ).where(F.col("prev_date") == F.add_months("snapshot_date", -1))
    counts = steps.groupBy("snapshot_date", "from_bucket", "to_bucket").agg(
        F.count(F.lit(1)).alias("loans")
    )
    out_of = F.sum("loans").over(Window.partitionBy("snapshot_date", "from_bucket"))
    return counts.select(
        "snapshot_date", "from_bucket", "to_bucket", "loans", (F.col("loans") / out_of).alias("roll_rate")
    )


def default_rate_by_vintage(silver: DataFrame, dpd: int = 30, mob: int = 6) -> DataFrame:
    """Default rate at ``mob`` months on book per origination month."""
    label = delinquency.default_label("dpd", dpd)
    return (
        silver.where(F.col("mob") == mob)
        .groupBy(F.col("loan_start_date").alias("vintage"))
        .agg(F.count(F.lit(1)).alias("loans"), F.sum(label).cast("bigint").alias("defaults"))
        .select("vintage", "loans", "defaults", (F.col("defaults") / F.col("loans")).alias("default_rate"))
    )


def vintage_curves(silver: DataFrame, dpd: int = 30) -> DataFrame:
    """Share of each vintage's loans at least ``dpd`` days past due, per month on book."""
    late_loan = F.when(F.col("dpd") >= dpd, F.col("loan_id"))
    return (
        silver.groupBy(F.col("loan_start_date").alias("vintage"), "mob")
        .agg(F.count_distinct("loan_id").alias("loans"), F.count_distinct(late_loan).alias("delinquent"))
        .select("vintage", "mob", "loans", "delinquent", (F.col("delinquent") / F.col("loans")).alias("rate"))
    )


def top_customers_by_balance(silver: DataFrame, month: str | dt.date, n: int = 10) -> DataFrame:
    """The ``n`` customers with the greatest total balance at ``month``, ranked 1..n.

    The limit is the report itself; Spark runs it as a per-partition top-n
    followed by a merge of at most ``n`` rows per partition.
    """
    per_customer = (
        silver.where((F.col("snapshot_date") == F.lit(calendar.to_date(month))) & F.col("Customer_ID").isNotNull())
        .groupBy("Customer_ID")
        .agg(F.sum("balance").alias("total_balance"), F.count_distinct("loan_id").alias("loans"))
    )
    top = per_customer.orderBy(F.col("total_balance").desc(), F.col("Customer_ID").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("total_balance").desc(), F.col("Customer_ID").asc()))
    return top.select(rank.cast("int").alias("rank"), "Customer_ID", "total_balance", "loans")


def loan_performance(silver: DataFrame, dpd: int = 30) -> DataFrame:
    """One line per loan: months seen, first and last snapshot, worst dpd, last state."""
    last = F.max(F.struct("snapshot_date", "balance", "overdue_amt", "Customer_ID"))
    return (
        silver.groupBy("loan_id")
        .agg(
            F.count(F.lit(1)).alias("months"),
            F.min("snapshot_date").alias("first_snapshot"),
            F.max("snapshot_date").alias("last_snapshot"),
            F.max("dpd").alias("max_dpd"),
            F.coalesce(F.bool_or(F.col("dpd") >= dpd), F.lit(False)).alias(f"ever_{dpd}dpd"),
            last.alias("_last"),
        )
        .select(
            "loan_id",
            F.col("_last.Customer_ID").alias("Customer_ID"),
            "months",
            "first_snapshot",
            "last_snapshot",
            "max_dpd",
            f"ever_{dpd}dpd",
            F.col("_last.balance").alias("last_balance"),
            F.col("_last.overdue_amt").alias("last_overdue"),
        )
    )


def arrival_counts(ledger: DataFrame, days: int = 31) -> DataFrame:
    """Rows per snapshot month, split into on-time and late arrivals."""
    late = ledger_ops.arrived_late("snapshot_date", "ingested_at", days)
    return ledger.groupBy(calendar.month_start("snapshot_date").alias("snapshot_month")).agg(
        F.count_if(~late).alias("on_time_rows"), F.count_if(late).alias("late_rows")
    )
