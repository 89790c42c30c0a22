"""The loan book over time: monthly reconciliation and borrowers' earlier record.

Inputs are silver ledger rows, one per loan and month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.functions import calendar, delinquency


def roll_forward(silver: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Opening and closing balance of each month and what explains the change, months without rows included.

    ``closing = opening + entered - departed - reduced``. A loan that is missing
    for one month departs and enters again. ``unexplained`` is the part of the
    reduction that payments do not cover.

    Each row counts for its own month and as the opening state of the next one,
    so one aggregation by loan and month pairs them.
    """
    money = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(18,2)")
    now = silver.select("loan_id", "snapshot_date", money("balance").alias("after"), money("paid_amt").alias("paid"),
                        F.lit(None).cast("decimal(18,2)").alias("before"))
    earlier = silver.select("loan_id", F.add_months("snapshot_date", 1).alias("snapshot_date"),
                            F.lit(None).cast("decimal(18,2)").alias("after"),
                            F.lit(None).cast("decimal(18,2)").alias("paid"), money("balance").alias("before"))
    pairs = now.unionByName(earlier).groupBy("loan_id", "snapshot_date").agg(
        *[F.max(c).alias(c) for c in ("before", "after", "paid")])
    both = F.col("before").isNotNull() & F.col("after").isNotNull()
    total = lambda value, name, where=F.lit(True): F.sum(F.when(where, value)).alias(name)
    months = pairs.groupBy("snapshot_date").agg(
        total(F.col("before"), "opening"),
        total(F.col("after"), "entered", F.col("before").isNull()),
        total(F.col("before"), "departed", F.col("after").isNull()),
        total(F.col("before") - F.col("after"), "reduced", both),
        total(F.col("after"), "closing"),
        total(F.col("paid"), "paid", both))
    sums = ("opening", "entered", "departed", "reduced", "closing", "paid")
    filled = calendar.month_spine(silver.sparkSession, start, end).join(months, "snapshot_date", "left").select(
        "snapshot_date", *[F.coalesce(F.col(c), F.lit(0)).cast("decimal(28,2)").alias(c) for c in sums])
    return filled.withColumn("unexplained", (F.col("reduced") - F.col("paid")).cast("decimal(28,2)"))


def borrower_history(silver: DataFrame, dpd: int = 30, mob: int = 6) -> DataFrame:
    """Labelled loans with their borrower's record before the loan began.

    History is summed per borrower and date first. Joining then pairs start
    dates with dates, a number that the calendar bounds for each borrower
    however many loans they hold.
    """
    late: Column = delinquency.default_label("dpd", dpd)
    labelled = silver.where(F.col("mob") == mob).select(
        "loan_id", "Customer_ID", "loan_start_date", "snapshot_date", late.alias("label"))
    known = silver.where("Customer_ID IS NOT NULL")
    by_date = known.groupBy("Customer_ID", "snapshot_date").agg(
        F.sum(late).alias("late"), F.max("dpd").alias("dpd"), F.sum("balance").alias("balance"))
    first_seen = known.groupBy("Customer_ID", "loan_id").agg(F.min("snapshot_date").alias("snapshot_date")).groupBy(
        "Customer_ID", "snapshot_date").agg(F.count(F.lit(1)).alias("loans"))
    history = by_date.unionByName(first_seen, allowMissingColumns=True)
    starts = labelled.select("Customer_ID", "loan_start_date").distinct()
    month_before = F.add_months(F.trunc("loan_start_date", "month"), -1)
    prior = starts.join(history, "Customer_ID").where("snapshot_date < loan_start_date").groupBy(
        "Customer_ID", "loan_start_date").agg(
        F.sum("loans").alias("prior_loans"), F.sum("late").alias("prior_late_months"),
        F.max("dpd").alias("prior_max_dpd"),
        F.sum(F.when(F.col("snapshot_date") == month_before, F.col("balance"))).alias("prior_balance"))
    none = lambda c, kind: F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c)
    return labelled.join(prior, ["Customer_ID", "loan_start_date"], "left").select(
        "loan_id", "Customer_ID", "loan_start_date", "snapshot_date", "label", none("prior_loans", "bigint"),
        none("prior_late_months", "bigint"), F.col("prior_max_dpd").cast("int").alias("prior_max_dpd"),
        none("prior_balance", "decimal(28,2)"))


def delinquency_episodes(silver: DataFrame, end: str) -> DataFrame:
    """Each longest run of consecutive months in which a loan was overdue, and how it ended.

    ``outcome`` is 'open' for a run that reaches the month ``end``, 'cured' if the loan was paid up a month
    later, and 'ended' if it has no row then. ``silver`` has one row per loan and month.
    """
    by_month = Window.partitionBy("loan_id").orderBy("snapshot_date")
    followed = F.coalesce(F.lead("snapshot_date").over(by_month) == F.add_months("snapshot_date", 1), F.lit(False))
    late = silver.select("loan_id", "snapshot_date", "dpd", "overdue_amt", followed.alias("followed")) \
        .where(F.col("overdue_amt") > 0)
    # Counted back from its place among the late months, every month of a run gives the same month.
    run = F.add_months("snapshot_date", -F.row_number().over(by_month))
    last, stays = F.max("snapshot_date"), F.max_by("followed", "snapshot_date")
    outcome = F.when(last == F.lit(end).cast("date"), "open").when(stays, "cured").otherwise("ended")
    return late.withColumn("run", run).groupBy("loan_id", "run").agg(
        F.min("snapshot_date").alias("first_month"), last.alias("last_month"), F.count(F.lit(1)).alias("months"),
        F.max("dpd").alias("max_dpd"), F.max("overdue_amt").alias("max_overdue"), outcome.alias("outcome")).drop("run")
