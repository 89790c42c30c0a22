"""Ledger and label jobs: each takes (spark, tables_dir) and returns a DataFrame.

Jobs that persist layers write under a fresh run folder inside the shared
checkpoint folder of the session and return what they read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold import schemas
from riskfold.functions import calendar, delinquency
from riskfold.operators import labels as label_ops
from riskfold.operators import ledger as ledger_ops
from riskfold.operators import customers, forecast, label_history as history, loan_book, portfolio
from riskfold.plans import backfill, ledger_table
from riskfold.sources import tables, workspace

# The monthly range and label definition of the standard run.
START, END = "2023-01-01", "2024-12-01"
DPD, MOB = 30, 6


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.loan_daily(spark, tables_dir)


def silver_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The de-duplicated silver ledger of the standard range (newest versions only)."""
    return ledger_ops.deduplicated_silver(_ledger(spark, tables_dir), START, END)


def label_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label store rows of the standard run, computed in one pass (repeats kept)."""
    silver = ledger_ops.silver_rows(_ledger(spark, tables_dir), START, END)
    return label_ops.label_store(silver, DPD, MOB)


def ledger_month_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the ledger as one bronze slice per requested month; return the slices read back."""
    branch = backfill.LabelBranch(workspace.new_run_dir(spark, "ledger_landing"))
    backfill.land_ledger(_ledger(spark, tables_dir), branch, calendar.month_starts(START, END))
    return backfill.read_bronze(spark, branch)


def unlanded_ledger_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows the monthly landing never takes (off-day or out-of-range dates)."""
    return ledger_ops.unlanded_rows(_ledger(spark, tables_dir), START, END)


def ledger_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest version of every loan snapshot, upserted into a ledger table and read back."""
    return ledger_table.upsert_ledger(
        _ledger(spark, tables_dir), os.path.join(workspace.new_run_dir(spark, "ledger_table"), "loan_daily"))


def latest_loan_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loan's most recent ledger row."""
    return ledger_ops.latest_state(_ledger(spark, tables_dir))


def ledger_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan snapshots received more than once: copies, distinct versions, arrival span."""
    return ledger_ops.duplicate_report(_ledger(spark, tables_dir))


def ledger_validation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ledger row and structural rule it breaks, as written to the quarantine table."""
    quarantined, _ = ledger_table.quarantine_ledger(
        _ledger(spark, tables_dir), workspace.new_run_dir(spark, "ledger_validation"))
    return quarantined


def ledger_passing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows that break no structural rule, unchanged: what passes the quarantine."""
    return ledger_ops.passing_rows(_ledger(spark, tables_dir))


def loan_snapshot_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months missing inside each loan's month-start snapshot history."""
    return ledger_ops.snapshot_gaps(_ledger(spark, tables_dir))


def loan_silver_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land and derive the silver ledger for every requested month; return silver read back."""
    branch = backfill.LabelBranch(workspace.new_run_dir(spark, "silver_backfill"))
    months = calendar.month_starts(START, END)
    backfill.land_ledger(_ledger(spark, tables_dir), branch, months)
    backfill.derive_silver(spark, branch, months)
    return backfill.read_silver(spark, branch)


def loan_label_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the label branch over the standard range and return the label store read back."""
    branch = backfill.LabelBranch(workspace.new_run_dir(spark, "label_backfill"))
    backfill.run_label_backfill(_ledger(spark, tables_dir), branch, START, END, DPD, MOB)
    return backfill.read_labels(spark, branch)


def layer_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per layer (bronze, silver, gold) and requested month after a backfill."""
    branch = backfill.LabelBranch(workspace.new_run_dir(spark, "layer_counts"))
    backfill.run_label_backfill(_ledger(spark, tables_dir), branch, START, END, DPD, MOB)
    return backfill.layer_row_counts(spark, branch, START, END)


def multi_definition_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels for dpd 30/60/90 by mob 3/6/12, one store per definition, read back."""
    root = workspace.new_run_dir(spark, "label_grid")
    return backfill.run_label_grid(_ledger(spark, tables_dir), root, START, END)


def label_backfill_by_definition(spark: SparkSession, tables_dir: str, dpd: int = 90, mob: int = 12) -> DataFrame:
    """The label store of one definition, read alone after a whole grid of definitions was written."""
    wanted = delinquency.label_definition(dpd, mob)
    return multi_definition_labels(spark, tables_dir).where(F.col("label_def") == wanted)


def portfolio_roll_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly reconciliation of the loan book, from the second month of the standard range on."""
    return loan_book.roll_forward(silver_ledger(spark, tables_dir), "2023-02-01", END)


def borrower_history_at_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled loans with their borrower's repayment record before the loan began."""
    path = workspace.new_run_dir(spark, "borrower_history")
    silver_ledger(spark, tables_dir).write.parquet(path)
    return loan_book.borrower_history(spark.read.schema(schemas.SILVER_LEDGER).parquet(path), DPD, MOB)


def delinquency_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long borrowers stay late: one row per loan and unbroken run of overdue months."""
    return loan_book.delinquency_episodes(silver_ledger(spark, tables_dir), END)


def delinquency_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the present loan book will spread over delinquency buckets in each month of the next year."""
    return forecast.delinquency_forecast(silver_ledger(spark, tables_dir), END, calendar.month_starts("2025-01-01", "2025-12-01"))


def label_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every period in which one default label of a loan was known, to reproduce earlier training runs."""
    return history.label_history(_ledger(spark, tables_dir), START, END, DPD, MOB)


def ledger_customer_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ledger with missing and misspelt borrower keys repaired, so that loans find their borrower's records."""
    return customers.repair_keys(_ledger(spark, tables_dir), [
        tables.cust_attributes(spark, tables_dir), tables.cust_financials(spark, tables_dir),
        tables.clickstream_features(spark, tables_dir)])


def default_rate_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate of the label store per snapshot month."""
    return label_ops.default_rate_by_month(label_rows(spark, tables_dir))


def label_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First twenty label rows in a fixed order."""
    return label_ops.preview(label_rows(spark, tables_dir), 20)


def stratified_label_sample(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """Half of the defaults and a tenth of the non-defaults, repeatable by seed."""
    return label_ops.stratified_sample(label_rows(spark, tables_dir), {1: 0.5, 0: 0.1}, seed)


def ever_dpd_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label 1 when the loan was ever 30+ days past due in its first six months."""
    return label_ops.ever_late_label(silver_ledger(spark, tables_dir), DPD, MOB)


def customer_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.customer_exposure(silver_ledger(spark, tables_dir))


def dpd_bucket_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.dpd_bucket_distribution(silver_ledger(spark, tables_dir))


def roll_rate_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.roll_rates(silver_ledger(spark, tables_dir))


def default_rate_by_vintage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.default_rate_by_vintage(silver_ledger(spark, tables_dir), DPD, MOB)


def vintage_dpd_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.vintage_curves(silver_ledger(spark, tables_dir), DPD)


def top_customers_by_balance(spark: SparkSession, tables_dir: str, month: str = END) -> DataFrame:
    return portfolio.top_customers_by_balance(silver_ledger(spark, tables_dir), month, 10)


def loan_performance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.loan_performance(silver_ledger(spark, tables_dir), DPD)
