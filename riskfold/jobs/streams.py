"""Streaming jobs over the ledger and clickstream tables.

Each job streams the table's files (every file available, then stops), keeps
its stores current through micro-batch upserts, and returns the final store
read back. Progress is checkpointed under the run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskfold.jobs.ledger import DPD, END, MOB, START
from riskfold.sources import tables, workspace
from riskfold.streaming import clickstream as click_stream
from riskfold.streaming import ledger as ledger_stream


def _ledger_run(spark: SparkSession, tables_dir: str, name: str) -> ledger_stream.LedgerStreamStores:
    out = ledger_stream.LedgerStreamStores(workspace.new_run_dir(spark, name))
    ledger_stream.run_ledger_stream(
        spark, tables.table_path(tables_dir, "loan_daily"), out, START, END, DPD, MOB
    )
    return out


def ledger_stream_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver ledger kept current from the ledger stream, newest version per snapshot."""
    return ledger_stream.read_silver(spark, _ledger_run(spark, tables_dir, "ledger_stream_silver"))


def ledger_stream_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label store kept current from the ledger stream; re-sent versions correct labels."""
    return ledger_stream.read_labels(spark, _ledger_run(spark, tables_dir, "ledger_stream_labels"))


def on_time_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows per snapshot month, on time (within 31 days) or late, as they stream in."""
    root = workspace.new_run_dir(spark, "arrival_counts")
    return ledger_stream.run_arrival_counts(spark, tables.table_path(tables_dir, "loan_daily"), root)


def clickstream_stream_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's newest clickstream row, kept current as clickstream rows stream in."""
    out = click_stream.LatestClickstreamStores(workspace.new_run_dir(spark, "clickstream_latest"))
    return click_stream.run_latest_clickstream(
        spark, tables.table_path(tables_dir, "clickstream_features"), out
    )
