"""Operators on the loan ledger: landing slices, typing, delinquency, versions.

The ledger is the largest table, so everything here is either narrow (one
pass, no shuffle) or keyed by loan, whose keys are never hot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold import schemas
from riskfold.functions import calendar, delinquency
from riskfold.operators.latest import latest_per_key

LEDGER_COLUMNS = [f.name for f in schemas.LOAN_DAILY.fields]
SILVER_COLUMNS = [f.name for f in schemas.SILVER_LEDGER.fields]

# Tie-breakers among versions of one loan snapshot, after ingested_at.
VERSION_ORDER = ["ingested_at", "overdue_amt", "paid_amt", "due_amt", "balance", "Customer_ID"]


def month_slices(ledger: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Ledger rows dated exactly on a requested month start, unchanged.

    Rows on other days are never taken, and nothing is de-duplicated.
    """
    return ledger.where(calendar.in_requested_months("snapshot_date", start, end))


def month_checksums(ledger: DataFrame) -> DataFrame:
    """One row per ``snapshot_date``: its number of rows, and a checksum of all their values.

    The checksum adds up two hashes of each row, so the order of rows plays no part and repeats count.
    Hash functions pass over NULL, so each value is hashed together with whether it is NULL.
    """
    values = [v for c in LEDGER_COLUMNS for v in (F.col(c).isNull(), F.col(c))]
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(28,0)")).cast("string")
    return ledger.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"), F.concat_ws(":", total(1), total(2)).alias("checksum"))


def unlanded_rows(ledger: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Ledger rows the monthly landing never takes: the complement of ``month_slices``."""
    taken = calendar.in_requested_months("snapshot_date", start, end)
    return ledger.where(~F.coalesce(taken, F.lit(False)))


def latest_versions(ledger: DataFrame) -> DataFrame:
    """One row per (loan_id, snapshot_date): the newest version of the snapshot.

    Newest means greatest ``ingested_at``; ties go to the greatest overdue,
    paid, due, balance and Customer_ID, NULL below every value.

    Loan ids begin alike and are slow to sort by, so rows are sorted by a hash of the key first.
    """
    hashed = ledger.select(*LEDGER_COLUMNS, F.xxhash64(*schemas.LEDGER_KEY).alias("key_hash"))
    return latest_per_key(hashed, ["key_hash", *schemas.LEDGER_KEY], VERSION_ORDER).select(*LEDGER_COLUMNS)


def latest_state(ledger: DataFrame) -> DataFrame:
    """Each loan's most recent row: latest snapshot, then newest version."""
    return latest_per_key(ledger, ["loan_id"], ["snapshot_date"] + VERSION_ORDER).select(
        *LEDGER_COLUMNS
    )


def typed_ledger(ledger: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Declared silver types: amounts as exact two-decimal money, ingested_at dropped unless listed in ``keep``."""
    money = schemas.MONEY.simpleString()
    return ledger.select(
        F.col("loan_id").cast("string"),
        F.col("Customer_ID").cast("string"),
        F.col("loan_start_date").cast("date"),
        F.col("tenure").try_cast("int").alias("tenure"),
        F.col("installment_num").try_cast("int").alias("installment_num"),
        *[F.col(c).try_cast(money).alias(c) for c in schemas.LEDGER_AMOUNTS],
        F.col("snapshot_date").cast("date"),
        *keep,
    )


def with_delinquency(typed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add mob, installments_missed, first_missed_date and dpd to a typed ledger.

    One projection, no shuffle. Installments missed is taken before the zero
    fill of NULL numbers; days past due after it, so a NULL can survive.
    """
    missed = delinquency.installments_missed("overdue_amt", "due_amt")
    zero_money = F.lit(0).cast(schemas.MONEY)
    filled = typed.select(
        "loan_id",
        "Customer_ID",
        "loan_start_date",
        F.coalesce("tenure", F.lit(0)).alias("tenure"),
        F.coalesce("installment_num", F.lit(0)).alias("installment_num"),
        *[F.coalesce(c, zero_money).alias(c) for c in schemas.LEDGER_AMOUNTS],
        "snapshot_date",
        F.coalesce(delinquency.months_on_book("installment_num"), F.lit(0)).alias("mob"),
        missed.alias("installments_missed"),
        *keep,
    )
    first_missed = delinquency.first_missed_date("snapshot_date", "installments_missed")
    return filled.withColumn("first_missed_date", first_missed).withColumn(
        "dpd", delinquency.days_past_due("snapshot_date", "first_missed_date", "overdue_amt")
    ).select(*SILVER_COLUMNS, *keep)


def silver_rows(ledger: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Silver ledger of the requested months, repeats kept (one row per landed row)."""
    return with_delinquency(typed_ledger(month_slices(ledger, start, end)))


def deduplicated_silver(ledger: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Silver ledger with one row per (loan_id, snapshot_date): newest versions only."""
    return with_delinquency(typed_ledger(latest_versions(month_slices(ledger, start, end))))


def duplicate_report(ledger: DataFrame) -> DataFrame:
    """Loan snapshots that arrive more than once.

    ``copies`` counts rows; ``versions`` counts distinct rows ignoring
    ``ingested_at`` with NULL equal to NULL (struct equality).

    Few rows repeat, so rows are brought together by key before they are counted. Counting
    first within each input split would hold nearly all of its rows in memory.
    """
    content = F.struct(*[c for c in LEDGER_COLUMNS if c not in (*schemas.LEDGER_KEY, "ingested_at")])
    return (
        ledger.repartition("loan_id", "snapshot_date")
        .groupBy("loan_id", "snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(content).alias("versions"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("copies") > 1)
    )


def arrived_late(snapshot: str, ingested: str, days: int = 31) -> F.Column:
    """True when ingested more than ``days`` days after the snapshot's midnight UTC.

    Compared on epoch microseconds, so the session time zone plays no part.
    """
    deadline = (F.unix_date(F.col(snapshot)).cast("bigint") + days) * 86_400_000_000
    return F.unix_micros(F.col(ingested)) > deadline


# Structural rules of a ledger row, as (name, predicate) in report order.
def validation_rules() -> list[tuple[str, F.Column]]:
    cust = F.col("Customer_ID")
    due, paid, overdue = F.col("due_amt"), F.col("paid_amt"), F.col("overdue_amt")
    return [
        ("customer_missing", cust.isNull()),
        ("customer_untrimmed", cust.rlike(r"^\s|\s$")),
        ("not_month_start", ~calendar.is_month_start("snapshot_date")),
        ("amount_missing", due.isNull() | paid.isNull() | overdue.isNull()),
        ("overpaid", overdue < 0),
        ("overdue_without_due", (overdue > 0) & (due.isNull() | (due == 0))),
        ("late", arrived_late("snapshot_date", "ingested_at")),
    ]


def _broken_rules() -> F.Column:
    flags = F.array(
        *[F.when(F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in validation_rules()]
    )
    return F.filter(flags, lambda r: r.isNotNull())


def quarantine(ledger: DataFrame) -> DataFrame:
    """One row per ledger row and rule it breaks: loan_id, snapshot_date, ingested_at, rule."""
    return ledger.select(
        "loan_id", "snapshot_date", "ingested_at", F.explode(_broken_rules()).alias("rule")
    )


def passing_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows breaking no structural rule, unchanged."""
    return ledger.where(F.size(_broken_rules()) == 0)


def snapshot_gaps(ledger: DataFrame) -> DataFrame:
    """Months missing between each loan's earliest and latest month-start snapshot.

    Repeated rows are collapsed first (map-side, before any shuffle), so the
    window over each loan sees at most one row per month however many copies
    arrive; it compares every month-start snapshot with the one before it and
    generates the months strictly between them.
    """
    starts = (
        ledger.where(calendar.is_month_start("snapshot_date"))
        .select("loan_id", "snapshot_date")
        .distinct()
    )
    w = Window.partitionBy("loan_id").orderBy("snapshot_date")
    prev = F.lag("snapshot_date").over(w)
    pairs = starts.select("loan_id", "snapshot_date", prev.alias("prev"))
    gaps = pairs.where(F.months_between("snapshot_date", "prev") > 1)
    return gaps.select(
        "loan_id",
        F.explode(
            F.sequence(
                F.add_months("prev", 1),
                F.add_months("snapshot_date", -1),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("missing_month"),
    )
