"""Loan-book reports and ledger tables on rows worked out by hand."""

import datetime as dt
import math
from decimal import Decimal

from riskfold import schemas
from riskfold.operators import bins, loan_book
from riskfold.plans import backfill, ledger_table

JAN, FEB, MAR, APR = (dt.date(2024, m, 1) for m in (1, 2, 3, 4))
SILVER = ("loan_id string, Customer_ID string, loan_start_date date, snapshot_date date, mob int, dpd int, "
          "balance decimal(18,2), paid_amt decimal(18,2)")


def silver(spark, rows):
    return spark.createDataFrame([(*r[:6], Decimal(r[6]), Decimal(r[7])) for r in rows], SILVER)


def test_roll_forward_explains_every_change(spark):
    rows = silver(spark, [
        ("a", "x", JAN, JAN, 0, 0, 100, 0), ("a", "x", JAN, FEB, 1, 0, 90, 10), ("a", "x", JAN, MAR, 2, 0, 70, 15),
        ("b", "x", JAN, JAN, 0, 0, 50, 0),  # missing in February, back in March
        ("b", "x", JAN, MAR, 2, 0, 40, 10),
        ("c", "y", FEB, FEB, 0, 0, 30, 0), ("c", "y", FEB, MAR, 1, 0, 35, 0),
    ])
    got = {r.snapshot_date: tuple(map(int, r[1:])) for r in loan_book.roll_forward(rows, FEB, dt.date(2024, 5, 1)).collect()}
    assert got == {  # opening, entered, departed, reduced, closing, paid, unexplained
        FEB: (150, 30, 50, 10, 120, 10, 0), MAR: (120, 40, 0, 15, 145, 15, 0),
        APR: (145, 0, 145, 0, 0, 0, 0), dt.date(2024, 5, 1): (0, 0, 0, 0, 0, 0, 0)}


def test_history_ends_where_the_loan_starts(spark):
    rows = silver(spark, [
        ("old", "x", JAN, JAN, 0, 40, 100, 0), ("old", "x", JAN, FEB, 1, None, 80, 0), ("old", "x", JAN, MAR, 2, 90, 70, 0),
        ("new", "x", MAR, APR, 6, 35, 10, 0), ("first", "y", JAN, APR, 6, None, 10, 0), ("none", None, APR, APR, 6, 0, 1, 0),
    ])
    got = {r.loan_id: tuple(r[4:]) for r in loan_book.borrower_history(rows).collect()}
    nothing = (0, 0, 0, None, Decimal("0.00"))
    assert got == {"new": (1, 1, 1, 40, Decimal("80.00")), "first": nothing, "none": nothing}


def test_deciles_and_information_value(spark):
    values = spark.createDataFrame(
        [("v", float(i), int(i > 5)) for i in range(1, 11)] + [("v", None, 0), ("empty", None, 1)],
        "column_name string, value double, label int")
    edges = {r.column_name: sorted(r.edges) for r in bins.decile_edges(values).collect()}
    assert edges == {"v": [float(i) for i in range(1, 10)], "empty": []}
    placed = bins.binned(values, bins.decile_edges(values))
    assert sorted(r.value for r in placed.where("value IS NOT NULL").collect()) == [str(i) for i in range(10)]
    iv = {r.column_name: r.iv for r in bins.information_value(placed).collect()}
    low = 0.0001  # five bins of label 1 only, six of label 0 only
    want = 5 * (0.2 - low) * math.log(0.2 / low) + 6 * (1 / 6 - low) * math.log(1 / 6 / low)
    assert iv["empty"] is None and abs(iv["v"] - want) < 1e-9


def ledger_row(loan, month, overdue, arrived, start=dt.date(2023, 7, 1)):
    return (loan, "x", start, 12, 6, 1200.0, 100.0, 0.0, overdue, 600.0, month, arrived and dt.datetime(2024, 1, arrived))


def ledger(spark, *rows):
    return spark.createDataFrame(rows, schemas.LOAN_DAILY)


def test_upserts_keep_the_newest_version_in_any_order(spark, tmp_path):
    first = ledger(spark, ledger_row("a", JAN, 1.0, 3), ledger_row("b", JAN, 1.0, 3), ledger_row("c", FEB, 1.0, 3),
                   ledger_row("d", None, 1.0, 3))
    second = ledger(spark, ledger_row("a", JAN, 2.0, 2), ledger_row("b", JAN, 2.0, 4), ledger_row("d", None, 2.0, 4))
    want = {"a": 1.0, "b": 2.0, "c": 1.0, "d": 2.0}
    for name, order in (("t", (first, second, second)), ("u", (second, first))):
        for updates in order:
            table = ledger_table.upsert_ledger(updates, str(tmp_path / name))
        rows = table.collect()
        assert len(rows) == 4 and {r.loan_id: r.overdue_amt for r in rows} == want


def test_quarantine_and_passing_tables(spark, tmp_path):
    rows = ledger(spark, ledger_row("good", JAN, 1.0, 3), ledger_row("bad", JAN, -1.0, 3))
    ledger_table.quarantine_ledger(rows, str(tmp_path))
    assert [(r.loan_id, r.rule) for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()] == [("bad", "overpaid")]
    assert [r.loan_id for r in spark.read.parquet(str(tmp_path / "passing")).collect()] == ["good"]


def test_resume_redoes_layers_whose_source_or_definition_changed(spark, tmp_path):
    branch = backfill.LabelBranch(str(tmp_path))
    labels = lambda: sorted((r.loan_id, r.label_def) for r in backfill.read_labels(spark, branch).collect())
    before = ledger(spark, ledger_row("a", JAN, 0.0, 3), ledger_row("b", JAN, 0.0, 3))
    backfill.run_label_backfill(before, branch, JAN, JAN)
    after = before.where("loan_id = 'a'")
    backfill.land_ledger(after, branch, [JAN])  # a second run stops after its first layer
    ran = backfill.run_label_backfill(after, branch, JAN, JAN, only_unfinished=True)
    assert ran == {"bronze": {}, "silver": {JAN: 1}, "gold": {JAN: 1}} and labels() == [("a", "30dpd_6mob")]
    ran = backfill.run_label_backfill(after, branch, JAN, JAN, 90, 6, only_unfinished=True)
    assert ran == {"bronze": {}, "silver": {}, "gold": {JAN: 1}} and labels() == [("a", "90dpd_6mob")]


def test_grid_built_again_drops_labels_of_emptied_definitions(spark, tmp_path):
    # One loan is six months old and one three, so each definition holds one of them.
    both = ledger(spark, ledger_row("six", JAN, 0.0, 3),
                  ("three", "x", dt.date(2023, 10, 1), 12, 3, 1200.0, 100.0, 0.0, 0.0, 900.0, JAN, dt.datetime(2024, 1, 3)))
    for rows, want in ((both, {"six", "three"}), (both.where("loan_id = 'six'"), {"six"})):
        got = backfill.run_label_grid(rows, str(tmp_path / "grid"), JAN, JAN, (30,), (3, 6)).collect()
        assert {r.loan_id for r in got} == want
