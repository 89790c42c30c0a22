"""Refreshing the label branch after ledger rows changed."""

import datetime as dt
import os

from riskfold import schemas
from riskfold.plans import backfill

NAMES = [f.name for f in schemas.LOAN_DAILY.fields]
START, END = "2023-01-01", "2023-07-01"


def month(m):
    return dt.date(2023, m, 1)


def row(m, **values):
    base = dict(loan_id="L1", Customer_ID="C1", loan_start_date=dt.date(2022, 7, 1), tenure=12, installment_num=6,
                loan_amt=1000.0, due_amt=100.0, paid_amt=100.0, overdue_amt=0.0, balance=500.0,
                snapshot_date=month(m), ingested_at=dt.datetime(2023, m, 2))
    return tuple((base | values)[n] for n in NAMES)


def files(branch):
    return {name: sorted(f for folder, _, found in os.walk(branch.layer(name)) for f in
                         (os.path.join(folder, x) for x in found) if f.endswith(".parquet"))
            for name in ("bronze", "silver", "gold")}


def test_only_changed_months_are_rebuilt(spark, tmp_path):
    ledger = lambda rows: spark.createDataFrame(rows, schemas.LOAN_DAILY)
    twin = row(1, loan_id="L2")
    before = [row(1), twin, row(2), row(3, due_amt=None), row(4), row(4), row(6)]
    after = [
        twin, row(1),  # the same rows in another order
        row(2, paid_amt=0.0, overdue_amt=300.0),  # a corrected value, as many rows
        row(3, due_amt=100.0, paid_amt=None),  # the same values, but NULL in another column
        row(4), row(4, loan_id="L2"),  # a repeat replaced by another row
        row(5),  # a new month; June's only row is gone, and July never has any
    ]
    branch = backfill.LabelBranch(str(tmp_path / "branch"))
    backfill.run_label_backfill(ledger(before), branch, START, END)
    old = files(branch)
    report = {r.snapshot_date.month: tuple(r)[1:] for r in
              backfill.refresh_label_branch(ledger(after), branch, START, END).collect()}
    assert report == {1: (False, 2, 2, 2, 0), 2: (True, 1, 1, 1, 1), 3: (True, 1, 1, 1, 0), 4: (True, 2, 2, 2, 0),
                      5: (True, 0, 1, 1, 0), 6: (True, 1, 0, 0, 0), 7: (False, 0, 0, 0, 0)}
    new = files(branch)
    for layer in old:
        kept = [f for f in old[layer] if f in new[layer]]
        assert kept and all("2023-01-01" in f or "2023-07-01" in f for f in kept), (layer, kept)
        assert len(kept) == len([f for f in old[layer] if "2023-01-01" in f or "2023-07-01" in f])

    whole = backfill.LabelBranch(str(tmp_path / "whole"))
    backfill.run_label_backfill(ledger(after), whole, START, END)
    assert sorted(backfill.read_labels(spark, branch).collect()) == sorted(backfill.read_labels(spark, whole).collect())

    again = backfill.run_label_backfill(ledger(after), branch, START, END, only_unfinished=True)
    assert again == {"bronze": {}, "silver": {}, "gold": {}} and files(branch) == new


def test_first_refresh_builds_everything(spark, tmp_path):
    branch = backfill.LabelBranch(str(tmp_path))
    report = backfill.refresh_label_branch(spark.createDataFrame([row(1)], schemas.LOAN_DAILY), branch, START, "2023-02-01")
    assert sorted(map(tuple, report.collect())) == [(month(1), True, 0, 1, 1, 0), (month(2), True, 0, 0, 0, 0)]
