"""Key repair, label history and the delinquency forecast on rows worked out by hand."""

import datetime as dt

from riskfold import schemas
from riskfold.operators import customers, forecast, label_history

JUL = dt.date(2023, 7, 1)


def ledger(spark, rows):
    """Ledger rows from (loan, customer, months on book, overdue amount, day of arrival)."""
    return spark.createDataFrame(
        [(loan, who, dt.date(2023, 1, 1), 12, mob, 1200.0, 100.0, 0.0, late, 600.0, JUL, dt.datetime(2023, 8, day))
         for loan, who, mob, late, day in rows], schemas.LOAN_DAILY)


def names(spark, *keys):
    return spark.createDataFrame([(k,) for k in keys], "Customer_ID string")


def test_borrower_keys_are_repaired_once(spark):
    rows = ledger(spark, [
        ("a", "cus_1 ", 6, 0.0, 1), ("a", None, 6, 0.0, 2),            # filled from the loan's other row
        ("b", "CUS_1", 6, 0.0, 1), ("b", "x", 6, 0.0, 2), ("b", " ", 6, 0.0, 3),  # two borrowers: nothing to fill with
        ("c", "Y\t", 6, 0.0, 1), ("c", "y", 6, 0.0, 2),                # unknown to the tables: 'Y\t' comes first
        ("d", None, 6, 0.0, 1),
    ])
    tables = [names(spark, "CUS_1", "cus_1"), names(spark, "CUS_1", "Ä"), names(spark, "ä")]
    once = customers.repair_keys(rows, tables)
    got = sorted((r.loan_id, r.ingested_at.day, r.Customer_ID, r.repair) for r in once.collect())
    assert got == [
        ("a", 1, "CUS_1", "respelt"), ("a", 2, "CUS_1", "filled"), ("b", 1, "CUS_1", "none"), ("b", 2, "x", "none"),
        ("b", 3, None, "unresolved"), ("c", 1, "Y\t", "none"), ("c", 2, "Y\t", "respelt"), ("d", 1, None, "unresolved")]
    again = customers.repair_keys(once.drop("repair"), tables).collect()
    assert sorted((r.loan_id, r.ingested_at.day, r.Customer_ID) for r in again) == [g[:3] for g in got]
    assert {r.repair for r in again} == {"none", "unresolved"}


def test_empty_ledger_has_nothing_to_repair(spark):
    assert customers.repair_keys(ledger(spark, []), [names(spark, "a")]).count() == 0


def test_label_periods_follow_arrivals(spark):
    rows = ledger(spark, [
        ("back", "x", 6, 0.0, 1), ("back", "x", 6, 0.0, 2), ("back", "x", 6, 100.0, 3), ("back", "x", 6, 0.0, 4),
        ("moved", "x", 6, 100.0, 1), ("moved", "x", 5, 100.0, 2), ("moved", "x", 6, 100.0, 3),
        ("tie", "x", 6, 0.0, 1), ("tie", "x", 6, 300.0, 1), ("never", "x", 7, 100.0, 1)])
    got = sorted((r.loan_id, r.known_from.day, r.known_until and r.known_until.day, r.label)
                 for r in label_history.label_history(rows, JUL, JUL).collect())
    assert got == [("back", 1, 3, 0), ("back", 3, 4, 1), ("back", 4, None, 0), ("moved", 1, 2, 1), ("moved", 3, None, 1),
                   ("tie", 1, None, 1)]


def test_forecast_moves_loans_by_past_shares(spark):
    oct_, nov, dec = (dt.date(2024, m, 1) for m in (10, 11, 12))
    rows = [("a", oct_, 0), ("a", nov, 0), ("a", dec, 0), ("b", nov, 0), ("c", nov, 10), ("c", dec, 0), ("d", dec, 95)]
    silver = spark.createDataFrame(rows, "loan_id string, snapshot_date date, dpd int")
    months = [dt.date(2025, 1, 1), dt.date(2025, 2, 1)]
    got = {(r.snapshot_date, r.bucket): r.loans for r in forecast.delinquency_forecast(silver, "2024-12-01", months).collect()}
    # Of three current loans two stayed and one left; no loan was ever seen to leave '90+'.
    assert len(got) == 14 and all(abs(sum(n for (m, _), n in got.items() if m == month) - 3) < 1e-12 for month in months)
    assert abs(got[months[0], "current"] - 4 / 3) < 1e-12 and abs(got[months[1], "closed"] - (2 - 8 / 9)) < 1e-12
    assert got[months[1], "90+"] == 1.0
    nothing = forecast.delinquency_forecast(silver.limit(0), "2024-12-01", months).collect()
    assert len(nothing) == 14 and {(r.loans, r.share) for r in nothing} == {(0.0, None)}
