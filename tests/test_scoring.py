"""Monthly scoring on made-up loans whose borrowers' income tells who defaults."""

import datetime as dt
import threading

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from riskfold import schemas
from riskfold.plans import scoring

JAN, FEB, MAR, APR = (dt.date(2024, m, 1) for m in (1, 2, 3, 4))
START = dt.date(2023, 12, 1)


def silver(spark):
    """Labels of January (all sound) and February (half late), and new loans of February to April."""
    rows = [(f"old{i}", f"c{i}", START, m, 6, 40 if m == FEB and i % 2 else 0) for m in (JAN, FEB) for i in range(20)]
    rows += [(f"new{i}", who, m, m, 0, 0) for m in (FEB, MAR, APR) for i, who in enumerate(("c0", "c1", "c1", None, "stranger"))]
    return spark.createDataFrame(rows, "loan_id string, Customer_ID string, loan_start_date date, snapshot_date date, mob int, dpd int")


def tables(spark, later_income):
    incomes = [(f"c{i}", 100 if i % 2 else 900, dt.date(2023, 11, 1)) for i in range(20)]
    incomes += [("c0", later_income, dt.date(2024, 3, 2)), ("c1", later_income, None)]
    empty = lambda columns: spark.createDataFrame([], "Customer_ID string, snapshot_date date, " + ", ".join(f"{c} int" for c in columns))
    fin = spark.createDataFrame(incomes, "Customer_ID string, Annual_Income int, snapshot_date date").withColumns(
        {c: F.lit(1) for c in scoring.FINANCIALS if c != "Annual_Income"})
    return [fin, empty(["Age"]), empty(schemas.FEATURE_COLUMNS)]


@pytest.fixture(scope="module")
def scores(spark, tmp_path_factory):
    def run(later_income):
        root = str(tmp_path_factory.mktemp("scoring"))
        rows = scoring.score_new_loans(spark, silver(spark), tables(spark, later_income), root, [FEB, MAR, APR])
        return {(r.snapshot_date, r.loan_id): r for r in rows.collect()}
    return run(900), run(5)


def test_every_new_loan_is_scored_by_what_was_known(scores):
    found, _ = scores
    assert len(found) == 15
    assert {(r.trained_on, r.trained_defaults, r.score, r.risk_rank) for (m, _), r in found.items() if m == FEB} == {(20, 0, None, None)}
    march = {loan: r for (m, loan), r in found.items() if m == MAR}
    assert {(r.trained_on, r.trained_defaults) for r in march.values()} == {(40, 10)}
    assert march["new1"].score > 2 * march["new0"].score > 0
    assert march["new1"].risk_rank == march["new2"].risk_rank and march["new3"].risk_rank == march["new4"].risk_rank
    for r in march.values():
        assert r.risk_rank == 1 + sum(o.score > r.score for o in march.values())


def test_later_and_undated_rows_change_no_earlier_score(scores):
    first, second = scores
    same = [abs(r.score - second[key].score) < 1e-9 for key, r in first.items() if key[0] == MAR]
    assert len(same) == 5 and all(same)
    assert abs(first[APR, "new0"].score - second[APR, "new0"].score) > 1e-3


def test_models_of_two_months_are_fitted_at_once(spark, tmp_path, monkeypatch):
    both = threading.Barrier(2, timeout=60)

    class Waiting(Pipeline):
        def fit(self, *args):
            both.wait()
            return super().fit(*args)

    monkeypatch.setattr(scoring, "Pipeline", Waiting)
    rows = scoring.score_new_loans(spark, silver(spark), tables(spark, 900), str(tmp_path), [MAR, APR])
    assert rows.where("score > 0").count() == 10
