"""Approximate summaries against exact answers on the same rows."""

import math
import os
from collections import Counter

import duckdb

from riskfold.jobs import features_sql, ledger_sql, sketches as sketch_jobs
from riskfold.operators import sketches

from compare import duck


def tables_dir(sf="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def test_heavy_hitters_on_skewed_rows(spark):
    # One key holds a third of the rows, a few hold about 1%, many hold little.
    keys = ["hot"] * 30000 + [f"warm{i}" for i in range(5) for _ in range(1000)] + ["edge"] * 880
    keys += [f"cold{i}" for i in range(60000)] + [None] * 50
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(7)
    exact = Counter(k for k in keys if k is not None)
    n = sum(exact.values())
    got = {r.k: r.rows_estimate for r in sketches.heavy_hitters(df, "k", share=0.01, k=500).collect()}
    must = {k for k, c in exact.items() if c >= 0.01 * n}
    never = {k for k, c in exact.items() if c < 0.009 * n}
    assert must <= set(got) and not (set(got) & never)
    for k, est in got.items():
        assert exact[k] - n / 501 <= est <= exact[k]


def test_heavy_customers_job(spark):
    got = {r.Customer_ID: r.rows_estimate for r in sketch_jobs.approx_heavy_customers(spark, tables_dir()).collect()}
    exact = dict(duckdb.sql(
        f"SELECT Customer_ID, count(*) FROM '{tables_dir()}/loan_daily.parquet' WHERE Customer_ID IS NOT NULL GROUP BY 1"
    ).fetchall())
    n = sum(exact.values())
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n and abs(exact[k] - v) <= 0.001 * n for k, v in got.items())


def test_distinct_customers_within_five_percent(spark):
    got = {r.snapshot_month: r.customers for r in sketch_jobs.approx_distinct_customers_by_month(spark, tables_dir()).collect()}
    exact = dict(duckdb.sql(
        f"SELECT CAST(date_trunc('month', snapshot_date) AS DATE), count(DISTINCT Customer_ID) "
        f"FROM '{tables_dir()}/loan_daily.parquet' WHERE Customer_ID IS NOT NULL GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def _rank_ok(values, value, p):
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
    return ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_income_quantiles_ranks(spark):
    values = [r[0] for r in duck(tables_dir()).execute(features_sql.APPROX_INCOME_EXACT_SQL).fetchall()]
    for row in sketch_jobs.approx_income_quantiles(spark, tables_dir()).collect():
        assert _rank_ok(values, row.value, row.p), row


def test_overdue_quantiles_ranks(spark):
    by_month = {}
    for month, amount in duck(tables_dir()).execute(ledger_sql.APPROX_OVERDUE_EXACT_SQL).fetchall():
        by_month.setdefault(month, []).append(float(amount))
    got = sketch_jobs.approx_overdue_quantiles_by_month(spark, tables_dir()).collect()
    assert {r.snapshot_date for r in got} == set(by_month)
    for r in got:
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(by_month[r.snapshot_date], float(v), q)


def test_stratified_sample_bounds(spark):
    from riskfold.jobs import ledger as ledger_jobs

    labels = ledger_jobs.label_rows(spark, tables_dir())
    n = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    kept = {r.label: r["count"] for r in ledger_jobs.stratified_label_sample(spark, tables_dir()).groupBy("label").count().collect()}
    for label, f in ((1, 0.5), (0, 0.1)):
        mean = n[label] * f
        assert abs(kept.get(label, 0) - mean) <= 4 * math.sqrt(mean * (1 - f)) + 1
    again = ledger_jobs.stratified_label_sample(spark, tables_dir())
    assert again.count() == sum(kept.values())
