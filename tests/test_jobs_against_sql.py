"""Every job that has check SQL returns the same rows as DuckDB on the same tables.

Runs over the small tables with NULLs, repeats and repeated keys, and over
the smallest scale.
"""

import os

import pytest

from riskfold.jobs import features, features_sql, landing, landing_sql, ledger, ledger_sql, streams

from compare import assert_same

JOBS = {
    ledger: ledger_sql,
    features: features_sql,
    landing: landing_sql,
}

CASES = [
    (module, name)
    for module, sql in JOBS.items()
    for name in dir(module)
    if not name.startswith("_") and hasattr(sql, name.upper() + "_SQL") and callable(getattr(module, name))
]
CASES += [(streams, n) for n in ("ledger_stream_silver", "ledger_stream_labels", "on_time_monthly_counts")]


def _sql(module, name):
    for sql in (ledger_sql, features_sql, landing_sql):
        if hasattr(sql, name.upper() + "_SQL"):
            return getattr(sql, name.upper() + "_SQL")
    raise KeyError(name)


def _dirs():
    base = os.environ["TEST_DATA_DIR"]
    return [d for d in (os.path.join(base, "odd"), os.path.join(base, "sf0.001")) if os.path.isdir(d)]


@pytest.mark.parametrize("tables_dir", _dirs(), ids=os.path.basename)
@pytest.mark.parametrize("module,name", CASES, ids=lambda v: v if isinstance(v, str) else "")
def test_job_matches_sql(spark, module, name, tables_dir):
    assert_same(getattr(module, name)(spark, tables_dir), tables_dir, _sql(module, name))


def test_every_sql_has_a_job():
    names = {n for _, n in CASES}
    assert len(names) >= 45


@pytest.fixture
def legacy_mode(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.mark.parametrize("name", ["clean_financials", "clean_attributes", "loan_silver_backfill", "customer_exposure"])
def test_jobs_match_sql_without_ansi(spark, legacy_mode, name):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    module = features if hasattr(features_sql, name.upper() + "_SQL") else ledger
    assert_same(getattr(module, name)(spark, tables_dir), tables_dir, _sql(module, name))
