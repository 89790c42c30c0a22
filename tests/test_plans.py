"""Physical plans: pushed filters, pruned reads, no Python in the hot path, shuffles."""

import os

from riskfold.jobs import features as feature_jobs
from riskfold.jobs import ledger as ledger_jobs
from riskfold.operators import cleaning, labels, ledger
from riskfold.sources import tables


def tables_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_narrow_layers_have_no_shuffle_and_no_python(spark):
    raw = tables.loan_daily(spark, tables_dir())
    narrow = {
        "silver": ledger.silver_rows(raw, "2023-01-01", "2024-12-01"),
        "labels": labels.label_store(ledger.silver_rows(raw, "2023-01-01", "2024-12-01")),
        "attributes": cleaning.clean_attributes(tables.cust_attributes(spark, tables_dir())),
        "financials": cleaning.clean_financials(tables.cust_financials(spark, tables_dir())),
        "clickstream": cleaning.clean_clickstream(tables.clickstream_features(spark, tables_dir())),
    }
    for name, df in narrow.items():
        text = plan(df)
        assert "Exchange" not in text, name
        assert "EvalPython" not in text and "PythonUDF" not in text, name


def test_month_range_reaches_the_scan(spark):
    text = plan(ledger_jobs.label_rows(spark, tables_dir()))
    assert "PushedFilters: [IsNotNull(snapshot_date), GreaterThanOrEqual(snapshot_date,2023-01-01)" in text
    assert "ReadSchema: struct<loan_id:string,Customer_ID:string" in text
    assert "ingested_at" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_reports_aggregate_before_the_shuffle(spark):
    text = plan(ledger_jobs.customer_exposure(spark, tables_dir()))
    assert "partial_count(distinct" in text or "partial_count" in text
    text = plan(feature_jobs.latest_clickstream(spark, tables_dir()))
    assert "partial_max" in text


def test_pruned_read_for_a_narrow_report(spark):
    text = plan(feature_jobs.clickstream_totals(spark, tables_dir()))
    read = text.split("ReadSchema:")[1].split("\n")[0]
    assert "snapshot_date" not in read


def test_no_cross_or_nested_loop_joins(spark):
    from riskfold.jobs import sketches

    jobs = [
        ledger_jobs.customer_exposure, ledger_jobs.roll_rate_matrix, ledger_jobs.ever_dpd_label,
        ledger_jobs.loan_snapshot_gaps, ledger_jobs.top_customers_by_balance, ledger_jobs.loan_performance_summary,
        feature_jobs.label_feature_coverage, feature_jobs.orphan_customer_keys, feature_jobs.feature_leakage_check,
        feature_jobs.feature_store_key_duplicates, feature_jobs.population_stability_index,
        feature_jobs.point_in_time_training_set, feature_jobs.encode_financial_categories,
        sketches.approx_heavy_customers, sketches.approx_income_quantiles,
    ]
    for job in jobs:
        text = plan(job(spark, tables_dir()))
        assert "CartesianProduct" not in text and "NestedLoopJoin" not in text, job.__name__


def test_month_filter_passes_the_choice_of_versions(spark):
    text = plan(ledger_jobs.top_customers_by_balance(spark, tables_dir()))
    assert "EqualTo(snapshot_date,2024-12-01)" in text
