"""Customer-feature jobs: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold import schemas
from riskfold.functions import calendar
from riskfold.jobs import ledger as ledger_jobs
from riskfold.operators import bins, cleaning, encoding, monitoring
from riskfold.operators import features as feature_ops
from riskfold.plans import features as feature_plan
from riskfold.plans import training_set
from riskfold.sources import stores, tables, workspace


def _clean_fin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_financials(tables.cust_financials(spark, tables_dir))


def _clean_attr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_attributes(tables.cust_attributes(spark, tables_dir))


def _clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_clickstream(tables.clickstream_features(spark, tables_dir))


def clean_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributes with parsed age and normalised occupation, personal data dropped."""
    return _clean_attr(spark, tables_dir)


def clean_financials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Financials with parsed numbers, bounded counts and credit history in days."""
    return _clean_fin(spark, tables_dir)


def clean_clickstream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clickstream history with declared types; nothing dropped."""
    return _clicks(spark, tables_dir)


def latest_clickstream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's newest clickstream row."""
    return feature_ops.latest_clickstream(_clicks(spark, tables_dir))


def clickstream_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of every clickstream feature per customer over the whole history."""
    return feature_ops.clickstream_totals(_clicks(spark, tables_dir))


def clickstream_rolling_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-month rolling mean of each feature per customer and month."""
    return feature_ops.rolling_means(_clicks(spark, tables_dir), 3)


def clickstream_month_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change of each feature's monthly mean per customer."""
    return feature_ops.month_deltas(_clicks(spark, tables_dir))


def clickstream_monthly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, customers and mean of each feature per clickstream month."""
    return feature_ops.monthly_profile(_clicks(spark, tables_dir))


def category_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of the four encoded category columns, most frequent value first."""
    return feature_ops.fit_feature_vocabulary(_clean_fin(spark, tables_dir), _clean_attr(spark, tables_dir))


def encode_financial_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned financials with the three category columns replaced by their codes."""
    fin = _clean_fin(spark, tables_dir)
    vocabulary = feature_ops.fit_feature_vocabulary(fin, _clean_attr(spark, tables_dir))
    return encoding.encode(fin, vocabulary, schemas.FINANCIAL_CATEGORY_COLUMNS)


def _raw_feature_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {stem: tables.read_table(spark, tables_dir, name) for stem, name in schemas.STEM_TABLES.items()}


def _feature_branch(spark: SparkSession, tables_dir: str, name: str):
    branch = feature_plan.FeatureBranch(workspace.new_run_dir(spark, name))
    raw = _raw_feature_tables(spark, tables_dir)
    feature_plan.land_features(branch, raw)
    bronze = {stem: stores.read_table(spark, branch.bronze(stem), schemas.RAW_TABLES[t])
              for stem, t in schemas.STEM_TABLES.items()}
    silver = feature_plan.build_silver(spark, branch, bronze)
    return branch, silver


def silver_feature_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land and clean the feature tables; rows of each written silver table."""
    _, silver = _feature_branch(spark, tables_dir, "silver_features")
    return feature_plan.table_row_counts(silver)


def feature_store_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the 43-column feature store; return it read back."""
    branch, silver = _feature_branch(spark, tables_dir, "feature_store")
    store, _ = feature_plan.build_store(spark, branch, silver)
    return store


def feature_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the feature store as CSV with a header; return the export read back."""
    branch, silver = _feature_branch(spark, tables_dir, "feature_export")
    store, _ = feature_plan.build_store(spark, branch, silver)
    path = branch.store + "_csv"
    stores.write_csv(store, path)
    return stores.read_csv(spark, path, schemas.FEATURE_STORE)


def feature_store_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers repeated in the feature store, with the input row counts behind it."""
    return feature_ops.key_duplicates(
        _clean_fin(spark, tables_dir), _clean_attr(spark, tables_dir),
        feature_ops.latest_clickstream(_clicks(spark, tables_dir)),
    )


def feature_leakage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Financial rows whose latest clickstream features are dated later (future data)."""
    return feature_ops.future_clickstream(
        _clean_fin(spark, tables_dir), feature_ops.latest_clickstream(_clicks(spark, tables_dir))
    )


def rejected_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows dropped by attribute and financial cleaning, with the first rule broken.

    Written beside the silver tables and returned as read back.
    """
    branch = feature_plan.FeatureBranch(workspace.new_run_dir(spark, "rejected_rows"))
    rejects = cleaning.rejected_rows(tables.cust_attributes(spark, tables_dir), tables.cust_financials(spark, tables_dir))
    stores.write_table(rejects, branch.rejected)
    return spark.read.parquet(branch.rejected)


def attribute_profile_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current attribute profile per customer, upserted into a keyed profile table.

    Snapshots are upserted month by month in reverse order to show that a
    later snapshot wins whatever order it arrives in; each upsert writes a
    new version of the profile table and the next reads it back.
    """
    clean = _clean_attr(spark, tables_dir)
    root = workspace.new_run_dir(spark, "attribute_profile")
    order = ["snapshot_date", "Age", "Occupation"]
    older = clean.where(F.col("snapshot_date") < F.lit("2024-01-01").cast("date"))
    newer = clean.where(F.col("snapshot_date") >= F.lit("2024-01-01").cast("date"))
    first = monitoring.upsert_latest(None, newer, ["Customer_ID"], order)
    stores.write_table(first, f"{root}/v1")
    current = stores.read_table(spark, f"{root}/v1", schemas.CLEAN_ATTRIBUTES)
    second = monitoring.upsert_latest(current, older, ["Customer_ID"], order)
    stores.write_table(second, f"{root}/v2")
    return stores.read_table(spark, f"{root}/v2", schemas.CLEAN_ATTRIBUTES)


def orphan_customer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger customers missing from any customer-feature table (exact text keys)."""
    return monitoring.orphan_customers(
        tables.loan_daily(spark, tables_dir),
        tables.cust_attributes(spark, tables_dir),
        tables.cust_financials(spark, tables_dir),
        tables.clickstream_features(spark, tables_dir),
    )


def label_feature_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of labelled rows per month whose customer is in the feature store."""
    clicks = _clicks(spark, tables_dir)
    keys = (
        _clean_fin(spark, tables_dir).select("Customer_ID")
        .unionByName(_clean_attr(spark, tables_dir).select("Customer_ID"))
        .unionByName(clicks.select("Customer_ID"))
    )
    return monitoring.label_coverage(ledger_jobs.label_rows(spark, tables_dir), keys, clicks)


def _dated_category_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_set.dated_categories(_clean_fin(spark, tables_dir), _clean_attr(spark, tables_dir))


def category_vocabulary_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of the encoded category columns as they stood in each month, without knowledge of later rows."""
    months = calendar.month_starts(ledger_jobs.START, ledger_jobs.END)
    return encoding.vocabulary_by_month(_dated_category_values(spark, tables_dir), months)


def population_stability_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of each category column per month of 2024 against 2023."""
    return monitoring.population_stability(_dated_category_values(spark, tables_dir), 2023, 2024)


def numeric_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of income, debt and credit utilisation per month of 2024 against deciles of 2023."""
    values = bins.numeric_values(
        _clean_fin(spark, tables_dir), ["Annual_Income", "Outstanding_Debt", "Credit_Utilization_Ratio"],
        [F.trunc("snapshot_date", "month").alias("snapshot_date")])
    path = workspace.new_run_dir(spark, "numeric_drift")
    values.write.parquet(path)
    values = spark.read.schema(values.schema).parquet(path)
    edges = bins.decile_edges(values.where(F.year("snapshot_date") == 2023))
    return monitoring.population_stability(bins.binned(values, edges), 2023, 2024)


def feature_information_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each feature of the point-in-time training set alone separates defaults from sound loans."""
    rows = point_in_time_training_set(spark, tables_dir)
    path = workspace.new_run_dir(spark, "information_value")
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    coded = [*schemas.FINANCIAL_CATEGORY_COLUMNS, *schemas.ATTRIBUTE_CATEGORY_COLUMNS]
    names = [c for c in rows.columns[rows.columns.index("Annual_Income"):] if c not in ("attributes_date", "clickstream_date")]
    numbers = bins.numeric_values(rows, [c for c in names if c not in coded], ["label"])
    by_decile = bins.binned(numbers, bins.decile_edges(numbers))
    by_code = encoding.category_values(rows, coded, ["label"])
    found = by_decile.unionByName(by_code)
    known = found.groupBy("column_name").agg(F.count("value").alias("known"))
    features = spark.createDataFrame([(c,) for c in names], "column_name string")
    return features.join(known, "column_name", "left").join(bins.information_value(found), "column_name", "left").select(
        F.col("column_name").alias("feature"), F.coalesce("known", F.lit(0)).cast("bigint").alias("known"), "iv")


def stable_vocabulary_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary saved from rows before 2024, extended with later values; saved codes kept.

    The first run fits and saves the vocabulary; the second run reads the
    saved table, appends new values and saves the extended version.
    """
    values = _dated_category_values(spark, tables_dir)
    cutoff = F.lit("2024-01-01").cast("date")
    root = workspace.new_run_dir(spark, "stable_vocabulary")
    saved = encoding.fit_vocabulary(values.where(F.col("snapshot_date") < cutoff).select("column_name", "value"))
    stores.write_table(saved, f"{root}/v1")
    saved = stores.read_table(spark, f"{root}/v1", schemas.VOCABULARY)
    extended = encoding.extend_vocabulary(saved, values.where(F.col("snapshot_date") >= cutoff).select("column_name", "value"))
    stores.write_table(extended, f"{root}/v2")
    return stores.read_table(spark, f"{root}/v2", schemas.VOCABULARY).select("column_name", "value", "code")


def point_in_time_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label rows with each customer's features as they stood at the label's snapshot.

    For every label row: the newest cleaned financials, attributes and
    clickstream rows dated at or before the label's snapshot_date, with the
    date each came from. Category codes are those of that month too. Unlike
    the feature store, nothing can come from after the label, so models
    trained on it do not see the future.
    """
    return training_set.training_set(
        spark, ledger_jobs.label_rows(spark, tables_dir), _clean_fin(spark, tables_dir), _clean_attr(spark, tables_dir),
        _clicks(spark, tables_dir))
