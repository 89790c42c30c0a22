"""Reference SQL (DuckDB) of jobs over the whole datamart."""

from riskfold.jobs import features_sql, ledger_sql

_STORES = {
    ("bronze", "loan_daily"): ledger_sql.LEDGER_MONTH_LANDING_SQL,
    ("silver", "loan_daily"): ledger_sql.LOAN_SILVER_BACKFILL_SQL,
    ("gold", "label_store"): ledger_sql.LOAN_LABEL_BACKFILL_SQL,
    ("bronze", "features_attributes"): "FROM cust_attributes",
    ("bronze", "features_financials"): "FROM cust_financials",
    ("bronze", "feature_clickstream"): "FROM clickstream_features",
    ("silver", "features_attributes"): features_sql.CLEAN_ATTRIBUTES_SQL,
    ("silver", "features_financials"): features_sql.CLEAN_FINANCIALS_SQL,
    ("silver", "feature_clickstream"): features_sql.CLEAN_CLICKSTREAM_SQL,
    ("silver", "feature_clickstream_last"): features_sql.LATEST_CLICKSTREAM_SQL,
    ("gold", "feature_store"): features_sql.FEATURE_STORE_BUILD_SQL,
}
_KEY = r"lower(regexp_replace(Customer_ID, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'))"

EXPIRED_CUSTOMER_PURGE_SQL = f"""WITH expired AS (
    SELECT {_KEY} AS k FROM loan_daily WHERE Customer_ID IS NOT NULL GROUP BY 1 HAVING max(snapshot_date) < DATE '2024-01-01'),
held AS (""" + " UNION ALL ".join(
    f"SELECT '{layer}' AS layer, '{name}' AS table_name, {_KEY} AS k FROM ({sql})" for (layer, name), sql in _STORES.items()
) + """)
SELECT layer, table_name, count(expired.k) AS removed, count(*) - count(expired.k) AS kept
FROM held LEFT JOIN expired USING (k) GROUP BY ALL"""
