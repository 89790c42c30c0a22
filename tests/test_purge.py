"""Deleting customers from the stores of a whole datamart."""

import os

from compare import assert_same
from pyspark.sql import functions as F

from riskfold.jobs import datamart, datamart_sql
from riskfold.operators.customers import customer_key, expired_customers
from riskfold.plans import purge
from riskfold.sources import tables, workspace


def tables_dir(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_report_matches_sql(spark):
    rows = assert_same(datamart.expired_customer_purge(spark, tables_dir("sf0.001")), tables_dir("sf0.001"),
                       datamart_sql.EXPIRED_CUSTOMER_PURGE_SQL)
    assert rows == 11


def test_purge_spares_all_other_rows_and_months(spark):
    root = workspace.new_run_dir(spark, "purge-test")
    datamart._build(spark, tables_dir("odd"), root)
    stores = purge.customer_stores(root)
    files = lambda store: set(spark.read.parquet(store.path).inputFiles())
    rows = lambda store: spark.read.parquet(store.path)
    before = {s: (files(s), rows(s).withColumn("k", customer_key("Customer_ID")).collect()) for s in stores}
    # One customer of a single month, written with white space and in another case.
    bronze = rows(stores[0])
    one = bronze.where("Customer_ID IS NOT NULL").groupBy(customer_key("Customer_ID").alias("k")).agg(
        F.countDistinct("snapshot_date").alias("months"), F.min("snapshot_date").alias("month")).orderBy("months", "k").first()
    customers = spark.createDataFrame([(one.k,)], "customer_key string")
    report = {(r.layer, r.table_name): (r.removed, r.kept) for r in purge.purge_customers(spark, root, customers).collect()}
    for store in stores:
        old_files, old = before[store]
        left = [tuple(r)[:-1] for r in old if r.k != one.k]
        assert sorted(map(str, map(tuple, rows(store).collect()))) == sorted(map(str, left))
        assert report[store.layer, store.table_name] == (len(old) - len(left), len(left))
        if len(old) == len(left):
            assert files(store) == old_files
    kept = files(stores[0]) & before[stores[0]][0]
    assert len(kept) == len([f for f in before[stores[0]][0] if f"snapshot_date={one.month}" not in f]) and one.months == 1
    assert {r.removed for r in purge.purge_customers(spark, root, customers).collect()} == {0}


def test_expired_customers(spark):
    rows = [(" cus_1", "2023-12-31"), ("CUS_1\t", "2022-01-01"), ("CUS_2", "2023-01-01"), ("cus_2 ", "2024-01-01"), (None, "2020-01-01")]
    ledger = spark.createDataFrame(rows, "Customer_ID string, day string").select(
        "Customer_ID", F.to_date("day").alias("snapshot_date"))
    assert [r.customer_key for r in expired_customers(ledger, "2024-01-01").collect()] == ["cus_1"]


def test_no_expired_customer_is_left(spark):
    root = workspace.new_run_dir(spark, "purge-test")
    datamart._build(spark, tables_dir("odd"), root)
    expired = expired_customers(tables.loan_daily(spark, tables_dir("odd")), datamart.KEEP_FROM)
    purge.purge_customers(spark, root, expired)
    for store in purge.customer_stores(root):
        held = spark.read.parquet(store.path).select(customer_key("Customer_ID").alias("customer_key"))
        assert held.join(expired, "customer_key", "left_semi").isEmpty()
