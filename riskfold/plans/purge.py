"""Delete customers from every store of a datamart, rewriting only what holds them.

A first pass reads only the customer key and the month of each store. It finds
the months with rows to delete. Only these months are then written anew; other
months keep their files. Tables without months are rewritten whole if they hold
such a row, by way of a copy in the shared work folder, and are left alone
otherwise. Purging again after a stop finds and deletes what was left.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators.customers import customer_key
from riskfold.plans.backfill import LabelBranch
from riskfold.plans.features import FeatureBranch
from riskfold.sources import stores, workspace

REPORT = "layer string, table_name string, removed bigint, kept bigint"
REJECTED = "features_rejected"
AT_ONCE = 4


@dataclass(frozen=True)
class CustomerStore:
    """A stored table with a ``Customer_ID``; ``monthly`` ones are partitioned by month."""

    layer: str
    table_name: str
    path: str
    monthly: bool = False


def customer_stores(root: str) -> list[CustomerStore]:
    """All tables of the datamart at ``root`` that hold customers, rejected rows included."""
    labels, features = LabelBranch(root), FeatureBranch(root)
    stems = ["features_attributes", "features_financials", "feature_clickstream"]
    return [
        CustomerStore("bronze", "loan_daily", labels.bronze, monthly=True),
        CustomerStore("silver", "loan_daily", labels.silver, monthly=True),
        CustomerStore("gold", "label_store", labels.gold, monthly=True),
        *[CustomerStore("bronze", stem, features.bronze(stem)) for stem in stems],
        *[CustomerStore("silver", stem, features.silver(stem)) for stem in [*stems, "feature_clickstream_last"]],
        CustomerStore("silver", REJECTED, features.rejected),
        CustomerStore("gold", "feature_store", features.store),
    ]


def purge_store(spark: SparkSession, store: CustomerStore, customers: DataFrame) -> tuple[int, int]:
    """Delete the rows of ``customers`` (customer_key) from one store; returns rows removed and rows kept."""
    table = spark.read.parquet(store.path)
    part = F.col(stores.PARTITION) if store.monthly else F.lit(None)
    found = table.select(part.alias("part"), customer_key("Customer_ID").alias("customer_key")).join(
        customers.withColumn("gone", F.lit(True)), "customer_key", "left")
    counts = found.groupBy("part").agg(F.count("gone").alias("removed"), F.count(F.lit(1)).alias("n")).collect()
    removed, total = sum(r["removed"] for r in counts), sum(r["n"] for r in counts)
    if removed:
        left = table.join(customers, customer_key(table["Customer_ID"]) == customers["customer_key"], "left_anti")
        if store.monthly:
            stores.write_months(left, store.path, [r["part"] for r in counts if r["removed"]])
        else:
            copy = workspace.new_run_dir(spark, "purge")
            stores.write_table(left, copy)
            stores.write_table(spark.read.schema(table.schema).parquet(copy), store.path)
    return removed, total - removed


def purge_customers(spark: SparkSession, root: str, customers: DataFrame) -> DataFrame:
    """Delete ``customers`` (customer_key, each once) from all stores of a datamart.

    Returns (layer, table_name, removed, kept), one row per store. Keys are compared without outer white space and
    case. Rows without a customer stay, as does every other row, unchanged.
    """
    path = workspace.new_run_dir(spark, "purged_customers")
    stores.write_table(customers, path)
    listed = spark.read.schema(customers.schema).parquet(path)
    all_stores = customer_stores(root)
    with ThreadPoolExecutor(max_workers=AT_ONCE) as pool:
        counts = list(pool.map(lambda store: purge_store(spark, store, listed), all_stores))
    return spark.createDataFrame([(s.layer, s.table_name, *n) for s, n in zip(all_stores, counts)], REPORT)
