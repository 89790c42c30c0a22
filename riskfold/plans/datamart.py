"""The whole monthly run: both branches, all layers, then the label store read back.

Layout under one root::

    bronze/loan_daily/snapshot_date=.../      ledger slices per month
    bronze/features/<stem>/                    feature tables as landed
    silver/loan_daily/snapshot_date=.../      typed ledger with dpd
    silver/features/<table>/                   cleaned feature tables
    silver/features_rejected/                  rows cleaning dropped
    gold/label_store/snapshot_date=.../       labels
    gold/feature_store/, gold/feature_vocabulary/
    _reports/row_counts/                       rows per layer, table and, for loans, month

Every write replaces what it owns (whole tables, or the requested months),
so running again with the same inputs leaves every store unchanged.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold import schemas
from riskfold.plans import backfill
from riskfold.plans import features as feature_plan
from riskfold.sources import stores


def row_counts_path(root: str) -> str:
    return os.path.join(root, "_reports", "row_counts")


def run_datamart(
    spark: SparkSession,
    ledger: DataFrame,
    feature_tables: dict[str, DataFrame],
    root: str,
    start: str | dt.date,
    end: str | dt.date,
    dpd: int = 30,
    mob: int = 6,
) -> DataFrame:
    """Build every layer of both branches under ``root``; return the label store read back.

    ``feature_tables`` maps a landed file stem (features_attributes,
    features_financials, feature_clickstream) to its raw table. Tables of any
    other stem have no cleaning rules and reach silver unchanged. The two
    branches share no data, so their Spark jobs are submitted from two driver
    threads and run side by side on the cluster.
    """
    labels = backfill.LabelBranch(root)
    branch = feature_plan.FeatureBranch(root)

    def label_branch() -> None:
        backfill.run_label_backfill(ledger, labels, start, end, dpd, mob)

    def feature_branch() -> dict[str, dict[str, DataFrame]]:
        feature_plan.land_features(branch, feature_tables)
        bronze = {
            stem: stores.read_table(spark, branch.bronze(stem), schemas.RAW_TABLES[schemas.STEM_TABLES[stem]])
            if stem in schemas.STEM_TABLES else spark.read.schema(table.schema).parquet(branch.bronze(stem))
            for stem, table in feature_tables.items()
        }
        silver = feature_plan.build_silver(spark, branch, bronze)
        if {"features_financials", "features_attributes", "feature_clickstream_last"} <= set(silver):
            gold = {"feature_store": feature_plan.build_store(spark, branch, silver)[0]}
        else:
            gold = {}
        return {"bronze": bronze, "silver": silver, "gold": gold}

    with ThreadPoolExecutor(max_workers=2) as pool:
        label_done = pool.submit(label_branch)
        feature_done = pool.submit(feature_branch)
        label_done.result()
        features = feature_done.result()

    counts = backfill.layer_row_counts(spark, labels, start, end).select(
        "layer", F.when(F.col("layer") == "gold", "label_store").otherwise("loan_daily").alias("table_name"),
        "snapshot_date", "rows")
    for layer, written in features.items():
        if written:
            counts = counts.unionByName(feature_plan.table_row_counts(written).select(
                F.lit(layer).alias("layer"), "table_name", F.lit(None).cast("date").alias("snapshot_date"),
                F.col("rows").cast("bigint").alias("rows")))
    stores.write_table(counts, row_counts_path(root))
    return backfill.read_labels(spark, labels)
