"""Training rows whose features hold nothing from after the label."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold import schemas
from riskfold.operators import asof, encoding
from riskfold.sources import stores, workspace

DATES = {"financials_date": schemas.FINANCIAL_CATEGORY_COLUMNS, "attributes_date": schemas.ATTRIBUTE_CATEGORY_COLUMNS}


def dated_categories(clean_fin: DataFrame, clean_attr: DataFrame) -> DataFrame:
    """(snapshot_date, column_name, value) of the encoded category columns."""
    return encoding.category_values(clean_fin, schemas.FINANCIAL_CATEGORY_COLUMNS, ["snapshot_date"]).unionByName(
        encoding.category_values(clean_attr, schemas.ATTRIBUTE_CATEGORY_COLUMNS, ["snapshot_date"]))


def training_set(spark: SparkSession, labels: DataFrame, clean_fin: DataFrame, clean_attr: DataFrame, clicks: DataFrame) -> DataFrame:
    """Label rows with each customer's features, and the category codes, as they were known at the label's snapshot.

    Labels and the tables that also give the vocabularies are written first, so each input is read once.
    """
    root = workspace.new_run_dir(spark, "training_set")

    def written(df: DataFrame, name: str) -> DataFrame:
        stores.write_table(df, os.path.join(root, name))
        return stores.read_table(spark, os.path.join(root, name), df.schema)

    labels, fin, attr = written(labels, "labels"), written(clean_fin, "financials"), written(clean_attr, "attributes")
    months = [r[0] for r in labels.select("snapshot_date").distinct().collect()]
    fin_columns = [f.name for f in schemas.ENCODED_FINANCIALS.fields if f.name not in ("Customer_ID", "snapshot_date")]
    known = asof.as_of_lookup(labels, {
        "financials_date": (fin, fin_columns),
        "attributes_date": (attr, ["Age", "Occupation"]),
        "clickstream_date": (clicks, schemas.FEATURE_COLUMNS),
    }, "Customer_ID", "snapshot_date")
    if months:
        vocabularies = written(encoding.vocabulary_by_month(dated_categories(fin, attr), months), "vocabularies")
        known = encoding.encode_as_of(known, vocabularies, [c for columns in DATES.values() for c in columns], "snapshot_date")
    for date, columns in DATES.items():  # a customer without any row so far has no codes either
        known = known.withColumns({c: F.when(F.col(date).isNotNull(), F.col(c).cast("int")) for c in columns})
    return labels.join(known, ["Customer_ID", "snapshot_date"], "left").select(
        *schemas.LABEL_STORE.names, *[c for c in known.columns if c not in ("Customer_ID", "snapshot_date")])
