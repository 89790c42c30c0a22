"""Feature branch: bronze feature tables, silver cleaning, gold feature store."""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold import schemas
from riskfold.operators import cleaning, encoding
from riskfold.operators import features as feature_ops
from riskfold.sources import stores


@dataclass(frozen=True)
class FeatureBranch:
    """Folders of the feature branch under one datamart root."""

    root: str

    def bronze(self, stem: str) -> str:
        return os.path.join(self.root, "bronze", "features", stem)

    def silver(self, name: str) -> str:
        return os.path.join(self.root, "silver", "features", name)

    @property
    def rejected(self) -> str:
        return os.path.join(self.root, "silver", "features_rejected")

    @property
    def store(self) -> str:
        return os.path.join(self.root, "gold", "feature_store")

    @property
    def vocabulary(self) -> str:
        return os.path.join(self.root, "gold", "feature_vocabulary")


# Silver cleaner per bronze table kind; unknown kinds pass unchanged.
CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "features_attributes": cleaning.clean_attributes,
    "features_financials": cleaning.clean_financials,
    "feature_clickstream": cleaning.clean_clickstream,
}

SILVER_SCHEMAS = {
    "features_attributes": schemas.CLEAN_ATTRIBUTES,
    "features_financials": schemas.CLEAN_FINANCIALS,
    "feature_clickstream": schemas.CLICKSTREAM,
    "feature_clickstream_last": schemas.CLICKSTREAM,
}


def clean_by_kind(name: str, df: DataFrame) -> dict[str, DataFrame]:
    """Silver tables made from one bronze table, by its kind.

    The clickstream gives both its typed history and each customer's latest
    row; a table of any other kind passes unchanged.
    """
    cleaner = CLEANERS.get(name)
    if cleaner is None:
        return {name: df}
    out = {name: cleaner(df)}
    if name == "feature_clickstream":
        out["feature_clickstream_last"] = feature_ops.latest_clickstream(out[name])
    return out


def _side_by_side(tasks: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent Spark jobs from driver threads so they share the cluster."""
    if len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def land_features(branch: FeatureBranch, tables: dict[str, DataFrame]) -> dict[str, str]:
    """Bronze: each feature table written as it arrived, named by its file stem.

    The tables are independent, so their writes run side by side.
    """
    paths = {stem: branch.bronze(stem) for stem in tables}
    _side_by_side({stem: (lambda df=df, p=paths[stem]: stores.write_table(df, p)) for stem, df in tables.items()})
    return paths


def build_silver(spark: SparkSession, branch: FeatureBranch, bronze: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean every bronze table by kind and write the silver tables and the rejects.

    Returns the silver tables read back with their declared types. Personal
    columns (Name, SSN) never reach silver. The writes are independent and
    run side by side.
    """
    outputs: dict[str, DataFrame] = {}
    for name, df in bronze.items():
        outputs.update(clean_by_kind(name, df))
    writes: dict[str, Callable[[], object]] = {
        name: (lambda df=df, p=branch.silver(name): stores.write_table(df, p)) for name, df in outputs.items()
    }
    if "features_attributes" in bronze and "features_financials" in bronze:
        rejects = cleaning.rejected_rows(bronze["features_attributes"], bronze["features_financials"])
        writes["_rejected"] = lambda: stores.write_table(rejects, branch.rejected)
    _side_by_side(writes)
    written: dict[str, DataFrame] = {}
    for name in outputs:
        schema = SILVER_SCHEMAS.get(name)
        path = branch.silver(name)
        written[name] = stores.read_table(spark, path, schema) if schema else spark.read.parquet(path)
    return written


def build_store(spark: SparkSession, branch: FeatureBranch, silver: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Gold: fit the vocabulary, encode, join, and write the feature store.

    Returns (feature store, vocabulary), both read back from their tables.
    """
    fin = silver["features_financials"]
    attr = silver["features_attributes"]
    last = silver["feature_clickstream_last"]
    vocabulary = feature_ops.fit_feature_vocabulary(fin, attr)
    stores.write_table(vocabulary, branch.vocabulary)
    vocabulary = stores.read_table(spark, branch.vocabulary, schemas.VOCABULARY)
    sizes = encoding.vocabulary_sizes(vocabulary)
    store = feature_ops.feature_store(fin, attr, last, vocabulary, sizes)
    stores.write_table(store, branch.store)
    return stores.read_table(spark, branch.store, schemas.FEATURE_STORE), vocabulary


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each written table, one row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
