"""Batch landing of a folder of CSV files: one bronze table per file stem.

The folder is listed with the ``binaryFile`` source reading only paths (no
file contents). Files are grouped by stem, and each stem is then one CSV scan
of all its files with a declared schema and one distributed write.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.sources import stores

# Options that read back what riskfold's CSV writer writes, and ordinary CSV.
READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE"}


def list_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the ``*.csv`` files directly in ``folder`` (not recursive)."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .load(folder)
        .select("path")
    )
    return sorted(r.path for r in listing.collect())


def file_stem(path: str) -> str:
    return os.path.splitext(os.path.basename(path))[0]


def land_csv_folder(
    spark: SparkSession,
    folder: str,
    bronze_root: str,
    schemas: dict[str, T.StructType],
    skip: Iterable[str] = (),
) -> dict[str, DataFrame]:
    """Land each CSV file of ``folder`` as ``<bronze_root>/<stem>``, without cleaning.

    Columns are read as text unless ``schemas`` names the stem. Stems in
    ``skip`` (such as a ledger landed by its own job) are left out. Returns the
    landed tables read back.
    """
    by_stem: dict[str, list[str]] = {}
    for path in list_csv_files(spark, folder):
        if file_stem(path) not in set(skip):
            by_stem.setdefault(file_stem(path), []).append(path)
    landed = {}
    for stem, paths in sorted(by_stem.items()):
        reader = spark.read.options(**READ_OPTIONS)
        if stem in schemas:
            reader = reader.schema(schemas[stem])
        df = reader.csv(paths)
        if stem not in schemas:
            df = df.select(*[F.col(c).cast("string") for c in df.columns])
        path = os.path.join(bronze_root, stem)
        stores.write_table(df, path)
        landed[stem] = spark.read.parquet(path)
    return landed
