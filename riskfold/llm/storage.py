"""Reading corpus tables, cutting lineage through the shared folder, and running Arrow functions."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import riskfold
from riskfold.sources.workspace import new_run_dir

Batches = Iterator[pa.RecordBatch]


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the session's shared folder and read it back.

    Later steps start from the written files, so a lost executor costs only
    the tasks it ran, never the steps before.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@lru_cache(maxsize=None)
def _package_archive() -> str:
    """This package as a zip file, made once per driver."""
    package = os.path.dirname(riskfold.__file__)
    base = os.path.join(tempfile.mkdtemp(prefix="riskfold-"), "riskfold")
    return shutil.make_archive(base, "zip", os.path.dirname(package), os.path.basename(package))


@lru_cache(maxsize=None)
def _ship_package(application: str, spark: SparkSession) -> None:
    spark.sparkContext.addPyFile(_package_archive())


def map_batches(df: DataFrame, function: Callable[[Batches], Batches], schema: str) -> DataFrame:
    """``df.mapInArrow``, with this package shipped to the executors first."""
    spark = df.sparkSession
    _ship_package(spark.sparkContext.applicationId, spark)
    return df.mapInArrow(function, schema)
