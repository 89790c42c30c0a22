"""Landing-folder jobs: CSV files (given as lines) into bronze tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators import landing
from riskfold.sources import stores, tables, workspace

ATTRIBUTE_COLUMNS = ["Customer_ID", "Name", "Age", "SSN", "Occupation", "snapshot_date"]


def ingest_landing(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Land each file stem as a bronze table and quarantine malformed lines.

    Lines are parsed once into a staging table partitioned by stem; the
    quarantine and every stem's bronze table then read only their part of it.
    Writes ``<root>/bronze/<stem>`` (the header's columns as text, plus file
    lineage) and ``<root>/quarantine``. Returns well-formed rows per stem, as
    counted from the written bronze tables.
    """
    staged = os.path.join(root, "_parsed")
    landing.data_lines(lines).write.mode("overwrite").partitionBy("stem").parquet(staged)
    parsed = spark.read.parquet(staged)
    columns = landing.header_columns(lines)
    stores.write_table(landing.quarantined(parsed), os.path.join(root, "quarantine"))
    counts = []
    for stem_name, names in sorted(columns.items()):
        rows = landing.typed_rows(parsed.where(F.col("stem") == stem_name), names)
        path = os.path.join(root, "bronze", stem_name)
        stores.write_table(rows, path)
        counts.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(stem_name).alias("stem"), "rows"
            )
        )
    if not counts:
        return spark.createDataFrame([], "stem string, rows bigint")
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def feature_landing_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every landed CSV file into a bronze table per stem; rows per stem."""
    root = workspace.new_run_dir(spark, "landing_ingest")
    return ingest_landing(spark, tables.landing_lines(spark, tables_dir), root)


def landing_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed landed lines with the reason; written as a quarantine table."""
    root = workspace.new_run_dir(spark, "landing_quarantine")
    parsed = landing.data_lines(tables.landing_lines(spark, tables_dir))
    path = os.path.join(root, "quarantine")
    stores.write_table(landing.quarantined(parsed), path)
    return spark.read.parquet(path)


def landing_attributes_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed attribute files as typed rows with file lineage."""
    lines = tables.landing_lines(spark, tables_dir)
    attribute_lines = lines.where(landing.stem("file_name") == "features_attributes")
    rows = landing.typed_rows(landing.data_lines(attribute_lines), ATTRIBUTE_COLUMNS)
    return rows.withColumn("snapshot_date", landing.parse_date(F.col("snapshot_date")))
