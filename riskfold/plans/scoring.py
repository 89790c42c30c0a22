"""Monthly scoring of new loans, each month with a model that knows only earlier labels.

Features of a loan are those that were known when it began. They are looked up
once for all loans. Each month then fits and saves its own model, several months
at a time, and gets its own partition of the scores.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold import schemas
from riskfold.functions import delinquency
from riskfold.operators import asof
from riskfold.operators.hot_keys import heavy_keys, spread_join
from riskfold.operators.positions import running_totals
from riskfold.sources import stores

FINANCIALS = [f.name for f in schemas.ENCODED_FINANCIALS.fields
              if f.name not in ("Customer_ID", "snapshot_date", *schemas.FINANCIAL_CATEGORY_COLUMNS)]
SOURCES = {"financials_date": FINANCIALS, "attributes_date": ["Age"], "clickstream_date": schemas.FEATURE_COLUMNS}
INPUTS = [c for date, columns in SOURCES.items() for c in (date, *columns)]

FITS_AT_ONCE = 4  # a fit is a long row of short jobs, and keeps its training rows cached

LOAN = [T.StructField("loan_id", T.StringType()), T.StructField("Customer_ID", T.StringType()),
        T.StructField("snapshot_date", T.DateType())]
SCORES = T.StructType([*LOAN, T.StructField("score", T.DoubleType())])
RANKED_SCORES = T.StructType([
    *SCORES.fields, T.StructField("risk_rank", T.LongType()), T.StructField("trained_on", T.LongType()),
    T.StructField("trained_defaults", T.LongType())])


def _written(df: DataFrame, path: str) -> DataFrame:
    stores.write_table(df, path)
    return stores.read_table(df.sparkSession, path, df.schema)


def loans_with_features(silver: DataFrame, tables: Sequence[DataFrame], root: str, dpd: int = 30, mob: int = 6) -> DataFrame:
    """New loans and labelled ones (``label`` not NULL), with their borrower's features as of the loan's start.

    ``tables`` are cleaned financials, attributes and clickstream. A missing value counts as 0, and the dates'
    columns tell whether the source had any row by then.
    """
    label = F.when(F.col("mob") == mob, delinquency.default_label("dpd", dpd).cast("double"))
    loans = _written(silver.where(F.col("mob").isin(0, mob)).select(
        "loan_id", "Customer_ID", "snapshot_date", "loan_start_date", label.alias("label")), os.path.join(root, "loans"))
    starts = loans.select("Customer_ID", F.col("loan_start_date").alias("snapshot_date"))
    sources = {date: (table, columns) for (date, columns), table in zip(SOURCES.items(), tables)}
    known = asof.as_of_lookup(starts, sources, "Customer_ID", "snapshot_date").withColumnRenamed("snapshot_date", "loan_start_date")
    key = ["Customer_ID", "loan_start_date"]
    joined = spread_join(loans, known, key, heavy_keys(loans, key))
    numbers = [F.col(c).isNotNull().cast("double").alias(c) if c in SOURCES else F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
               for c in INPUTS]
    return _written(joined.select("loan_id", "Customer_ID", "snapshot_date", "label", *numbers), os.path.join(root, "features"))


def with_ranks(scores: DataFrame) -> DataFrame:
    """``scores`` with ``risk_rank``: 1 plus the month's loans of greater score; NULL without a score.

    Scores are counted by value, and the counts added up over all tasks; loans of equal score may be any number.
    """
    counts = scores.where("score IS NOT NULL").groupBy("snapshot_date", "score").agg(F.count(F.lit(1)).alias("n"))
    placed = running_totals(counts, ["snapshot_date"], [F.col("score").desc()], "n", "upto")
    ranks = placed.select("snapshot_date", "score", (F.col("upto") - F.col("n") + 1).alias("risk_rank"))
    return spread_join(scores, ranks, ["snapshot_date", "score"], heavy_keys(scores, ["snapshot_date", "score"]))


def score_new_loans(spark: SparkSession, silver: DataFrame, tables: Sequence[DataFrame], root: str,
                    months: Sequence[dt.date], dpd: int = 30, mob: int = 6) -> DataFrame:
    """Scores of the loans that began in each of ``months``, by models trained on labels of earlier months only.

    Each month's model is saved under ``root``/models, and the ranked scores are kept by month in ``root``/scores.
    A month whose training rows lack defaults or sound loans gets no model, and its loans no score.
    """
    data = loans_with_features(silver, tables, root, dpd, mob)
    labelled = data.where("label IS NOT NULL")
    totals = labelled.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("bad")).collect()
    trained = [(month, sum(r["n"] for r in totals if r["snapshot_date"] < month),
                int(sum(r["bad"] for r in totals if r["snapshot_date"] < month))) for month in months]
    models = {month: os.path.join(root, "models", month.isoformat()) for month, rows, defaults in trained if 0 < defaults < rows}

    def fit(month: dt.date) -> None:
        Pipeline(stages=[
            VectorAssembler(inputCols=INPUTS, outputCol="features"),
            LogisticRegression(regParam=0.01, maxIter=50),
        ]).fit(labelled.where(F.col("snapshot_date") < F.lit(month))).save(models[month])

    with ThreadPool(FITS_AT_ONCE) as pool:
        pool.map(inheritable_thread_target(spark)(fit), sorted(models, reverse=True), chunksize=1)

    def scored(month: dt.date) -> DataFrame:
        new = data.where(F.col("label").isNull() & (F.col("snapshot_date") == F.lit(month)))
        if month not in models:
            return new.withColumn("score", F.lit(None).cast("double")).select(*SCORES.names)
        # The saved model is free of its training summary, which tasks can't carry.
        return PipelineModel.load(models[month]).transform(new).withColumn(
            "score", vector_to_array("probability")[1]).select(*SCORES.names)

    raw = os.path.join(root, "raw_scores")
    stores.write_months(reduce(DataFrame.unionByName, map(scored, months)), raw, months)
    trained_rows = spark.createDataFrame(trained, "snapshot_date date, trained_on bigint, trained_defaults bigint")
    ranked = with_ranks(stores.read_store(spark, raw, SCORES)).join(F.broadcast(trained_rows), "snapshot_date")
    store = os.path.join(root, "scores")
    stores.write_months(ranked.select(*RANKED_SCORES.names), store, months)
    return stores.read_store(spark, store, RANKED_SCORES)
