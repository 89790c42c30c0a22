"""Forecast of the loan book's delinquency from its past month-to-month transitions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.functions import delinquency

CLOSED = "closed"
FORECAST_SCHEMA = "snapshot_date date, bucket string, loans double, share double"


def transition_counts(silver: DataFrame, last: str) -> DataFrame:
    """(from_bucket, to_bucket, loans) over all months; loans at the month ``last`` have no ``to_bucket`` yet.

    A loan without a row in the next calendar month goes to 'closed'. ``silver`` has one row per loan and month,
    none after ``last``.
    """
    by_month = Window.partitionBy("loan_id").orderBy("snapshot_date")
    bucket = delinquency.dpd_bucket("dpd")
    follows = F.lead("snapshot_date").over(by_month) == F.add_months("snapshot_date", 1)
    after = F.when(follows, F.lead(bucket).over(by_month)).otherwise(CLOSED)
    return silver.select(
        bucket.alias("from_bucket"), F.when(F.col("snapshot_date") < F.lit(last).cast("date"), after).alias("to_bucket"),
    ).groupBy("from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("loans"))


def delinquency_forecast(silver: DataFrame, last: str, months: Sequence[dt.date]) -> DataFrame:
    """Expected loans of the book at ``last`` in each delinquency bucket at each of the following ``months``.

    Every month moves the loans of a bucket by the shares that left it for each bucket in the past. Closed loans,
    and those of a bucket that no loan was ever seen to leave or stay in, keep their place. New loans play no part.
    Only the transition counts, at most one for each pair of buckets, reach Spark's driver.
    """
    buckets = [*delinquency.DPD_BUCKETS, CLOSED]
    book = dict.fromkeys(buckets, 0.0)
    moved: dict[str, dict[str, int]] = {b: {} for b in buckets}
    for r in transition_counts(silver, last).collect():
        if r["to_bucket"] is None:
            book[r["from_bucket"]] = float(r["loans"])
        else:
            moved[r["from_bucket"]][r["to_bucket"]] = r["loans"]
    shares = {a: {b: n / sum(to.values()) for b, n in to.items()} or {a: 1.0} for a, to in moved.items()}
    total = sum(book.values())
    rows = []
    for month in months:
        book = {b: sum(n * shares[a].get(b, 0.0) for a, n in book.items()) for b in buckets}
        rows += [(month, b, n, n / total if total else None) for b, n in book.items()]
    return silver.sparkSession.createDataFrame(rows, FORECAST_SCHEMA)
