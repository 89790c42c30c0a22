"""Month arithmetic on dates.

Monthly snapshots are dated on the first of the month; helpers here build and
test month starts without going through timestamps, so results do not depend
on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def to_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def month_starts(start: str | dt.date, end: str | dt.date) -> list[dt.date]:
    """Month starts from the month of ``start`` through ``end``, inclusive.

    Empty when the first month start is after ``end``. The list is as long as
    the requested range, never data-dependent.
    """
    first = to_date(start).replace(day=1)
    last = to_date(end)
    out = []
    current = first
    while current <= last:
        out.append(current)
        current = (current.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def month_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """The month starts of ``month_starts`` as a one-column DataFrame ``snapshot_date``."""
    schema = T.StructType([T.StructField("snapshot_date", T.DateType())])
    return spark.createDataFrame([(d,) for d in month_starts(start, end)], schema)


def month_start(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.trunc(col, "MM")


def is_month_start(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.dayofmonth(col) == 1


def in_requested_months(c: Column | str, start: str | dt.date, end: str | dt.date) -> Column:
    """True when the date is exactly the first of a month from start's month through end.

    Expressed as a range predicate plus a day test so the range reaches the
    Parquet scan as pushed filters.
    """
    col = F.col(c) if isinstance(c, str) else c
    months = month_starts(start, end)
    if not months:
        return F.lit(False)
    return (col >= F.lit(months[0])) & (col <= F.lit(months[-1])) & is_month_start(col)


def month_index(c: Column | str) -> Column:
    """Months since year 0 (year * 12 + month), for calendar-month differences."""
    col = F.col(c) if isinstance(c, str) else c
    return F.year(col) * 12 + F.month(col)
