"""Delinquency measures of a loan snapshot.

The rules, in the order they apply:

* months on book is a copy of the instalment number;
* installments missed is the ceiling of overdue over due, computed exactly on
  whole cents, possibly negative; 0 when either is NULL or due is 0;
* every NULL number then becomes 0;
* the first missed date is the snapshot date less that many calendar months,
  NULL unless the count is positive;
* days past due counts days from the first missed date when overdue is
  positive (NULL if there is no first missed date), else 0.

One missed instalment on 1 March is therefore 28 or 29 days past due, and a
positive overdue with no due amount gives NULL days past due.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def months_on_book(installment_num: Column | str) -> Column:
    return _col(installment_num).cast("int")


def ceil_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Exact ceiling of numerator / denominator for two-decimal amounts, as int.

    Works on whole cents with integer arithmetic, so no floating point error
    reaches the ceiling (999.99 / 333.33 is exactly 3). NULL when either side
    is NULL or the denominator is 0, and when the result overflows an int.
    """
    n = (_col(numerator) * 100).try_cast("bigint")
    d = (_col(denominator) * 100).try_cast("bigint")
    nonzero = d != 0
    remainder = F.when(nonzero, n % d)  # sign of the dividend
    truncated = F.when(
        nonzero,
        ((n - remainder).cast("decimal(38,0)") / d.cast("decimal(38,0)")).try_cast("bigint"),
    )
    bump = F.when((remainder != 0) & ((n > 0) == (d > 0)), F.lit(1)).otherwise(F.lit(0))
    return (truncated + bump).try_cast("int")


def installments_missed(overdue: Column | str, due: Column | str) -> Column:
    return F.coalesce(ceil_ratio(overdue, due), F.lit(0))


def first_missed_date(snapshot: Column | str, missed: Column | str) -> Column:
    """Snapshot date less the missed months; not before year 1, where dates begin."""
    since_year_one = F.year(_col(snapshot)) * 12 + F.month(_col(snapshot)) - 13
    m = F.least(_col(missed), since_year_one)
    return F.when(_col(missed) > 0, F.add_months(_col(snapshot), -m))


def days_past_due(snapshot: Column | str, first_missed: Column | str, overdue: Column | str) -> Column:
    return (
        F.when(_col(overdue) > 0, F.datediff(_col(snapshot), _col(first_missed)))
        .otherwise(F.lit(0))
        .cast("int")
    )


def default_label(dpd: Column | str, threshold: int) -> Column:
    """1 when days past due reach the threshold (inclusive), else 0; NULL gives 0."""
    return F.when(_col(dpd) >= threshold, F.lit(1)).otherwise(F.lit(0)).cast("int")


def label_definition(dpd: int, mob: int) -> str:
    return f"{dpd}dpd_{mob}mob"


DPD_BUCKETS = ["current", "1-29", "30-59", "60-89", "90+", "unknown"]


def dpd_bucket(dpd: Column | str) -> Column:
    """Delinquency bucket of days past due: current, 1-29, 30-59, 60-89, 90+, unknown."""
    d = _col(dpd)
    return (
        F.when(d.isNull(), F.lit("unknown"))
        .when(d <= 0, F.lit("current"))
        .when(d < 30, F.lit("1-29"))
        .when(d < 60, F.lit("30-59"))
        .when(d < 90, F.lit("60-89"))
        .otherwise(F.lit("90+"))
    )
