"""Column functions that read dirty numbers and categories.

All of them are built-in Spark expressions (no Python UDFs), safe under ANSI
mode: bad text gives NULL through ``try_cast`` instead of raising.

A number is an optional sign, digits with at most one dot anywhere ('.5', '5.'),
and an optional exponent ('1e3', '2E-1').
Rounding is half away from zero (decimal rounding, not binary floating point).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numbers with up to 20 digits before the dot are rounded exactly; longer ones as doubles, which
# have no decimals at that size.
EXACT = "decimal(38,18)"


def _text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


# Text = junk + number + junk, the junk holding no digit. Extracting the
# number with one anchored pattern is the same as stripping the junk and then
# testing the rest, with one regular expression instead of three.
_EXPONENT = r"(?:[eE][+-]?[0-9]+)?"
_WHOLE_AMOUNT = r"^([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)" + _EXPONENT + r")[^0-9]*$"
_AMOUNT = r"^[^0-9]*([0-9]+(?:\.[0-9]*)?" + _EXPONENT + r")[^0-9]*$"


def _rounded_number(c: Column | str, pattern: str, decimals: int) -> Column:
    found = F.regexp_extract(_text(c), pattern, 1)
    exact = F.round(found.try_cast(EXACT), decimals).try_cast("double")
    return F.when(found != "", F.coalesce(exact, found.try_cast("double")))


def parse_whole_amount(c: Column | str) -> Column:
    """Drop trailing non-digits and round to a whole number, keeping the sign.

    ``'52312.68_'`` gives 52313.0, ``'-7.5'`` gives -8.0, ``'1e3'`` gives 1000.0, and text that is
    not a number (``'_500'``, ``'1,200'``) gives NULL.
    """
    return _rounded_number(c, _WHOLE_AMOUNT, 0)


def parse_count(c: Column | str) -> Column:
    """Keep only digits and dots and round to an int; NULL when not a number.

    The sign is lost on purpose, so ``'-1'`` reads as 1, and so is an exponent's letter: ``'1e3'`` reads as 13.
    ``'10.5'`` rounds to 11.
    """
    kept = F.regexp_replace(_text(c), r"[^0-9.]+", "")
    return F.round(kept.try_cast(EXACT), 0).try_cast("int")


def parse_amount(c: Column | str) -> Column:
    """Strip trailing then leading non-digits and round to cents, as a double.

    ``'__10000__'`` gives 10000.0, ``'-4.14'`` gives 4.14, ``'2E-1'`` gives 0.2 and ``'.5'`` gives 5.0;
    text that is still not a number afterwards gives NULL.
    """
    return _rounded_number(c, _AMOUNT, 2)


def parse_truncated_amount(c: Column | str) -> Column:
    """``parse_amount`` then truncated toward zero to an int (11.97 gives 11)."""
    return parse_amount(c).try_cast("int")


def parse_age(c: Column | str) -> Column:
    """Delete every non-digit and read the rest as a whole number.

    ``'34_'`` gives 34, ``'-25'`` gives 25 and ``'25.0'`` gives 250. Text with
    no digit gives NULL. Numbers too long for an int give NULL.
    """
    digits = F.regexp_replace(_text(c), r"[^0-9]", "")
    significant = F.regexp_replace(digits, r"^0+", "")
    return (
        F.when(digits == "", F.lit(None).cast("int"))
        .when(significant == "", F.lit(0))
        .when(F.length(significant) <= 9, significant.try_cast("int"))
    )


def duration_to_days(c: Column | str) -> Column:
    """``'N Years and M Months'`` as ``365*N + 30*M`` days; any case, parts optional.

    Unknown or NULL text gives 0, never NULL. More days than an int holds give the largest int.
    """
    text = _text(c)
    years = F.regexp_extract(text, r"(?i)(\d+)\s*year", 1).try_cast("double")
    months = F.regexp_extract(text, r"(?i)(\d+)\s*month", 1).try_cast("double")
    days = F.coalesce(years, F.lit(0.0)) * 365 + F.coalesce(months, F.lit(0.0)) * 30
    return F.least(days, F.lit(float(2**31 - 1))).cast("int")


def starts_with_letter(c: Column | str) -> Column:
    """True when the first character is an ASCII letter (a code point test, no regex)."""
    code = F.ascii(_text(c))
    return F.coalesce(code.between(65, 90) | code.between(97, 122), F.lit(False))


def category_or_unknown(c: Column | str) -> Column:
    """Keep a value that starts with an ASCII letter; anything else is 'Unknown'."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(starts_with_letter(col), col).otherwise(F.lit("Unknown"))
