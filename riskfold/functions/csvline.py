"""CSV line functions: split a line into fields and unquote them, JVM-side.

A field separator is a comma outside double quotes; a quoted field keeps its
commas and white space, and ``""`` inside it is one quote. An empty unquoted
field is NULL, an empty quoted field is the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# Stands for a comma outside quotes while a line is split.
_SEPARATOR = "\x1f"
_HELD_BACK = "\ue000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def without_line_end(line: Column | str) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def without_byte_order_mark(line: Column | str) -> Column:
    return F.regexp_replace(_col(line), f"^{BYTE_ORDER_MARK}", "")


def quotes_balanced(line: Column | str) -> Column:
    """True when the line's double quotes pair up (an even count)."""
    text = _col(line)
    quotes = F.length(text) - F.length(F.regexp_replace(text, '"', ""))
    return quotes % 2 == 0


def raw_fields(line: Column | str) -> Column:
    """The line's fields as written, split on commas outside quotes (array of strings).

    Splitting at quotes leaves text outside and inside quotes in turn, so only the commas in every
    other part separate fields. The cost is linear in the length of the line.
    """
    text = F.translate(_col(line), _SEPARATOR, _HELD_BACK)
    parts = F.transform(F.split(text, '"', -1), lambda part, i: F.when(
        i % 2 == 0, F.translate(part, ",", _SEPARATOR)).otherwise(part))
    return F.transform(F.split(F.array_join(parts, '"'), _SEPARATOR, -1),
                       lambda field: F.translate(field, _HELD_BACK, _SEPARATOR))


def unquote(field: Column) -> Column:
    """Field text: quotes removed and ``""`` read as one quote; empty unquoted is NULL."""
    inner = F.regexp_replace(F.regexp_extract(field, r'(?s)^"(.*)"\z', 1), '""', '"')
    return (
        F.when(field.rlike(r'(?s)^".*"\z'), inner)
        .when(field == "", F.lit(None).cast("string"))
        .otherwise(field)
    )


def fields(line: Column | str) -> Column:
    """The line's field values (unquoted), as an array of strings."""
    return F.transform(raw_fields(line), unquote)
