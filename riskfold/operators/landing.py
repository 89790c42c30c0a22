"""Landed CSV files, given as lines: header detection, parsing and quarantine.

Input rows are (file_name, line_no, line). Line 1 of each file is its header;
each data line is joined to its own file's header (one row per file, so the
join has no hot key on the header side), then parsed with built-in array
functions. Nothing runs per row in Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.functions import csvline


def stem(file_name: F.Column | str) -> F.Column:
    """Last path segment without '.csv'."""
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_replace(F.element_at(F.split(col, "/"), -1), r"\.csv$", "")


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header text (no BOM, no CR) and column names."""
    first = lines.where(F.col("line_no") == 1).select(
        "file_name",
        csvline.without_byte_order_mark(csvline.without_line_end("line")).alias("header"),
    )
    return first.select("file_name", "header", csvline.fields("header").alias("columns"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their file's header, parse state and fields.

    Skips the header, empty lines and lines equal to the header. Adds
    ``text`` (no trailing CR), ``balanced``, ``values`` and ``well_formed``.
    """
    text = csvline.without_line_end("line")
    body = lines.where(F.col("line_no") > 1).select(
        "file_name", "line_no", text.alias("text")
    )
    joined = body.join(headers(lines), "file_name").where(
        (F.col("text") != "") & (F.col("text") != F.col("header"))
    )
    values = csvline.fields("text")
    return joined.select(
        "file_name",
        "line_no",
        "text",
        "columns",
        stem("file_name").alias("stem"),
        csvline.quotes_balanced("text").alias("balanced"),
        values.alias("values"),
    ).withColumn(
        "well_formed", F.col("balanced") & (F.size("values") == F.size("columns"))
    )


def quarantined(parsed: DataFrame) -> DataFrame:
    """Malformed data lines with the reason: unbalanced_quote, else field_count."""
    return parsed.where(~F.col("well_formed")).select(
        "file_name",
        "line_no",
        F.col("text").alias("line"),
        F.when(~F.col("balanced"), F.lit("unbalanced_quote")).otherwise(F.lit("field_count")).alias("reason"),
    )


def field(name: str) -> F.Column:
    """Value of the header column ``name`` in a parsed line (NULL if the file lacks it)."""
    pos = F.array_position(F.col("columns"), name)
    return F.when(pos > 0, F.element_at(F.col("values"), pos.cast("int")))


def typed_rows(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Well-formed lines as rows of the named columns (text), with file lineage."""
    return parsed.where(F.col("well_formed")).select(
        "file_name", "line_no", *[field(c).alias(c) for c in columns]
    )


def well_formed_counts(parsed: DataFrame) -> DataFrame:
    """Well-formed data lines per file stem."""
    return parsed.where(F.col("well_formed")).groupBy("stem").agg(F.count(F.lit(1)).alias("rows"))


def header_columns(lines: DataFrame) -> dict[str, list[str]]:
    """Column names per stem, in header order, merged over the stem's files.

    Collected to the driver: one short list per distinct header, bounded by
    the number of distinct headers, not by the data.
    """
    distinct = (
        headers(lines).select(stem("file_name").alias("stem"), "columns").distinct().collect()
    )
    out: dict[str, list[str]] = {}
    for row in sorted(distinct, key=lambda r: (r["stem"], r["columns"] or [])):
        names = out.setdefault(row["stem"], [])
        for c in row["columns"] or []:
            if c is not None and c not in names:
                names.append(c)
    return out


def parse_date(text: F.Column) -> F.Column:
    """A yyyy-MM-dd date, NULL when the text is not one."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
