"""Landed CSV lines against Python's csv module as a brute-force parser."""

import csv
import io
import os

import pytest

from riskfold.jobs import landing as landing_jobs
from riskfold.operators import landing
from riskfold.sources import tables


def brute_force(lines):
    """Parse (file_name, line_no, line) rows the slow, obvious way."""
    by_file = {}
    for f, n, line in lines:
        by_file.setdefault(f, []).append((n, line))
    good, bad = [], []
    for f, rows in by_file.items():
        rows.sort()
        header = rows[0][1].rstrip("\r").lstrip("\ufeff")
        names = next(csv.reader(io.StringIO(header)))
        for n, line in rows[1:]:
            text = line[:-1] if line.endswith("\r") else line
            if text == "" or text == header:
                continue
            if text.count('"') % 2:
                bad.append((f, n, text, "unbalanced_quote"))
                continue
            values = next(csv.reader(io.StringIO(text)))
            if len(values) != len(names):
                bad.append((f, n, text, "field_count"))
                continue
            good.append((f, n, dict(zip(names, values)), text))
    return good, bad


def made_up_lines():
    # Made-up landing files: BOM header, quoted commas, doubled quotes, CR endings,
    # a repeated header, an empty line, too many fields and an unbalanced quote.
    a = "landing/2024-01-01/x1/features_attributes.csv"
    b = "landing/2024-01-01/x2/notes_misc.csv"
    return [
        (a, 1, "\ufeffCustomer_ID,Name,Age,SSN,Occupation,snapshot_date"),
        (a, 2, 'C1,"Doe, Jane",34,000-00-0001,Lawyer,2024-01-01'),
        (a, 3, 'C2,"Say ""hi""",_,000-00-0002, Writer,2024-13-01\r'),
        (a, 4, "Customer_ID,Name,Age,SSN,Occupation,snapshot_date"),
        (a, 5, ""),
        (a, 6, "C3,Bob,40,000,Nurse,2024-01-01,extra"),
        (a, 7, 'C4,"Unclosed,40,000,Nurse,2024-01-01'),
        (a, 8, "C5,,,,,"),
        (b, 1, "Customer_ID,note"),
        (b, 2, 'C1,"call back"'),
    ]


def lines_df(spark, lines):
    return spark.createDataFrame(lines, "file_name string, line_no int, line string")


def test_quarantine_and_counts_match_brute_force(spark):
    lines = made_up_lines()
    good, bad = brute_force(lines)
    parsed = landing.data_lines(lines_df(spark, lines))
    got_bad = sorted(tuple(r) for r in landing.quarantined(parsed).collect())
    assert got_bad == sorted(bad)
    counts = {r.stem: r.rows for r in landing.well_formed_counts(parsed).collect()}
    assert counts == {"features_attributes": 3, "notes_misc": 1}


def test_typed_attribute_rows(spark):
    lines = made_up_lines()
    good, _ = brute_force(lines)
    parsed = landing.data_lines(lines_df(spark, lines).where("file_name like '%attributes%'"))
    rows = landing.typed_rows(parsed, landing_jobs.ATTRIBUTE_COLUMNS).collect()
    got = {(r.file_name, r.line_no): r.asDict() for r in rows}
    for f, n, values, text in good:
        if "attributes" not in f:
            continue
        row = got[(f, n)]
        for name, value in values.items():
            # The made-up lines hold no quoted empty field, so '' is always NULL.
            assert row[name] == (value or None)


@pytest.mark.parametrize("sf", ["sf0.1"])
def test_attribute_files_against_brute_force(spark, sf):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    raw = tables.landing_lines(spark, tables_dir)
    lines = [tuple(r) for r in raw.select("file_name", "line_no", "line").collect()]
    good, bad = brute_force(lines)
    got = landing_jobs.landing_attributes_parse(spark, tables_dir).collect()
    expected = {(f, n) for f, n, _, _ in good if f.endswith("features_attributes.csv")}
    assert {(r.file_name, r.line_no) for r in got} == expected
    by_key = {(f, n): v for f, n, v, _ in good}
    for r in got:
        assert r.Customer_ID == (by_key[(r.file_name, r.line_no)]["Customer_ID"] or None)
