"""Text files read in byte ranges: CSV records that cross ranges, and line numbers."""

import os
import random

import pytest
from pyspark.sql import types as T

from riskfold.sources import file_parts

VALUES = ["", None, "a", "two\nlines", "\n\n", 'say "x"', '"', "a,b", " outer ", "back\\slash", "Müller 🙂", "cr\rlf\r\n", "x" * 300, "\x1f", "''"]
SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("b", "a", "c")])


def as_text(value):
    """A field as a delivery holds it: NULL is empty, and text is quoted where needed."""
    if value is None:
        return ""
    return '"' + value.replace('"', '""') + '"' if value == "" or set(value) & set(',"\r\n') else value


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("part_bytes", [70, 1000, 1 << 20])
def test_import_gives_every_value_wherever_ranges_begin(spark, tmp_path, part_bytes, line_end):
    rng = random.Random(part_bytes)
    rows = [tuple(rng.choice(VALUES) for _ in range(3)) for _ in range(150)] + [("long\n" * 400, "1", None), (None, "", "end")]
    path = tmp_path / "delivery.csv"
    text = ["\ufeffa,b,c", *(",".join(map(as_text, r)) for r in rows)]
    path.write_bytes((line_end.join(text) + line_end).encode())
    table = file_parts.import_csv(spark, str(path), SCHEMA, str(tmp_path / "table"), part_bytes)
    key = lambda row: tuple(map(repr, row))
    assert sorted(((r.a, r.b, r.c) for r in table.collect()), key=key) == sorted(rows, key=key)
    assert [f.name for f in table.schema.fields] == ["b", "a", "c"]


def test_a_record_of_another_width_stops_the_import(spark, tmp_path):
    (tmp_path / "bad.csv").write_text("a,b,c\n1,2,3\n1,2\n")
    with pytest.raises(Exception, match="2 fields instead of 3"):
        file_parts.import_csv(spark, str(tmp_path / "bad.csv"), SCHEMA, str(tmp_path / "table"))


def test_lines_are_numbered_across_ranges_and_files(spark, tmp_path):
    expected = set()
    for name, size in (("one", 500), ("two", 3), ("empty", 0)):
        lines = [f"{name} {'x' * (i % 40)}" if i % 7 else "" for i in range(size)]
        (tmp_path / f"{name}.csv").write_text("".join(f"{line}\n" for line in lines))
        expected |= {(f"{name}.csv", i + 1, line) for i, line in enumerate(lines)}
    reader = spark.newSession()
    reader.conf.set("spark.sql.files.maxPartitionBytes", "300")
    reader.conf.set("spark.sql.files.openCostInBytes", "10")
    lines = file_parts.line_columns(reader.read.option("lineSep", "\n").text(str(tmp_path)))
    assert lines.select("part").distinct().count() > 10
    found = file_parts.numbered_lines(lines).collect()
    assert {(os.path.basename(r.file_name), r.line_no, r.line) for r in found} == expected and len(found) == len(expected)
