"""Text files of any size, read in byte ranges by many tasks, with their lines still in order.

Spark cuts a text file at fixed distances and gives each task the lines that
begin in its range. Every line carries the start of its range, so one small row
for each range is enough to put things in order again: the number of lines
before it, or whether it begins inside a quoted CSV field.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.sources import stores, workspace

PART_BYTES = 128 << 20
RECORD = "fields array<string>, text string, part long, begun boolean"


def line_columns(files: DataFrame) -> DataFrame:
    """(path, part, line) of a text scan; ``part`` is where the line's byte range starts."""
    return files.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("part"),
                        F.col("value").alias("line"))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line) from ``line_columns``, numbered from 1 within each file.

    Lines are counted per range first. Sums over these counts place each range, so no file passes through one task.
    """
    placed = lines.withColumn("at", F.monotonically_increasing_id())
    parts = placed.groupBy("path", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("path").orderBy("part")) - F.col("n")
    parts = parts.select("path", "part", (before - F.col("first") + 1).alias("shift"))
    return placed.join(parts, ["path", "part"]).select(
        F.col("path").alias("file_name"), (F.col("at") + F.col("shift")).alias("line_no"), "line")


def _field_reader(width: int | None, line_end: str) -> Callable[[str], list[str | None] | None]:
    """A function that splits one record; an empty field is NULL, a quoted empty one is empty text."""
    field = re.compile(r'(?:(")([^"]*(?:""[^"]*)*)"|([^,]*))(?:,|\Z)')

    def fields(record: str) -> list[str | None] | None:
        record = record.removesuffix(line_end)
        if not record and width != 1:  # a blank line holds no record
            return None
        found = [quoted.replace('""', '"') if mark else plain or None
                 for mark, quoted, plain in field.findall(record + ",")[:-1]]
        if width and len(found) != width:
            raise ValueError(f"{len(found)} fields instead of {width}: {record[:200]!r}")
        return found

    return fields


def _records(lines: DataFrame, quoted: frozenset[int], fields: Callable[[str], list | None], broken: bool) -> DataFrame:
    """Records of a CSV file behind its header as ``fields``, or with ``broken`` the pieces of those that cross from one range to the next.

    ``quoted`` lists the ranges that begin inside a quoted field.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, inside, begun, header = None, [], False, True, False  # ``begun``: the held lines begin a record

        def piece() -> dict:
            return {"fields": None, "text": "\n".join(held), "part": part, "begun": begun}

        for batch in batches:
            out = []
            for at, line in zip(batch.column("part").to_pylist(), batch.column("line").to_pylist()):
                if at != part:
                    if held and broken:
                        out.append(piece())
                    part, held, inside, begun, header = at, [], at in quoted, at not in quoted, at == 0
                held.append(line)
                inside ^= line.count('"') % 2 == 1
                if inside:
                    continue
                if begun and not broken and not header:
                    found = fields("\n".join(held))
                    if found:
                        out.append({"fields": found, "text": None, "part": part, "begun": True})
                elif not begun and broken:
                    out.append(piece())
                held, begun, header = [], True, False
            yield pa.RecordBatch.from_pylist(out, schema)
        if held and broken:
            yield pa.RecordBatch.from_pylist([piece()], schema)

    schema = pa.schema([("fields", pa.list_(pa.string())), ("text", pa.string()), ("part", pa.int64()), ("begun", pa.bool_())])
    return lines.select("part", "line").mapInArrow(of_batches, RECORD)


def _joined_pieces(pieces: DataFrame, fields: Callable[[str], list | None]) -> DataFrame:
    """The records that cross ranges, each put together from its pieces."""
    keys = pieces.select("part", "begun")  # at most two rows for each range, without their texts
    started = F.last(F.when(F.col("begun"), F.col("part")), ignorenulls=True).over(Window.orderBy("part", "begun"))
    whole = pieces.join(keys.withColumn("record", started), ["part", "begun"]).groupBy("record").agg(
        F.array_sort(F.collect_list(F.struct("part", "begun", "text"))).alias("pieces")).select(
        F.array_join("pieces.text", "\n").alias("text"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fields(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([f for f in found if f], pa.list_(pa.string()))], ["fields"])

    return whole.mapInArrow(of_batches, "fields array<string>")


def import_csv(spark: SparkSession, path: str, schema: T.StructType, table: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """Write one CSV file with a header line as the Parquet table ``table``, and return it read back.

    Quoted fields may hold line breaks; a quote inside one is doubled. Ranges of ``part_bytes`` are read by tasks of
    their own. Whether a range begins inside a quoted field follows from the number of quotes before it. The result
    does not depend on where ranges begin. Values reach the table as delivered; a record with too few or too many
    fields stops the import. ``schema`` names the columns wanted, in any order.
    """
    reader = spark.newSession()  # ranges are cut by session settings, which stay as they are in ``spark``
    for setting in ("maxPartitionBytes", "openCostInBytes"):
        reader.conf.set(f"spark.sql.files.{setting}", str(part_bytes))
    lines = line_columns(reader.read.option("lineSep", "\n").text(path))

    quotes = F.length("line") - F.length(F.replace("line", F.lit('"')))
    inside, quoted = False, set()
    for row in lines.groupBy("part").agg(F.sum(quotes).alias("quotes")).orderBy("part").collect():  # one row per range
        if inside:
            quoted.add(row["part"])
        inside ^= row["quotes"] % 2 == 1
    first = lines.where("part = 0").head()
    if first is None or first["line"].count('"') % 2:
        raise ValueError(f"{path} has no header line")
    header = first["line"].removeprefix("\ufeff")
    line_end = "\r" if header.endswith("\r") else ""
    names = _field_reader(None, line_end)(header)
    fields = _field_reader(len(names), line_end)

    pieces = workspace.new_run_dir(spark, "csv_pieces")
    stores.write_table(_records(lines, frozenset(quoted), fields, broken=True), pieces)
    rows = _records(lines, frozenset(quoted), fields, broken=False).select("fields").union(
        _joined_pieces(reader.read.schema(RECORD).parquet(pieces), fields))
    columns = [F.get("fields", F.lit(names.index(f.name))).cast(f.dataType).alias(f.name) for f in schema.fields]
    stores.write_table(rows.select(*columns), table)
    return stores.read_table(spark, table, schema)
