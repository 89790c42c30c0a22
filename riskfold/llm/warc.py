"""Web archives in WARC 1.1, written with an index and read back by byte range.

Writing gives one index row per record: file, offset, length, address and
payload digest. Each record is a gzip member of its own, so it can be read
alone. Equal payloads are stored once; later pages hold a revisit record that
refers to the first.

Reading starts from index rows. Those that lie close together in a file are
fetched with one read, in file order.

Archive files have names of their own for each attempt of a task. Only files of
attempts that finished are in the index, so a lost or repeated task leaves at
most a file that nothing refers to.

Defined results: a null payload is stored as an empty one. A null address is
replaced by one made of the page's id. Repeated rows are each stored; of
equal pages with equal ids all are responses. An empty table writes nothing.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.storage import map_batches, saved

GAP = 64 << 10
READ = 8 << 20
TASK = 32 << 20  # bytes of archive that one task reads
INDEX = "page_id long, file string, offset long, length long, url string, digest string, record_type string"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/")
                                  and not path.startswith("file://") else path)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit that keeps only the response's HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            "WARC-Target-URI: " + quote(url or f"urn:page:{page_id}", safe="%/:=&?~#+!$,;'@()*[]"),
            f"WARC-Payload-Digest: sha1:{digest(payload)}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parsed(raw: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """Header fields, HTTP header and payload of one record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, http, payload


def write(pages: DataFrame, folder: str, least_revisit: int = 0) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) under ``folder`` and return the index.

    Of equal payloads of ``least_revisit`` bytes or more, the page with the least id is the response.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _opened(folder)
        system.create_dir(root)
        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                rows = []
                for page in batch.to_pylist():
                    payload = page["payload"]
                    raw = record(page["page_id"], page["url"], payload, page["refers_to"], date)
                    packed = zlib.compress(raw, 1, 31)
                    out.write(packed)
                    kind = "response" if page["refers_to"] is None else "revisit"
                    rows.append((page["page_id"], name, at, len(packed), page["url"], digest(payload), kind))
                    at += len(packed)
                names = [column.split()[0] for column in INDEX.split(", ")]
                types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, types)], names)

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.unhex(F.sha1(payload)).alias("sha1"))
    shared = pages.where(F.octet_length("payload") >= least_revisit).groupBy("sha1").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    linked = pages.join(shared, "sha1", "left").select(
        "page_id", "url", "payload", F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to"))
    return saved(map_batches(linked, archived, INDEX), "warc-index")


def read(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` selects, each payload checked against its digest.

    Sizes and digests are those of the full payload, for revisits too.
    """

    def ranges(rows: list[dict]) -> Iterator[list[dict]]:
        """Rows in file order, grouped where one read serves them."""
        group: list[dict] = []
        for row in rows:
            if group and (row["file"] != group[0]["file"] or row["offset"] > group[-1]["offset"] + group[-1]["length"] + GAP
                          or row["offset"] + row["length"] > group[0]["offset"] + READ):
                yield group
                group = []
            group.append(row)
        if group:
            yield group

    def row_of(raw: bytes) -> tuple:
        fields, http, payload = parsed(raw)
        number = lambda name: int(t) if (t := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
        stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if fields["WARC-Type"] == "response" and digest(payload) != stated:
            raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
        size = int(http.rpartition(b"Content-Length: ")[2])
        return (number("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], number("WARC-Refers-To"),
                size, stated)

    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _opened(folder)
        names = [column.split()[0] for column in RECORD.split(", ")]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        for batch in batches:
            for group in ranges(batch.to_pylist()):
                first, last = group[0], group[-1]
                with system.open_input_file(f"{root}/{first['file']}") as source:
                    data = source.read_at(last["offset"] + last["length"] - first["offset"], first["offset"])
                at = [r["offset"] - first["offset"] for r in group]
                rows = [row_of(zlib.decompress(data[a:a + r["length"]], 31)) for a, r in zip(at, group)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    # The index is tiny beside the records, so the number of tasks follows from the archives' bytes.
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-size // TASK))
    chosen = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset")
    return map_batches(chosen.sortWithinPartitions("file", "offset"), fetched, RECORD)
