"""Pack documents into training sequences by concatenating and cutting.

All token ids form one stream: partitions in order, documents in order within
each. A first pass tokenizes and sums tokens per partition; prefix sums over
those totals, one row per partition, give every document its place in the
stream. A second pass cuts the stream into windows of equal length. Documents
that cross a cut leave a piece on each side. Only the last sequence has
padding.

Defined results: a null or empty text is packed as its end token alone;
repeated rows are packed each; an empty table gives no piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.llm.storage import map_batches, saved
from riskfold.llm.tokenizing import load_tokenizer

ROWS_AT_ONCE = 256


def token_stream(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """(doc_id, part, at, n_tokens, ids): ids as little-endian 32-bit integers, ``at`` their place in the part."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, at = load_tokenizer(tokenizer_path), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for rows in (batch.slice(k, ROWS_AT_ONCE) for k in range(0, batch.num_rows, ROWS_AT_ONCE)):
                ids = [tokenizer.ids(text or b"") + end for text in rows.column("text").to_pylist()]
                sizes = np.fromiter((len(i) // 4 for i in ids), np.int64, len(ids))
                starts = at + np.cumsum(sizes) - sizes
                at += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([part] * len(ids), pa.int32()), pa.array(starts),
                     pa.array(sizes), pa.array(ids, pa.binary())], ["doc_id", "part", "at", "n_tokens", "ids"])

    return map_batches(
        documents.select("doc_id", F.col("text").cast("binary").alias("text")), of_batches, "doc_id long, part int, at long, n_tokens long, ids binary")


def pack(documents: DataFrame, tokenizer_path: str, end_id: int, length: int = 2048) -> DataFrame:
    """Pieces of documents with their place in the packed sequences.

    A piece holds ``ids`` from ``start`` of its document and lies at ``offset`` of
    ``sequence_id``; ``doc_tokens`` counts the whole document with its end token.
    """
    stream = saved(token_stream(documents, tokenizer_path, end_id), "token-stream")
    totals = stream.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    offsets = totals.select("part", before.alias("before"))  # one row for each partition of the scan
    placed = stream.join(F.broadcast(offsets), "part").withColumn("first", F.col("before") + F.col("at"))
    cut = placed.select("*", F.explode(F.sequence(
        F.expr(f"first div {length}"), F.expr(f"(first + n_tokens - 1) div {length}"))).alias("sequence_id"))
    window = F.col("sequence_id") * length
    start = F.greatest(window - F.col("first"), F.lit(0))
    pieces = cut.select(
        "doc_id", start.alias("start"),
        (F.least(window + length, F.col("first") + F.col("n_tokens")) - F.greatest(window, "first")).alias("length"),
        F.col("n_tokens").alias("doc_tokens"), "sequence_id",
        F.greatest(F.col("first") - window, F.lit(0)).alias("offset"), "ids")
    return pieces.withColumn("ids", F.expr("substring(ids, cast(4 * start + 1 as int), cast(4 * length as int))"))
