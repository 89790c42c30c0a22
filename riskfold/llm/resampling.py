"""Draw documents that resemble a target text collection, by importance resampling over hashed word features.

Each word, or run of words, falls into one of a fixed number of buckets by its
CRC-32. A bucket that is more frequent in the target than in the corpus adds to
the weight of documents that hold it. Weights plus Gumbel noise, drawn from a
hash of the document's id, are then ranked: taking the highest scores equals
drawing without replacement with probabilities that grow with the weights.

Checksums are worked out for many features at once. Distinct features of equal
length form the rows of a byte matrix, all checksums advance column by column,
and the buckets are scattered back to where the features occur.

Defined results: a null text has no features and weight 0. Repeated rows are
documents of their own with equal scores; their order among each other is
arbitrary but fixed. A row without an id draws noise as if its id were empty.
An empty corpus gives an empty result; with an empty target, rare buckets gain.
"""

from __future__ import annotations

import hashlib
import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.llm.storage import Batches, map_batches, saved
from riskfold.llm.wordcodes import slices
from riskfold.operators.models import rank_descending

# Lower case for A-Z; every other ASCII byte that is no letter or digit ends a word.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
SLICE_BYTES = 1 << 22
MATRIX_BYTES = 64
CRC_POLYNOMIAL = 0xEDB88320


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & np.uint32(1), np.uint32(CRC_POLYNOMIAL), np.uint32(0))
    return table


CRC_TABLE = _crc_table()


def checksums(features: list[bytes]) -> np.ndarray:
    """CRC-32 of each feature, all features of one length at a time.

    Lengths over ``MATRIX_BYTES`` are rare, so their matrices would be a single row; those features are taken singly.
    """
    sizes = np.fromiter(map(len, features), np.int64, len(features))
    order = np.argsort(sizes, kind="stable")
    out = np.empty(len(features), np.uint32)
    present, firsts = np.unique(sizes[order], return_index=True)
    for size, rows in zip(present.tolist(), np.split(order, firsts[1:])):
        members = [features[i] for i in rows]
        if size > MATRIX_BYTES:
            out[rows] = [zlib.crc32(f) for f in members]
            continue
        matrix = np.frombuffer(b"".join(members), np.uint8).reshape(len(rows), size)
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            crc = CRC_TABLE[(crc ^ column) & np.uint32(255)] ^ (crc >> np.uint32(8))
        out[rows] = ~crc
    return out


def _features(words: list[bytes], longest_run: int) -> list[bytes]:
    if longest_run == 1:
        return words
    return [b" ".join(words[i:i + n]) for n in range(1, longest_run + 1) for i in range(len(words) - n + 1)]


def hashed_features(texts: DataFrame, key: str, buckets: int = 10_000, longest_run: int = 1) -> DataFrame:
    """(key, n_words, n_features, found): the bucket of every feature of each text, as little-endian 32-bit integers."""

    def of_batches(batches: Batches) -> Batches:
        for batch in batches:
            for first, part in slices(batch.column("text").to_pylist(), SLICE_BYTES):
                words = [text.translate(WORD_BYTES).split() for text in part]
                features = [_features(w, longest_run) for w in words]
                places: dict[bytes, int] = {}
                at = [np.fromiter((places.setdefault(f, len(places)) for f in fs), np.int64, len(fs)) for fs in features]
                bucket = (checksums(list(places)) % np.uint32(buckets)).astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key).slice(first, len(part)), pa.array([*map(len, words)], pa.int64()),
                     pa.array([*map(len, features)], pa.int64()), pa.array([bucket[a].tobytes() for a in at], pa.binary())],
                    [key, "n_words", "n_features", "found"])

    return map_batches(texts.select(key, F.col("text").cast("binary").alias("text")), of_batches,
                       f"{key} long, n_words long, n_features long, found binary")


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """Features in each bucket; tasks count first, so at most ``buckets`` rows reach the driver."""

    def of_batches(batches: Batches) -> Batches:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for found in batch.column("found"):
                total += np.bincount(np.frombuffer(found.as_buffer(), "<u4"), minlength=buckets)
        present = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(present), pa.array(total[present])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in map_batches(hashed.select("found"), of_batches, "bucket long, n long").groupBy("bucket").agg(
            F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds: 1000 times the logarithm of its share in the target over that in the corpus."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist())], np.int64)


def _scored(hashed: DataFrame, gain: np.ndarray, seed: int) -> DataFrame:
    def noise(doc_id: int | None) -> int:
        drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))

    def of_batches(batches: Batches) -> Batches:
        for batch in batches:
            sums = [int(gain[np.frombuffer(f.as_buffer(), "<u4")].sum()) for f in batch.column("found")]
            sizes = batch.column("n_features").to_pylist()
            weights = [total // n if n else 0 for total, n in zip(sums, sizes)]
            scores = [w + noise(i) for w, i in zip(weights, batch.column("doc_id").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "n_words", "n_features")),
                 pa.array(weights, pa.int64()), pa.array(scores, pa.int64())],
                ["doc_id", "n_words", "n_features", "weight", "score"])

    return map_batches(hashed, of_batches, "doc_id long, n_words long, n_features long, weight long, score long")


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
             buckets: int = 10_000, longest_run: int = 1, seed: int = 2024) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) per document.

    ``percent`` of the documents with at least ``least_words`` words are drawn. They have a ``rank``, 1 for
    the highest score, ties by smaller ``doc_id``; all others have none.
    """
    hashed = saved(hashed_features(documents, "doc_id", buckets, longest_run), "hashed-features")
    wanted = hashed_features(target.select(F.lit(0).cast("long").alias("item"), "text"), "item", buckets, longest_run)
    gain = gains(bucket_counts(hashed, buckets), bucket_counts(wanted, buckets))
    scored = saved(_scored(hashed, gain, seed).withColumn("row", F.monotonically_increasing_id()), "resampling-scores")

    eligible = F.col("n_words") >= least_words
    # Scores are whole numbers within some ten thousands of zero, so this table stays small at any corpus size.
    per_score = scored.where(eligible).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    drawn = F.expr(f"sum(n) OVER () * {percent} div 100")
    above = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    last = per_score.select("score", above.alias("above"), drawn.alias("drawn")).where("above < drawn").agg(
        F.min("score").alias("score"), F.max("drawn").alias("drawn")).first()
    columns = ["doc_id", "n_features", "weight", "score"]
    if last.score is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    high = eligible & (F.col("score") >= last.score)
    ranked = rank_descending(scored.where(high), "score", ["doc_id", "row"])
    return ranked.select(*columns, F.when(F.col("risk_rank") <= last.drawn, F.col("risk_rank")).alias("rank")).union(
        scored.where(~high).select(*columns, F.lit(None).cast("long")))
