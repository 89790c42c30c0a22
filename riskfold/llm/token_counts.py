"""Token counts of documents, encoding each distinct text once and for all.

Counts are kept in a table keyed by the digest of a text and the digest of
the tokenizer's version. A run looks all texts up there, encodes one copy
of each text it misses, and appends those counts for later runs.

Defined results: a null text counts as an empty one, with no tokens. Repeated
rows each get the count of their text; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.storage import map_batches, saved
from riskfold.llm.tokenizing import load_tokenizer, version

CACHE = "tokenizer string, digest binary, n_tokens long"


def _encoded(texts: DataFrame, tokenizer_path: str) -> DataFrame:
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            counts = [len(tokenizer.ids(text.as_py())) // 4 for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())],
                                             ["digest", "n_tokens"])

    return map_batches(
        texts.select("digest", F.col("text").cast("binary").alias("text")), of_batches, "digest binary, n_tokens long")


def count_tokens(documents: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) per document; new counts are appended to the table at ``cache_path``."""
    spark, tokenizer = documents.sparkSession, version(tokenizer_path)
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    keys = saved(texts.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")), "text-digests")
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache_path)
    stored = lambda: spark.read.schema(CACHE).parquet(cache_path).where(F.col("tokenizer") == tokenizer)

    copies = keys.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    missing = copies.join(stored(), "digest", "left_anti")
    one_each = texts.alias("t").join(
        missing.alias("m"), F.col("t.digest").eqNullSafe(F.col("m.digest"))
        & F.col("t.doc_id").eqNullSafe(F.col("m.doc_id")), "left_semi")
    fresh = _encoded(one_each, tokenizer_path).groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    fresh.select(F.lit(tokenizer).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache_path)

    counts = stored().groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    return keys.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
