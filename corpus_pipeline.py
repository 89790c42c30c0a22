"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes all documents that the one before it kept. Its result is
written and read again, so a failure costs one stage, not the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskfold.llm import decontamination, packing, quality_rules, secret_scan, simhash
from riskfold.llm.jobs import END_OF_DOCUMENT, SEQUENCE_LENGTH, tokenizer_file
from riskfold.llm.storage import read_corpus, saved


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.passing(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the least id, of each near-duplicate group; documents without an id stay."""
    return simhash.without_copies(docs, words_per_shingle=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.without_items(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    return secret_scan.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, cut into pieces of packed sequences."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT, SEQUENCE_LENGTH)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
