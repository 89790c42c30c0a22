"""Jobs that apply each operator to whole stored tables.

Every job takes the Spark session and the folder of the tables, and returns a
DataFrame with one row per document, page or piece of a sequence.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm import (
    decontamination, language_id, minhash, packing, periodic_runs, quality_model, quality_rules, resampling,
    secret_scan, simhash, substrings, token_counts, warc,
)
from riskfold.llm.storage import read_corpus
from riskfold.sources.workspace import new_run_dir

TOKEN_LIMIT = 1024
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts and the quality verdict of every document."""
    return quality_rules.judge(read_corpus(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds credentials, with a digest of the pattern matches."""
    found = secret_scan.scan(read_corpus(spark, tables_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in secret_scan.PATTERNS],
        F.sha2(secret_scan.listed(known), 256).alias("base_sha256"),
        secret_scan.listed(F.col("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_corpus(spark, tables_dir, "documents"), words_per_shingle=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back through their index."""
    folder = new_run_dir(spark, "warc")
    index = warc.write(read_corpus(spark, tables_dir, "pages"), folder)
    return warc.read(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_token_counts(spark: SparkSession, tables_dir: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens.

    Give ``cache`` a lasting folder, and later runs encode only texts that no run before has met.
    """
    counted = token_counts.count_tokens(
        read_corpus(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), cache or new_run_dir(spark, "token-cache"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in packed sequences, with a checksum of each piece."""
    pieces = packing.pack(read_corpus(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"),
                          END_OF_DOCUMENT, SEQUENCE_LENGTH)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def repeats_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 13-word sequences that a smaller document has."""
    left = substrings.remove_repeats(read_corpus(spark, tables_dir, "documents"), width=13)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, edited copies included."""
    return decontamination.find_items(
        read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    documents = read_corpus(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.fit(documents.where(~held_out))
    return language_id.identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality, and whether to keep it."""
    documents = read_corpus(spark, tables_dir, "documents")
    model = quality_model.fit(documents, read_corpus(spark, tables_dir, "labels"))
    return quality_model.score(documents, model).withColumn("kept", F.col("score") >= 0.5)


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """The looping stretches of every document: how many, the strongest one, and digests of all and of the text without them."""
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return periodic_runs.periodic_runs(documents).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def target_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark, and the tenth drawn by it."""
    return resampling.resample(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, and the one of each that is kept."""
    return minhash.near_duplicates(read_corpus(spark, tables_dir, "documents"), words_per_shingle=3, percent=85)
