"""Tokenizing, packing, archives and the trained models on made-up rows."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskfold.llm import jobs, language_id, packing, quality_model, token_counts, warc
from riskfold.llm.tokenizing import load_tokenizer

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
SCHEMA = "doc_id long, text string, ids string, digest string"  # extra columns clash with results on purpose


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def ids(name, text):
    return Tokenizer.from_file(path(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_ids_equal_the_librarys(name):
    rng, reference, own = random.Random(1), Tokenizer.from_file(path(name)), load_tokenizer(path(name))
    parts = ["a", "It's", " ", "\n", "\t", "12", "é", "é", ",", "<|endoftext|>", "'LL", "\x1c", "　", "\0", "<", "日本", "ÜBER", "naïve", "ß", "ª", "÷"]
    for text in ["", *("".join(rng.choices(parts, k=12)) for _ in range(3000))]:
        assert np.frombuffer(own.ids(text.encode()), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids


def test_very_long_white_space_is_tokenized():
    text = "a" + " " * 1_000_000
    ids = load_tokenizer(path("byte_bpe_50k.json")).ids(text.encode())
    assert len(ids) // 4 == len(Tokenizer.from_file(path("byte_bpe_50k.json")).encode(text).ids)


def test_counts_come_from_the_cache_the_second_time(spark, tmp_path):
    texts, cache = ["one two", None, "", "one two", "three " * 900], str(tmp_path / "counts")
    for _ in range(2):
        rows = token_counts.count_tokens(documents(spark, texts), path(FILES[0]), cache).collect()
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == {
            i: (len((t or "").encode()), len(ids(FILES[0], t))) for i, t in enumerate(texts)}
        assert spark.read.parquet(cache).count() == 3


def test_pieces_rebuild_every_document(spark):
    texts = [None, "", *("many words here " * n for n in (1, 2, 40, 3, 500))]
    pieces = packing.pack(documents(spark, texts), path(FILES[1]), end_id=1, length=64).collect()
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids(FILES[1], text) + [1]
    used = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used.get(p.sequence_id, 0)
        used[p.sequence_id] = p.offset + p.length
    assert all(used[s] == 64 for s in range(max(used)))
    assert packing.pack(spark.createDataFrame([], SCHEMA), path(FILES[1]), end_id=1).isEmpty()


def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "http://a/é\r\n", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b", None), (4, "http://c", ""),
             (5, "http://d", "\r\n\r\n" * 50000)]
    folder = str(tmp_path / "archive")
    index = warc.write(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    rows = {r.page_id: r for r in warc.read(index, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("revisit", 3), 5: ("response", None)}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert (rows[page_id].payload_bytes, rows[page_id].payload_digest) == (len(payload), warc.digest(payload))
    assert [r.page_id for r in warc.read(index.where("page_id = 5"), folder).collect()] == [5]


def test_archives_are_read_by_many_tasks(spark, tmp_path):
    pages = spark.range(400).select(
        F.col("id").alias("page_id"), F.lit("u").alias("url"), F.concat(F.lit("page "), "id").alias("html"))
    read = warc.read(warc.write(pages, str(tmp_path / "many")), str(tmp_path / "many"))
    tasks = read.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 400 and len(tasks) > 2 and max(r["count"] for r in tasks) < 300


def test_counts_are_kept_for_later_runs(spark, tmp_path):
    spark.createDataFrame([(1, "one text"), (2, "another"), (3, None)], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    cache = str(tmp_path / "cache")
    first = jobs.document_token_counts(spark, str(tmp_path), cache).collect()
    kept = spark.read.parquet(cache).count()
    assert sorted(jobs.document_token_counts(spark, str(tmp_path), cache).collect()) == sorted(first)
    assert spark.read.parquet(cache).count() == kept == 3


def test_languages_are_told_apart(spark):
    rng = random.Random(4)
    parts = {"xx": ["ing", "the", "and"], "yy": ["ción", "que", "los"]}
    rows = [(i, " ".join(rng.choices(parts[lang], k=20)), lang) for i, lang in enumerate(["xx", "yy"] * 60)]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = language_id.identify(documents(spark, ["the ing and the", "los que ción", None, "", "123 !"]), model).collect()
    assert [r.lang_pred for r in sorted(found)] == ["xx", "yy", "und", "und", "und"]
    untaught = language_id.fit(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert language_id.identify(documents(spark, ["the"]), untaught).first().lang_pred == "und"


def test_quality_is_learned_from_text_despite_useless_metadata(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["calm", "prose", "text"] if i % 2 else ["$$$", "###", "!!!"], k=30)) for i in range(300)]
    table = spark.createDataFrame([(i, t, None, "s", None) for i, t in enumerate(texts)],
                                  "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 120)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_model.score(table, quality_model.fit(table, labels)).collect()}
    assert sum((scores[i] >= 0.5) == bool(i % 2) for i in range(120, 300)) >= 175
    assert quality_model.score(table, quality_model.fit(table, labels.limit(0))).first().score == 0.5


def test_quality_views_learn_from_all_documents_and_from_repeated_ids_once(spark):
    rng = random.Random(7)
    kinds = [("calm prose", "en", "good", 100), ("$$$ !!!", "de", "bad", 5000)]
    rows = [(i, " ".join(rng.choices(kinds[i % 2][0].split(), k=20)), *kinds[i % 2][1:]) for i in range(200)]
    # Words of a rare kind of text, of which no document has a label; only its metadata tells its quality.
    rare = [(i, " ".join(rng.choices(["zebra", "quilt"] if i % 2 else ["vivid", "jumbo"], k=20)), *kinds[i % 2][1:])
            for i in range(200, 3200)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    table = spark.createDataFrame(rows + rare + [rows[0]] * 500, schema)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], "doc_id long, quality int")
    ids, y, views = quality_model.labelled_sample(table, labels, 2000)
    assert sorted(ids) == [*range(200)] and len(y) == len(views[0]) == 200
    model = quality_model.fit(table, labels)
    odds = model.text.scores([b"zebra quilt zebra", b"vivid jumbo vivid"])
    assert odds[0, 1] - odds[0, 0] < -1 and odds[1, 1] - odds[1, 0] > 1
