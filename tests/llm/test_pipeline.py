"""The corpus pipeline from raw documents to packed sequences, on made-up rows."""

import random

import corpus_pipeline
from riskfold.llm import language_id

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, words):
    """Text that passes the quality rules."""
    return " ".join(rng.choice(["the", "of", "and", "to", "in", "is"]) if i % 3 == 0 else
                    "".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(3, 9))) for i in range(words)) + "."


def tables(spark, folder, rows, items):
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_benchmark_leaks_go_by_id_and_text(spark, tmp_path):
    rng = random.Random(4)
    item, clean = prose(rng, 40), [prose(rng, 200) for _ in range(4)]
    leak = f"{clean[0]} {item} {clean[1]}"
    folder = tables(spark, tmp_path, [(1, clean[0]), (1, leak), (None, leak), (None, clean[1]), (2, clean[2]), (2, clean[2])], [(0, item)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert left.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in left.collect()) == sorted(
        [("1", clean[0]), ("None", clean[1]), ("2", clean[2]), ("2", clean[2])])


def test_whole_run_keeps_one_clean_copy_without_its_secret(spark, tmp_path):
    rng = random.Random(5)
    item, clean = prose(rng, 40), [prose(rng, 200) for _ in range(5)]
    secret = f"{clean[3]} password=abcdefgh12345 {clean[4]}"  # made up for the test
    rows = [(1, clean[0]), (2, clean[0]), (3, f"{clean[1]} {item}"), (4, secret), (5, None), (6, ""), (7, "# $ % " * 50), (8, clean[2])]
    pieces = corpus_pipeline.run(spark, tables(spark, tmp_path, rows, [(0, item)])).collect()
    assert {p.doc_id for p in pieces} == {1, 4, 8}


def test_every_stage_takes_an_empty_table(spark, tmp_path):
    folder = tables(spark, tmp_path, [], [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).isEmpty()


def test_numerals_are_no_letters():
    assert not language_id.has_letter("² ½ Ⅷ 12 _ 🙂") and language_id.has_letter("½ é")
