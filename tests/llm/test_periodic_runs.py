"""Looping stretches of texts against a brute-force search on made-up rows."""

import random

import pytest

from riskfold.llm import periodic_runs

SCHEMA = "doc_id long, text string, runs string, start string"  # extra columns clash with results on purpose


def expected_runs(words):
    """Every stretch of equal words at distance ``q``, for each ``q``, the smallest one first."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - at >= max(24, 3 * q):
                found.setdefault((at, end + q), q)
            at = end + 1
    return sorted(((a, b - a, q) for (a, b), q in found.items()), key=lambda run: (run[0], run[2]))


def made_up_text(rng):
    words = []
    for _ in range(rng.randint(0, 4)):
        unit = [rng.choice("abc") for _ in range(rng.choice([1, 2, 3, 5, 7, 8, 9, 15, 16, 17, 31, 33]))]
        if rng.random() < 0.3:
            unit = unit[:2] * rng.randint(1, 9) + unit
        words += (unit * 7)[:int(len(unit) * rng.uniform(0, 7))]
        words += [rng.choice("abc") for _ in range(rng.randint(0, 5))]
    return words


@pytest.mark.parametrize("seed", [1, 2])
def test_runs_equal_those_of_brute_force(seed):
    rng = random.Random(seed)
    texts = [made_up_text(rng) for _ in range(600)]
    found = periodic_runs.find_runs([[w.encode() for w in words] for words in texts])
    assert found == [expected_runs(words) for words in texts]
    assert sum(map(len, found)) > 300


def test_documents_with_odd_rows(spark):
    rng = random.Random(3)
    texts = [" ".join(made_up_text(rng)) for _ in range(60)]
    texts += [None, "", " \n", "x", "ha " * 23, "ha " * 24, "Ha " * 12 + "ha " * 12, "é\t" * 30_000, texts[0]]
    rows = [(i, t, "r", "s") for i, t in enumerate(texts)] + [(None, "ha " * 30, "r", "s"), (3, texts[4], "r", "s")]
    result = periodic_runs.periodic_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(result) == len(rows)
    for (doc_id, text, *_), row in zip(rows, result):
        words = (text or "").split()
        runs = [(0, 30_000, 1)] if len(words) == 30_000 else expected_runs(words)
        inside = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert (row.doc_id, [tuple(r) for r in row.runs]) == (doc_id, runs)
        assert row.collapsed.decode() == " ".join(w for i, w in enumerate(words) if i not in inside)
        best = max((r[1] / r[2] for r in runs), default=None)
        assert (row.strongest and row.strongest.length / row.strongest.period) == best


def test_an_empty_table_has_no_runs(spark):
    assert periodic_runs.periodic_runs(spark.createDataFrame([], SCHEMA)).isEmpty()
