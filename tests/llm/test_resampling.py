"""Importance resampling against its formulas written out for single documents."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from riskfold.llm import resampling

SCHEMA = "doc_id long, text string, found string, rank string"  # extra columns clash with results on purpose


def features(text, longest):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 500 for r in runs]


def expected(rows, target, percent, longest):
    found = [features(text, longest) for _, text in rows]
    s, t = Counter(b for _, f in found for b in f), Counter(b for text in target for b in features(text, longest)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500)))) for b in s}
    out = []
    for (doc_id, _), (words, f) in zip(rows, found):
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words >= 20])
    drawn = sorted((r for r in out if r[4]), key=lambda r: (-r[3], r[0] if r[0] is not None else -1))
    ranks = Counter((*r[:4], i + 1) for i, r in enumerate(drawn[:len(drawn) * percent // 100]))
    return ranks + Counter((*r[:4], None) for r in drawn[len(drawn) * percent // 100:] + [r for r in out if not r[4]])


@pytest.mark.parametrize("longest, percent", [(1, 10), (2, 35)])
def test_scores_and_draws_follow_the_formulas(spark, longest, percent):
    rng = random.Random(longest)
    words = [f"Wort{i}" for i in range(90)] + ["Ünï", "O'Neil", "x" * 70, "٣٤", "co-op", "a\x00b"]
    rows = [(i, rng.choice([" ", ", "]).join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(300)]
    rows += [(None, rows[5][1]), (400, None), (401, ""), (402, " -! "), (403, "word " * 50_000), *[rows[9]] * 20]
    target = [" ".join(rng.choices(words[:20], k=30)) for _ in range(10)] + [None]
    result = resampling.resample(
        spark.createDataFrame([(*r, "f", "r") for r in rows], SCHEMA),
        spark.createDataFrame([(t,) for t in target], "text string"), percent, buckets=500, longest_run=longest)
    assert Counter(map(tuple, result.collect())) == expected(rows, target, percent, longest)


def test_checksums_of_all_lengths():
    words = [bytes(random.Random(i).randbytes(i % 90)) for i in range(300)]
    assert resampling.checksums(words).tolist() == [zlib.crc32(w) for w in words]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, "word " * 30, "f", "r")], SCHEMA)
    assert resampling.resample(empty, some).isEmpty()
    assert [tuple(r)[1] for r in resampling.resample(some, empty, percent=100).collect()] == [30]
