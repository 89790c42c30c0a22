"""MinHash near duplicates against comparing all pairs of made-up rows."""

import random

import numpy as np

from riskfold.llm import minhash

SCHEMA = "doc_id long, text string, node string, key string"  # extra columns clash with results on purpose


def expected(rows, width, percent):
    sets = [minhash.shingles(text.encode() if text else None, width) for _, text in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and rows[a][0] is not None and rows[b][0] is not None \
                    and 100 * len(x & y) >= percent * len(x | y):
                parent[root(a)] = root(b)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[root(i)] = min(least.get(root(i), doc_id), doc_id)
    return sorted((str(doc_id), len(s), str(doc_id and least[root(i)]), doc_id is None or least[root(i)] == doc_id)
                  for i, ((doc_id, _), s) in enumerate(zip(rows, sets)))


def found(spark, rows, width, percent):
    result = minhash.near_duplicates(spark.createDataFrame([(*r, "n", "k") for r in rows], SCHEMA), width, percent)
    return sorted((str(r.doc_id), r.n_shingles, str(r.component_id), r.kept) for r in result.collect())


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return words


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(1)
    rows = []
    for size in [2] * 40 + [5] * 10 + [150]:  # the last group holds many near copies that are not all linked directly
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.randint(60, 200))]
        rows += [" ".join(edited(rng, base, rng.randint(0, len(base) // 25))) for _ in range(size)]
    chain = [f"c{i}" for i in range(200)]
    for _ in range(12):  # each text is linked only with its neighbours
        chain = edited(rng, chain, 4)
        rows.append(" ".join(chain))
    rows += [None, "", " \t", "One two", "one  TWO", "one", rows[0].upper(), "long word " * 40_000]
    rng.shuffle(rows)
    rows = [(i + 1, text) for i, text in enumerate(rows)]
    rows += [(None, rows[0][1]), (None, None), rows[1], rows[1], (2, "another text under an id seen before")]
    assert found(spark, rows, 3, 85) == expected(rows, 3, 85)


def test_pairs_at_the_threshold_are_linked_by_exact_shares(spark):
    words = [f"w{i}" for i in range(102)]  # 100 shingles; one changed word at an end loses 1, within the text 3
    near, far = words[:], words[:]
    for i in (10, 30):
        near[i] = "x"  # 94 of 106 shingles
    for i in (10, 30, 50):
        far[i] = "x"  # 91 of 109
    rows = [(1, " ".join(words)), (2, " ".join(near)), (3, " ".join(far))]
    assert found(spark, rows[:2], 3, 88) == expected(rows[:2], 3, 88) and found(spark, rows[:2], 3, 88)[1][3] is False
    assert found(spark, rows[:2], 3, 89)[1][3] is True


def test_a_crowd_of_texts_just_under_the_limit_costs_few_comparisons(spark, monkeypatch):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    rows = [(i, " ".join(edited(rng, base, 3))) for i in range(600)]  # most pairs share 78 % of their shingles
    compared, confirmed = [], minhash._confirmed

    def counted(pairs, *args):
        compared.append(pairs.count())
        return confirmed(pairs, *args)

    monkeypatch.setattr(minhash, "_confirmed", counted)
    assert found(spark, rows, 3, 85) == expected(rows, 3, 85)
    assert sum(compared[1:]) < 10 * len(rows), compared


def test_parities_differ_in_no_more_places_than_sets_have_shingles_apart():
    rng = np.random.default_rng(4)
    for size in (0, 1, 100, 5000):
        common, a, b = (rng.integers(0, 2**64, n, np.uint64) for n in (size, size // 9, size // 7))
        differing = minhash.parities(np.concatenate([common, a])) ^ minhash.parities(np.concatenate([b, common]))
        assert sum(int(x).bit_count() for x in differing.view(np.uint64)) <= len(a) + len(b)


def test_an_empty_table_gives_no_groups(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).isEmpty()
