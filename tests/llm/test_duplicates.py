"""Near duplicates, repeated passages and benchmark leaks against brute force on made-up rows."""

import random
import re

import pytest

from riskfold.llm import decontamination, simhash, substrings

SCHEMA = "doc_id long, text string, key string, bits string"  # extra columns clash with results on purpose


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def components(bits, most):
    """Least index reachable from each fingerprint, by comparing all pairs."""
    parent = list(range(len(bits)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in range(len(bits)):
        for b in range(a):
            if (bits[a] ^ bits[b]).bit_count() <= most:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return [root(i) for i in range(len(bits))]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_links_join_all_close_fingerprints(spark, most):
    rng = random.Random(most)
    # Chains of close values, far ones, and a crowd around one value that shares most keys.
    bits = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(60):
        bits.append(bits[-1] ^ 1 << rng.randrange(64))
    centre = rng.getrandbits(64)
    bits += list({centre ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(90)})
    signed = [b - (1 << 64) if b >> 63 else b for b in bits]
    classes = spark.createDataFrame(list(enumerate(signed)), "id long, bits long")
    found = {r.node: r.component for r in simhash.connected_components(simhash.links(classes, most)).collect()}
    assert [found.get(i, i) for i in range(len(bits))] == components(bits, most)


def test_copies_and_blank_texts_form_groups(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = simhash.near_duplicates(documents(spark, [text, "other text here", text.upper(), None, " ", "", text])).collect()
    assert {r.doc_id: r.component_id for r in rows} == {0: 0, 1: 1, 2: 0, 3: 3, 4: 3, 5: 3, 6: 0}
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_one_row_of_each_group_stays(spark):
    text, other = " ".join(f"word{i}" for i in range(400)), " ".join(f"thing{i}" for i in range(300))
    rows = [(2, text), (1, text), (1, text), (3, other), (2, "a text under an id seen before"), (None, text), (None, None)]
    left = simhash.without_copies(spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA))
    assert left.columns == ["doc_id", "text", "key", "bits"]
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == sorted(
        [(1, text), (3, other), (2, "a text under an id seen before"), (0, text), (0, "")])


def expected_cut(texts, width):
    first, out = {}, {}
    for doc_id, text in enumerate(texts):
        words, gone = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for i in range(len(words) - width + 1):
            if first.setdefault(tuple(words[i:i + width]), doc_id) < doc_id:
                gone.update(range(i, i + width))
        out[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone).encode())
    return out


@pytest.mark.parametrize("width", [5, 13])
def test_repeated_windows_are_cut_exactly(spark, width):
    rng = random.Random(width)
    passages = [[rng.choice("abcdefghijkl") for _ in range(rng.randint(width - 2, 40))] for _ in range(8)]
    texts = [None, "", "a " * 60, "b " + "a " * 30 + "c", "a b " * 30, "a b " * 20 + "a"]
    for _ in range(120):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += rng.choice(passages) if rng.random() < 0.5 else [str(rng.random()) for _ in range(rng.randint(1, 20))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    rows = substrings.remove_repeats(documents(spark, texts), width).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept)) for r in rows} == expected_cut(texts, width)


@pytest.mark.parametrize("letters", ["ab", "abcdefgh"])
def test_equal_windows_have_equal_anchors_wherever_they_lie(letters):
    rng = random.Random(len(letters))
    texts = [" ".join(rng.choice(letters) for _ in range(rng.randint(5, 60))).encode() for _ in range(400)]
    texts += [b"x " + t + b" y" for t in texts]
    anchors = {}
    for part in (texts, *([t] for t in texts)):  # every text also comes last once
        for text, at, anchor, _ in zip(*substrings.window_anchors(part, 5)):
            anchors.setdefault(tuple(part[text].split()[at:at + 5]), set()).add(int(anchor))
    assert {len(found) for found in anchors.values()} == {1}


def test_repeats_are_cut_at_ends_of_partitions_and_beside_doubled_words(spark):
    rng = random.Random(8)
    passages = [[w for _ in range(9) for w in [rng.choice("abcdefgh")] * rng.randint(1, 2)] for _ in range(40)]
    texts = [" ".join(p) for p in passages] * 2 + [f"{i} {' '.join(p)} {-i}" for i, p in enumerate(passages)]
    rows = substrings.remove_repeats(documents(spark, texts).repartition(40), 7).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept)) for r in rows} == expected_cut(texts, 7)


def test_edited_items_are_found_and_others_left_alone(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(3000)]
    items = [" ".join(rng.sample(words, rng.randint(15, 60))) for _ in range(20)]
    texts, truth = [None, ""], set()
    for i, item in enumerate(items):
        edited = item.split()
        for _ in range(len(edited) // 10):
            edited[rng.randrange(len(edited))] = "changed"
        del edited[len(edited) // 2]
        for inner in (item.upper(), " ".join(edited)):
            truth.add((len(texts), i))
            texts.append(" ".join(rng.sample(words, 50)) + " " + inner + ", " + " ".join(rng.sample(words, 50)))
        texts.append(" ".join(rng.sample(words, 150)))
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, " ?! ")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_items(documents(spark, texts), benchmark).collect()}
    assert found <= truth and len(found) >= 0.95 * len(truth)
    assert decontamination.find_items(documents(spark, texts), benchmark.limit(0)).isEmpty()


def test_edited_items_are_found_at_both_ends_of_documents(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    items = [" ".join(rng.sample(words, rng.randint(6, 40))) for _ in range(30)] + ["solitary"]
    texts, truth = ["before solitary after", "solitary"], {(0, 30), (1, 30)}
    for i, item in enumerate(items[:30]):
        middle, other = item.split(), " ".join(rng.sample(words, 40))
        del middle[len(middle) // 2]
        for edited in (" ".join(middle), "changed " + item.split(" ", 1)[1]):
            for text in (edited, f"{edited} {other}", f"{other} {edited}"):
                truth.add((len(texts), i))
                texts.append(text)
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_items(documents(spark, texts), benchmark).collect()}
    assert found <= truth and len(found) >= 0.95 * len(truth) and {(0, 30), (1, 30)} <= found


def test_edit_distance_within_text():
    assert decontamination.edit_distance([1, 2, 3], [9, 1, 2, 3, 9]) == 0
    assert decontamination.edit_distance([1, 2, 3, 4], [9, 1, 3, 4, 9]) == 1
    assert decontamination.edit_distance([1, 2, 3], []) == 3
