"""Remove long word sequences that repeat across documents, found by recompression.

Recompression names pairs and runs of symbols by what they contain, round after
round. Which symbols join depends on nothing but themselves and their
neighbours, so equal passages get equal symbols everywhere, except near their
ends. Names are hashes of contents, hence the same on every executor.

For each window of consecutive words, the highest symbol that the window alone
determines becomes its anchor. Equal windows have equal anchors. The job runs
in three steps:

1. Collect anchors and keep those that occur in more than one document.
2. Hash the windows with such an anchor, and find the least document of each.
3. Cut from every document the words of windows that a smaller document has.

Anchors only choose what to compare, so the result is exact. A window without
any anchor, as inside a long run of one word, counts as its own anchor.

Defined results: a null text has no words. Rows of equal ``doc_id`` count as one
document and keep what only they share. Rows without an id keep all words. An
empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.storage import Batches, map_batches, saved
from riskfold.llm.wordcodes import mix, range_codes, slices, text_words

ROUNDS = 2
KEYS = "doc_id long, key long"
PLACED = "doc_id long, key long, at int, later boolean"


def _recompress(names, low, high, salt):
    """One round: join pairs and runs. ``low`` and ``high`` bound the words that determine a symbol."""
    left = (mix(names, salt) & np.uint64(1)) == 0
    pair = np.zeros(len(names) + 1, bool)  # whether a symbol joins the next one
    pair[:-2] = left[:-1] & ~left[1:]
    second = np.roll(pair, 1)[:-1]
    alone = ~pair[:-1] & ~second
    same = np.zeros(len(names), bool)  # whether a symbol continues a run
    same[1:] = (names[1:] == names[:-1]) & alone[1:] & alone[:-1]
    first = np.flatnonzero(~second & ~same)
    last = np.append(first[1:], len(names)) - 1
    single = alone[first]
    before, after = np.maximum(first - 1, 0), np.minimum(last + 1, len(names) - 1)
    # A neighbour of the same name stays out of a run only if its own other neighbour joins it.
    before = np.maximum(before - (names[before] == names[first]), 0)
    after = np.minimum(after + (names[after] == names[last]), len(names) - 1)
    joined = np.where(last > first, mix(names[first] * np.uint64(3) + np.where(
        single, (last - first).astype(np.uint64), names[last]), salt + 1), names[first])
    return joined, np.where(single, low[before], low[first]), np.where(single, high[after], high[last])


def window_anchors(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, at, anchor, code) of every window of ``width`` words in ``texts``."""
    words, firsts = text_words(texts)
    # A symbol of its own before each text and after the last keeps windows and symbols from crossing texts.
    walls = firsts + np.arange(len(texts) + 1)
    places = np.ones(len(words) + len(walls), bool)
    places[walls] = False
    codes = mix(np.arange(len(places), dtype=np.uint64), 7)
    codes[places] = words
    counts = np.diff(firsts)
    windows = np.maximum(counts - width + 1, 0)
    text = np.repeat(np.arange(len(texts)), windows)
    at = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    start = at + walls[text] + 1
    names, low, high = codes, np.arange(len(codes)), np.arange(len(codes)) + 1
    for salt in range(ROUNDS):
        names, low, high = _recompress(names, low, high, 2 * salt + 1)
    code = range_codes(codes, start, start + width)
    if not len(start):
        return text, at, code, code
    begin, end = np.searchsorted(low, start), np.searchsorted(high, start + width, "right")
    # Longer symbols first, then by name; positions break no ties, since equal symbols serve alike.
    rank = (mix(names, 99) >> np.uint64(8)) | (np.uint64(255) - np.minimum(high - low, 255).astype(np.uint64) << np.uint64(56))
    rank = np.append(rank, np.uint64(2**64 - 1))
    best = np.minimum(begin, len(names))
    for step in range(1, int((end - begin).max(initial=0))):
        other = np.where(begin + step < end, begin + step, len(names))
        best = np.where(rank[other] < rank[best], other, best)
    contents = np.append(range_codes(codes, low, high), np.uint64(0))
    return text, at, np.where(begin < end, contents[best], code), code


def _anchors(documents: DataFrame, width: int) -> DataFrame:
    def of_batches(batches: Batches) -> Batches:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for first, texts in slices(batch.column("text").to_pylist()):
                text, _, anchor, _ = window_anchors(texts, width)
                new = np.ones(len(text), bool)  # neighbouring windows mostly share their anchor
                new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[first + text[new]]), pa.array(anchor[new].view(np.int64))], ["doc_id", "key"])

    return map_batches(documents, of_batches, KEYS)


def _candidate_windows(documents: DataFrame, width: int) -> DataFrame:
    """Windows of ``documents`` (doc_id, text, keys, later_keys) whose anchor is among the document's ``keys``.

    ``later`` marks anchors that a smaller document has, without which no window can be cut.
    """

    def of_batches(batches: Batches) -> Batches:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, texts in slices(batch.column("text").to_pylist()):
                text, at, anchor, code = window_anchors(texts, width)
                firsts = np.searchsorted(text, np.arange(len(texts) + 1))
                kept, later = (np.concatenate([np.zeros(0, bool)] + [
                    np.isin(anchor[a:b].view(np.int64), batch.column(name)[first + i].values.to_numpy())
                    for i, (a, b) in enumerate(zip(firsts[:-1], firsts[1:]))]) for name in ("keys", "later_keys"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[first + text[kept]]), pa.array(code[kept].view(np.int64)),
                     pa.array(at[kept].astype(np.int32)), pa.array(later[kept])], ["doc_id", "key", "at", "later"])

    return map_batches(documents, of_batches, PLACED)


def _cut(documents: DataFrame, width: int) -> DataFrame:
    """Each text's kept words, joined by one space, without the windows that start at ``cuts``."""

    def of_batches(batches: Batches) -> Batches:
        for batch in batches:
            rows = []
            for doc_id, text, cuts in zip(*(batch.column(c) for c in ("doc_id", "text", "cuts"))):
                words = (text.as_py() or b"").split()
                n_words = len(words)
                if cuts.is_valid and len(cuts):
                    steps = np.zeros(n_words + 1, np.int64)
                    starts = np.unique(cuts.values.to_numpy())
                    np.add.at(steps, starts, 1)
                    np.add.at(steps, starts + width, -1)
                    words = [w for w, gone in zip(words, np.cumsum(steps)[:-1] > 0) if not gone]
                rows.append((doc_id.as_py(), n_words, n_words - len(words), b" ".join(words)))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, types)],
                                             ["doc_id", "n_words", "n_removed", "kept"])

    return map_batches(documents, of_batches, "doc_id long, n_words long, n_removed long, kept binary")


def _repeated(keys: DataFrame) -> DataFrame:
    """Keys that occur in more than one document, with the least one."""
    return keys.groupBy("key").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("greatest")).where(
        "least < greatest").select("key", "least")


def remove_repeats(documents: DataFrame, width: int = 13) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): texts without the windows that a smaller document also has."""
    documents = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    known = documents.where("doc_id IS NOT NULL")
    anchors = _anchors(known, width)
    shared = saved(anchors.join(_repeated(anchors), "key").groupBy("doc_id").agg(
        F.collect_set("key").alias("keys"),
        F.collect_set(F.when(F.col("doc_id") > F.col("least"), F.col("key"))).alias("later_keys")), "shared-anchors")
    windows = saved(_candidate_windows(known.join(shared, "doc_id"), width), "shared-windows")
    cuts = windows.where("later").join(_repeated(windows), "key").where("doc_id > least").groupBy("doc_id").agg(
        F.collect_list("at").alias("cuts"))
    return _cut(documents.join(cuts, "doc_id", "left"), width)
