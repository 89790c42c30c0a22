"""Find passages of benchmark items in documents, edited copies included.

An item is found where part of a document is within ``max_edits`` of its words,
counting inserted, dropped and changed words. Words are compared without case
or punctuation. The search narrows in three steps:

1. An edit breaks at most two pairs of neighbouring words. A window of an
   item's length can thus only match if enough of its word pairs belong to the
   benchmark. Running counts settle this for every position and length. Windows
   may run past the end of a document, as copies with dropped words need.
2. Each remaining window is embedded by a random walk (CGK): the walk copies a
   word to the output and moves on or stays, as a hash of the word and the step
   decides. Sequences a few edits apart soon walk together, so their outputs
   agree in most places. Keys of a few sampled places, repeated until the target
   recall is reached, find the items to compare with.
3. The true edit distance is computed for every candidate.

The benchmark is sent to the executors in blocks of bounded size, with one pass
over the documents for each block.

Defined results: null and empty texts or items match nothing, as do items
without letters or digits. Repeated documents and items each match. Empty
tables give an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.storage import Batches, map_batches, saved
from riskfold.llm.wordcodes import NOT_ALPHANUMERIC, mix, slices, text_words

MATCH = "doc_id long, item_id long, n_edits int, n_words int, first_word int"
BLOCK_BYTES = 8 << 20
SAMPLED = 2  # output places that make a key
AGREEING = 0.5  # share of places in which outputs within the edit limit agree at least
WINDOWS_AT_ONCE = 4096


def edit_distance(item: list[int], text: list[int]) -> int:
    """Least edits between ``item`` and any part of ``text``.

    One column of the distance table is a pair of integers that hold its steps up and down as bits.
    """
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = full, 0, len(item)
    best = distance
    for word in text:
        equal = places.get(word, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        rise, fall = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(diagonal | rise) & full, rise & diagonal
        best = min(best, distance)
    return best


def word_pairs(words: np.ndarray) -> np.ndarray:
    """24-bit code of each word with the next one."""
    return mix(words[:-1] * np.uint64(3) + words[1:]) >> np.uint64(40)


def repetitions(recall: float) -> int:
    """Keys needed so that one of them agrees with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - AGREEING ** SAMPLED))


def walk_keys(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, stops: np.ndarray, repeats: int) -> np.ndarray:
    """Keys, one column per repetition, of the sequences ``words[start:start + size]``, blank from ``stop`` on.

    The sampled places are fractions of the walk, which takes three steps for each word.
    """
    random = np.random.default_rng(1)
    wanted = np.floor(random.random((repeats, SAMPLED)) * 3 * sizes[:, None, None]).astype(np.int64) // 2
    last = int(wanted.max(initial=0))
    turns = random.integers(1 << 63, size=(last + 1, repeats), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    ends = np.append(words, np.uint64(0))
    at, stop = np.repeat(starts[:, None], repeats, 1), np.minimum(starts + sizes, stops)[:, None]
    sampled = np.zeros(wanted.shape, np.uint64)
    for step in range(last + 1):
        word = ends[np.where(at < stop, at, len(words))]
        chosen = wanted == step
        if chosen.any():
            sampled[chosen] = np.broadcast_to(word[:, :, None], chosen.shape)[chosen]
        at += (word * turns[step] >> np.uint64(63)).astype(np.int64)
    keys = np.repeat(np.arange(repeats, dtype=np.uint64)[None], len(starts), 0)
    for k in range(SAMPLED):
        keys = mix(keys * np.uint64(3) + sampled[:, :, k])
    return keys


class Items:
    """Items of one block, with the word pairs and keys by which they are found."""

    def __init__(self, rows: list[tuple[int, bytes]], max_edits: float, recall: float):
        self.words, firsts = text_words([text.lower() for _, text in rows], NOT_ALPHANUMERIC)
        self.starts, self.sizes = firsts[:-1], np.diff(firsts)
        self.ids, self.max_edits, self.repeats = [i for i, _ in rows], max_edits, repetitions(recall)
        self.pairs = np.zeros(1 << 24, bool)
        self.pairs[word_pairs(self.words)] = True
        self.pairs_by_size = {size: np.unique(np.concatenate([
            word_pairs(self.words[a:a + size]) for a in self.starts[self.sizes == size]]))
            for size in np.unique(self.sizes[self.sizes > 0]).tolist()}
        self.words_by_size = {size: np.unique(np.concatenate([
            self.words[a:a + size] for a in self.starts[self.sizes == size]]))
            for size in self.pairs_by_size if self.pairs_needed(size) < 1}
        self.by_key: dict[tuple[int, int], list[int]] = {}
        filled = np.flatnonzero(self.sizes)
        keys = walk_keys(self.words, self.starts[filled], self.sizes[filled], firsts[filled + 1], self.repeats)
        for i, row in zip(filled.tolist(), keys.tolist()):
            for key in row:
                self.by_key.setdefault((int(self.sizes[i]), key), []).append(i)

    def pairs_needed(self, size: int) -> int:
        """Word pairs of an item of ``size`` words that the allowed edits leave whole at least."""
        return size - 1 - 2 * int(self.max_edits * size)

    def windows(self, words: np.ndarray, stops: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Positions where a window of each length has enough word pairs of the benchmark.

        ``stops`` tells for each word where its text ends; windows count as blank from there on.
        """
        codes = word_pairs(words)
        known = np.zeros(max(len(words), 1), np.int32)
        np.cumsum(self.pairs[codes], out=known[1:])
        places = np.flatnonzero(np.diff(known))
        last = stops[places] - 1
        for size, own in self.pairs_by_size.items():
            enough = self.pairs_needed(size)
            if enough < 1:  # edits can break every pair, but not every word
                yield np.flatnonzero(np.isin(words, self.words_by_size[size])), size
                continue
            likely = known[np.minimum(places + size - 1, last)] - known[places] >= enough
            # So far pairs of any item counted; now only those of items of this length.
            # Windows begin with such a pair: if an edit broke an item's first one, its next one will do.
            if likely.any():
                same = np.isin(codes[places], own)
                at, end = places[same & likely], np.minimum(places + size - 1, last)[same & likely]
                same = places[same]
                yield at[np.searchsorted(same, end) - np.searchsorted(same, at) >= enough], size

    def matches(self, texts: list[bytes]) -> dict[tuple[int, int], tuple[int, int]]:
        """(text, item) -> (edits, first word) of the best place of each item found."""
        words, firsts = text_words([t.lower() for t in texts], NOT_ALPHANUMERIC)
        text_of = np.repeat(np.arange(len(texts)), np.diff(firsts))
        stops = firsts[1:][text_of]
        found = [(at, np.full(len(at), size)) for at, size in self.windows(words, stops) if len(at)]
        if not found:
            return {}
        starts, sizes = (np.concatenate(column) for column in zip(*found))
        best: dict[tuple[int, int], tuple[int, int]] = {}
        compared = set()
        for part in range(0, len(starts), WINDOWS_AT_ONCE):
            at, size = starts[part:part + WINDOWS_AT_ONCE], sizes[part:part + WINDOWS_AT_ONCE]
            keys = walk_keys(words, at, size, stops[at], self.repeats)
            for p, n, row in zip(at.tolist(), size.tolist(), keys.tolist()):
                for item in {i for key in row for i in self.by_key.get((n, key), ())}:
                    text, limit = int(text_of[p]), int(self.max_edits * n)
                    near = p // (limit + 1)  # one comparison covers all windows that begin near here
                    if best.get((text, item), (1,))[0] == 0 or (text, item, near) in compared:
                        continue
                    compared.add((text, item, near))
                    low = max(near * (limit + 1) - 2 * limit, firsts[text])
                    high = min((near + 1) * (limit + 1) + n + limit, firsts[text + 1])
                    edits = edit_distance(self.words[self.starts[item]:][:n].tolist(), words[low:high].tolist())
                    if edits <= limit and (edits, p - firsts[text]) < best.get((text, item), (n + 1, 0)):
                        best[text, item] = edits, int(p - firsts[text])
        return best


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    """Items in blocks of bounded size; a longer item stands alone."""
    block, size = [], 0
    for item_id, text in benchmark.select("item_id", F.col("text").cast("binary")).where(
            "text IS NOT NULL").toLocalIterator():
        if block and size + len(text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((item_id, bytes(text)))
        size += len(text)
    if block:
        yield block


def find_items(documents: DataFrame, benchmark: DataFrame, max_edits: float = 0.2, recall: float = 0.98) -> DataFrame:
    """(doc_id, item_id, n_edits, n_words, first_word) for each item found in a document.

    ``max_edits`` is a share of the item's words; ``recall`` is the share of places within that limit
    that the sampled keys find. ``first_word`` is where the best place begins, to within the edits.
    """
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    session = documents.sparkSession

    def search(block: list[tuple[int, bytes]]) -> DataFrame:
        sent = session.sparkContext.broadcast(block)

        def of_batches(batches: Batches) -> Batches:
            items = Items(sent.value, max_edits, recall)
            for batch in batches:
                ids, rows = batch.column("doc_id").to_pylist(), []
                for first, part in slices(batch.column("text").to_pylist()):
                    rows += [(ids[first + text], items.ids[item], edits, int(items.sizes[item]), at)
                             for (text, item), (edits, at) in items.matches(part).items()]
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
                names = [column.split()[0] for column in MATCH.split(", ")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)], names)

        return map_batches(texts, of_batches, MATCH)

    return reduce(DataFrame.union, map(search, _blocks(benchmark)), session.createDataFrame([], MATCH))


def without_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold an item; all columns stay as they are.

    Rows are told apart by id and text. So a leak without an id goes, and a clean text stays that shares its id with one.
    """
    key = F.xxhash64("doc_id", "text")
    leaks = find_items(documents.select(key.alias("doc_id"), "text"), benchmark)
    leaks = saved(leaks.select(F.col("doc_id").alias("leak")).distinct(), "leaks")
    return documents.join(leaks, key == leaks["leak"], "left_anti")
