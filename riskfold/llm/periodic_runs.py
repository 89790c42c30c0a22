"""Find stretches of a text that repeat with a fixed period, such as looping generated text, and collapse them.

A run is a stretch of words that repeats itself at least three times and that no
neighbouring word extends. Runs are found by internal pattern matching, without
trying every period at every place:

1. All blocks of 1, 2, 4, ... words get names, equal for equal blocks. Names of
   a length come from pairs of names of half the length, and their order leads
   to the suffix array.
2. The text is cut into dyadic blocks. For each block, a wavelet matrix over the
   suffix array gives its next occurrences in the window behind it. A run of
   period ``q`` holds a block of between ``q / 2`` and ``q`` words that occurs
   again ``q`` words later.
3. Occurrences of a block in such a window lie at equal steps. The first two
   therefore describe them all, and give at most four candidate periods.
4. Names of blocks also tell how far a candidate period reaches to both sides.

Most texts have no run and are passed over after one sort of hashed windows.

Defined results: a null text has no words and no run. Repeated rows are judged
each by itself, as are rows without an id. An empty table gives an empty result.
Very long texts need memory in proportion to their words times the logarithm of
their longest repeat.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.storage import Batches, map_batches
from riskfold.llm.wordcodes import mix, range_codes, slices, text_words

LEAST_WORDS = 24
LEAST_REPEATS = 3
SMALLEST_BLOCK = LEAST_WORDS // LEAST_REPEATS
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RESULT = ("doc_id long, runs array<struct<start: long, length: long, period: long>>, "
          "strongest struct<start: long, length: long, period: long>, collapsed binary")


class BlockNames:
    """Names of all blocks of 2**k words: where suffixes that begin with the block start in the suffix array.

    The last word must occur only once.
    """

    def __init__(self, words: np.ndarray):
        order = np.argsort(words, kind="stable")
        names, open_, first = np.empty(len(words), np.int64), order, np.zeros(len(words), np.int64)
        key, span, self.levels = words[order], 1, []
        while True:
            # ``open_`` holds places whose blocks are not unique yet, sorted by ``key`` within their former names.
            new = np.ones(len(key), bool)
            new[1:] = key[1:] != key[:-1]
            begins = np.flatnonzero(new)
            sizes = np.diff(np.append(begins, len(key)))
            names = names.copy()
            names[open_] = np.repeat(begins, sizes) + first
            self.levels.append(names)
            repeated = np.repeat(sizes > 1, sizes)
            if not repeated.any():
                break
            open_ = open_[repeated]
            key = names[open_] * len(words) + names[open_ + span]
            order = np.argsort(key, kind="stable")
            open_, key, span = open_[order], key[order], 2 * span
            first = names[open_] - np.arange(len(open_))  # from an index in ``open_`` to one in the suffix array
            old = np.flatnonzero(np.append(True, names[open_][1:] != names[open_][:-1]))
            first = np.repeat(first[old], np.diff(np.append(old, len(open_))))
        self.suffixes = np.empty(len(words), np.int64)
        self.suffixes[names] = np.arange(len(words))

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` and from ``b`` on are equal, where ``a < b``."""
        common = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            common += (self.levels[k][a + common] == self.levels[k][b + common]).astype(np.int64) << k
        return common

    def behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` and before ``b`` are equal, where ``a < b``."""
        common = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            at, other = a - common - (1 << k), b - common - (1 << k)
            same = (at >= 0) & (self.levels[k][np.maximum(at, 0)] == self.levels[k][np.maximum(other, 0)])
            common += same.astype(np.int64) << k
        return common


class WaveletMatrix:
    """Range successor over a permutation, for many queries at once."""

    def __init__(self, values: np.ndarray):
        self.bits = int(len(values)).bit_length()
        self.zeros = []
        for bit in range(self.bits - 1, -1, -1):
            one = (values >> bit & 1).astype(bool)
            self.zeros.append(np.append(0, np.cumsum(~one)))
            values = np.concatenate((values[~one], values[one]))

    def successor(self, begin: np.ndarray, end: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Smallest value in ``[begin, end)`` of the permutation that is at least ``least``, or -1."""
        low, high, below = begin, end, np.zeros(len(begin), np.int64)
        for level, zeros in enumerate(self.zeros):
            one = (least >> (self.bits - 1 - level) & 1).astype(bool)
            a, b = zeros[low], zeros[high]
            below += np.where(one, b - a, 0)
            low, high = np.where(one, low - a + zeros[-1], a), np.where(one, high - b + zeros[-1], b)
        found = below < end - begin
        low, high, order, value = begin, end, np.where(found, below, 0), np.zeros(len(begin), np.int64)
        for zeros in self.zeros:
            a, b = zeros[low], zeros[high]
            one = order >= b - a
            order = np.where(one, order - (b - a), order)
            low, high = np.where(one, low - a + zeros[-1], a), np.where(one, high - b + zeros[-1], b)
            value = 2 * value + one
        return np.where(found, value, -1)


def _candidates(names: BlockNames, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, period): a superset of all runs, each seen from a block that it holds."""
    places, periods = [], []

    def add(at, period, wanted):
        places.append(at[wanted])
        periods.append(period[wanted])

    matrix = WaveletMatrix(names.suffixes)
    for k in range(SMALLEST_BLOCK.bit_length() - 1, len(names.levels)):
        size = 1 << k
        if size * LEAST_REPEATS > longest:
            break
        level = names.levels[k]
        at = np.arange(0, len(level), size)
        begin = level[at]
        end = begin + np.bincount(level, minlength=len(level))[begin]
        repeated = end - begin > 1
        at, begin, end = at[repeated], begin[repeated], end[repeated]
        if size == SMALLEST_BLOCK:  # a block at least as long as the period next occurs one period later
            near = matrix.successor(begin, end, at + 1)
            add(at, near - at, (near > 0) & (near - at <= size))
        one = matrix.successor(begin, end, np.minimum(at + size, len(level)))
        some = (one >= 0) & (one < at + 2 * size)
        at, begin, end, one = at[some], begin[some], end[some], one[some]
        add(at, one - at, np.ones(len(at), bool))
        two = matrix.successor(begin, end, one + 1)
        more = (two >= 0) & (two < at + 2 * size)
        at, one, two = at[more], one[more], two[more]
        add(at, two - at, np.ones(len(at), bool))
        # The block itself has period ``step``; both stretches of that period end, or begin, one run period apart.
        step = two - one
        for reach in (names.ahead, lambda a, b: -names.behind(a, b)):
            period = one + reach(one, one + step) - at - reach(at, at + step)
            add(at, period, (period >= size) & (period < 2 * size))
    return np.concatenate(places or [np.zeros(0, np.int64)]), np.concatenate(periods or [np.zeros(0, np.int64)])


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of every run in each list of words, by start and then period."""
    numbers: dict[bytes, int] = {}
    parts, firsts = [np.zeros(1, np.int64)], []
    at = 1
    for i, words in enumerate(texts):  # negative numbers stand between texts, each once
        parts += [np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)),
                  np.full(1, -i - 1)]
        firsts.append(at)
        at += len(words) + 1
    parts[0][0] = -len(texts) - 1
    names = BlockNames(np.concatenate(parts))
    place, period = _candidates(names, max(map(len, texts), default=0))
    start = place - names.behind(place, place + period)
    end = place + period + names.ahead(place, place + period)
    kept = end - start >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    found = np.unique(np.stack([start[kept], end[kept], period[kept]]), axis=1)
    smallest = np.ones(found.shape[1], bool)  # a stretch also has multiples of its period
    smallest[1:] = (found[:2, 1:] != found[:2, :-1]).any(0)
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for a, b, q in found[:, smallest].T.tolist():
        text = int(np.searchsorted(firsts, a, "right")) - 1
        out[text].append((a - firsts[text], b - a, q))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in out]


def _repeating(texts: list[bytes]) -> np.ndarray:
    """Indices of texts that hold a window of ``SMALLEST_BLOCK`` words twice, as every text with a run does."""
    words, firsts = text_words(texts)
    counts = np.maximum(np.diff(firsts) - SMALLEST_BLOCK + 1, 0)
    text = np.repeat(np.arange(len(texts)), counts)
    start = np.arange(len(text)) + np.repeat(firsts[:-1] - np.cumsum(counts) + counts, counts)
    keys = range_codes(words, start, start + SMALLEST_BLOCK) + mix(text.astype(np.uint64), 3)
    order = np.argsort(keys)
    return np.unique(text[order[1:][keys[order[1:]] == keys[order[:-1]]]])


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """``words`` with one period left of every run."""
    if runs:
        steps = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            steps[start + period] += 1
            steps[start + length] -= 1
        words = [w for w, inside in zip(words, np.cumsum(steps)[:-1].tolist()) if not inside]
    return b" ".join(words)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, runs, strongest, collapsed) per document.

    ``runs`` lists (start, length, period) in words by start and then period.
    ``strongest`` is the run that repeats most often, the first one of equals.
    ``collapsed`` is the text with one period left of every run, words joined
    by one space.
    """

    def of_batches(batches: Batches) -> Batches:
        for batch in batches:
            for first, texts in slices(batch.column("text").to_pylist()):
                words = [t.split() for t in texts]
                suspects = _repeating(texts)
                runs = [[] for _ in texts]
                for i, found in zip(suspects, find_runs([words[i] for i in suspects])):
                    runs[i] = found
                strongest = [min(r, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None) for r in runs]
                named = lambda run: run and dict(zip(("start", "length", "period"), run))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)),
                     pa.array([[*map(named, r)] for r in runs], pa.list_(RUN)), pa.array([*map(named, strongest)], RUN),
                     pa.array([_collapsed(w, r) for w, r in zip(words, runs)], pa.binary())],
                    ["doc_id", "runs", "strongest", "collapsed"])

    return map_batches(documents.select("doc_id", F.col("text").cast("binary").alias("text")), of_batches, RESULT)
