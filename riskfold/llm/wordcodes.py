"""Hash all words of many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 1 << 20
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
NOT_ALPHANUMERIC = ~np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def mix(codes: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit codes so that every bit depends on all others."""
    x = codes ^ np.uint64(salt * 0x2545F4914F6CDD1D % (1 << 64))
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    steps = lambda base: np.cumprod(np.concatenate(([np.uint64(1)], np.full(size, base))), dtype=np.uint64)
    return steps(BASE), steps(inverse)


def range_codes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each range ``values[start:end]``; equal ranges have equal codes wherever they lie."""
    power, inverse = _powers(1 << max(20, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * power[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def text_words(texts: Sequence[bytes], breaks: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """(codes, firsts): codes of all words in order, and where each text's words begin, with the total last."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    word = np.zeros(len(data) + 1, np.int8)
    word[1:] = ~breaks[data]
    edges = np.diff(word)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    return range_codes(data, starts, ends), np.searchsorted(starts, begins)


def slices(texts: Sequence[bytes | None], size: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of about ``size`` bytes together, with the first one's index; a longer text stands alone."""
    first, held, total = 0, [], 0
    for i, text in enumerate(texts):
        if held and total + len(text or b"") > size:
            yield first, held
            first, held, total = i, [], 0
        held.append(text or b"")
        total += len(text or b"")
    if held:
        yield first, held
