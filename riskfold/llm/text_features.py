"""Averaged hashed subwords of texts, and a linear softmax over their embeddings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from riskfold.llm.wordcodes import slices

BUCKETS = 1 << 12
GRAMS = (2, 3, 4)  # bytes of a subword


def subwords(data: np.ndarray) -> list[np.ndarray]:
    """Bucket of the subword that starts at each byte, for each length."""
    codes, out = np.zeros(len(data), np.uint32), []
    for n in range(max(GRAMS)):
        codes = codes * np.uint32(0x01000193) + np.pad(data[n:], (0, min(n, len(data)))).astype(np.uint32) + np.uint32(1)
        if n + 1 in GRAMS:
            out.append((codes * np.uint32(0x9E3779B1) >> np.uint32(20)).astype(np.int32))
    return out


def features(text: bytes) -> np.ndarray:
    """Share of each bucket among a text's subwords."""
    data = np.frombuffer(text + b" ", np.uint8)
    counts = sum(np.bincount(buckets, minlength=BUCKETS) for buckets in subwords(data))
    return (counts / counts.sum()).astype(np.float32)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


@dataclass
class SubwordModel:
    """Class scores of a text: the mean over its subwords of ``weights``, plus ``bias``.

    Averaging embeddings and then applying the linear layer equals averaging the product of both,
    so a text costs one lookup for each subword.
    """

    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: Sequence[bytes | None]) -> np.ndarray:
        out = [np.zeros((0, len(self.bias)))]
        for _, part in slices(texts, 1 << 18):
            data = np.frombuffer(b" ".join(part) + b" ", np.uint8)
            begins = np.cumsum([0] + [len(t) + 1 for t in part[:-1]])
            sizes = np.diff(np.append(begins, len(data)))
            total = sum(np.add.reduceat(self.weights[b], begins, axis=0, dtype=np.float64) for b in subwords(data))
            out.append(total / (len(GRAMS) * sizes)[:, None] + self.bias)
        return np.concatenate(out)


def train(x: np.ndarray, y: np.ndarray, classes: int, dimensions: int = 16, steps: int = 1500,
          rate: float = 0.5, seed: int = 0) -> SubwordModel:
    """Fit embeddings and the linear layer by stochastic gradient descent, with ``steps`` batches of any sample size."""
    rng = np.random.default_rng(seed)
    scale = 1 / np.sqrt((x ** 2).mean(0) + 1e-8)  # frequent subwords would otherwise drown the rest
    scale = np.minimum(scale, 50 * np.median(scale)) / 64
    embed = rng.normal(0, 0.1, (x.shape[1], dimensions)).astype(np.float32)
    linear, bias = np.zeros((dimensions, classes), np.float32), np.zeros(classes, np.float32)
    for n in range(steps):
        step = rate * (1 - n / steps)
        rows = rng.integers(len(x), size=32)
        inputs = x[rows] * scale
        hidden = inputs @ embed
        error = softmax(hidden @ linear + bias)
        error[np.arange(len(rows)), y[rows]] -= 1
        error /= len(rows)
        embed -= step * (inputs.T @ (error @ linear.T))
        linear -= step * (hidden.T @ error)
        bias -= step * error.sum(0)
    return SubwordModel((scale[:, None] * (embed @ linear)).astype(np.float32), bias)
