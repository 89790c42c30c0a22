"""Quality classifier trained by co-training on text and metadata.

Two classifiers see different sides of a document: one its text, the other its
source, language and length. Both start from the same labelled documents. In
each round, each one labels the documents it is surest about among all others,
and the other one learns from them too. At the end each view's score is calibrated
on labelled documents that neither has learned from, and the calibrated
log-odds are added. A view that tells nothing is calibrated to say nothing.

Each round is one pass over all texts. The documents that one view labels are
dealt to a fixed number of groups, whose mean features are summed in Spark. The
other view is fitted on the driver to these means and a bounded sample of the
labelled documents. In a small corpus most groups hold a single document.

Defined results: missing metadata is a value of its own, and a null text counts as
an empty one. A labelled id that repeats is learned from once. Without labels of both kinds every document scores 0.5. Rows are
scored one by one; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.storage import Batches, map_batches, saved
from riskfold.llm.text_features import SubwordModel, features, train

META_BUCKETS = 256
COLUMNS = ("doc_id", "text", "source", "lang", "n_chars")
GROUPS = 256  # means of documents that a view learns from, for each label
LEAST_ODDS = 2.0  # log-odds below which a view labels nothing
SUMS = "label int, part int, n long, total binary"


def metadata(source: str | None, lang: str | None, n_chars: int | None) -> np.ndarray:
    """Source, language and length class of a document, as hashed indicators."""
    length = None if n_chars is None else int(np.log2(max(n_chars, 0) + 1))
    out = np.zeros(META_BUCKETS, np.float32)
    for name, value in (("source", source), ("lang", lang), ("length", length)):
        out[zlib.crc32(f"{name}={value}".encode()) % META_BUCKETS] += 1
    return out


@dataclass
class QualityModel:
    """Text and metadata classifiers with (slope, offset) of their calibrated log-odds."""

    text: SubwordModel | None = None
    meta: SubwordModel | None = None
    slopes: tuple[float, float] = (0.0, 0.0)
    offset: float = 0.0

    def score(self, texts: list[bytes | None], metas: list[np.ndarray]) -> np.ndarray:
        """Columns: combined score, and the log-odds of the text and of the metadata."""
        if self.text is None or not texts:
            return np.tile([0.5, 0.0, 0.0], (len(texts), 1))
        margin = lambda s: s[:, 1] - s[:, 0]
        text = margin(self.text.scores(texts))
        meta = margin(np.stack(metas) @ self.meta.weights + self.meta.bias)
        odds = self.slopes[0] * text + self.slopes[1] * meta + self.offset
        return np.stack([1 / (1 + np.exp(-np.clip(odds, -30, 30))), text, meta], 1)


def _calibrate(margins: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Slopes and offset of a logistic regression on both views' log-odds, by Newton's method."""
    x = np.column_stack([np.clip(margins, -20, 20), np.ones(len(y))])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag([0.1, 0.1, 1e-3])
        w += np.linalg.solve(hessian, x.T @ (y - p) - np.array([0.1, 0.1, 1e-3]) * w)
    return w


def _odds(model: SubwordModel, x: np.ndarray) -> np.ndarray:
    scores = x @ model.weights + model.bias
    return scores[:, 1] - scores[:, 0]


def _metas(batch: pa.RecordBatch) -> np.ndarray:
    rows = [metadata(*m) for m in zip(*(batch.column(c).to_pylist() for c in COLUMNS[2:]))]
    return np.stack(rows) if rows else np.zeros((0, META_BUCKETS), np.float32)


def _labels(odds: np.ndarray, limits: tuple[float, float]) -> np.ndarray:
    """1 or 0 where ``odds`` reach the upper or lower limit, else -1."""
    return np.where(odds >= limits[1], 1, np.where(odds <= limits[0], 0, -1))


class _Sums:
    """Number and summed features of the documents of each label and group."""

    def __init__(self):
        self.held: dict[tuple[int, int], list] = {}

    def add(self, label: int, part: int, n: int, x: np.ndarray) -> None:
        held = self.held.setdefault((label, part), [0, np.zeros(len(x))])
        held[0] += n
        held[1] += x

    def columns(self) -> list[pa.Array]:
        rows = [(*key, n, total.tobytes()) for key, (n, total) in self.held.items()]
        types = [pa.int32(), pa.int32(), pa.int64(), pa.binary()]
        return [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, types)]


def _means(sums: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(mean features, label) of each group, added up over all tasks."""

    def added(table: pa.Table) -> pa.Table:
        total = _Sums()
        for label, part, n, x in zip(*(table.column(c).to_pylist() for c in ("label", "part", "n", "total"))):
            total.add(label, part, n, np.frombuffer(x))
        return pa.Table.from_arrays(total.columns(), ["label", "part", "n", "total"])

    rows = sums.groupBy("label", "part").applyInArrow(added, SUMS).collect()
    rows.sort(key=lambda r: (r["label"], r["part"]))
    return (np.array([np.frombuffer(r["total"]) / r["n"] for r in rows], np.float32),
            np.array([r["label"] for r in rows], int))


def _limits(odds: DataFrame, rate: float, share: float) -> tuple[float, float]:
    """Log-odds at which the surest ``share`` of all documents begins, split by the ``rate`` of good ones."""
    low, high = odds.agg(F.percentile_approx("odds", [share * (1 - rate), 1 - share * rate], 10000)).first()[0] or (0, 0)
    return min(low, -LEAST_ODDS), max(high, LEAST_ODDS)


def exchange(others: DataFrame, models: tuple[SubwordModel, SubwordModel], rate: float, share: float) -> list:
    """What each view learns from the other: (mean features, label) for the text and for the metadata.

    ``others`` has ``COLUMNS`` and each document's group as ``part``.
    """
    text_model, meta_model = models

    def meta_odds(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_odds(meta_model, _metas(batch)).astype(float))], ["odds"])

    limits = _limits(map_batches(others.select(*COLUMNS[2:]), meta_odds, "odds double"), rate, share)

    def read(batches: Batches) -> Batches:
        """The text's odds of every document, then the summed text features of those that the metadata labels."""
        sums = _Sums()
        names = ["odds", *COLUMNS[2:], "part", "label", "n", "total"]
        for batch in batches:
            texts, parts = batch.column("text").to_pylist(), batch.column("part")
            scores = text_model.scores(texts)
            labels = _labels(_odds(meta_model, _metas(batch)), limits)
            for i in np.flatnonzero(labels >= 0).tolist():
                sums.add(int(labels[i]), parts[i].as_py(), 1, features(texts[i] or b""))
            yield pa.RecordBatch.from_arrays(
                [pa.array(scores[:, 1] - scores[:, 0]), *(batch.column(c) for c in COLUMNS[2:]), parts,
                 *(pa.nulls(len(texts), t) for t in (pa.int32(), pa.int64(), pa.binary()))], names)
        label, part, n, total = sums.columns()
        blank = [pa.nulls(len(n), t) for t in (pa.float64(), pa.string(), pa.string(), pa.int64())]
        yield pa.RecordBatch.from_arrays([*blank, part, label, n, total], names)

    found = saved(map_batches(others.drop("doc_id"), read, "odds double, source string, lang string, n_chars long, "
                              "part int, label int, n long, total binary"), "taught")
    scored = found.where("total IS NULL")
    limits_of_text = _limits(scored, rate, share)

    def taught_metadata(batches: Batches) -> Batches:
        sums = _Sums()
        for batch in batches:
            labels = _labels(batch.column("odds").to_numpy(), limits_of_text)
            for label, part, x in zip(labels.tolist(), batch.column("part").to_pylist(), _metas(batch)):
                sums.add(label, part, 1, x)
        yield pa.RecordBatch.from_arrays(sums.columns(), ["label", "part", "n", "total"])

    sure = scored.where((F.col("odds") <= limits_of_text[0]) | (F.col("odds") >= limits_of_text[1]))
    return [_means(found.where("total IS NOT NULL").select("label", "part", "n", "total")),
            _means(map_batches(sure, taught_metadata, SUMS))]


def labelled_sample(documents: DataFrame, labels: DataFrame, size: int) -> tuple[list[int], np.ndarray, list[np.ndarray]]:
    """(ids, labels, features of both views) of at most ``size`` labelled documents, one row for each id."""
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    quality = {r["doc_id"]: r["quality"] for value in (0, 1)
               for r in known.where(F.col("quality") == value).orderBy(*order).limit(size // 2).collect()}

    def of_batches(batches: Batches) -> Batches:
        for batch in batches:
            text = [features(t or b"").tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(text, pa.binary()), pa.array([m.tobytes() for m in _metas(batch)], pa.binary())],
                ["doc_id", "text", "meta"])

    one = documents.where(F.col("doc_id").isin([*quality])).groupBy("doc_id").agg(
        F.min(F.struct(F.col("text").cast("binary").alias("text"), *COLUMNS[2:])).alias("row")).select("doc_id", "row.*")
    place = {doc_id: i for i, doc_id in enumerate(quality)}
    rows = sorted(map_batches(one, of_batches, "doc_id long, text binary, meta binary").collect(),
                  key=lambda r: place[r["doc_id"]])
    views = [np.array([np.frombuffer(r[c], np.float32) for r in rows]) for c in ("text", "meta")]
    return [r["doc_id"] for r in rows], np.array([quality[r["doc_id"]] for r in rows], int), views


def fit(documents: DataFrame, labels: DataFrame, labelled: int = 2000, rounds: int = 4, share: float = 0.05) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality) and from all other documents.

    Each round, each view labels a further ``share`` of them. At most ``labelled`` documents reach the driver,
    as features.
    """
    documents = documents.select("doc_id", F.col("text").cast("binary").alias("text"), "source", "lang",
                                 F.col("n_chars").cast("long").alias("n_chars"))
    ids, y, views = labelled_sample(documents, labels, labelled)
    if len({*y.tolist()}) < 2:
        return QualityModel()
    known = np.arange(len(y))
    held = known[::4] if len(known) >= 40 else known
    used = np.setdiff1d(known, held) if len(known) >= 40 else known
    others = documents.where(F.col("doc_id").isNull() | ~F.col("doc_id").isin(ids)).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(GROUPS)).cast("int"))
    models = [train(x[used], y[used], 2) for x in views]
    taught = [(x[:0], y[:0]) for x in views]
    for n in range(rounds):
        new = exchange(others, tuple(models), float(y[used].mean()), share * (n + 1))
        for v, (means, label) in enumerate(new):
            stays = ~np.isin(taught[v][1], label)  # a teacher that is no longer sure takes nothing back
            taught[v] = (np.concatenate([taught[v][0][stays], means.reshape(-1, views[v].shape[1])]),
                         np.concatenate([taught[v][1][stays], label]))
        models = [train(np.concatenate([x[used], more]), np.concatenate([y[used], label]), 2)
                  for x, (more, label) in zip(views, taught)]
    slope_text, slope_meta, offset = _calibrate(
        np.column_stack([_odds(m, x[held]) for x, m in zip(views, models)]), y[held])
    return QualityModel(*models, (float(slope_text), float(slope_meta)), float(offset))


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score, text_odds, metadata_odds): probability of good quality, and what each view says."""

    def of_batches(batches: Batches) -> Batches:
        for batch in batches:
            metas = [metadata(*m) for m in zip(*(batch.column(c).to_pylist() for c in COLUMNS[2:]))]
            found = model.score(batch.column("text").to_pylist(), metas)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, found.T.astype(float))],
                ["doc_id", "score", "text_odds", "metadata_odds"])

    columns = [F.col(c).cast("binary") if c == "text" else F.col(c) for c in COLUMNS]
    return map_batches(documents.select(*columns), of_batches,
                       "doc_id long, score double, text_odds double, metadata_odds double")
