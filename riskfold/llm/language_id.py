"""Language identification from averaged hashed subword embeddings.

A text is the mean embedding of its hashed subwords, and a linear softmax turns
that into a probability for each language. Both are trained together by
stochastic gradient descent in numpy, on a bounded sample that holds as many
texts of each language. One fifth of the sample is set aside to calibrate: it
sets the softmax temperature, and the confidence below which a prediction is
marked as rejected.

Defined results: a null text, or one without a letter, is ``und`` with score 0,
as is every text if there is nothing to learn from. Rows are judged one by
one, so repeated rows repeat; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.llm.storage import Batches, map_batches
from riskfold.llm.text_features import SubwordModel, features, softmax, train

UNDETERMINED = "und"
MAYBE_LETTER = re.compile(r"[^\W\d_]")  # also finds numerals such as ½


def has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in MAYBE_LETTER.finditer(text))


@dataclass
class LanguageModel:
    languages: list[str]
    model: SubwordModel | None
    temperature: float = 1.0
    least_score: float = 0.0

    def predict(self, texts: list[bytes | None]) -> list[tuple[str, float, bool]]:
        """(language, probability, accepted) for each text."""
        if self.model is None:
            return [(UNDETERMINED, 0.0, False)] * len(texts)
        chances = softmax(self.model.scores([(t or b"").lower() for t in texts]) / self.temperature)
        return [(self.languages[k], float(c), bool(c >= self.least_score)) if t and has_letter(t.decode())
                else (UNDETERMINED, 0.0, False) for t, k, c in zip(texts, chances.argmax(1), chances.max(1))]


def fit(labelled: DataFrame, texts_per_language: int = 500, right_share: float = 0.99) -> LanguageModel:
    """Learn from (doc_id, text, lang). At most ``texts_per_language`` texts of each language reach the driver.

    ``right_share`` is the share of accepted predictions that should be right.
    """
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "lang")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, min(1.0, 1.3 * texts_per_language / n))]) \
        if sizes else F.lit(None)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = labelled.select("doc_id", "lang", F.col("text").cast("binary").alias("text")).where(
        "text IS NOT NULL AND lang IS NOT NULL").where(draw <= share[F.col("lang")] if sizes else F.lit(False))
    rows = sample.withColumn("n", F.row_number().over(order)).where(F.col("n") <= texts_per_language).orderBy(
        F.xxhash64("doc_id"), "doc_id").collect()
    languages = sorted(sizes)
    if not rows:
        return LanguageModel(languages, None)
    y = np.array([languages.index(r["lang"]) for r in rows])
    x = np.stack([features(bytes(r["text"]).lower()) for r in rows])
    held = np.arange(len(rows)) % 5 == 4 if len(rows) >= 50 else np.ones(len(rows), bool)
    used = ~held if not held.all() else held
    model = train(x[used], y[used], len(languages))
    scores, truth = x[held] @ model.weights + model.bias, y[held]
    loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean()
    temperature = min(np.geomspace(0.05, 20, 60), key=loss)
    chances = softmax(scores / temperature)
    best, right = chances.max(1), chances.argmax(1) == truth
    order = np.argsort(-best)
    enough = np.flatnonzero(np.cumsum(right[order]) >= right_share * np.arange(1, len(order) + 1))
    least = float(best[order[enough[-1]]]) if len(enough) else 1.0
    return LanguageModel(languages, model, float(temperature), least)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, accepted) from the text alone."""

    def of_batches(batches: Batches) -> Batches:
        for batch in batches:
            found = model.predict(batch.column("text").to_pylist())
            types = [pa.string(), pa.float64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")] + [pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 3, types)],
                ["doc_id", "lang_pred", "score", "accepted"])

    return map_batches(documents.select("doc_id", F.col("text").cast("binary").alias("text")), of_batches,
                       "doc_id long, lang_pred string, score double, accepted boolean")
