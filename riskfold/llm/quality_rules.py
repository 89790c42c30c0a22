"""Rule-based quality filter: one projection of built-in functions.

A table of thresholds over length, symbol, stop-word and line ratios is
compiled into a single Spark projection. No Python runs on the executors and
nothing is shuffled, so a filter over any corpus is one narrow pass.

Defined results: a null text counts as a text without words. A text without
words fails. Rows are judged one by one, so repeated rows and ids repeat in
the result, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stop_words",
            "n_exclamations")
WINDOW = 8

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "was", "with", "on", "as", "be", "at", "by",
    "this", "are", "from", "or", "an", "not", "have",
    "der", "die", "und", "das", "den", "von", "zu", "mit", "sich", "des", "auf", "für", "ist", "im", "dem",
    "nicht", "ein", "eine", "auch", "es",
    "le", "la", "les", "et", "des", "du", "un", "une", "que", "qui", "dans", "pour", "par", "sur", "est", "pas",
    "de", "en", "el", "los", "las", "y", "se", "del", "con", "no", "su", "para", "al", "lo", "una", "por",
)


@dataclass(frozen=True)
class Threshold:
    """A measure must lie in [low, high]; None leaves that side open."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


# Each measure is a SQL expression over the columns in MEASURES.
THRESHOLDS = (
    Threshold("word_length", "word_chars / n_words", 2.0, 14.0),
    Threshold("symbol_ratio", "n_symbols / n_words", None, 0.15),
    Threshold("exclamation_ratio", "n_exclamations / n_words", None, 0.2),
    Threshold("stop_word_ratio", "n_stop_words / n_words", 0.04, None),
    Threshold("repeated_line_ratio", "n_dup_lines / n_lines", None, 0.4),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """Words separated by ASCII white space; none for a blank text."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_BREAK))


def _joined(hashes: Column, apart: int) -> Column:
    """Each hash joined with the one ``apart`` places on; the last ``apart`` have nothing to join."""
    return F.zip_with(hashes, F.slice(hashes, F.lit(1 + apart), F.size(hashes)), lambda a, b: F.xxhash64(a, b))


def _distinct(hashes: Column) -> Column:
    return F.size(F.array_distinct(hashes)) == F.size(hashes)


def repeated_window_words(fours: Column) -> Column:
    """Number of words lying in an 8-word window that occurs twice or more.

    ``fours`` holds a 64-bit hash of the four words from each position on.
    Texts without a repeated run of four words, the usual case, stop there;
    the others sort their windows, so the cost stays near linear in the
    length of a text.
    """

    def covered(windows: Column) -> Column:
        def positions(s: Column) -> Column:
            same = lambda x, j: F.coalesce(x["h"] == F.get(s, j)["h"], F.lit(False))
            twice = F.transform(s, lambda x, i: F.when(same(x, i - 1) | same(x, i + 1), x["i"]))
            return F.sort_array(F.filter(twice, lambda p: p.isNotNull()))

        def lengths(p: Column) -> Column:
            return F.aggregate(
                F.transform(p, lambda x, j: F.least(F.lit(WINDOW), F.coalesce(F.get(p, j + 1) - x, F.lit(WINDOW)))),
                F.lit(0), lambda total, x: total + x)

        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(let(placed, positions), lengths)

    windows = F.slice(_joined(fours, 4), F.lit(1), F.size(fours) - (WINDOW - 1))
    return F.when((F.size(fours) <= WINDOW) | _distinct(fours), F.lit(0)).otherwise(
        let(windows, lambda w: F.when(_distinct(w), F.lit(0)).otherwise(covered(w))))


def _counts(documents: DataFrame) -> DataFrame:
    """The row as ``document``, with its counts as long columns.

    Intermediate arrays are columns of their own, used more than once, so
    Spark computes each of them once per row.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = (
        documents.select(F.struct("*").alias("document"), text.alias("text"))
        .select("document", "text", words_of(F.col("text")).alias("words"), F.filter(
            F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "").alias("lines"))
        .select("*", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
        .withColumn("hashes", _joined(F.col("hashes"), 1))
        .withColumn("hashes", _joined(F.col("hashes"), 2))
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated_window_words(F.col("hashes")),
        "n_lines": F.size("lines"),
        "n_stop_words": F.size(F.filter("words", lambda w: w.isin(*STOP_WORDS, *map(str.capitalize, STOP_WORDS)))),
        "n_exclamations": F.regexp_count("text", F.lit("!")),
    }
    return split.select("document", *[count.cast("long").alias(name) for name, count in counts.items()])


def verdict(thresholds: Sequence[Threshold] = THRESHOLDS) -> Column:
    """True where every threshold holds; a measure that is undefined fails."""
    passes = F.lit(True)
    for rule in thresholds:
        value = F.expr(rule.measure.replace("n_words", "nullif(n_words, 0)").replace("n_lines", "nullif(n_lines, 0)"))
        if rule.low is not None:
            passes = passes & F.coalesce(value >= rule.low, F.lit(False))
        if rule.high is not None:
            passes = passes & F.coalesce(value <= rule.high, F.lit(False))
    return passes


def _judged(documents: DataFrame, thresholds: Sequence[Threshold]) -> DataFrame:
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return _counts(documents).select("*", failed.alias("base_failed")).select(
        "*", (~F.col("base_failed") & verdict(thresholds)).alias("kept"))


def judge(documents: DataFrame, thresholds: Sequence[Threshold] = THRESHOLDS) -> DataFrame:
    """Each document's counts, ``base_failed`` and ``kept``, beside its ``doc_id``.

    ``base_failed`` marks texts of under 20 words and texts of which more than
    30 % repeats itself; ``kept`` also needs every threshold to hold.
    """
    return _judged(documents.select("doc_id", "text"), thresholds).select(
        "document.doc_id", *MEASURES, "base_failed", "kept")


def passing(documents: DataFrame, thresholds: Sequence[Threshold] = THRESHOLDS) -> DataFrame:
    """The documents that are kept, with all their columns unchanged.

    Spark would push a plain filter below the counts and compute them again for every use in the
    condition; a column that depends on the partition keeps the filter above them.
    """
    judged = _judged(documents, thresholds).withColumn("part", F.spark_partition_id())
    return judged.where("kept AND part >= 0").select("document.*")
