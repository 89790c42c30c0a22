"""Find credentials in text with patterns and tests of randomness.

Three patterns catch credentials of known form. Other long tokens are judged
by how random they look, as generated keys do and words do not:

1. The token's encoding (hexadecimal, base32 or base64) is inferred from its
   characters and gives its alphabet.
2. Equal pairs of characters are counted. Ordinary text repeats characters
   far more often than a key; how unlikely so few repeats are in ordinary text
   gives a p-value, which long tokens make small and short ones cannot. Base32
   keys repeat too often for that. Their p-value is the likelihood of the token's
   characters in upper-case text over that in a uniform alphabet.
3. The Benjamini-Hochberg rule, weighted by token length, bounds the share of
   false finds among all tokens of a document.
4. A find must also pass three tests of randomness over its alphabet: the
   chi-squared test of uniformity, the runs test and the lag-one serial
   correlation test.

Everything is built-in Spark functions over single rows: no Python on the
executors and no shuffle. Texts without any match skip all but the searches.
Long lists of matches are worked through in groups, as each step of an aggregate
copies what it has gathered, and each substring reads its text from the start.

Defined results: a null text has no secrets; rows are scanned one by one, so
repeated rows repeat in the result and an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.llm.quality_rules import let

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
# Pattern, group whose length counts, and its least length, in the order that breaks ties.
PATTERNS = {
    "assign": (ASSIGN, 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
# A quick necessary condition of each pattern, to pass over texts without a match.
HINTS = {
    "assign": ASSIGN[:-2] + "{8})",
    "access": r"AKIA[A-Z0-9]{12}",
    "hex": r"[0-9a-f]{32}",
}
TOKEN = r"[A-Za-z0-9+/_-]{24,}={0,2}"
# Encoding: its form, its alphabet, and the share of equal pairs in ordinary tokens of that form.
ENCODINGS = {
    "hex": (r"^(?:[0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef", 0.125),
    "base32": (r"^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.066),
    "base64": (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 0.066),
}
# Per cent of each letter in English text; one character in fifty of upper-case tokens is taken to be a digit.
LETTERS = (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4,
           6.7, 7.5, 1.9, 0.095, 6.0, 6.3, 9.1, 2.8, 0.98, 2.4, 0.15, 2.0, 0.074)
UPPER_CASE = [0.98 * share / sum(LETTERS) for share in LETTERS] + [0.02 / 6] * 6
FALSE_DISCOVERY_RATE = 0.01
CRITICAL = 2.94  # two-sided normal quantile of 1 % shared by the three tests
SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _in_groups(items: Column) -> Column:
    """The array cut into about as many groups as each group has items."""
    size = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(items)))).cast("int")
    groups = F.greatest(F.lit(1), F.ceil(F.size(items) / size)).cast("int")
    return F.transform(F.sequence(F.lit(0), groups - 1), lambda i: F.slice(items, i * size + 1, size))


def _carried(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """What has come together before each value, from 0 on; one more entry than values."""
    return F.aggregate(values, F.array(F.lit(0)), lambda before, v: F.concat(
        before, F.array(combine(F.element_at(before, -1), v))))


def _spans(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches whose ``group`` has ``least`` characters or more.

    The text between matches and the matches themselves alternate, so summed
    lengths give positions in code points.
    """
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern), lambda gap: F.length(gap)).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.length(m)).alias("match"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda m: F.length(m)).alias("counted"),
    )
    width = lambda part: part["gap"] + F.coalesce(part["match"], F.lit(0))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = state["at"] + width(part)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        found = F.when(part["counted"] >= least, F.array(span)).otherwise(F.array().cast(SPAN))
        return F.struct(end.alias("at"), F.concat(state["spans"], found).cast(SPAN).alias("spans"))

    def located(groups: Column) -> Column:
        widths = F.transform(groups, lambda g: F.aggregate(g, F.lit(0), lambda total, part: total + width(part)))
        return let(_carried(widths, lambda at, w: at + w), lambda starts: F.flatten(F.transform(
            groups, lambda g, i: F.aggregate(
                g, F.struct(F.get(starts, i).alias("at"), F.array().cast(SPAN).alias("spans")), step,
                lambda state: state["spans"]))))

    return let(let(parts, _in_groups), located)


def pattern_spans(text: Column, kind: str) -> Column:
    pattern, group, least = PATTERNS[kind]
    return F.when(text.rlike(HINTS[kind]), _spans(text, kind, [*PATTERNS].index(kind), pattern, group, least)) \
        .otherwise(F.array().cast(SPAN))


def _battery(token: Column) -> Column:
    """(p, random): p-value of so few equal pairs in ordinary text, and whether the three tests pass."""
    body = F.rtrim(token, F.lit("="))

    def judged(value: Column, alphabet: str, ordinary: float, shares: list[float] | None = None) -> Column:
        size = len(alphabet)

        def of_codes(codes: Column) -> Column:
            n = F.size(codes).cast("double")
            centred = (size - 1) / 2
            total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
            squares = total(F.transform(
                F.sequence(F.lit(1), F.lit(size)),
                lambda k: F.pow(F.size(F.filter(codes, lambda c: c == k)).cast("double"), F.lit(2.0))))
            pairs = (squares - n) / 2
            expected = n * (n - 1) / 2 * ordinary
            rare = F.when(pairs < expected, F.exp(-F.pow(pairs - expected, F.lit(2.0)) / (2 * expected))) \
                .otherwise(F.lit(1.0))
            if shares:  # a likelihood ratio bounds the p-value (Markov's inequality)
                weights = F.array(*[F.lit(math.log(share * size)) for share in shares])
                rare = F.least(F.lit(1.0), F.exp(total(F.transform(codes, lambda c: F.get(weights, c - 1)))))
            uniform = (squares * size / n - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
            following = lambda f: total(F.transform(codes, lambda c, i: F.coalesce(
                f(c, F.get(codes, i + 1)), F.lit(0.0))))
            runs = 1 + following(lambda a, b: ((a > size / 2) != (b > size / 2)).cast("double"))
            turns = (runs - 1 - (n - 1) / 2) / F.sqrt((n - 1) / 4)
            serial = following(lambda a, b: (a - 1 - centred) * (b - 1 - centred)) \
                / ((size * size - 1) / 12) / F.sqrt(n - 1)
            random = (uniform < CRITICAL) & (F.abs(turns) < CRITICAL) & (F.abs(serial) < CRITICAL)
            return F.struct(rare.alias("p"), random.alias("random"))

        return let(F.transform(F.split(value, ""), lambda c: F.instr(F.lit(alphabet), c)), of_codes)

    (hexes, hex_set, hex_rate), (thirties, base32, rate32), (_, base64, rate64) = ENCODINGS.values()
    return (
        F.when(body.rlike(hexes), judged(F.lower(body), hex_set, hex_rate))
        .when(body.rlike(thirties), judged(body, base32, rate32, UPPER_CASE))
        .otherwise(judged(F.translate(body, "-_", "+/"), base64, rate64))
    )


def random_spans(text: Column) -> Column:
    """Spans of tokens that look generated, with false finds bounded per document."""
    found = _spans(text, "random", len(PATTERNS), TOKEN, 0, 1)
    length = lambda t: (t["span"]["end"] - t["span"]["start"]).cast("double")

    def discoveries(tokens: Column) -> Column:
        mean = F.aggregate(tokens, F.lit(0.0), lambda s, t: s + length(t)) / F.size(tokens)
        ranked = let(mean, lambda m: F.sort_array(F.transform(tokens, lambda t: F.struct(
            (t["test"]["p"] * m / length(t)).alias("p"), t["test"]["random"].alias("random"), t["span"].alias("span")))))

        def significant(r: Column) -> Column:
            last = F.array_max(F.transform(r, lambda t, i: F.when(
                t["p"] <= (i + 1) * FALSE_DISCOVERY_RATE / F.size(r), i).otherwise(-1)))
            return let(last, lambda k: F.transform(
                F.filter(r, lambda t, i: (i <= k) & t["random"]), lambda t: t["span"]).cast(SPAN))

        return let(ranked, significant)

    tokens = F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))
    tested = F.zip_with(found, tokens, lambda s, token: F.struct(s.alias("span"), _battery(token).alias("test")))
    return F.when(text.rlike(TOKEN), let(tested, discoveries)).otherwise(F.array().cast(SPAN))


def _found(text: Column) -> Column:
    """Every secret as (start, rank, end, kind), sorted by start and then by kind.

    Tokens that touch a pattern's match are not reported a second time.
    """
    known = F.concat(*[pattern_spans(text, kind) for kind in PATTERNS])
    overlap = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    # Each group of neighbours with the stretch of text that it lies in.
    reach = lambda k: F.transform(_in_groups(F.sort_array(k)), lambda g: F.struct(
        F.array_min(F.transform(g, lambda s: s["start"])).alias("start"),
        F.array_max(F.transform(g, lambda s: s["end"])).alias("end"), g.alias("spans")))
    apart = lambda groups: F.filter(random_spans(text), lambda r: ~F.exists(
        groups, lambda g: F.when(overlap(g, r), F.exists(g["spans"], lambda s: overlap(s, r))).otherwise(False)))
    return let(known, lambda k: F.sort_array(F.concat(k, let(reach(k), apart))))


def scan(documents: DataFrame) -> DataFrame:
    """``doc_id`` and its secrets as ``spans``: (start, rank, end, kind) in code points, end exclusive."""
    return documents.select("doc_id", _found(F.coalesce("text", F.lit(""))).alias("spans"))


def redact(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mark``; other columns stay."""
    text = let(_found(F.col("text")), lambda spans: redacted(F.col("text"), spans, mark))
    return documents.withColumn("text", F.when(F.col("text").isNotNull(), text))


def listed(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each secret, overlapping ones together, replaced by ``mark``."""

    def part(group: Column, begin: Column, end: Column) -> Column:
        """The text from ``begin`` to ``end``, where the secrets of one group lie."""
        def replaced(piece: Column) -> Column:
            def step(state: Column, s: Column) -> Column:
                before = F.substring(piece, state["at"] - begin + 1, s["start"] - state["at"])
                out = F.when(s["start"] >= state["at"], F.concat(state["out"], before, F.lit(mark))).otherwise(state["out"])
                return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.alias("out"))

            return F.aggregate(group, F.struct(begin.alias("at"), F.lit("").alias("out")), step, lambda state: state["out"])

        return let(F.substring(text, begin + 1, end - begin), replaced)

    def joined(groups: Column) -> Column:
        ends = F.transform(groups, lambda g: F.array_max(F.transform(g, lambda s: s["end"])))
        return let(_carried(ends, lambda at, end: F.greatest(at, end)), lambda reached: F.concat(
            F.array_join(F.transform(groups, lambda g, i: part(g, F.get(reached, i), F.get(reached, i + 1))), ""),
            F.substring(text, F.element_at(reached, -1) + 1, F.length(text))))

    return F.when(F.size(spans) == 0, text).otherwise(let(_in_groups(spans), joined))
