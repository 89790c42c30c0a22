"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint has 64 bits, each set if it is set in over half the hashes of a
text's shingles. Documents whose fingerprints differ in few bits are linked,
and linked documents form groups.

Pairs are found without comparing all fingerprints. The 64 bits form a ring of
segments. If two fingerprints differ in at most ``k`` of 64 bits, then from some
segment on every chain of ``l`` of ``m`` segments differs in at most ``l * k / m``
bits. The first segments of that chain are therefore equal, and serve as the join
key; longer chains prune the candidates before the full distance is checked.

Equal fingerprints are joined into one class first, so copies cost nothing
more. A key shared by very many different fingerprints would still pair them
all; those fingerprints meet through their close variants instead: any two
that are one bit from the same variant differ in two bits at most, so each is
linked to the least fingerprint around that variant. This loses no link and
adds rows in proportion to the fingerprints.

Defined results: a null or blank text has fingerprint zero and is linked like
any other. Repeated rows are copies. Rows without an id take part in no link
but appear in the result. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.llm.components import connected_components
from riskfold.llm.storage import map_batches, saved

SEGMENTS = 8
WIDTH = 64 // SEGMENTS
CROWDED = 32


def fingerprint(text: bytes, words_per_shingle: int) -> int:
    """Fingerprint of a UTF-8 text, as a signed 64-bit integer.

    A-Z become lower case and ASCII white space ends words. A text of fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words_per_shingle, len(words))
    digest = xxhash.xxh64_intdigest
    total, counts = len(words) - width + 1, np.zeros(64, np.int64)
    for at in range(0, total, 65536):  # bounds the memory of very long texts
        pieces = zip(starts[at:min(at + 65536, total)].tolist(), ends[at + width - 1:at + width + 65535].tolist())
        hashes = np.array([digest(joined[a:b], 42) for a, b in pieces], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """(doc_id, text_hash, bits): the fingerprint of each whole text, with a hash that tells texts of one id apart."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t.as_py() or b"", words_per_shingle) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(bits, pa.int64())],
                ["doc_id", "text_hash", "bits"])

    return map_batches(
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text")),
        of_batches, "doc_id long, text_hash long, bits long")


def _turned(bits: Column, segment: int) -> Column:
    """The ring of bits, starting at ``segment``."""
    if segment == 0:
        return bits
    return F.shiftleft(bits, segment * WIDTH).bitwiseOR(F.shiftrightunsigned(bits, 64 - segment * WIDTH))


def _chain_holds(difference: Column, max_bits: int) -> Column:
    """Whether each chain from the first segment on stays within its share of ``max_bits``."""
    holds = F.bit_count(difference) <= max_bits
    for length in range(SEGMENTS - 1, 0, -1):
        chain = F.shiftrightunsigned(difference, 64 - length * WIDTH)
        holds = (F.bit_count(chain) <= length * max_bits // SEGMENTS) & holds
    return holds


def _variants(bits: Column, distance: int) -> Column:
    """Every value that differs from ``bits`` in exactly ``distance`` bits."""
    masks = [sum(1 << b for b in chosen) for chosen in combinations(range(64), distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.transform(F.array(*map(F.lit, signed)), lambda mask: bits.bitwiseXOR(mask.cast("long")))


def _crowd_links(crowd: DataFrame, max_bits: int) -> DataFrame:
    """Links among fingerprints that share a crowded key, through common variants."""
    near = F.flatten(F.array(*[_variants(F.col("bits"), d) for d in range(max_bits // 2 + 1)]))
    around = crowd.select("id", F.lit(True).alias("near"), F.explode(near).alias("variant"))
    if max_bits % 2:
        far = crowd.select("id", F.lit(False), F.explode(_variants(F.col("bits"), max_bits // 2 + 1)))
        around = around.union(far)
    centre = around.where("near").groupBy("variant").agg(F.min("id").alias("a"))
    return around.join(centre, "variant").where("a != id").select("a", F.col("id").alias("b")).distinct()


def links(classes: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that join all ``classes`` (id, bits) within ``max_bits`` bits of each other.

    Every pair within the distance is joined directly or through others.
    """
    if not 0 < max_bits < 4:
        raise ValueError("max_bits must be 1, 2 or 3")
    exact = -(-SEGMENTS // max_bits) - 1  # segments of a chain that must be equal
    keys = F.array(*[F.struct(F.lit(s).alias("segment"), _turned(F.col("bits"), s).alias("ring"))
                     for s in range(SEGMENTS)])
    placed = classes.select("id", "bits", F.explode(keys).alias("k")).select(
        "id", "bits", "k.ring",
        F.shiftrightunsigned("k.ring", 64 - exact * WIDTH).bitwiseOR(
            F.shiftleft(F.col("k.segment").cast("long"), exact * WIDTH)).alias("key"))
    sizes = placed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    placed = saved(placed.join(sizes, "key"), "simhash-keys")
    few = placed.where(F.col("n") <= CROWDED)
    a, b = few.alias("a"), few.alias("b")
    paired = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.id") < F.col("b.id"))
                    & _chain_holds(F.col("a.ring").bitwiseXOR(F.col("b.ring")), max_bits))
    crowd = placed.where(F.col("n") > CROWDED).select("id", "bits").distinct()
    return paired.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).union(_crowd_links(crowd, max_bits))


def near_duplicates(documents: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, text_hash, bits, component_id) per document; a group is named by its least ``doc_id``."""
    marked = saved(fingerprints(documents, words_per_shingle), "fingerprints")
    classes = marked.groupBy("bits").agg(F.min("doc_id").alias("id"))
    groups = connected_components(links(classes.where("id IS NOT NULL"), max_bits))
    named = classes.join(groups, classes["id"] == groups["node"], "left").select(
        "bits", F.coalesce("component", "id").alias("component_id"))
    return marked.join(named, "bits").select("doc_id", "text_hash", "bits", "component_id")


def without_copies(documents: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``documents`` with one row left of each near-duplicate group, that with the least ``doc_id``.

    All columns stay as they are. Rows without an id stay. Of rows that repeat both id and text one
    stays; other texts under the same id are judged by themselves.
    """
    groups = near_duplicates(documents, words_per_shingle, max_bits)
    copies = saved(groups.where("doc_id IS NOT NULL").groupBy("doc_id", "text_hash").agg(
        F.min("component_id").alias("component_id"), F.count(F.lit(1)).alias("n")).where(
        "doc_id != component_id OR n > 1"), "copies")
    same = (documents["doc_id"] == copies["doc_id"]) & (F.xxhash64(documents["text"]) == copies["text_hash"])
    repeated = documents.join(copies.where("doc_id = component_id"), same, "left_semi")
    return documents.join(copies, same, "left_anti").union(repeated.dropDuplicates(["doc_id", "text"]))
