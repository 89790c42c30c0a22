"""Near-duplicate documents by MinHash with tensored banding, every link confirmed on whole shingle sets.

Plain banding needs fresh minhashes for each of its tables. Tensored banding
takes two small collections of bands and keys one table by each pair of them:
20 bands of 4 minhashes key 100 tables of 8, which plain banding would fill
with 800 minhashes instead of 80. Two texts miss each other only if they differ
in every band of one collection. That happens to one pair in 800 at a
similarity of 0.85, and to one in 170 at 0.8. A text only has keys for
bands that another text shares.

Texts with equal shingle sets form one class first, so copies cost nothing
more. Only classes that share a table key are compared, and not all pairs of them:

1. In every table each class is compared with one pivot, the least class of its key.
2. Links form components. A key whose classes all lie in one component is done.
3. In the other keys, 64 times as many classes become pivots, and are compared
   with classes of other components, each pair under one key only. This goes on
   until no such key is left.

So two classes that share a key are either compared or already joined through
others. A group of many near copies costs little more than one comparison for
each. Before whole texts are compared, pairs are left out whose sizes rule a
link out, or whose minhashes disagree in more of 64 bits than a linked pair's
would in one of 10,000 cases. From the second round on, each open text also has
a sketch of 1,024 parities, which differ in no more places than two sets have
shingles apart. It rules out nearly all pairs just under the limit, and never a
link, so a crowd of such texts costs few comparisons of texts, though its sketches
are still compared pair by pair. Sets of over 2,048 shingles fill the sketch. Of
these, texts with too many shingles that no other open text has are left out.

Shingle sets are told apart by 64-bit hashes, of which two are expected to
collide among some six billion different texts.

Defined results: a text without words has an empty set and is linked with
nothing. Repeated rows are copies. Rows without an id take part in no link but
appear in the result, without a component and kept. Rows that share an id are
judged by their own texts. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.llm.components import connected_components
from riskfold.llm.storage import Batches, map_batches, saved
from riskfold.llm.wordcodes import mix

BANDS = 10  # in each of the two collections
ROWS = 4  # minhashes of a band
MORE_PIVOTS = 64  # times as many in each round
PARITIES = [f"parity{i}" for i in range(16)]  # columns of 64 bits each
LONG = 2048  # shingles; parities of larger sets hardly tell them apart
CHUNK = 1 << 14
MULTIPLIERS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64), 5) | np.uint64(1)


def shingles(text: bytes | None, width: int) -> set[bytes]:
    """Distinct runs of ``width`` words; fewer words make one shorter run. A-Z become lower case."""
    words = (text or b"").lower().split()
    if len(words) <= width:
        return {b" ".join(words)} if words else set()
    return set(map(b" ".join, zip(*(words[i:] for i in range(width)))))


def signature(hashes: np.ndarray) -> tuple[np.ndarray, int]:
    """Hash of each band of minhashes, one collection after the other, and a bit of each of 64 minhashes."""
    least = np.full(len(MULTIPLIERS), np.uint64(2**64 - 1))
    for at in range(0, len(hashes), CHUNK):  # bounds the memory of very long texts
        least = np.minimum(least, (hashes[at:at + CHUNK, None] * MULTIPLIERS).min(0))
    codes = np.arange(2 * BANDS, dtype=np.uint64)
    for column in least.reshape(-1, ROWS).T:
        codes = mix(codes ^ column, 1)
    bits = np.packbits((mix(least[:64], 2) & np.uint64(1)).astype(bool))
    return codes.view(np.int64), int(bits.view(np.int64)[0])


def _signatures(documents: DataFrame, width: int) -> DataFrame:
    """(doc_id, text_hash, n_shingles, set_hash, bands, bits) per document."""

    def of_batches(batches: Batches) -> Batches:
        for batch in batches:
            sizes, sets, keys, bits = [], [], [], []
            for text in batch.column("text"):
                found = shingles(text.as_py(), width)
                hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
                hashes.sort()
                sizes.append(len(found))
                sets.append(xxhash.xxh3_64_intdigest(hashes.tobytes()))
                codes, sketch = signature(hashes)
                keys.append(codes)
                bits.append(sketch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
                 pa.array(np.array(sets, np.uint64).view(np.int64)), pa.array(keys, pa.list_(pa.int64())),
                 pa.array(bits, pa.int64())],
                ["doc_id", "text_hash", "n_shingles", "set_hash", "bands", "bits"])

    return map_batches(
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text")),
        of_batches, "doc_id long, text_hash long, n_shingles long, set_hash long, bands array<long>, bits long")


def _placed(signatures: DataFrame) -> DataFrame:
    """(key, node, size, bits, n, pivot): every class under each table key that it shares with another one."""
    banded = signatures.select("node", F.explode("bands").alias("band"))
    common = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = banded.join(common, "band", "left_semi").groupBy("node").agg(F.collect_set("band").alias("shared"))
    tables = F.expr(f"""flatten(transform(array_intersect(slice(bands, 1, {BANDS}), shared), a -> transform(
        array_intersect(slice(bands, {BANDS + 1}, {BANDS}), shared), b -> xxhash64(a, b))))""")
    keyed = signatures.join(shared, "node").select(
        F.explode(tables).alias("key"), "node", F.col("n_shingles").cast("int").alias("size"), "bits")
    pivots = keyed.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("node", "size", "bits")).alias("pivot")).where("n > 1")
    return keyed.join(pivots, "key")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether the sizes and bits of two sets leave it possible that ``percent`` of their shingles are common."""
    share = (1 - percent / 100) / 2  # of bits that differ when that share of minhashes differs
    most = int(64 * share + 4 * (64 * share * (1 - share)) ** 0.5) + 1
    return F.expr(f"100 * least({a}.size, {b}.size) >= {percent} * greatest({a}.size, {b}.size) "
                  f"AND bit_count({a}.bits ^ {b}.bits) <= {most}")


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose whole shingle sets are similar enough."""

    def of_batches(batches: Batches) -> Batches:
        held, pivot = None, set()
        for batch in batches:
            a, b = batch.column("a"), batch.column("b")
            kept = []
            for row, (node, first, second) in enumerate(zip(a.to_pylist(), batch.column("first"), batch.column("second"))):
                if node != held:
                    held, pivot = node, shingles(first.as_py(), width)
                other = shingles(second.as_py(), width)
                common = len(pivot & other)
                if 100 * common >= percent * (len(pivot) + len(other) - common):
                    kept.append(row)
            yield pa.RecordBatch.from_arrays([a.take(pa.array(kept, pa.int64())), b.take(pa.array(kept, pa.int64()))], ["a", "b"])

    second = pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("second")), "b")
    both = second.join(texts.select(F.col("node").alias("a"), F.col("text").alias("first")), "a")
    return map_batches(both.select("a", "b", "first", "second"), of_batches, "a long, b long")


def parities(hashes: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each of 1,024 places.

    Shingles that two sets share cancel out, so these bits differ in at most as many places as the sets have
    shingles that only one of them has.
    """
    places = len(PARITIES) * 64
    odd = np.bincount((hashes % np.uint64(places)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _with_parities(texts: DataFrame, width: int) -> DataFrame:
    """(node, parity0, parity1, ...) per text."""

    def of_batches(batches: Batches) -> Batches:
        for batch in batches:
            rows = [parities(np.fromiter(map(xxhash.xxh64_intdigest, shingles(text.as_py(), width)), np.uint64))
                    for text in batch.column("text")]
            columns = np.array(rows, np.int64).reshape(-1, len(PARITIES)).T
            yield pa.RecordBatch.from_arrays([batch.column("node"), *map(pa.array, columns)], ["node", *PARITIES])

    return map_batches(texts, of_batches, ", ".join(f"{name} long" for name in ["node", *PARITIES]))


def _few_differences(a: str, b: str, percent: int) -> Column:
    """Whether the parities of two sets leave it possible that ``percent`` of their shingles are common. Loses no link."""
    differing = " + ".join(f"bit_count({a}.{name} ^ {b}.{name})" for name in PARITIES)
    return F.expr(f"{100 + percent}L * ({differing}) <= {100 - percent}L * ({a}.size + {b}.size)")


def _own_shingles(texts: DataFrame, width: int) -> DataFrame:
    """(node, own): how many shingles of a text no other one of ``texts`` has, where there are any."""

    def of_batches(batches: Batches) -> Batches:
        for batch in batches:
            for node, text in zip(batch.column("node").to_pylist(), batch.column("text")):
                hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles(text.as_py(), width)), np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(np.full(len(hashes), node, np.int64))], ["shingle", "node"])

    return map_batches(texts, of_batches, "shingle long, node long").groupBy("shingle").agg(
        F.count(F.lit(1)).alias("n"), F.min("node").alias("node")).where("n = 1").groupBy("node").agg(
        F.count(F.lit(1)).cast("int").alias("own"))


def _in_several_components(placed: DataFrame, groups: DataFrame) -> DataFrame:
    """``placed`` with each class's component, without keys that hold only one component."""
    known = placed.drop("component", "own").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_ = known.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return known.join(open_.select("key"), "key", "left_semi")


def _components(signatures: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """(node, component) of all classes that are linked with another one."""
    placed = saved(_placed(signatures), "minhash-tables")
    wanted = signatures.join(placed.select("node").distinct(), "node", "left_semi").select("node", "doc_id", "text_hash")
    texts = saved(documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text")).join(
        wanted, ["doc_id", "text_hash"]).groupBy("node").agg(F.first("text").alias("text")), "minhash-texts")

    pairs = placed.alias("own").where("node != pivot.node").where(_may_link("own", "pivot", percent)).select(
        F.col("pivot.node").alias("a"), F.col("node").alias("b")).distinct()
    links, reach = saved(_confirmed(pairs, texts, width, percent), "minhash-links"), 1
    while True:
        groups = connected_components(links)
        placed = saved(_in_several_components(placed.where(F.col("n") > reach), groups), "minhash-open-keys")
        if placed.isEmpty():
            return groups
        open_texts = texts.join(placed.select("node").distinct(), "node", "left_semi")
        long_texts = texts.join(placed.where(f"100 * size >= {percent * LONG}").select("node").distinct(), "node", "left_semi")
        placed = placed.drop("bands", *PARITIES).join(signatures.select("node", "bands"), "node").join(
            _with_parities(open_texts, width), "node").join(
            _own_shingles(long_texts, width), "node", "left").withColumn("own", F.expr(f"if(size >= {LONG}, coalesce(own, 0), 0)"))
        placed = saved(placed.where(f"100 * (size - own) >= {percent} * size"), "minhash-open-keys")
        # Nodes are hashes, so those below a share of all values are a fair draw of ``reach`` classes from each key.
        reach *= MORE_PIVOTS
        pivots = placed.where((F.col("node") / 2.0**64 + 0.5) * F.col("n") < reach)
        a, b = pivots.alias("a"), placed.alias("b")
        most = "least(a.size - a.own, b.size - b.own)"  # of shingles in common
        first = ", ".join(f"get(array_intersect(slice(a.bands, {i}, {BANDS}), slice(b.bands, {i}, {BANDS})), 0)"
                          for i in (1, BANDS + 1))
        pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.component") != F.col("b.component"))
                       & _few_differences("a", "b", percent) & _may_link("a", "b", percent)
                       & F.expr(f"100 * {most} >= {percent} * (a.size + b.size - {most})")
                       & F.expr(f"a.key = xxhash64({first})")).select(  # of all keys that both share, only the first counts
            F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()
        links = saved(groups.union(_confirmed(pairs, texts, width, percent)).toDF("a", "b"), "minhash-links")


def near_duplicates(documents: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) per document.

    Documents are linked if ``percent`` of all their shingles are common to both. A component is named by its
    least ``doc_id``, and only that document is kept.
    """
    marked = saved(_signatures(documents, words_per_shingle), "minhash-signatures")
    classes = marked.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy(F.col("set_hash").alias("node")).agg(
        F.min(F.struct("doc_id", "text_hash")).alias("one"), F.first("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands"), F.first("bits").alias("bits"))
    signatures = saved(classes.select("node", "one.*", "n_shingles", "bands", "bits"), "minhash-classes")
    groups = signatures.select("node", "doc_id").join(
        _components(signatures, documents, words_per_shingle, percent), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    names = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = groups.join(names, "component").select(F.col("node").alias("set_hash"), "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return marked.join(named, "set_hash", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
