"""Link documents whose sets of word shingles have a Jaccard similarity of 0.75 or more.

Documents with equal sets are one class first, so copies cost nothing further. Classes meet in
tiles: those that share three min-hashes of one of 32 triples. Two sets at the threshold
share no tile with a probability of 3 in 100 million; more similar ones with less.

Within a tile, pairs are tested from cheap to exact. Sizes must be within the threshold of each
other. A 512-bit signature holds the parity of the shingles hashed to each bit, so the bits in
which two signatures differ bound the shingles not shared from below, and thereby the overlap from above.
Pairs that pass have their sorted shingle arrays intersected.

A tile is never expanded into all its pairs. First each member is tested against one central
member only; links found give components. Then only members outside their tile's main component are
tested against members of other components: pairs within a component could add nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canteiro.llm.components import components
from canteiro.llm.frames import documents, numbered, saved, unpacked
from canteiro.llm.words import hash_shingles, hash_words, mix

SHINGLE = 5
#: Similarity in percent from which two documents link.
PERCENT = 75
TRIPLES = 32
BITS = 512
_CELLS = BITS // 64
#: Ids of texts to compare that are sent to all tasks, at most: 8 bytes each. For more, the texts are dealt out.
SENT = 1_000_000


def _seeds(n: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64)).astype(np.uint32)


def _tiles(shingles: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """For each set, none of them empty, one key per triple of min-hashes."""
    top = (shingles >> np.uint64(32)).astype(np.uint32)
    keys = np.zeros((len(begins) - 1, TRIPLES), np.uint64)
    for k, seed in enumerate(_seeds(TRIPLES * 3)):
        low = np.minimum.reduceat((top ^ seed) * (seed | np.uint32(1)), begins[:-1])
        keys[:, k // 3] = mix(keys[:, k // 3] + low + np.uint64(k))
    return keys


def _signatures(shingles: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """For each set, 512 parity bits as 64-bit numbers."""
    out = np.zeros((len(begins) - 1, _CELLS), np.uint64)
    bit = np.uint64(1) << (shingles & np.uint64(63))
    cell = (shingles >> np.uint64(6)) & np.uint64(_CELLS - 1)
    for k in range(_CELLS):
        out[:, k] = np.bitwise_xor.reduceat(np.where(cell == k, bit, np.uint64(0)), begins[:-1])
    return out


def _lists(values: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(values.ravel().view(np.int64)), values.shape[1]).cast(pa.list_(pa.int64()))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo in range(0, batch.num_rows, 200):  # few texts at a time, as some are very long
            part = batch.slice(lo, 200)
            words, first, _ = hash_words(part.column(1))
            shingles, begins = hash_shingles(words, first, SHINGLE)
            size = np.diff(begins)
            full = np.flatnonzero(size)
            if not len(full):
                continue
            begins = np.append(begins[full], begins[-1])
            sums = [np.add.reduceat(mix(shingles + np.uint64(k)), begins[:-1]).view(np.int64) for k in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0).take(pa.array(full)),
                    pa.array(size[full].astype(np.int32)),
                    *map(pa.array, sums),
                    _lists(_tiles(shingles, begins)),
                    _lists(_signatures(shingles, begins)),
                ],
                ["row", "n", "sum1", "sum2", "tiles", "bits"],
            )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo in range(0, batch.num_rows, 200):
            part = batch.slice(lo, 200)
            words, first, _ = hash_words(part.column(1))
            shingles, begins = hash_shingles(words, first, SHINGLE)
            sets = [shingles[a:b].tobytes() for a, b in zip(begins, begins[1:])]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], ["node", "shingles"])


def _intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for x, y in zip(batch.column(2), batch.column(3)):
            a, b = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            if len(a) > len(b):
                a, b = b, a
            at = np.minimum(np.searchsorted(b, a), len(b) - 1)
            shared = int((b[at] == a).sum())
            linked.append(100 * shared >= PERCENT * (len(a) + len(b) - shared))
        yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))


def _may_link(a: str, b: str) -> Column:
    """Whether sizes and signatures of two classes allow a link.

    A link needs ``100 * shared >= PERCENT * union``. With ``d`` shingles not shared, that is
    ``d * (100 + PERCENT) <= (100 - PERCENT) * (size + size)``.
    """
    na, nb = F.col(f"{a}.n"), F.col(f"{b}.n")
    apart = sum((F.bit_count(F.col(f"{a}.bits")[k].bitwiseXOR(F.col(f"{b}.bits")[k])) for k in range(_CELLS)), F.lit(0))
    sizes = (na * 100 >= nb * PERCENT) & (nb * 100 >= na * PERCENT)
    return sizes & (apart * (100 + PERCENT) <= (na + nb) * (100 - PERCENT))


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose shingle sets are similar enough."""
    pairs = saved(pairs)
    needed = saved(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    if needed.count() <= SENT:  # the texts stay where they are
        needed = F.broadcast(needed)
    sets = saved(texts.join(needed, "node", "left_semi").mapInArrow(_shingle_sets, "node bigint, shingles binary"))
    return (
        pairs.join(sets.toDF("a", "x"), "a")
        .join(sets.toDF("b", "y"), "b")
        .select("a", "b", "x", "y")
        .mapInArrow(_intersect, "a bigint, b bigint")
    )


def similar_groups(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with ``n_shingles`` and ``component``, equal for all documents that links connect.

    Words are lower-cased in A-Z. A text with one to four words has its whole sequence as its only
    shingle. A null text, and one without words, has none and links with nothing; its component is its own.
    Rows may repeat. An empty table gives an empty one. Columns of the documents with these two names give way.
    """
    rows = numbered(docs)
    return unpacked(rows.join(_groups(rows, text), "row"), docs.columns, "n_shingles", "component")


def _groups(rows: DataFrame, text: str) -> DataFrame:
    """``row``, ``n_shingles`` and ``component`` of every row of numbered documents."""
    texts = rows.select(F.col("row").alias("node"), F.col("doc")[text].alias("text"))
    described = saved(texts.mapInArrow(_describe, "row bigint, n int, sum1 bigint, sum2 bigint, tiles array<bigint>, bits array<bigint>"))
    # Tiles and bits follow from the set, so grouping by them as well keeps the aggregate on plain numbers.
    classes = saved(described.groupBy("n", "sum1", "sum2", "tiles", "bits").agg(F.min("row").alias("node")))
    places = classes.select("node", F.explode("tiles").alias("tile"))
    shared = places.groupBy("tile").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    places = saved(places.join(shared, "tile"))
    # An original shares more tiles with its copies than they do with each other, so the member with
    # the largest tiles is the best head: it links with most others.
    central = places.join(places.groupBy("node").agg(F.sum("size").alias("weight")), "node")
    heads = central.groupBy("tile").agg(F.min_by("node", F.struct(-F.col("weight"), "node")).alias("head"))
    members = saved(places.select("tile", "node").join(heads, "tile"))
    facts = classes.select("node", F.struct("n", "bits").alias("facts"))

    def with_facts(pairs: DataFrame) -> DataFrame:
        return pairs.join(facts.toDF("a", "fa"), "a").join(facts.toDF("b", "fb"), "b").where(_may_link("fa", "fb")).select("a", "b")

    stars = members.where("node != head").select(F.least("head", "node").alias("a"), F.greatest("head", "node").alias("b")).distinct()
    links = saved(_links(with_facts(stars), texts))
    found = components(links)
    labelled = members.join(found, "node", "left").select("tile", "node", "head", F.coalesce("component", "node").alias("component"))
    mains = labelled.where("node = head").select("tile", F.col("component").alias("main"))
    mixed = labelled.groupBy("tile").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    open_ = saved(labelled.join(mixed.select("tile"), "tile").join(mains, "tile").join(facts, "node"))
    outside = open_.where("component != main").alias("o")
    other = open_.alias("m")
    rest = (
        outside.join(other, F.col("o.tile") == F.col("m.tile"))
        .where(F.col("o.component") != F.col("m.component"))
        .where(F.col("m.node") != F.col("m.head"))  # tested before
        .where((F.col("m.component") == F.col("m.main")) | (F.col("o.node") < F.col("m.node")))
        .where(_may_link("o.facts", "m.facts"))
        .select(F.least("o.node", "m.node").alias("a"), F.greatest("o.node", "m.node").alias("b"))
        .distinct()
    )
    groups = components(links.unionByName(_links(rest, texts)))
    by_class = classes.join(groups, "node", "left").select("n", "sum1", "sum2", F.coalesce("component", "node").alias("component"))
    by_row = described.select("row", "n", "sum1", "sum2").join(by_class, ["n", "sum1", "sum2"]).select("row", "n", "component")
    return (
        rows.select("row")
        .join(by_row, "row", "left")
        .select("row", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_shingles"), F.coalesce("component", "row").alias("component"))
    )


def one_per_group(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each group, the one with the smallest ``doc_id`` stays."""
    rows = numbered(docs)
    named = rows.select("row", "doc.doc_id").join(_groups(rows, "text"), "row")
    kept = named.groupBy("component").agg(F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("row"))
    return unpacked(rows.join(kept.select("row"), "row", "left_semi"), docs.columns)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size of every document's shingle set and the smallest id among the documents it is linked with."""
    rows = numbered(documents(spark, sf_dir).select("doc_id", "text"))
    grouped = saved(rows.select("row", "doc.doc_id").join(_groups(rows, "text"), "row").drop("row"))
    first = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(first, "component").select("doc_id", "n_shingles", "component_id")
