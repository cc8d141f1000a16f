"""Fingerprints of texts that add up: a homomorphic hash of a text's passages.

A text is cut into paragraphs at line breaks, and these into short passages after words that a hash
picks, so a change moves no cut beyond its own place. Each passage hashes to a wide vector, and the fingerprint is the sum of
these vectors: four numbers of full width, modulo 2**64, tell whether texts are equal, and many small ones of +1 and -1
tell how alike they are. It does not depend on the order of paragraphs, and is the sum of their own
fingerprints, so paragraphs can be added to or taken from it without the rest of the text. The squared length of the difference of
two fingerprints estimates how many passages they do not share, which gives their likeness.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canteiro.llm.frames import documents, numbered, saved
from canteiro.llm.words import hash_words, mix

#: Numbers modulo 2**64 that tell different texts apart.
SUMS = 4
#: Numbers that add up to a likeness. No text has passages enough to overflow their 32 bits.
LANES = 128
#: One word in so many ends a passage.
PASSAGE = 4
#: Texts are compared along the order of their ids in ranges of about so many bytes, and in so many ranges at most:
#: one row a range is sent to all tasks. A range is read as a stream, so it may be of any size.
RANGE_BYTES = 16 << 20
MOST_RANGES = 65_536


def fingerprint(texts: pa.Array) -> np.ndarray:
    """One row per text: ``SUMS`` full-width numbers and ``LANES`` small ones, all modulo 2**64.
    Texts without words have zeros."""
    words, first, _, ends = hash_words(texts, exact=True)
    out = np.zeros((len(texts), SUMS + LANES), np.uint64)
    if not len(words):
        return out
    begins = np.zeros(len(words) + 1, bool)
    begins[1:] = ends | (mix(words) % np.uint64(PASSAGE) == 0)
    begins[first] = True
    at = np.flatnonzero(begins[:-1])
    within = np.arange(len(words)) - np.repeat(at, np.diff(np.append(at, len(words))))
    passages = np.add.reduceat(mix(words + within.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), at)
    owner = np.searchsorted(at, first)
    full = np.flatnonzero(np.diff(owner))
    for k in range(SUMS):
        out[full, k] = np.add.reduceat(mix(passages ^ np.uint64(0xD1B54A32D192ED03 * (k + 1) % 2**64)), owner[full])
    for k in range(LANES // 64):
        bits = np.unpackbits(mix(passages + np.uint64(k + 1)).view(np.uint8).reshape(-1, 8), axis=1)
        ones = np.add.reduceat(bits, owner[full], axis=0, dtype=np.uint32).astype(np.uint64)
        out[full, SUMS + 64 * k : SUMS + 64 * (k + 1)] = ones * np.uint64(2) - np.diff(owner)[full, None].astype(np.uint64)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """From 0 (no passage in common, as far as can be told) to 1 (equal), row by row."""

    def square(x: np.ndarray) -> np.ndarray:
        return (x[:, SUMS:].view(np.int64).astype(np.float64) ** 2).sum(axis=1)

    both = square(a) + square(b)
    alike = np.clip(1 - square(a - b) / np.maximum(both, 1), 0, 1)
    return np.where((a == b).all(axis=1), 1.0, np.minimum(alike, 1 - 1e-9))


def _hex(prints: np.ndarray) -> list[str]:
    return [a.tobytes().hex() + b.tobytes().hex() for a, b in zip(prints[:, :SUMS].astype("<u8"), prints[:, SUMS:].astype("<u4"))]


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and the fingerprint, as hexadecimal text, of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 200):
                part = batch.slice(lo, 200)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(_hex(fingerprint(part.column(1))))], ["key", "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"key {kind}, fingerprint string").withColumnRenamed("key", key)


def in_ranges(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Texts in partitions that hold ranges of the key, descending, each with the text that follows.

    Columns: ``key``, ``text``, ``range``, ``guest``. The last row of a range is a guest: a copy of the row that follows
    it in the next range, or, after the last range, of the first row of all. Null keys come last.
    Texts are shuffled once; the ranges are found on keys alone.
    """
    rows = numbered(docs).select(
        "row",
        F.coalesce(F.col("doc")[key].cast("bigint"), F.lit(-(2**63))).alias("at"),
        F.col("doc")[key].alias("key"),
        F.coalesce(F.col("doc")[text], F.lit("")).alias("text"),
    )
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    wanted = min(max(1, size // RANGE_BYTES), MOST_RANGES)
    parts = min(max(wanted, 64), 1024)
    known = rows.agg(F.percentile_approx("at", [k / parts for k in range(parts)], 10_000).alias("cuts"), F.max("at").alias("last")).first()
    cuts = sorted(set(known["cuts"] or [0]))
    steps = -(-wanted // len(cuts))
    # Between two quantiles, ranges are equally wide.
    place = F.greatest(F.size(F.filter(F.lit(cuts).cast("array<bigint>"), lambda c: c <= F.col("at"))), F.lit(1))
    low = F.element_at(F.lit(cuts).cast("array<bigint>"), place).cast("double")
    high = F.element_at(F.lit([*cuts[1:], (known["last"] or 0)]).cast("array<bigint>"), place).cast("double")
    step = F.floor(F.least((F.col("at").cast("double") - low) / (high - low + 1), F.lit(0.999999)) * steps)
    ranged = rows.withColumn("range", (place * steps + F.greatest(step, F.lit(0))).cast("bigint"))
    firsts = saved(ranged.groupBy("range").agg(F.max(F.struct("at", -F.col("row"))).alias("first")))
    by_range = Window.orderBy("range")  # one row per range
    guests = firsts.select(
        (-F.col("first.col2")).alias("row"),
        F.coalesce(F.lead("range").over(by_range), F.min("range").over(Window.partitionBy())).alias("visits"),
    )
    return (
        ranged.join(F.broadcast(guests), "row", "left")
        .withColumn("stay", F.explode(F.when(F.col("visits").isNull(), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))))
        .select("key", "text", F.when(F.col("stay"), F.col("visits")).otherwise(F.col("range")).alias("range"), F.col("stay").alias("guest"), "at", "row")
        .repartition(int(max(wanted, docs.sparkSession.sparkContext.defaultParallelism)), "range")
        .sortWithinPartitions("range", "guest", F.desc("at"), "row")
        .select("key", "text", "range", "guest")
    )


def compare_with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text's fingerprint beside those of an edit of it and of the next text.

    The next text is that of the next smaller key; after the smallest key comes the largest. The edit replaces the
    second half of a text by as much of the next one's beginning. Null texts count as empty; of rows
    with equal keys, the one read first comes first.
    """

    def compare(keys: list, texts: list[str], guests: list[bool]) -> pa.RecordBatch:
        own = [i for i, guest in enumerate(guests[:-1]) if not guest]
        edited = []
        for i in own:
            half = len(texts[i]) // 2
            edited.append(texts[i][: len(texts[i]) - half] + texts[i + 1][:half])
        prints = fingerprint(pa.array(texts, pa.large_string()))
        changed = fingerprint(pa.array(edited, pa.large_string()))
        mine, following = prints[own], prints[[i + 1 for i in own]]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([keys[i] for i in own], key_type),
                pa.array([len(texts[i]) for i in own], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                pa.array(_hex(mine), pa.string()),
                pa.array(_hex(changed), pa.string()),
                pa.array(likeness(mine, changed), pa.float64()),
                pa.array(likeness(mine, following), pa.float64()),
            ],
            ["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, texts, guests = [], [], []
        size = 0
        for batch in batches:
            for k, t, _, g in zip(*(c.to_pylist() for c in batch.columns)):
                keys.append(k), texts.append(t), guests.append(g)
                size += len(t)
                if size > 1 << 20 and len(keys) > 1:
                    yield compare(keys, texts, guests)
                    keys, texts, guests, size = keys[-1:], texts[-1:], guests[-1:], len(t)
        if len(keys) > 1:
            yield compare(keys, texts, guests)

    name = docs.schema[key].dataType.simpleString()
    key_type = {"bigint": pa.int64(), "int": pa.int32()}[name]
    return (
        in_ranges(docs, key, text)
        .mapInArrow(
            run,
            f"key {name}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
        )
        .withColumnRenamed("key", key)
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of an edit of each, and how alike neighbours are."""
    return compare_with_next(documents(spark, sf_dir))
