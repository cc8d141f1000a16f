"""Tokenise documents and pack them into training sequences of a fixed length.

Documents longer than a sequence are cut; nothing else is. Packing matches large items first:
no more than two pieces above a third of the capacity share a sequence, so the largest goes
with the largest that still fits. Smaller pieces then go, from large to small, where they leave
the least room.

The tokenizer splits at white space and between letters, digits and punctuation, so a document's
ids are those of its parts on end. A worker tokenises each distinct part once and keeps it.
Only the measures of pieces are packed, in groups of bounded size drawn at random; a group
wastes a sequence at most, which is nothing beside its thousands.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteiro.llm.frames import documents, saved, with_row
from canteiro.llm.words import hash_words, text_bytes

CAPACITY = 4096
END_OF_DOCUMENT = 1
#: Pieces packed by one task at a time.
GROUP = 100_000


class PartTokens:
    """Token ids of the distinct word parts that a worker has seen, in plain arrays in the order of their hashes."""

    #: Parts kept before the table starts anew; bounds it to about 20 MB.
    MOST = 500_000
    #: Parts tokenised at a time, as the tokenizer's own results are far larger than the ids.
    BATCH = 2_000

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core, and each thread takes memory of its own
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.clear()

    def clear(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, parts: Iterator[str]) -> None:
        """Add parts that are not known yet; ``hashes`` ascend."""
        sizes, ids = [], [self.ids]
        while raw := list(islice(parts, self.BATCH)):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(raw, add_special_tokens=False)]
            sizes.extend(map(len, found))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        sizes = np.array(sizes, np.int64)
        at = np.searchsorted(self.known, hashes)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.known = np.insert(self.known, at, hashes)
        self.ids = np.concatenate(ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts on end, and where each text's begin."""
        hashes, first, at = hash_words(texts, parts=True)
        if len(self.known) > self.MOST:
            self.clear()
        distinct, seen, codes = np.unique(hashes, return_index=True, return_inverse=True)
        new = np.flatnonzero(np.searchsorted(self.known, distinct) == np.searchsorted(self.known, distinct, "right"))
        if len(new):
            data, offsets = text_bytes(texts)
            seen = seen[new]  # where each part comes first
            # A part ends where the next begins, or its text; white space behind it is dropped.
            ends = np.minimum(np.append(at, len(data))[seen + 1], offsets[np.searchsorted(first, seen, "right")])
            self.learn(distinct[new], (data[a:b].tobytes().decode() for a, b in zip(at[seen].tolist(), ends.tolist())))
        place = np.searchsorted(self.known, distinct)[codes]
        lengths = self.sizes[place]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        taken = np.arange(ends[-1]) + np.repeat(self.starts[place] - ends[:-1], lengths)
        return self.ids[taken], ends[first]


@lru_cache(maxsize=1)
def _tokens(path: str) -> PartTokens:
    return PartTokens(path)


def tokenise(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The token ids of each document with an end mark, cut into pieces of ``capacity``.

    Columns: the key, ``piece`` (from 0), ``start`` (the document's ids before it), ``length``
    and ``ids``, unsigned 32-bit little-endian numbers. A null text counts as empty: its one id is
    the end mark. ``tokenizer`` is the file's path on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):  # few texts at a time, as some are very long
                part = batch.slice(lo, 500)
                ids, begins = _tokens(tokenizer).encode(part.column(1))
                whole = np.insert(ids, begins[1:], END_OF_DOCUMENT).astype("<u4")
                begins = begins + np.arange(len(begins))
                sizes = np.diff(begins)
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(sizes[doc] - start, capacity)
                offsets = np.append((begins[doc] + start) * 4, len(whole) * 4).astype(np.int32)
                data = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(offsets), pa.py_buffer(whole)])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), data],
                    ["key", "piece", "start", "length", "ids"],
                )

    kind = docs.schema[key].dataType.simpleString()
    return (
        docs.select(F.col(key), F.col(text))
        .mapInArrow(run, f"key {kind}, piece int, start bigint, length bigint, ids binary")
        .withColumnRenamed("key", key)
    )


def pack_sizes(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A bin number and an offset for every size, none of which is above ``capacity``.

    Sets of lengths are kept as the bits of one whole number, which makes "the largest length up
    to x" and "the smallest gap of x or more" single steps.
    """
    order = np.argsort(-sizes, kind="stable")
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    large = [i for i in order.tolist() if sizes[i] * 3 > capacity]
    size = sizes.tolist()
    waiting: dict[int, list[int]] = {}
    lengths = 0
    for i in large:
        waiting.setdefault(size[i], []).append(i)
        lengths |= 1 << size[i]
    gaps: dict[int, list[int]] = {}
    open_gaps, used = 0, 0

    def leave(number: int, gap: int) -> int:
        gaps.setdefault(gap, []).append(number)
        return open_gaps | 1 << gap

    def take(length: int) -> int:
        nonlocal lengths
        item = waiting[length].pop()
        if not waiting[length]:
            lengths &= ~(1 << length)
        return item

    while lengths:
        item = take(lengths.bit_length() - 1)
        gap = capacity - size[item]
        bins[item] = used
        if fitting := lengths & ((1 << gap + 1) - 1):
            other = take(fitting.bit_length() - 1)
            bins[other], offsets[other] = used, size[item]
            gap -= size[other]
        open_gaps = leave(used, gap)
        used += 1
    for item in order[len(large) :].tolist():
        if fitting := open_gaps >> size[item]:
            gap = (fitting & -fitting).bit_length() - 1 + size[item]
            number = gaps[gap].pop()
            if not gaps[gap]:
                open_gaps &= ~(1 << gap)
        else:
            gap, number, used = capacity, used, used + 1
        bins[item], offsets[item] = number, capacity - gap
        open_gaps = leave(number, gap - size[item])
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = CAPACITY, group: int = GROUP) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``: where each goes, without gaps from 0.

    ``length`` is from 0 to ``capacity``. Any other columns are kept; rows may repeat.
    """
    rows = saved(with_row(pieces, "_row"))
    groups = max(1, -(-rows.count() // group))

    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("_row")
        bins, offsets = pack_sizes(part["length"].to_numpy(), capacity)
        return pd.DataFrame({"_row": part["_row"], "sequence_id": part["_group"] * 2**32 + bins, "offset": offsets})

    placed = (
        rows.select("_row", "length", F.pmod(F.xxhash64("_row"), F.lit(groups)).alias("_group"))
        .groupBy("_group")
        .applyInPandas(run, "_row bigint, sequence_id bigint, offset bigint")
    )
    return rows.join(placed, "_row").drop("_row")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents with their token ids, as in ``tokenise``, and their place in a sequence."""
    return pack(tokenise(docs, tokenizer, capacity), capacity)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where the pieces of all documents go in sequences of 4096 tokens, with a checksum of their ids."""
    pieces = tokenise(documents(spark, sf_dir), tokenizer_file())
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
