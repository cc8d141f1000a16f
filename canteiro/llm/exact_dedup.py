"""Find texts that are identical and keep one row of each.

Texts are compared by digest. Counting them all by shuffle would send every copy of a common text, such as an
empty page or an error message, to one task. So frequent digests are found first, with the counters of Misra
and Gries (``freqItems``): a digest that more than a given share of the rows has is never missed, and no more
than the inverse of that share are reported. Their exact counts and the rows that stay are worked out with
a map-side sum and broadcast, and their copies are settled where they are read. All other digests go through
an ordinary shuffle, where none can be hot.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canteiro.llm.frames import documents, numbered, saved, unpacked

#: A text that a larger share of the rows has counts as frequent. At most 1 / SUPPORT digests are broadcast.
SUPPORT = 0.001


def _digest(text: Column, normalise: Callable[[Column], Column] | None) -> Column:
    text = F.coalesce(text, F.lit(""))
    return F.sha2(normalise(text) if normalise else text, 256)


def _settled(rows: DataFrame, key: str, digest: Column) -> tuple[DataFrame, DataFrame]:
    """The groups of frequent texts (``digest``, ``group_size``, ``stays``), and ``row``, ``key``, ``digest``,
    ``group_size`` and ``stays`` of every other row."""
    digests = saved(rows.select("row", F.col("doc")[key].alias("key"), digest.alias("digest")))
    found = digests.freqItems(["digest"], SUPPORT).select(F.explode("digest_freqItems").alias("digest"))
    stays = F.max(F.struct("key", "row"))
    frequent = saved(
        digests.join(F.broadcast(found), "digest")
        .groupBy("digest")
        .agg(F.count(F.lit(1)).alias("group_size"), stays.alias("stays"))
        .where("group_size > 1")
    )
    same = Window.partitionBy("digest")
    others = digests.join(F.broadcast(frequent.select("digest")), "digest", "left_anti").withColumns(
        {"group_size": F.count(F.lit(1)).over(same), "stays": stays.over(same)}
    )
    return frequent, digests.join(F.broadcast(frequent), "digest").unionByName(others)


def identical_texts(
    docs: DataFrame, key: str = "doc_id", text: str = "text", normalise: Callable[[Column], Column] | None = None
) -> DataFrame:
    """One row per document: its key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep_id`` is the largest key among the documents of the same text; that document stays. Texts are the same if
    they are identical once ``normalise`` has been applied; null counts as empty. A null key is smaller than any other. Of
    repeated rows one stays. An empty table gives an empty one.
    """
    _, settled = _settled(numbered(docs.select(key, text)), key, _digest(F.col("doc")[text], normalise))
    return settled.select(
        F.col("key").alias(key),
        F.col("stays.key").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("stays.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def distinct_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", normalise: Callable[[Column], Column] | None = None
) -> DataFrame:
    """The documents without those that ``identical_texts`` drops.

    Copies of frequent texts go as they are read; only what is left meets the list of other copies.
    """
    rows = numbered(docs)
    digest = _digest(F.col("doc")[text], normalise)
    frequent, settled = _settled(rows, key, digest)
    first = rows.withColumn("digest", digest).join(F.broadcast(frequent), "digest", "left")
    left = first.where(F.col("stays").isNull() | (F.col("row") == F.col("stays.row"))).select("row", "doc")
    copies = settled.where(F.col("row") != F.col("stays.row")).join(F.broadcast(frequent.select("digest")), "digest", "left_anti")
    return unpacked(left.join(copies.select("row"), "row", "left_anti"), docs.columns)


def copies_per_document(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the one of its identical copies that stays, and how many there are."""
    return identical_texts(documents(spark, sf_dir))
