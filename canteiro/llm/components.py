"""Connected components of a link table, with Spark joins on narrow rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canteiro.llm.frames import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (one of its nodes) for every node of ``links`` (``a``, ``b``: bigint).

    Each round, every node takes over to one neighbour or stays, and links between nodes that took
    over to the same one go. Odd rounds choose the smallest id, which folds a star of any size at
    once; even rounds choose by a hash that changes, which halves chains.
    """
    links = saved(links.where("a != b").select("a", "b").distinct())
    labels, turn = links.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0), 0
    while not links.isEmpty():
        turn += 1
        both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("link"))
        both = both.select("link.a", "link.b")
        rank, own = (F.col(c) if turn % 3 else F.xxhash64(c, F.lit(turn)) for c in ("b", "a"))
        best = both.groupBy("a").agg(F.min(rank).alias("rank"), F.min_by("b", rank).alias("b"))
        moves = saved(best.select(F.col("a").alias("node"), F.when(F.col("rank") < own, F.col("b")).otherwise(F.col("a")).alias("to")))
        if turn == 1:
            labels = moves.toDF("node", "component")
        else:  # only nodes with links left move on
            labels = labels.join(moves.toDF("component", "to"), "component", "left").select(
                "node", F.coalesce("to", "component").alias("component")
            )
        links = saved(
            links.join(moves.toDF("a", "x"), "a")
            .join(moves.toDF("b", "y"), "b")
            .where("x != y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
    return saved(labels)
