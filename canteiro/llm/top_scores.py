"""Exact top-k search by inner product, in three phases.

Candidates lie in blocks. First every block sends each query its few highest scores, without
ids; the k-th highest of all of them is a score that at least k candidates reach, so nothing below
it can be in the result. Then every block sends its entries at or above that cutoff, which are
few more than k over all blocks. Last, these are ranked exactly. Without the cutoff every block
would have to send k entries to every query.

Queries are in blocks as well. A pair of blocks is one small matrix product, so a task's memory
does not grow with the tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canteiro.llm.frames import saved, with_row
from canteiro.sources.tables import read_table

BLOCK = 4096
#: Stands for a null id while it is compared; nulls come last among ties.
NO_ID = 2**63 - 1


def quantise(vectors: DataFrame, vector: str, scale: float) -> DataFrame:
    """Each usable vector as 64-bit numbers ``floor(scale * x)``. Vectors that are null or hold
    a null or non-finite component are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            flat = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            wrong = np.concatenate([[0], np.cumsum(~np.isfinite(flat))])
            good = np.flatnonzero((wrong[offsets[1:]] == wrong[offsets[:-1]]) & lists.is_valid().to_numpy(zero_copy_only=False))
            whole = np.floor(scale * np.where(np.isfinite(flat), flat, 0)).astype("<i8")
            data = pa.array([whole[offsets[i] : offsets[i + 1]].tobytes() for i in good], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(k).take(pa.array(good)) for k in (0, 1)] + [data], ["row", "id", "vector"])

    return vectors.mapInArrow(run, "row bigint, id bigint, vector binary")


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v) // 8] = np.frombuffer(v, "<i8")
    return out


def _scores(queries: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple[slice, np.ndarray]]:
    """Exact scores of up to 512 queries at a time; a query's own row scores lowest of all."""
    width = max(max(map(len, queries["vector"])), max(map(len, rows["vector"]))) // 8
    a, b = _matrix(queries["vector"], width), _matrix(rows["vector"], width)
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(width, 1)
    if largest < 2**53:  # floating-point sums of whole numbers are exact up to here
        kind = np.float32 if largest < 2**24 else np.float64
        a, b = a.astype(kind), b.astype(kind)
    place = pd.Series(np.arange(len(rows)), rows["row"].to_numpy())
    own = place.reindex(queries["row"]).to_numpy()
    lowest = np.iinfo(np.int64).min if a.dtype == np.int64 else -np.inf
    for lo in range(0, len(a), 512):
        part = slice(lo, lo + 512)
        out = a[part] @ b.T
        mine = np.flatnonzero(~np.isnan(own[part]))
        out[mine, own[part][mine].astype(int)] = lowest
        yield part, out


def top_scores(
    vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding", scale: float = 64, block: int = BLOCK
) -> DataFrame:
    """For each row that is a query, the ``k`` other rows with the highest inner product.

    Columns: ``query_id``, ``rank`` from 1, the key and ``score``. Ties go to the smaller key. Fewer rows
    than ``k`` are all listed. Rows may repeat: a repeated query is answered each time, and its copy is one of its candidates.
    """
    rows = with_row(vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector)))
    whole = saved(quantise(rows.select("row", "id", vector), vector, scale))
    asked = whole.withColumnRenamed("id", key).where(is_query).toDF("row", "id", "vector")
    blocks, sides = (max(1, -(-frame.count() // block)) for frame in (whole, asked))

    def spread(frame: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return frame.withColumns(
            {own: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int"), other: F.explode(F.sequence(F.lit(0), F.lit(m - 1)))}
        )

    def pairs(queries: DataFrame, run, schema: str) -> DataFrame:
        left = spread(queries, "side", sides, "block", blocks).groupBy("side", "block")
        right = spread(whole, "block", blocks, "side", sides).groupBy("side", "block")
        return left.cogroup(right).applyInPandas(run, schema)

    few = -(-k // blocks) + 2

    def best(queries: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(others):
            n = min(few, k, len(others))
            for part, scores in _scores(queries, others):
                top = np.partition(scores, -n, axis=1)[:, -n:]
                rows = np.repeat(queries["row"].to_numpy()[part], n)
                flat = top.ravel()
                there = flat > (np.iinfo(np.int64).min if flat.dtype == np.int64 else -np.inf)
                found.append(pd.DataFrame({"row": rows[there], "score": flat[there].astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"row": [], "score": []}).astype(np.int64)

    scored = Window.partitionBy("row").orderBy(F.desc("score"))
    cutoffs = (
        pairs(asked, best, "row bigint, score bigint")
        .withColumn("place", F.row_number().over(scored))
        .where(F.col("place") == k)
        .select("row", F.col("score").alias("cutoff"))
    )

    def reaching(queries: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(others):
            others = others.assign(id=others["id"].fillna(NO_ID).astype(np.int64)).sort_values(["id", "row"])
            cutoff = queries["cutoff"].to_numpy()
            for part, scores in _scores(queries, others):
                lowest = np.iinfo(np.int64).min if scores.dtype == np.int64 else -np.inf
                enough = (scores >= cutoff[part][:, None]) & (scores > lowest)
                for i in np.flatnonzero(enough.sum(axis=1) > k):  # ties: no block needs to send over k
                    at = np.flatnonzero(enough[i])
                    enough[i, at[np.argsort(-scores[i, at], kind="stable")[k:]]] = False
                q, c = np.nonzero(enough)
                asking = queries.iloc[part]
                found.append(
                    pd.DataFrame({"row": asking["row"].to_numpy()[q], "query_id": asking["id"].to_numpy()[q], "id": others["id"].to_numpy()[c], "score": scores[q, c].astype(np.int64)})
                )
        return pd.concat(found) if found else pd.DataFrame({c: [] for c in ("row", "query_id", "id", "score")}).astype(np.int64)

    bounded = asked.join(cutoffs, "row", "left").fillna(-(2**63) + 1, ["cutoff"]).toDF("row", "id", "vector", "cutoff")  # fewer than k others: all count
    ranked = Window.partitionBy("row").orderBy(F.desc("score"), "id")
    return (
        pairs(bounded, reaching, "row bigint, query_id bigint, id bigint, score bigint")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.nullif("id", F.lit(NO_ID)).alias(key), "score")
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best partners of every embedding whose id is divisible by 20."""
    return top_scores(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)
