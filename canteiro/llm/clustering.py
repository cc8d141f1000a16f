"""Group vectors around centroids, with bounds that spare most distances.

Each vector keeps its distance to every centroid, and the round in which that was last measured. All
earlier centroids are kept as well. In a later round a stored distance still bounds the present one: they
differ by no more than the centroid has moved in total since then, which is less than the sum of
its moves when it turns or comes back. Only centroids that these bounds cannot rule out are measured again, exactly.

Vectors, bounds and assignments of a round are written to the checkpoint folder together, so a round reads
one table and shuffles nothing but sums. The driver holds the centroids alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canteiro.llm.frames import saved
from canteiro.llm.vectors import squared_distances, usable, whole
from canteiro.sources.tables import read_table

#: Allowance for rounding in stored distances (32 bits).
SLACK = 1e-6
ROWS = 4096


def _matrix(column: pa.Array, kind: str, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def assign(x: np.ndarray, far: np.ndarray, seen: np.ndarray, cluster: np.ndarray, history: np.ndarray) -> tuple[np.ndarray, ...]:
    """Nearest centroid of each vector, its squared distance where measured (else -1), and new bounds.

    ``history`` holds the centroids of all rounds up to this one. ``far`` are distances to them, ``seen`` the rounds
    in which they were measured, ``cluster`` the last assignment, -1 for none. Ties go to the first centroid.
    """
    now, (n, k) = len(history) - 1, far.shape
    moved = np.sqrt(((history - history[-1]).astype(float) ** 2).sum(axis=2))  # from each round to this one
    drift = moved[seen, np.arange(k)]
    lower = far * (1 - SLACK) - drift - SLACK
    rows = np.arange(n)
    old = cluster >= 0
    upper = np.where(old, far[rows, cluster] * (1 + SLACK) + drift[rows, cluster] + SLACK, np.inf)
    lower[~old] = -np.inf
    lower[rows[old], cluster[old]] = np.inf
    far, seen, best = far.copy(), seen.copy(), np.full((n, k), np.iinfo(np.int64).max)

    def measure(i: np.ndarray, j: np.ndarray) -> None:
        for lo in range(0, len(i), 4 * ROWS):
            part = slice(lo, lo + 4 * ROWS)
            best[i[part], j[part]] = squared_distances(x[i[part]], history[-1][j[part]])
        far[i, j], seen[i, j] = np.sqrt(best[i, j]), now

    doubtful = np.flatnonzero(old & (lower.min(axis=1) <= upper))
    measure(doubtful, cluster[doubtful])
    upper[doubtful] = far[doubtful, cluster[doubtful]] * (1 + SLACK)
    measure(*np.nonzero(lower <= upper[:, None]))
    measured = best.min(axis=1, initial=np.iinfo(np.int64).max) < np.iinfo(np.int64).max
    nearest = np.where(measured, best.argmin(axis=1) if k else -1, cluster)
    return nearest, np.where(measured, best.min(axis=1), -1), far, seen


def _round(state: DataFrame, history: np.ndarray, final: bool, kind: str) -> DataFrame:
    _, k, width = history.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, ROWS):
                part = batch.slice(lo, ROWS)
                x = _matrix(part.column(1), "<i4", width)
                old = _matrix(part.column(2), "<f4", k), _matrix(part.column(3), "<u2", k), part.column(4).to_numpy()
                cluster, distance, far, seen = assign(x, *old, history)
                if final:
                    left = np.flatnonzero(distance < 0)
                    distance[left] = squared_distances(x[left], history[-1][cluster[left]])
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"]
                    )
                else:
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), part.column(1), _binary(far), _binary(seen), pa.array(cluster.astype(np.int32))],
                        ["id", "x", "far", "seen", "cluster"],
                    )

    out = "cluster int, distance bigint" if final else "x binary, far binary, seen binary, cluster int"
    return saved(state.mapInArrow(run, f"id {kind}, {out}"))


def _means(state: DataFrame, last: np.ndarray) -> np.ndarray:
    """The floored mean of each cluster's vectors; a cluster without any keeps its centroid."""
    k, width = last.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            cluster = batch.column(0).to_numpy()
            x = _matrix(batch.column(1), "<i4", width)
            counts += np.bincount(cluster, minlength=k)
            for j in np.unique(cluster):
                sums[j] += x[cluster == j].sum(axis=0, dtype=np.int64)
        there = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(counts[there]), pa.array(list(sums[there]), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    parts = state.select("cluster", "x").mapInArrow(run, "cluster bigint, n bigint, sums array<bigint>")
    totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[d]) for d in range(width)]).alias("sums"))
    means = last.copy()
    for cluster, n, sums in totals.collect():
        means[cluster] = [s // n for s in sums]
    return means


def cluster_vectors(
    vectors: DataFrame, k: int, rounds: int, width: int, scale: float, seed: int = 1, key: str = "vec_id", vector: str = "embedding"
) -> tuple[DataFrame, np.ndarray]:
    """The key, ``cluster`` and ``distance`` (squared) of every vector, and the centroids.

    Vectors of another width than ``width``, and those that are null or hold a null or non-finite component, are
    left out. Components become ``floor(scale * x)``, held within ``vectors.LARGEST``; all else is exact. The first centroids are the vectors whose seeded
    key has the smallest hash, fewer than ``k`` if there are no more. Vectors and keys may repeat. Without vectors
    the result is empty.
    """
    kind = vectors.schema[key].dataType.simpleString()
    good = vectors.where(usable(F.col(vector)) & (F.size(vector) == width)).select(F.col(key).alias("id"), whole(F.col(vector), scale).alias("x"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = good.orderBy(order.asc_nulls_last(), "x").limit(k).collect()
    history = np.array([row["x"] for row in first], np.int64).reshape(1, -1, width)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, k = batch.num_rows, history.shape[1]
            x = batch.column(1).flatten().to_numpy().astype("<i4").reshape(n, width)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _binary(x), _binary(np.zeros((n, k), "<f4")), _binary(np.zeros((n, k), "<u2")), pa.array(np.full(n, -1, np.int32))],
                ["id", "x", "far", "seen", "cluster"],
            )

    state = good.mapInArrow(begin, f"id {kind}, x binary, far binary, seen binary, cluster int")
    for _ in range(rounds if len(first) else 0):
        state = _round(state, history, False, kind)
        history = np.concatenate([history, _means(state, history[-1])[None]])
    return _round(state, history, True, kind).withColumnRenamed("id", key), history[-1]


def clustered_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings in 16 clusters, with the spread of each cluster and of the whole."""
    found, centroids = cluster_vectors(read_table(spark, sf_dir, "embeddings"), k=16, rounds=3, width=64, scale=64)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    names = spark.createDataFrame(list(enumerate(digests)), "cluster int, centroid_sha256 string")
    # One row per cluster from here on.
    spread = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    about = spread.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy())).join(F.broadcast(names), "cluster")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
