"""Mine hard negatives: rows of another label that score almost as high as an anchor's positives.

Candidates lie in blocks, and each block is searched through a cover tree. All vectors of a block get one more
component that brings them to the same length, so the highest inner product belongs to the smallest angle. A
node of the tree is a vector with the widest angle to any row below it, which bounds the scores of all of them from above
and below. Level by level, nodes outside an anchor's window of scores are skipped with all that lies
below them. So are nodes that cannot hold a better row than the best ones met so far. The rows that remain are scored exactly.

The first search finds the positives, the second looks between a share of each positive's score and the score itself. An
anchor goes through a block once, with the windows of all its positives.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canteiro.llm.frames import saved, with_row
from canteiro.llm.vectors import usable, whole
from canteiro.sources.tables import read_table

#: Rows of a block: the least, and the most that a task holds.
BLOCK = (4096, 65_536)
#: Anchors that meet a block at a time.
SIDE = 4096
#: Scores that are held at a time.
CELLS = 2**19
#: Nodes of so many rows or fewer are not divided further, but into single rows.
FEW = 32
#: Each level of the tree covers this share of the angle of the one above.
SHRINK = 0.7
#: Allowance for rounding in angles.
SLACK = 1e-6


class CoverTree:
    """A cover tree over rows of equal length. Levels run from the roots down.

    ``levels`` holds, for each level, the nodes' centres (row numbers), the widest angle to a row below each, their parents'
    places in the level above, and whether each is a single row. Every row ends as one. The tree has a root for each of the ``groups`` of
    rows that it is given.
    """

    def __init__(self, unit: np.ndarray, groups: list[np.ndarray]):
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        nodes, radius = [(rows, self._widest(unit[rows] @ unit[rows[0]]), at) for at, rows in enumerate(groups)], np.pi
        while nodes:
            single = np.array([len(rows) == 1 for rows, _, _ in nodes])
            self.levels.append((np.array([n[0][0] for n in nodes]), np.array([n[1] for n in nodes]), np.array([n[2] for n in nodes]), single))
            radius = min(radius, max(angle for _, angle, _ in nodes)) * SHRINK
            above, nodes = nodes, []
            for at in np.flatnonzero(~single):
                rows, angle, _ = above[at]
                if len(rows) <= FEW or angle < 1e-7:  # few rows, or equal ones
                    nodes += [(rows[i : i + 1], 0.0, at) for i in range(len(rows))]
                    continue
                x = unit[rows]
                while len(rows):
                    cosines = x @ x[0]
                    near = cosines >= np.cos(radius)
                    near[0] = True
                    nodes.append((rows[near], self._widest(cosines[near]), at))
                    rows, x = rows[~near], x[~near]

    @staticmethod
    def _widest(cosines: np.ndarray) -> float:
        return float(np.arccos(min(max(cosines.min(), -1), 1)))

    def search(
        self, x: np.ndarray, queries: np.ndarray, length: np.ndarray, windows: tuple[np.ndarray, np.ndarray, np.ndarray], k: int,
        roots: np.ndarray, counts: Callable[[np.ndarray], np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Queries, rows and scores of all rows that can be among the ``k`` best within some window of a query.

        ``length`` is the product of a query's length and the rows' common one. ``windows`` has the lowest start of each query's windows and
        the lowest and the highest of their ends. ``roots`` tells which roots are open to each query, ``counts`` which of some
        rows count for each.
        """
        low, end, high = (w[:, None] for w in windows)
        length = length[:, None]
        inside, found = roots, []
        for centres, widest, parents, single in self.levels:
            some = np.flatnonzero(inside.any(axis=0)[parents])  # the others' parents are out for all queries
            centres, widest, single, inside = centres[some], widest[some], single[some], inside[:, parents[some]]
            scores = queries @ x[centres].T
            valid = inside & counts(centres)
            if len(some) >= k:
                # Each window that starts below the k-th best of these rows holds all k of them.
                low = np.maximum(low, np.partition(np.where(valid & (scores <= end), scores, -(2**62)), -k, axis=1)[:, [-k]])
            i, j = np.nonzero(valid & single & (scores >= low) & (scores <= high))
            found.append((i, centres[j], scores[i, j]))
            # cos(a - w) and cos(a + w) from the cosines and sines of both, as angles themselves take longer.
            cosine = np.clip(scores[:, ~single] / np.maximum(length, 1e-9), -1, 1)
            wide = np.minimum(widest[~single] + SLACK, np.pi)
            along, across = cosine * np.cos(wide), np.sqrt(1 - cosine**2) * np.sin(wide)
            best = np.where(cosine >= np.cos(wide), 1, along + across)
            worst = np.where(cosine <= -np.cos(wide), -1, along - across)
            slack = SLACK * length + SLACK
            below = np.zeros((len(queries), len(parents)), bool)
            below[:, some[~single]] = inside[:, ~single] & (length * best + slack >= low) & (length * worst - slack <= high)
            inside = below
        query, row, score = map(np.concatenate, zip(*found))
        left = score >= low[query, 0]
        return query[left], row[left], score[left]


def best_in_windows(queries: pd.DataFrame, rows: pd.DataFrame, k: int, same: bool) -> pd.DataFrame:
    """The ``k`` best rows of one block within each window of scores of each query.

    Queries have ``row``, ``label``, ``x``, and ``low`` and ``high``, lists with an entry for each window; rows have ``row``, ``id``, ``label`` and ``x``.
    With ``same``, only other rows of the query's label count, else only rows of other labels. Ties go to the smaller id.
    """
    if not len(queries) or not len(rows):
        return pd.DataFrame({c: np.zeros(0, np.int64) for c in ("query", "window", "row", "id", "score")})
    width = max(max(map(len, queries["x"])), max(map(len, rows["x"])), 1)

    def matrix(vectors: pd.Series) -> np.ndarray:
        out = np.zeros((len(vectors), width), np.int64)
        for i, v in enumerate(vectors):
            out[i, : len(v)] = v
        return out

    rows = rows.sort_values(["id", "row"], ignore_index=True)
    x = matrix(rows["x"])
    # Of equal rows, no query can take more than the first few: k, and one that may be the query itself.
    _, group = np.unique(np.column_stack([x, rows["label"]]), axis=0, return_inverse=True)
    few = pd.Series(group.ravel()).groupby(group.ravel()).cumcount().to_numpy() <= k
    rows, x = rows[few].reset_index(drop=True), x[few]
    queries = queries.sort_values("label", ignore_index=True)  # so that queries searched together share their roots
    q = matrix(queries["x"])
    size = np.sqrt((x.astype(float) ** 2).sum(axis=1))
    longest = max(size.max(), 1e-9)
    unit = np.column_stack([x, np.sqrt(np.maximum(longest**2 - size**2, 0))]) / longest
    unit /= np.sqrt((unit**2).sum(axis=1))[:, None]
    exact = float(np.abs(x).max(initial=0)) * float(np.abs(q).max(initial=0)) * width < 2**53
    if exact:  # sums of whole floating-point numbers are exact up to here
        x, q = x.astype(float), q.astype(float)
    length = np.sqrt((q.astype(float) ** 2).sum(axis=1)) * longest
    label, asked, ids = rows["label"].to_numpy(), queries["label"].to_numpy(), rows["id"].to_numpy()
    place, own = rows["row"].to_numpy(), queries["row"].to_numpy()
    # A root for each label spares a query all rows whose label does not count. Labels of few rows share one.
    by_label = rows.groupby("label")["label"]
    root = np.where(by_label.transform("size") > FEW, by_label.ngroup(), -1)
    groups = list(pd.Series(root).groupby(root).indices.values())
    tree = CoverTree(unit, groups)
    firsts = np.array([g[0] for g in groups])
    windows = pd.DataFrame({"query": np.repeat(np.arange(len(q)), queries["low"].map(len)), "low": np.concatenate(queries["low"]), "high": np.concatenate(queries["high"])})
    windows["window"] = windows.groupby("query").cumcount()
    by_query = windows.groupby("query")
    outer = by_query["low"].min().to_numpy(), by_query["high"].min().to_numpy(), by_query["high"].max().to_numpy()
    found = []
    step = max(CELLS // len(x), 1)
    for lo in range(0, len(q), step):
        part = slice(lo, lo + step)

        def counts(some: np.ndarray) -> np.ndarray:
            alike = label[some] == asked[part, None]
            return alike & (place[some] != own[part, None]) if same else ~alike

        query, row, score = tree.search(
            x, q[part], length[part], tuple(w[part] for w in outer), k, (root[firsts] < 0) | ((label[firsts] == asked[part, None]) == same), counts
        )
        hits = pd.DataFrame({"query": query + lo, "place": row, "score": score}).merge(windows, on="query")
        hits = hits[(hits["score"] >= hits["low"]) & (hits["score"] <= hits["high"])]
        hits = hits.sort_values(["query", "window", "score", "place"], ascending=[True, True, False, True])  # rows are in order of their ids
        found.append(hits[hits.groupby(["query", "window"]).cumcount() < k])
    hits = pd.concat(found)
    return pd.DataFrame(
        {"query": own[hits["query"]], "window": hits["window"].to_numpy(), "row": place[hits["place"]], "id": ids[hits["place"]], "score": hits["score"].to_numpy(np.int64)}
    )


def _search(queries: DataFrame, rows: DataFrame, k: int, same: bool) -> DataFrame:
    """``query``, ``window``, ``row``, ``id``, ``score`` and ``rank`` of the ``k`` best rows within each window of each query."""
    n = rows.count()
    size = min(max(BLOCK[0], n // 64), BLOCK[1])
    blocks, sides = max(1, -(-n // size)), max(1, -(-queries.count() // SIDE))

    def spread(frame: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return frame.withColumns({own: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int"), other: F.explode(F.sequence(F.lit(0), F.lit(m - 1)))})

    left = spread(queries, "side", sides, "block", blocks).groupBy("side", "block")
    right = spread(rows, "block", blocks, "side", sides).groupBy("side", "block")
    found = left.cogroup(right).applyInPandas(
        lambda q, r: best_in_windows(q, r, k, same), "query bigint, window bigint, row bigint, id bigint, score bigint"
    )
    best = Window.partitionBy("query", "window").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, label: Column, positives: int = 5, negatives: int = 5, least: int = 80,
    scale: float = 256, key: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """For each anchor and each of its best ``positives`` other rows of the same label, up to ``negatives`` rows of another
    label whose score is between ``least`` percent of the positive's and the positive's own.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``. Scores are inner products of
    ``floor(scale * x)``, held within ``vectors.LARGEST``; higher ones come first, ties by key. A row without a key, a label or a usable vector takes no part; a
    shorter vector counts as filled up with zeros. Rows may repeat and then count each time. Positives with a
    negative score have no window, so no rows.
    """
    known = with_row(
        rows.select(F.col(key).cast("bigint").alias("id"), label.cast("bigint").alias("label"), F.col(vector).alias("x"), is_anchor.alias("anchor"))
    )
    whole_rows = saved(
        known.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("x"))).withColumn("x", whole(F.col("x"), scale))
    )
    candidates = whole_rows.select("row", "id", "label", "x")
    # New names, since grouping two frames together needs columns of their own.
    anchors = whole_rows.where("anchor").select("row", "id", "label", "x").toDF("row", "id", "label", "x")
    any_score = {"low": F.array(F.lit(-(2**62))), "high": F.array(F.lit(2**62))}
    near = saved(
        _search(anchors.withColumns(any_score), candidates, positives, True)
        .where("score >= 0")
        .select(F.col("query").alias("row"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), "rank")
    )
    # The least whole number with least * positive <= 100 * low, without a product that could overflow.
    low = F.expr(f"{least} * (positive_score div 100) + ({least} * (positive_score % 100) + 99) div 100")
    # An anchor meets each block once, with the windows of all its positives.
    windows = near.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("rank", low.alias("low"), F.col("positive_score").alias("high")))).alias("w"))
    asked = anchors.join(windows, "row").select("row", "label", "x", F.col("w.low").alias("low"), F.col("w.high").alias("high"))
    found = _search(saved(asked), candidates, negatives, False).select(
        F.col("query").alias("row"), (F.col("window") + 1).alias("of"), F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    pairs = near.withColumnRenamed("rank", "of").join(anchors.select("row", F.col("id").alias("anchor_id")), "row")
    return pairs.join(found, ["row", "of"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mined_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every embedding whose id is divisible by 100.

    Every seventh row has moved to the next label, as wrong labels would.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0, moved)
