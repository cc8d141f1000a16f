"""Exact copies, clusters and hard negatives against plain versions of the same rules, on small
random tables with odd rows among them. All texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from canteiro.llm import clustering, exact_dedup, hard_negatives

ODD = [None, [float("nan")] * 64, [1.0] * 63 + [None], [float("inf")] + [0.0] * 63, []]


def test_identical_texts(spark, tmp_path):
    rng = random.Random(1)
    texts = [None, "", " ", "a", "A"] + [f"text {rng.randint(0, 40)}" for _ in range(300)] + ["common"] * 400
    rng.shuffle(texts)
    rows = [(i * 7 % 1009, t, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    groups = {}
    for i, t, _ in rows:
        groups.setdefault(t or "", []).append(i)
    want = {(i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t, _ in rows}
    found = exact_dedup.copies_per_document(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(rows)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = exact_dedup.distinct_documents(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(max(g) for g in groups.values())
    folded = exact_dedup.distinct_documents(docs, normalise=lambda t: F.lower(F.trim(t)))
    assert folded.count() == len({(t or "").strip().lower() for t in texts})


def test_repeated_rows_and_empty_tables_of_texts(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, None), (None, None)], "doc_id long, text string").coalesce(1)
    found = exact_dedup.identical_texts(docs)
    assert sorted((r.keep_id or 0, r.group_size) for r in found.collect()) == [(0, 2)] * 2 + [(1, 3)] * 3
    assert found.where("kept").count() == exact_dedup.distinct_documents(docs).count() == 2
    assert exact_dedup.identical_texts(docs.limit(0)).count() == exact_dedup.distinct_documents(docs.limit(0)).count() == 0


def vectors(n, seed):
    """Vectors around a few centres, with repeated ones."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 64))
    out = [[float(x) for x in (centres[i % 6] + rng.normal(scale=0.4, size=64)).astype(np.float32)] for i in range(n)]
    return out[: n - 40] + [out[3]] * 40


def test_clusters_match_plain_rounds(spark, tmp_path):
    given = list(enumerate(vectors(700, 1) + ODD))
    table = [(i, v, "x") for i, v in given]
    spark.createDataFrame(table, "vec_id long, embedding array<float>, cluster string").repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    x = {i: np.floor(64 * np.array(v)).astype(int) for i, v in given[:700]}
    order = sorted(x, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]
    centroids = [x[i] for i in order]

    def nearest():
        return {i: min((int(((v - c) ** 2).sum()), j) for j, c in enumerate(centroids)) for i, v in x.items()}

    for _ in range(3):
        near = nearest()
        for j in range(16):
            own = [x[i] for i in x if near[i][1] == j]
            centroids[j] = np.sum(own, axis=0) // len(own) if own else centroids[j]
    near = nearest()
    inertia = {j: sum(d for d, k in near.values() if k == j) for j in range(16)}
    want = {(i, j, d, inertia[j], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[j])).encode()).hexdigest()) for i, (d, j) in near.items()}
    found = clustering.clustered_embeddings(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(x)


def test_bounds_spare_distances_and_survive_a_return():
    rng = np.random.default_rng(2)
    x = rng.integers(-50, 50, (300, 8)) + np.repeat(np.arange(3) * 400, 100)[:, None]
    start = np.array([[0] * 8, [400] * 8, [800] * 8])
    history = np.array([start, start + 30, start])  # the centroids return
    state = np.zeros((300, 3), np.float32), np.zeros((300, 3), np.uint16), np.full(300, -1)
    for t in range(3):
        cluster, distance, far, seen = clustering.assign(x, *state, history[: t + 1])
        assert (cluster == np.repeat([0, 1, 2], 100)).all()
        assert (distance >= 0).all() == (t == 0)  # later rounds measure nothing
        state = far, seen, cluster


def test_few_and_no_vectors(spark):
    rows = spark.createDataFrame([(1, [0.5, 1.0]), (2, [3.0, -1e300]), (2, None)], "vec_id long, embedding array<double>")
    found, centroids = clustering.cluster_vectors(rows, k=16, rounds=2, width=2, scale=64)
    assert found.count() == len(centroids) == 2 and all(r.distance == 0 for r in found.collect())
    assert clustering.cluster_vectors(rows.limit(0), k=16, rounds=2, width=2, scale=64)[0].count() == 0
    assert hard_negatives.hard_negatives(rows.withColumn("label", F.lit(1)).limit(0), F.lit(True), F.col("label")).count() == 0


@pytest.mark.parametrize("scale", [1, 2**16])  # scores within and beyond exact floating-point sums
def test_hard_negatives_match_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "BLOCK", (200, 65_536))
    monkeypatch.setattr(hard_negatives, "SIDE", 16)
    given = [(i, [x * scale for x in v], i % 3 if i % 11 else None) for i, v in enumerate(vectors(500, 3))]
    odd = [(1000 + i, v, 1) for i, v in enumerate(ODD[:4])]
    rows = spark.createDataFrame(given + odd, "vec_id long, embedding array<double>, label int").coalesce(2)
    x = {i: np.floor(256 * np.array(v)).astype(int) for i, v, label in given if label is not None}
    label = {i: n for i, _, n in given}
    want = set()
    for a in (i for i in x if i % 20 == 0):
        scores = sorted((-int(x[a] @ v), i) for i, v in x.items() if i != a)
        for p, i in [s for s in scores if label[s[1]] == label[a]][:5]:
            fits = [s for s in scores if label[s[1]] != label[a] and 80 * -p <= 100 * -s[0] <= 100 * -p]
            want |= {(a, i, k + 1, n, -p, -s) for k, (s, n) in enumerate(fits[:5])}
    found = hard_negatives.hard_negatives(rows, F.col("vec_id") % 20 == 0, F.col("label")).collect()
    assert want and {tuple(r) for r in found} == want and len(found) == len(want)


def test_hard_negatives_count_repeated_rows_each_time(spark):
    given = [(i % 30 if i % 13 else None, v, i % 4 if i % 11 else None) for i, v in enumerate(vectors(150, 5))]
    rows = spark.createDataFrame(given, "vec_id long, embedding array<double>, label int").coalesce(1)
    x = [(i, np.floor(256 * np.array(v)).astype(int), n) for i, v, n in given if i is not None and n is not None]
    want = []
    for a, (i, v, n) in enumerate(x):
        if i % 10 == 0:
            scores = sorted((-int(v @ w), j, b) for b, (j, w, _) in enumerate(x) if b != a)
            for p, j, _ in [s for s in scores if x[s[2]][2] == n][:5]:
                fits = [s for s in scores if x[s[2]][2] != n and 80 * -p <= 100 * -s[0] <= 100 * -p]
                want += [(i, j, k + 1, m, -p, -s) for k, (s, m, _) in enumerate(fits[:5])]
    found = hard_negatives.hard_negatives(rows, F.col("vec_id") % 10 == 0, F.col("label")).collect()
    assert want and sorted(map(tuple, found)) == sorted(want)


@pytest.mark.parametrize("labels", [3, 200])  # labels with a root of their own, and labels that share one
def test_one_search_serves_all_windows_of_an_anchor(labels):
    rng = np.random.default_rng(4)
    x = np.repeat(rng.integers(-90, 90, (20, 8)), 20, axis=0) + rng.integers(-9, 9, (400, 8))
    rows = pd.DataFrame({"row": np.arange(400), "id": np.arange(400) // 2, "label": rng.integers(0, labels, 400), "x": list(x)})
    queries = rows[::40].drop(columns="id")
    queries["low"], queries["high"] = [[[0, 9000, -(2**62)]] * 10, [[9000, 20_000, 2**62]] * 10]
    for same in (True, False):
        want = set()
        for q in queries.itertuples():
            for w, (low, high) in enumerate(zip(q.low, q.high)):
                fits = [r for r in rows.itertuples() if r.row != q.row and (r.label == q.label) == same and low <= q.x @ r.x <= high]
                want |= {(q.row, w, r.row, r.id, q.x @ r.x) for r in sorted(fits, key=lambda r: (-(q.x @ r.x), r.id, r.row))[:4]}
        found = hard_negatives.best_in_windows(queries, rows, 4, same)
        assert want and set(found.itertuples(index=False, name=None)) == want and len(found) == len(want)


def test_cover_tree_leaves_out_far_groups():
    rng = np.random.default_rng(6)
    x = np.repeat(np.eye(20), 100, axis=0) + rng.normal(scale=0.02, size=(2000, 20))
    x /= np.sqrt((x**2).sum(axis=1))[:, None]
    tree, met = hard_negatives.CoverTree(x, [np.arange(2000)]), []

    def counts(rows):
        met.extend(rows)
        return np.ones((1, len(rows)), bool)

    anything = np.array([-(2**62)]), np.array([2**62]), np.array([2**62])
    _, row, _ = tree.search(x * 1000, x[:1] * 1000, np.array([1e6]), anything, 1, np.ones((1, 1), bool), counts)
    assert list(row) == [0] and len(met) < 500
