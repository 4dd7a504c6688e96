"""K-means through pivots against plain k-means on Python integers."""

import hashlib
import math
import random

import numpy as np

from starloom.llm import pivot_clusters


def by_hand(rows, size=64, k=8, rounds=10):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    digest = lambda i: hashlib.sha256(f"3:{'' if i is None else i}".encode()).hexdigest()
    centroids = [v for _, v in sorted(kept, key=lambda r: (digest(r[0]), r[1]))[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        own = [[] for _ in centroids]
        for (_, v), (_, j) in zip(kept, assign()):
            own[j].append(v)
        centroids = [[sum(x) // len(vs) for x in zip(*vs)] if vs else c for vs, c in zip(own, centroids)]
    found = assign()
    inertia = [sum(d for d, j in found if j == c) for c in range(len(centroids))]
    text = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, j, d, inertia[j], sum(inertia), text[j]) for (i, _), (d, j) in zip(kept, found)), key=str)


def clusters(spark, tmp_path, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    df.selectExpr("*", "1 as cluster", "'x' as vector").write.parquet(f"{tmp_path}/embeddings.parquet")
    return sorted(map(tuple, pivot_clusters.embedding_clusters(spark, str(tmp_path)).collect()), key=str)


def grouped(n, seed):
    r = np.random.default_rng(seed)
    centres = r.normal(size=(6, 64))
    return [(i, (centres[i % 6] + r.normal(size=64) * 0.2).astype(np.float32).tolist()) for i in range(n)]


def test_clusters_match_plain_k_means(spark, tmp_path):
    rows = grouped(400, 1)
    assert clusters(spark, tmp_path, rows) == by_hand(rows)


def test_ties_repeats_and_odd_rows(spark, tmp_path):
    r = random.Random(2)
    rows = [(i, [float(r.randrange(2)) for _ in range(2)] + [0.0] * 62) for i in range(60)]
    rows += [(3, rows[3][1]), (None, [0.25] * 64), (90, None), (91, []), (92, [1.0] * 63), (93, [1.0] * 65)]
    rows += [(94, [None] + [1.0] * 63), (95, [math.nan] * 64), (96, [1.0] * 63 + [math.inf]), (97, [-0.0001] * 64)]
    assert clusters(spark, tmp_path, rows) == by_hand(rows)


def test_fewer_vectors_than_clusters_and_none(spark, tmp_path):
    rows = grouped(3, 4)
    assert clusters(spark, tmp_path / "few", rows) == by_hand(rows)
    assert clusters(spark, tmp_path / "none", [(1, None)]) == []


def test_pivots_spare_distances_and_change_no_cluster():
    vectors = np.array([v for _, v in grouped(600, 5)]) * 1024 // 1
    vectors, centroids = vectors.astype(np.int64), vectors[:6].astype(np.int64)
    near = pivot_clusters.nearest(vectors, pivot_clusters.pivot_distances(vectors, centroids), centroids, centroids)
    every = np.square(vectors[:, None] - centroids[None]).sum(axis=2)
    assert (near.cluster == every.argmin(axis=1)).all() and (near.distance == every.min(axis=1)).all()
    assert near.exact < 0.5 * every.size
