"""Clusters against a plain exact version that compares every vector in every round."""

import hashlib
import random

import numpy as np
import pytest

from intakeline.llm import centroid_clustering as cc


def _plain(vectors: dict[int, list[int]], clusters: int, rounds: int) -> tuple[dict, list]:
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centres = [list(vectors[i]) for i in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        groups = {}
        for v in vectors.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, own in groups.items():
            centres[k] = [sum(x) // len(own) for x in zip(*own)]
    return {i: nearest(v)[::-1] for i, v in vectors.items()}, centres


def _table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string, v int, cluster int, gap string")


@pytest.mark.parametrize("size, clusters, rounds, spread", [(3, 5, 6, 4), (8, 12, 5, 300), (2, 1, 3, 9), (4, 60, 4, 3)])
def test_equals_plain_clustering(spark, scratch, size, clusters, rounds, spread):
    rng = random.Random(size * clusters)
    points = {i: [rng.randint(-spread, spread) + 40 * (i % 3) for _ in range(size)] for i in range(50 if clusters == 60 else 400)}
    points[1000], points[1001] = points[3], points[3]
    table = _table(spark, [(i, [x / 4 for x in v], "clash", 1, 2, "clash") for i, v in points.items()])
    vectors = cc.whole_vectors(table, size, 4)
    found, centres = cc.cluster(vectors, cc.first_centroids(vectors, clusters, "2"), rounds, f"{scratch}/out")
    expected, plain = _plain(points, clusters, rounds)
    assert centres.tolist() == plain
    assert {r.id: (r.cluster, r.distance) for r in found.collect()} == expected


def test_later_rounds_scan_only_expired_vectors(spark, scratch):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(3000, 4)) + 30 * (np.arange(3000) % 6)[:, None]
    table = _table(spark, [(i, v.tolist(), None, None, None, None) for i, v in enumerate(points)])
    vectors = cc.whole_vectors(table, 4, 256)
    cc.cluster(vectors, cc.first_centroids(vectors, 6, "2"), 8, f"{scratch}/out")
    scanned = [spark.read.parquet(f"{scratch}/out/heap-{k}").count() for k in range(9)]
    assert scanned[0] == 3000 and scanned[-1] < 300


def test_odd_vectors(spark, scratch):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (2, None), (3, []), (4, [1.0, None]), (5, [nan, 1.0]), (6, [-inf, 1.0]), (7, [1.0, 2.0, 3.0]), (None, [9.0, 9.0]), (1, [1.0, 2.0])]
    vectors = cc.whole_vectors(_table(spark, [(*r, None, None, None, None) for r in rows]), 2, 256)
    starts = cc.first_centroids(vectors, 40, "2")
    found, _ = cc.cluster(vectors, starts, 2, f"{scratch}/out")
    assert len(starts) == 2
    assert sorted((r.id or 0, r.cluster) for r in found.collect()) == [(0, 0), (1, 1), (1, 1)]


def test_empty_table_and_large_components(spark, scratch):
    none = cc.whole_vectors(_table(spark, []), 2, 256)
    found, centres = cc.cluster(none, cc.first_centroids(none, 40, "2"), 5, f"{scratch}/out")
    assert found.count() == 0 and len(centres) == 0
    large = cc.whole_vectors(_table(spark, [(1, [1e30, 0.0], None, None, None, None)]), 2, 256)
    with pytest.raises(Exception, match="too large"):
        large.collect()


def test_large_components_stay_exact():
    rng = np.random.default_rng(3)
    v = rng.integers(-cc.LARGEST, cc.LARGEST, (20, 64))
    exact = [[sum((int(a) - int(b)) ** 2 for a, b in zip(x, c)) for c in v[:5]] for x in v]
    assert cc.squared_distances(v, v[:5]).tolist() == exact


def test_registered_clusters_are_exact(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").collect()
    expected, centres = _plain({r.vec_id: [int(np.floor(256 * x)) for x in r.embedding] for r in rows if len(r.embedding) == 64}, 40, 5)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    inertia = [sum(d for c, d in expected.values() if c == k) for k in range(40)]
    found = {r.vec_id: r[1:] for r in cc.cluster_vectors(spark, tables).collect()}
    assert found == {i: (k, d, inertia[k], sum(inertia), names[k]) for i, (k, d) in expected.items()}
