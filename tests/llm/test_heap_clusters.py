import math
from hashlib import sha256

import numpy as np
import pytest

from martworks.llm import heap_clusters
from martworks.llm.heap_clusters import Heaps, cluster_vectors, squared_distances, vector_clusters_job


def brute_force(rows, clusters, rounds, d, scale=64):
    """(vec_id, cluster, distance) and centroids, by comparing all vectors with all centroids."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v and len(v) == d and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: sha256(f"1:{r[0]}".encode()).hexdigest())[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        owner = [nearest(v)[1] for _, v in kept]
        for c in range(len(centroids)):
            own = [v for (_, v), o in zip(kept, owner) if o == c]
            if own:
                centroids[c] = [sum(column) // len(own) for column in zip(*own)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), centroids


@pytest.mark.parametrize("chunk", [9, 4096])
def test_clusters_equal_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(heap_clusters, "CHUNK", chunk)
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(6, 5))
    rows = [(i, list(map(float, centers[i % 6] + rng.normal(size=5) * 0.5))) for i in range(300)]
    rows += [(400 + i, [0.5, -0.5, 0.0, 0.25, 3e4]) for i in range(20)]  # copies, ties and large components
    rows += [(500, None), (501, []), (502, [1.0] * 4), (503, [1.0, None, 1.0, 1.0, 1.0]), (504, [math.nan] * 5), (505, [math.inf] * 5)]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, cluster int")
    for clusters, rounds in ((7, 4), (1, 2)):
        got, centroids = cluster_vectors(frame, clusters, rounds, components=5)
        expected, means = brute_force(rows, clusters, rounds, 5)
        assert centroids.tolist() == means
        assert sorted(map(tuple, got.collect())) == expected


def test_only_expired_rows_are_popped_and_none_is_missed():
    rng = np.random.default_rng(4)
    points = rng.integers(-50, 50, (500, 3)) + 400 * rng.integers(0, 3, (500, 1))
    centroids = np.array([[0, 0, 0], [400, 400, 400], [800, 800, 800]])
    heaps, drift = Heaps(3), np.zeros(3)
    heaps.assign(np.arange(500), points, centroids, drift)
    looked = 0
    for step in (1, 2, 60, 150):
        moved = centroids + rng.integers(-step, step + 1, centroids.shape)
        way = np.sqrt(((moved - centroids) ** 2).sum(axis=1))
        drift, centroids = drift + way + way.max(), moved
        heaps = Heaps.read(3, *heaps.write())
        rows, _ = heaps.pop_expired(drift)
        looked += len(rows)
        heaps.assign(rows, points[rows], centroids, drift)
        nearest = squared_distances(points, centroids).argmin(axis=1)
        assert {(row, c) for c, heap in enumerate(heaps.heaps) for _, row in heap} == set(enumerate(nearest.tolist()))
    assert looked < 1000  # of 2000


def test_few_and_no_vectors(spark, tmp_path):
    schema = "vec_id long, embedding array<float>, label int"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert vector_clusters_job(spark, f"{tmp_path}/none").count() == 0
    rows = [(1, [0.5] * 64, None), (None, [-0.5] * 64, 3), (2, None, 3)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/few/embeddings.parquet")
    got = vector_clusters_job(spark, f"{tmp_path}/few").collect()
    assert {r.vec_id: (r.distance, r.cluster_inertia, r.inertia) for r in got} == {1: (0, 0, 0), None: (0, 0, 0)}
    assert {r.centroid_sha256 for r in got} == {sha256(",".join([str(x)] * 64).encode()).hexdigest() for x in (32, -32)}
