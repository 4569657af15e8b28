import math

import numpy as np
import pytest

from martworks.llm import cover_tree
from martworks.llm.cover_tree import CoverTree, link_vectors, linked_rows, near_vectors_job, tree_depth

SCHEMA = "vec_id long, embedding array<double>, label int, component_id string"


def brute_force(rows, threshold):
    """(vec_id, n_links, component_id) of rows (vec_id, vector, label), by comparing all pairs."""
    def usable(v):
        return bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)

    def alike(a, b):
        if a[2] is None or a[2] != b[2] or not usable(a[1]) or not usable(b[1]) or len(a[1]) != len(b[1]):
            return False
        x, y = (np.array(v) / max(map(abs, v)) for v in (a[1], b[1]))
        return x @ y / math.sqrt((x @ x) * (y @ y)) >= threshold

    links = [[i != j and alike(a, b) for j, b in enumerate(rows)] for i, a in enumerate(rows)]
    least = [r[0] for r in rows]
    for _ in rows:
        new = [min([least[i]] + [least[j] for j in range(len(rows)) if links[i][j]]) for i in range(len(rows))]
        if new == least:
            break
        least = new
    return sorted((r[0], sum(links[i]), least[i]) for i, r in enumerate(rows))


def clusters(rng, sizes, width, dims=8):
    return [list(map(float, c + rng.normal(size=dims) * width)) for n in sizes for c in [rng.normal(size=dims)] for _ in range(n)]


@pytest.mark.parametrize("block", [7, 2000])
def test_links_and_components_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(cover_tree, "BLOCK", block)
    rng = np.random.default_rng(1)
    vectors = clusters(rng, [40, 25, 10, 1, 1, 1], 0.12) + clusters(rng, [30], 0.9)
    rows = [(i, v, i % 3 if i % 11 else None) for i, v in enumerate(vectors)]
    rows += [(200 + i, [x * 3 for x in vectors[5]], 2) for i in range(6)]  # copies but for their length
    rows += [(300, None, 1), (301, [], 1), (302, [0.0] * 8, 1), (303, [1.0, None] * 4, 1), (304, [math.nan] * 8, 1),
             (305, [math.inf] * 8, 1), (306, [1e200] * 8, 1), (307, [1e-200] * 8, 1), (308, [1.0] * 3, 1), (309, [2.0] * 3, 1)]
    rows += [(3, vectors[3], 0), (3, vectors[3], 0)]
    got = link_vectors(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), 0.95)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 0.95)


@pytest.mark.parametrize("width", [0.001, 0.05, 0.3, 3.0])
def test_traversal_finds_exactly_the_links(width):
    rng = np.random.default_rng(2)
    for threshold in (0.5, 0.98, 1 - 1e-9):
        trees = []
        for _ in range(2):
            x = np.array(clusters(np.random.default_rng(5), [60, 40, 5], 0.0)) + rng.normal(size=(105, 8)) * width
            depth = tree_depth(threshold)
            order, level, parent = CoverTree.arrange(x, depth)
            assert sorted(order) == list(range(105)) and (np.diff(level) >= 0).all()
            trees.append(CoverTree(x[order], level, parent, depth))
        a, b = trees
        assert (linked_rows(a, b, threshold) == (a.unit @ b.unit.T >= threshold)).all()


def test_centers_are_apart_and_cover_their_children():
    x = np.array(clusters(np.random.default_rng(3), [50, 50, 20], 0.2))
    order, level, parent = CoverTree.arrange(x, 5)
    unit = x[order] / np.linalg.norm(x[order], axis=1)[:, None]
    apart = np.linalg.norm(unit[:, None] - unit[None], axis=2)
    for i in range(1, 5):
        centers = apart[level <= i][:, level <= i] + 9 * np.eye((level <= i).sum())
        assert centers.min() > 2.0 ** (1 - i)
        rows = np.flatnonzero(level == i + 1)
        assert (level[parent[rows]] <= i).all() and (apart[rows, parent[rows]] <= 2.0 ** (1 - i)).all()


def test_empty_table_and_null_id(spark, tmp_path):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert near_vectors_job(spark, str(tmp_path)).count() == 0
    rows = spark.createDataFrame([(None, [1.0, 0.0], 1), (4, [1.0, 0.01], 1), (None, None, 1)], frame.schema)
    assert sorted(map(tuple, link_vectors(rows).collect()), key=str) == [(4, 1, 4), (None, 0, None), (None, 1, 4)]
