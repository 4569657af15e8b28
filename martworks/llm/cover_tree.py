"""All pairs of embeddings whose cosine reaches a threshold, by cover trees.

Vectors are compared as points of the unit sphere, where a cosine is a
distance.  Only vectors with equal labels and equally many components meet.

1. Vectors that are equal are joined into one point that counts its copies.
2. Points go to the nearest of a few sampled pivots, and the points of a pivot
   into blocks of bounded size.  So blocks are compact where the data are.
3. Each block becomes a cover tree: nested levels whose centers lie at least a
   radius apart and cover the points of the next level, with radii that halve
   from level to level.
4. Two trees are traversed together, level by level.  A pair of nodes whose
   covering radii leave no room for a link is dropped, one that leaves no room
   for a miss is linked as a whole, and the pairs that remain go on with their
   children.  Pairs of points left at the end are tested on the whole vectors.
   Whole blocks are first held against each other in the same way, so most of
   them never meet where the data form clusters.
5. A task reports per point how many vectors it is linked with and one point of
   the group of links it belongs to, never the pairs.  Connected points make
   components.

The pivots only shape the blocks: no link depends on them.

Results in odd cases: vectors that are null, all zero or hold a null or
non-finite component, and vectors with a null label, have no links and are a
component each; a null id takes part but names no component if another id can;
repeated rows are vectors of their own; an empty table gives an empty one;
columns that are not named in the call are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from martworks.llm.columns import few_rows
from martworks.llm.ngram_join import connected
from martworks.session import checkpointed, new_run_dir
from martworks.sources.tables import read_table

#: Points of a block, on average; a task compares two blocks at a time.
BLOCK = 2000
#: Pivots at most.  They are sent to every task.
PIVOTS = 4096
#: Distances are computed to within this much.
_MARGIN = 1e-7
_DROPPED, _OPEN, _LINKED = 0, 1, 2


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


class CoverTree:
    """Rows of ``values`` as a tree.  ``level`` is the first level at which a
    row is a center, and ``parent`` the center that covers it one level
    above.  Rows must be in the order of their levels, the root first."""

    def __init__(self, values: np.ndarray, level: np.ndarray, parent: np.ndarray, depth: int):
        self.values, self.unit = values, _unit(values)
        self.sizes = [int(np.searchsorted(level, i, side="right")) for i in range(depth + 1)]
        self.above = [np.where(level[:n] == i, parent[:n], np.arange(n)) for i, n in enumerate(self.sizes)]
        self.reach = [np.zeros(n) for n in self.sizes]
        center = np.arange(len(values))
        for i in range(depth - 1, -1, -1):
            center = np.where(level[center] > i, parent[center], center)
            np.maximum.at(self.reach[i], center, np.linalg.norm(self.unit - self.unit[center], axis=1))

    @staticmethod
    def arrange(values: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Order, levels and parents of the rows of a new tree.  Level 0 is the
        row nearest to the mean, level ``depth`` holds all rows."""
        unit = _unit(values)
        apart, n = _distances(unit, unit), len(values)
        order = [int((unit @ unit.mean(axis=0)).argmax())]
        level, parent = np.full(n, depth), np.zeros(n, dtype=np.int64)
        level[order] = 0
        for i in range(1, depth + 1):
            above = np.array(order)
            open_rows = level == depth
            open_rows[above] = False
            if i < depth:
                radius = 2.0 ** (1 - i)
                open_rows &= apart[:, above].min(axis=1) > radius
            new = []
            while open_rows.any():
                if i == depth:
                    new = np.flatnonzero(open_rows).tolist()
                    break
                row = int(open_rows.argmax())
                new.append(row)
                open_rows &= apart[row] > radius
                open_rows[row] = False
            level[new] = i
            parent[new] = apart[np.ix_(new, above)].argmin(axis=1)  # a position in ``order``
            order += new
        return np.array(order), level[order], parent[order]


def tree_depth(threshold: float) -> int:
    """Levels until the radius is below half the distance of a link."""
    return max(1, math.ceil(2 - math.log2(max(math.sqrt(max(2 - 2 * threshold, 0)), 2.0 ** -20))))


def linked_rows(a: CoverTree, b: CoverTree, threshold: float) -> np.ndarray:
    """Which rows of the two trees have a cosine of ``threshold`` or more."""
    near = math.sqrt(max(2 - 2 * threshold, 0))
    state = np.full((1, 1), _OPEN, dtype=np.int8)
    last = len(a.sizes) - 1
    for i in range(last + 1):
        state = state[np.ix_(a.above[i], b.above[i])]
        is_open = state == _OPEN
        rows, columns = np.flatnonzero(is_open.any(axis=1)), np.flatnonzero(is_open.any(axis=0))
        if not len(rows):
            continue
        at = np.ix_(rows, columns)
        if i == last:
            left, right = a.values[rows], b.values[columns]
            cosine = left @ right.T / (np.linalg.norm(left, axis=1)[:, None] * np.linalg.norm(right, axis=1))
            found = np.where(cosine >= threshold, _LINKED, _DROPPED)
        else:
            distance = _distances(a.unit[rows], b.unit[columns])
            reach = a.reach[i][rows][:, None] + b.reach[i][columns] + _MARGIN
            found = np.where(distance - reach > near, _DROPPED, np.where(distance + reach < near, _LINKED, _OPEN))
        state[at] = np.where(is_open[at], found, state[at])
    return state == _LINKED


def read_points(vectors: DataFrame, label: str = "label", vector: str = "embedding") -> DataFrame:
    """``vec_id``, and of vectors that can have links also ``label`` (with the
    number of components), ``print`` (equal for equal vectors) and ``v``, the
    components as bytes, scaled by a power of two so that no product overflows."""
    kind = "<f4" if isinstance(vectors.schema[vector].dataType.elementType, FloatType) else "<f8"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            labels, prints, values = [], [], []
            column = batch.column("v")
            for name, present, row in zip(batch.column("label").to_pylist(), column.is_valid().to_pylist(), column):
                x = row.values.to_numpy(zero_copy_only=False).astype(np.float64) if present and name is not None else np.zeros(0)
                if not np.isfinite(x).all() or not x.any():
                    name = mark = x = None
                else:
                    name = f"{name}:{len(x)}"
                    x = (np.ldexp(x, -np.frexp(np.abs(x).max())[1]) + 0.0).astype(kind).tobytes()  # + 0.0: no negative zeros
                    mark = blake2b(x, digest_size=16, key=blake2b(name.encode(), digest_size=32).digest()).digest()
                labels.append(name)
                prints.append(mark)
                values.append(x)
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "label": pa.array(labels, pa.string()),
                                              "print": pa.array(prints, pa.binary()), "v": pa.array(values, pa.binary())})

    path = new_run_dir(vectors.sparkSession, "points")
    (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(label).cast("string").alias("label"),
                    F.col(vector).alias("v"))
     .mapInArrow(read, "vec_id long, label string, print binary, v binary")
     .withColumn("single", F.lit(kind == "<f4")).write.parquet(path))
    return vectors.sparkSession.read.parquet(path)


def _matrix(values, single: bool) -> np.ndarray:
    values = list(values)
    return np.frombuffer(b"".join(values), dtype="<f4" if single else "<f8").reshape(len(values), -1).astype(np.float64)


def plant_trees(points: DataFrame, threshold: float) -> DataFrame:
    """Write and read again the cover trees of all blocks, one row for each
    different point: ``label``, ``block``, ``place`` in its tree, ``level``,
    ``parent``, ``print``, ``copies``, ``v``; for roots also ``root`` (the unit
    vector) and ``radius``."""
    spark, depth = points.sparkSession, tree_depth(threshold)
    different = checkpointed(points.where(F.col("print").isNotNull()).groupBy("print").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in ("label", "v", "single")]))
    sampled = (different.where(F.pmod(F.xxhash64("print"), F.lit(BLOCK)) == 0).select("label", "v", "single", "print")
               .orderBy("print").limit(PIVOTS).toPandas())
    pivots = {label: _unit(_matrix(rows["v"], bool(rows["single"].iloc[0]))) for label, rows in sampled.groupby("label")}

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cell = np.zeros(len(batch), dtype=np.int64)
            for label, at in batch.groupby("label").indices.items():
                if label in pivots:
                    rows = batch.iloc[at]
                    cell[at] = (_unit(_matrix(rows["v"], bool(rows["single"].iloc[0]))) @ pivots[label].T).argmax(axis=1)
            yield batch.assign(cell=cell)

    celled = different.mapInPandas(nearest, "print binary, copies long, label string, v binary, single boolean, cell long")
    blocks = celled.groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    dealt = celled.join(blocks, ["label", "cell"]).withColumn(
        "block", F.col("cell") * (1 << 32) + F.pmod(F.xxhash64("print", F.lit(1)), F.col("blocks")))

    def plant(rows: pd.DataFrame) -> pd.DataFrame:
        values = _matrix(rows["v"], bool(rows["single"].iloc[0]))
        order, level, parent = CoverTree.arrange(values, depth)
        tree = CoverTree(values[order], level, parent, depth)
        out = rows.iloc[order].assign(place=np.arange(len(rows)), level=level, parent=parent, root=None, radius=np.nan)
        out["root"] = [tree.unit[0]] + [None] * (len(rows) - 1)
        out["radius"] = [float(tree.reach[0][0])] + [None] * (len(rows) - 1)
        return out

    columns = "label string, block long, place int, level int, parent int, print binary, copies long, v binary, single boolean"
    path = new_run_dir(spark, "cover-trees")
    (dealt.select("label", "block", "print", "copies", "v", "single").groupBy("label", "block")
     .applyInPandas(plant, f"{columns}, root array<double>, radius double").write.parquet(path))
    return spark.read.parquet(path)


def _groups_of(alike: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows and columns of a matrix of links, the least row of the group
    they are connected with; the number of rows where there is none."""
    rows, none = np.arange(len(alike)), len(alike)
    while True:
        columns = np.where(alike, rows[:, None], none).min(axis=0, initial=none)
        least = np.minimum(rows, np.where(alike, columns, none).min(axis=1, initial=none))
        if (least == rows).all():
            return rows, columns
        rows = least


def find_links(trees: DataFrame, threshold: float) -> DataFrame:
    """``print``, ``other`` and ``n_links`` for points with links, once for
    each pair of blocks: the vectors there that the point is linked with, and
    one point of the group it belongs to."""
    depth, near = tree_depth(threshold), math.sqrt(max(2 - 2 * threshold, 0)) + 2 * _MARGIN
    roots = trees.where("level = 0")
    low, high = (roots.select("label", *[F.col(c).alias(f"{side}_{c}") for c in ("block", "root", "radius")]) for side in ("low", "high"))
    squares = F.aggregate(F.zip_with("low_root", "high_root", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda a, b: a + b)
    pairs = (low.join(high, "label").where(F.col("low_block") <= F.col("high_block"))
             .where(F.sqrt(squares) <= F.col("low_radius") + F.col("high_radius") + near).select("label", "low_block", "high_block"))
    keys, rest = ["label", "low_block", "high_block"], ["place", "level", "parent", "print", "copies", "v", "single"]
    left, right = (trees.select("label", F.col("block").alias(side), *rest).join(pairs, ["label", side])
                   .select(*[F.col(c).alias(c) for c in [*keys, *rest]]).groupBy(*keys) for side in keys[1:])

    def tree(rows: pd.DataFrame) -> CoverTree:
        return CoverTree(_matrix(rows["v"], bool(rows["single"].iloc[0])), rows["level"].to_numpy(), rows["parent"].to_numpy(), depth)

    def traverse(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        a, b = a.sort_values("place"), b.sort_values("place")
        same = a["low_block"].iloc[0] == a["high_block"].iloc[0]
        first = tree(a)
        alike = linked_rows(first, first if same else tree(b), threshold)
        if same:
            np.fill_diagonal(alike, True)
        group, other_group = _groups_of(alike)
        if same:
            np.fill_diagonal(alike, False)
        sides = [(a, alike, b, group)] + ([] if same else [(b, alike.T, a, other_group)])
        found = []
        for own, links, others, groups in sides:
            on = links.any(axis=1)
            found.append(pd.DataFrame({"print": own["print"].to_numpy()[on], "other": a["print"].to_numpy()[groups[on]],
                                       "n_links": links[on].astype(np.float64) @ others["copies"].to_numpy(dtype=np.float64)}))
        return pd.concat(found).astype({"n_links": "int64"})

    return left.cogroup(right).applyInPandas(traverse, "print binary, other binary, n_links long")


def link_vectors(vectors: DataFrame, threshold: float = 0.98, label: str = "label", vector: str = "embedding") -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` (the least id it is
    connected with, or its own) for each row of ``vectors``."""
    points = read_points(vectors, label, vector)
    links = checkpointed(find_links(plant_trees(points, threshold), threshold))
    roots = connected(links.select(F.col("print").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "print")
    counts = links.groupBy("print").agg(F.sum("n_links").alias("linked"))
    classed = (points.where(F.col("print").isNotNull()).groupBy("print").agg(F.min("vec_id").alias("least"), F.count(F.lit(1)).alias("copies"))
               .join(roots, "print", "left").join(counts, "print", "left").withColumn("root", F.coalesce("root", "print")))
    components = classed.groupBy("root").agg(F.min("least").alias("component_id"))
    classed = classed.join(components, "root").select(
        "print", "component_id", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return points.join(classed, "print", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def near_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every embedding; one vector of each component is kept."""
    linked = link_vectors(read_table(spark, root, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
