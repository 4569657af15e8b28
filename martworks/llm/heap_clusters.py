"""Exact k-means on whole numbers that rescans only vectors whose cluster may have changed.

For each vector the distance to its own centroid and that to the next nearest
one are known when it is assigned.  Their gap shrinks by no more than the
centroids have moved since.  Each cluster keeps a heap of the gaps, each
offset by the drift that had accumulated when the vector came in, so one
number says which gaps are used up: these vectors are popped, compared with
all centroids, and pushed to their new cluster's heap.  All others stay
without a look.

Vectors lie in chunks of bounded size, each with its part of every heap.  A
pass over the chunks is written and read again before the next one.  It
reports how moved vectors changed the sums of their clusters, so centroids
follow from whole numbers alone and depend neither on the chunks nor on the
order of rows.  Only sums per cluster reach the driver.

Results in odd cases: vectors that are null, have another number of components
or hold a null or non-finite one are left out, as are components so large that
a squared distance would not fit 64 bits; with fewer vectors than clusters each
vector starts one; repeated rows are vectors of their own; an empty table gives
an empty one; columns other than the id and the vector are not read.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from hashlib import sha256
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.columns import few_rows
from martworks.session import new_run_dir
from martworks.sources.tables import read_table

#: Vectors of a chunk at most.
CHUNK = 4096
_CHUNKS = "ids array<long>, points binary"
_STATE = f"{_CHUNKS}, heaps binary, sizes binary, expiry binary, changes binary"


def chunked(vectors: DataFrame, scale: int = 64, components: int = 64, vector: str = "embedding") -> DataFrame:
    """Usable vectors in chunks: their ids, and floor(scale * x) of all
    components as integers of the least width that holds them."""
    largest = 1 << (60 - math.ceil(math.log2(components))) // 2

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches, CHUNK):
            batch = batch.filter(pc.equal(pc.list_value_length(batch.column("v")), components))
            flat = batch.column("v").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            points = np.floor(scale * flat.reshape(-1, components))
            usable = (np.abs(points) < largest).all(axis=1)  # false for NaN, which nulls become
            if usable.any():
                points = points[usable]
                kind = np.promote_types(np.min_scalar_type(int(points.min())), np.min_scalar_type(-1 - int(points.max())))
                yield pa.RecordBatch.from_pydict({
                    "ids": pa.array([batch.column("vec_id").filter(pa.array(usable)).to_pylist()], pa.list_(pa.int64())),
                    "points": pa.array([points.astype(kind).tobytes()], pa.binary())})

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).alias("v")).mapInArrow(cut, _CHUNKS)


def _points(data: bytes, rows: int) -> np.ndarray:
    """Points of a chunk, given the number of their components times rows."""
    return np.frombuffer(data, dtype=f"<i{len(data) // rows}").astype(np.int64)


def first_centroids(chunks: DataFrame, clusters: int, seed: int, components: int) -> np.ndarray:
    """The vectors with the least SHA-256 of seed and id, in that order."""
    width = F.octet_length("points") / F.size("ids")
    rows = chunks.select("points", width.cast("int").alias("width"), F.posexplode("ids").alias("place", "id")).select(
        F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("null"))), 256).alias("hash"),
        F.substring("points", F.col("place") * F.col("width") + 1, F.col("width")).alias("point"))
    found = [_points(bytes(r.point), components) for r in rows.orderBy("hash", "point").limit(clusters).collect()]
    return np.array(found, dtype=np.int64).reshape(-1, components)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact, in 64-bit integers."""
    return (points * points).sum(axis=1)[:, None] + (centroids * centroids).sum(axis=1) - 2 * (points @ centroids.T)


class Heaps:
    """The rows of a chunk by cluster, each cluster's as a heap of the drift at which a row's gap is used up."""

    def __init__(self, clusters: int):
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in range(clusters)]

    @staticmethod
    def read(clusters: int, heaps: bytes, sizes: bytes, expiry: bytes) -> Heaps:
        out, at = Heaps(clusters), 0
        entries = list(zip(np.frombuffer(expiry).tolist(), np.frombuffer(heaps, dtype="<i4").tolist()))
        for i, size in enumerate(np.frombuffer(sizes, dtype="<i4").tolist()):
            out.heaps[i] = entries[at:at + size]
            at += size
        return out

    def write(self) -> tuple[bytes, bytes, bytes]:
        entries = [e for heap in self.heaps for e in heap]
        return (np.array([row for _, row in entries], dtype="<i4").tobytes(), np.array([len(h) for h in self.heaps], dtype="<i4").tobytes(),
                np.array([due for due, _ in entries], dtype=np.float64).tobytes())

    def pop_expired(self, drift: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows whose gap is used up, and the clusters they were in."""
        rows, clusters = [], []
        for cluster, heap in enumerate(self.heaps):
            while heap and heap[0][0] <= drift[cluster]:
                rows.append(heappop(heap)[1])
                clusters.append(cluster)
        return np.array(rows, dtype=np.int64), np.array(clusters, dtype=np.int64)

    def assign(self, rows: np.ndarray, points: np.ndarray, centroids: np.ndarray, drift: np.ndarray) -> np.ndarray:
        """Put rows with these points into the heaps of their nearest centroids, the first of equally near ones."""
        squares = squared_distances(points, centroids)
        nearest = squares.argmin(axis=1)
        own = np.sqrt(squares[np.arange(len(rows)), nearest])
        squares[np.arange(len(rows)), nearest] = np.iinfo(np.int64).max
        next_best = np.sqrt(squares.min(axis=1))
        # A little early, so that rounding can't hide a gap that is used up.
        due = next_best - own - 1e-9 * (next_best + own) - 1e-6 + drift[nearest]
        for cluster, entry in zip(nearest.tolist(), zip(due.tolist(), rows.tolist())):
            heappush(self.heaps[cluster], entry)
        return nearest


def _pass(centroids: np.ndarray, drift: np.ndarray, first: bool) -> Callable:
    """One pass over the chunks, with the drift accumulated for each cluster."""
    k, d = centroids.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches, 16):
            out = {name: [] for name in ("heaps", "sizes", "expiry", "changes")}
            for row in batch.to_pylist():
                points = _points(row["points"], len(row["ids"]) * d).reshape(-1, d)
                changes = np.zeros((k, d + 1), dtype=np.int64)
                if first:
                    heaps, rows = Heaps(k), np.arange(len(points))
                else:
                    heaps = Heaps.read(k, row["heaps"], row["sizes"], row["expiry"])
                    rows, before = heaps.pop_expired(drift)
                counted = np.column_stack([points[rows], np.ones(len(rows), dtype=np.int64)])
                if not first:
                    np.subtract.at(changes, before, counted)
                np.add.at(changes, heaps.assign(rows, points[rows], centroids, drift), counted)
                for name, value in zip(out, (*heaps.write(), changes.tobytes() if changes.any() else None)):
                    out[name].append(value)
            yield pa.RecordBatch.from_arrays([batch.column("ids"), batch.column("points"), *[pa.array(v, pa.binary()) for v in out.values()]],
                                             ["ids", "points", *out])

    return assign


def _changed_sums(state: DataFrame, k: int, d: int) -> np.ndarray:
    """Changes of all clusters' sums and counts; tasks add up their own first."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(k * (d + 1), dtype=np.int64)
        for batch in batches:
            for changes in batch.column(0).drop_null():
                total += np.frombuffer(changes.as_buffer(), dtype=np.int64)
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": places, "n": total[places]})

    out = np.zeros(k * (d + 1), dtype=np.int64)
    for row in state.select("changes").mapInArrow(add_up, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        out[row.place] = row.n
    return out.reshape(k, d + 1)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1, scale: int = 64, components: int = 64,
                    vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of each usable vector,
    and the final centroids.  Every round assigns all vectors and moves the
    centroids to the rounded-down means; then vectors are assigned once more."""
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "heap-clusters")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    state = written(chunked(vectors, scale, components, vector), "chunks")
    centroids = first_centroids(state, clusters, seed, components)
    k = len(centroids)
    if not k:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), centroids
    sums, drift = np.zeros((k, components + 1), dtype=np.int64), np.zeros(k)
    for i in range(rounds + 1):
        state = written(state.mapInArrow(_pass(centroids, drift, not i), _STATE), f"pass-{i + 1}")
        if i < rounds:
            sums += _changed_sums(state, k, components)
            count = sums[:, -1:]
            moved = np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), centroids)
            way = np.sqrt(((moved - centroids) ** 2).sum(axis=1))
            others = np.array([np.delete(way, j).max(initial=0) for j in range(k)])
            drift = drift + (way + others) * (1 + 1e-9)
            centroids = moved

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches, 16):
            for row in batch.to_pylist():
                points = _points(row["points"], len(row["ids"]) * components).reshape(-1, components)
                cluster = np.zeros(len(points), dtype=np.int32)
                cluster[np.frombuffer(row["heaps"], dtype="<i4")] = np.repeat(np.arange(k), np.frombuffer(row["sizes"], dtype="<i4"))
                yield pa.RecordBatch.from_pydict({"vec_id": pa.array(row["ids"], pa.int64()), "cluster": cluster,
                                                  "distance": ((points - centroids[cluster]) ** 2).sum(axis=1)})

    return state.mapInArrow(measure, "vec_id long, cluster int, distance long"), centroids


def vector_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every usable embedding, with the inertia of its cluster and
    of all (null if it does not fit 64 bits)."""
    assigned, centroids = cluster_vectors(read_table(spark, root, "embeddings"))
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(19,0)")).alias("inertia")).collect()
    inertia = {r.cluster: int(r.inertia) for r in sums}

    def fit(number: int) -> int | None:
        return number if number < 1 << 63 else None

    known = [(i, fit(inertia.get(i, 0)), fit(sum(inertia.values())), sha256(",".join(map(str, c)).encode()).hexdigest())
             for i, c in enumerate(centroids.tolist())]
    return assigned.join(F.broadcast(spark.createDataFrame(
        known, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
