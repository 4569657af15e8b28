"""Training sequences of documents that lie near each other on a Hilbert curve.

A document's vector (the direction in which its tokens, each hashed to one, add up) has
few dimensions.  A Hilbert curve through that space puts similar documents
side by side; the table is sorted along the curve and cut into sequences.

Each range of the curve is packed by one task, which fills sequences one
after the other and cuts documents where a sequence is full.  The rest of a
range is cut into sequences whose lengths are powers of two, which need no
padding.  Ranges hold about equally many ids, and one may end within a group of
copies, so a large group is packed by many tasks.

Results in odd cases: a null or empty text is its end id alone; repeated rows
are packed again; an empty table gives an empty one; other columns are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.columns import few_rows, give_back, many_bytes
from martworks.llm.token_ids import encoding, tokenizer_json
from martworks.session import new_run_dir, short_batches
from martworks.sources.tables import read_table

SEQUENCE = 2048
DIMENSIONS, BITS = 3, 10


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of each row of cell numbers (0 to 2^bits - 1)."""
    x = cells.T.astype(np.int64).copy()
    for bit in reversed(range(1, bits)):  # undo the rotations of the curve's parts, from the largest
        low = (1 << bit) - 1
        for i in range(len(x)):
            inside = (x[i] >> bit & 1).astype(bool)
            swap = np.where(inside, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inside, low, swap)
            if i:
                x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(1, bits):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for axis in x:
            key = key << 1 | axis >> bit & 1
    return key


def encode_documents(docs: DataFrame, path: str, tokenizer: str | None = None, end: int = 1) -> DataFrame:
    """Write (doc_id, ids, v0, v1, ...) to a new folder and read it: the ids
    with the end id, and the document's vector."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))
    names = [f"v{i}" for i in range(DIMENSIONS)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoding(definition.value) as own:
            direction = np.random.default_rng(0).standard_normal((own.size, DIMENSIONS), dtype=np.float32)
            for part in many_bytes(few_rows(batches, 500), 4_000_000):
                ids = own.encode(part.column("text").to_pylist(), end)
                sizes = np.array([len(x) for x in ids])
                vectors = np.add.reduceat(direction[np.concatenate(ids)], np.cumsum(sizes) - sizes, axis=0)
                vectors /= np.linalg.norm(vectors, axis=1)[:, None] + 1e-12
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "ids": pa.array([x.tobytes() for x in ids], pa.binary()),
                    **{name: pa.array(vectors[:, i].astype(float)) for i, name in enumerate(names)}})

    schema = "doc_id long, ids binary, " + ", ".join(f"{name} double" for name in names)
    with short_batches(docs.sparkSession):
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, schema).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _curve_places(encoded: DataFrame) -> Callable[[np.ndarray], Column]:
    """For cuts of the curve, each document's ``place`` on it and the ``part`` between the
    cuts; the curve's cells span three deviations around the mean vector of all documents."""
    names = [f"v{i}" for i in range(DIMENSIONS)]
    found = encoded.agg(*[f(n) for n in names for f in (F.avg, F.stddev_pop)]).first()
    mean, spread = (np.array([x or 0.0 for x in found[i::2]]) for i in (0, 1))
    # Documents with one key follow each other by hash, so a group of copies can be cut too.
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32))

    def between(cuts: np.ndarray) -> Column:
        @F.pandas_udf("place long, part int")
        def found_at(order: pd.Series, *vectors: pd.Series) -> pd.DataFrame:
            z = (np.stack(vectors, axis=1) - mean) / (spread + 1e-12)
            place = (hilbert_key(np.clip((z + 3) / 6 * (1 << BITS), 0, (1 << BITS) - 1)) << 32) + order.to_numpy()
            return pd.DataFrame({"place": place, "part": np.searchsorted(cuts, place, side="right")})

        return found_at(order, *names)

    return between


def _even_cuts(placed: DataFrame, parts: int) -> np.ndarray:
    """Where to cut the curve so that its ranges hold about equally many ids.

    The sum of ids along the curve is estimated from 100 documents for each
    range.  Long ones are likelier to be among them (priority sampling): a
    document counts for its own size, or for that of the first one left out if
    that one's size divided by its random number, which decides, is greater."""
    size = F.octet_length("ids")
    chance = (F.pmod(F.xxhash64("place"), F.lit(1 << 31)) + 0.5) / float(1 << 31)
    rows = placed.select("place", size.alias("size"), (size / chance).alias("priority")).orderBy(F.desc("priority"), "place").limit(100 * parts + 1).toPandas()
    if not len(rows):
        return np.zeros(0, dtype=np.int64)
    if len(rows) > 100 * parts:
        rows = rows.assign(size=np.maximum(rows["size"], rows["priority"].iloc[-1])).iloc[:-1]
    rows = rows.sort_values("place")
    ids = rows["size"].to_numpy(dtype=np.float64).cumsum()
    return rows["place"].to_numpy()[np.searchsorted(ids, ids[-1] * np.arange(1, parts) / parts)]


def _cuts(total: int, last: bool, sequence: int) -> list[int]:
    """Lengths of the sequences that ``total`` ids fill; with ``last`` also those of the rest."""
    full, rest = divmod(total, sequence)
    return [sequence] * full + [1 << i for i in reversed(range(rest.bit_length())) if last and rest >> i & 1]


def pack_documents(encoded: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Pieces of documents in sequences: ``doc_id``, ``start`` in the document,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and the ``ids``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        waiting: list[tuple[int | None, int, int, np.ndarray]] = []  # doc_id, start, doc_tokens, ids

        def pieces(last: bool) -> pa.RecordBatch:
            nonlocal number, waiting
            out, at = [], 0
            docs = iter(waiting)
            doc = next(docs, None)
            for length in _cuts(sum(len(x[3]) for x in waiting), last, sequence):
                offset = 0
                while offset < length:
                    doc_id, start, tokens, ids = doc
                    taken = min(length - offset, len(ids) - at)
                    out.append((doc_id, start + at, tokens, number, offset, ids[at:at + taken].tobytes()))
                    offset, at = offset + taken, at + taken
                    if at == len(ids):
                        doc, at = next(docs, None), 0
                number += 1
            waiting = [] if doc is None else [(doc[0], doc[1] + at, doc[2], doc[3][at:]), *docs]
            columns = list(zip(*out)) or [[]] * 6
            kinds = [pa.int64()] * 5 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                              ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            for doc_id, raw in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                ids = np.frombuffer(raw, dtype="<u4")
                waiting.append((doc_id, 0, len(ids), ids))
            yield pieces(last=False)
        yield pieces(last=True)
        give_back()

    parts = int(encoded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    between = _curve_places(encoded)
    cuts = _even_cuts(encoded.select("ids", between(np.zeros(0, dtype=np.int64))["place"].alias("place")), parts)
    placed = encoded.select("doc_id", "ids", between(cuts).alias("at"))
    return (placed.repartitionById(parts, F.col("at.part")).sortWithinPartitions("at.place", "doc_id", "ids").drop("at").mapInArrow(
        pack, "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary"))


def pack_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pipeline stage: the documents as packed pieces with their ids."""
    return pack_documents(encode_documents(docs, new_run_dir(spark, "encoded-documents")))


def packed_pieces_job(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies, with a digest of its ids."""
    pieces = pack_stage(spark, read_table(spark, root, "documents"), root)
    return pieces.select("doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
