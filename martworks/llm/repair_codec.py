"""Token files compressed by a grammar of id pairs (Re-Pair).

Documents are encoded in ascending order of their ids and cut into shards of
bounded size.  In each shard frequent pairs of neighbouring ids are replaced
by new symbols, again and again.  A shard keeps its rules and the length of
each symbol's expansion, so any range of ids can be decoded without the rest.

File format: a Parquet table with one row per shard: ``shard`` (ascending
with the document ids), ``doc_ids``, ``doc_lengths`` (ids of each document
with its end id), and as little-endian unsigned 32-bit numbers ``symbols``,
``rules`` (two symbols for each new symbol) and ``expansions`` (lengths).

Results in odd cases: a null or empty text is its end id alone; documents
without an id come first; repeated rows are stored again; an empty table
gives a table without shards; other columns are not stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.llm.columns import few_rows, many_bytes
from martworks.llm.token_ids import encoding, tokenizer_json
from martworks.session import new_run_dir, short_batches
from martworks.sources.tables import read_table

SHARD_IDS = 2_000_000
_FORMAT = ("shard long, first_symbol long, doc_ids array<long>, doc_lengths array<long>, symbols binary, rules binary, "
           "expansions binary")


def _count(symbols: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of neighbours that occur ``least`` times or more, in order, and how
    often.  Only symbols that are as frequent can be in one; these are numbered
    anew, so that a pair mostly fits into 32 bits, which sort faster.  All others
    share the number 0."""
    often = np.bincount(symbols) >= least
    names = np.append(0, np.flatnonzero(often))
    number = np.where(often, np.cumsum(often), 0).astype(np.uint32 if len(names) <= 1 << 16 else np.uint64)
    bits = number.dtype.itemsize * 4
    numbers = number[symbols]
    ordered = numbers[:-1] << bits
    ordered |= numbers[1:]
    ordered.sort()
    ends = np.flatnonzero(np.append(ordered[1:] != ordered[:-1], len(ordered) > 0))
    counts = np.diff(ends, prepend=-1)
    found = ordered[ends]
    left, right = found >> bits, found & ((1 << bits) - 1)
    kept = (counts >= least) & (left > 0) & (right > 0)
    return names[left[kept]] << 32 | names[right[kept]], counts[kept]


def _choose(pairs: np.ndarray, counts: np.ndarray, at_once: int) -> np.ndarray:
    """The most frequent pairs that can be replaced together: a symbol is on
    one side only, or in a pair with itself, so different pairs never overlap."""
    side: dict[int, int] = {}
    chosen = []
    for pair in pairs[np.argsort(-counts, kind="stable")[:4 * at_once]].tolist():
        a, b = pair >> 32, pair & 0xFFFFFFFF
        if a == b:
            if a in side:
                continue
            side[a] = 2
        elif side.get(a, 0) == 0 and side.get(b, 1) == 1:
            side[a], side[b] = 0, 1
        else:
            continue
        chosen.append(pair)
        if len(chosen) == at_once:
            break
    return np.sort(np.array(chosen, dtype=np.int64))


def compress(ids: np.ndarray, first: int, least: int = 16, rounds: int = 12, at_once: int = 4096) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and rules.  New symbols count up from ``first``.  Each round
    replaces up to ``at_once`` pairs that occur ``least`` times or more, and
    then counts again: sorting all pairs takes less time than keeping counts up
    to date.  The rounds end when one saves less than a hundredth of the symbols."""
    symbols, rules = ids.astype(np.int64), [np.zeros((0, 2), dtype=np.int64)]
    for _ in range(rounds):
        pairs = _choose(*_count(symbols, least), at_once)
        if not len(pairs):
            break
        # A table of rules by the numbers of both sides; symbols on neither side have number 0.
        (lefts, row), (rights, column) = (np.unique(x, return_inverse=True) for x in (pairs >> 32, pairs & 0xFFFFFFFF))
        left, right = np.zeros(first, dtype=np.int64), np.zeros(first, dtype=np.int64)
        left[lefts], right[rights] = np.arange(1, len(lefts) + 1) * (len(rights) + 1), np.arange(1, len(rights) + 1)
        rules_at = np.full((len(lefts) + 1) * (len(rights) + 1), -1, dtype=np.int16 if len(pairs) < 1 << 15 else np.int32)
        rules_at[(row + 1) * (len(rights) + 1) + column + 1] = np.arange(len(pairs))
        rule = rules_at[left[symbols[:-1]] + right[symbols[1:]]]
        at = np.flatnonzero(rule >= 0)
        rule = rule[at].astype(np.int64)
        if len(same := np.flatnonzero((pairs >> 32 == pairs & 0xFFFFFFFF)[rule])):  # in a run of one symbol every second pair is replaced
            run = np.maximum.accumulate(np.where(np.diff(at[same], prepend=-2) > 1, np.arange(len(same)), 0))
            other = same[(np.arange(len(same)) - run) % 2 == 1]
            at, rule = np.delete(at, other), np.delete(rule, other)
        symbols[at] = first + rule
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        rules.append(np.stack([pairs >> 32, pairs & 0xFFFFFFFF], axis=1))
        first += len(pairs)
        if len(at) * 100 < len(keep):
            break
    return symbols, np.concatenate(rules)


def expansion_lengths(rules: np.ndarray, first: int) -> np.ndarray:
    """How many ids each new symbol stands for."""
    lengths = [1] * first
    for a, b in rules.tolist():
        lengths.append(lengths[a] + lengths[b])
    return np.array(lengths[first:], dtype=np.int64)


def decode(symbols: np.ndarray, rules: np.ndarray, expansions: np.ndarray, first: int, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids from ``start`` up to ``stop``; only the symbols that cover them are expanded."""
    sizes = np.concatenate([np.ones(first, dtype=np.int64), expansions.astype(np.int64)])
    ids = np.arange(len(sizes))  # of all symbols, one after the other; each pass replaces new symbols by their pairs
    while (new := ids >= first).any():
        at, pairs = (np.cumsum(1 + new) - 1)[new], rules[ids[new] - first]
        ids = np.repeat(ids, 1 + new)
        ids[at - 1], ids[at] = pairs[:, 0], pairs[:, 1]
    ids, starts = ids.astype(np.uint32), np.cumsum(sizes) - sizes
    ends = np.cumsum(sizes[symbols])
    stop = (int(ends[-1]) if len(ends) else 0) if stop is None else stop
    a, b = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
    covering, before = symbols[a:b], int(ends[a - 1]) if a else 0
    size = sizes[covering]
    at = np.repeat(starts[covering] - np.cumsum(size) + size, size) + np.arange(int(size.sum()))
    return ids[at[start - before:stop - before]]


def _as_bytes(x: np.ndarray) -> bytes:
    return x.astype("<u4").tobytes()


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end: int = 0, shard_ids: int = SHARD_IDS) -> None:
    """Write the documents (doc_id, text) to a new folder in the file format above."""
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer_json(tokenizer))

    def shard(number: int, first: int, names: list[int | None], ids: list[np.ndarray]) -> pa.RecordBatch:
        symbols, rules = compress(np.concatenate(ids), first)
        return pa.RecordBatch.from_pydict({
            "shard": pa.array([number]), "first_symbol": pa.array([first]), "doc_ids": pa.array([names], pa.list_(pa.int64())),
            "doc_lengths": pa.array([[len(x) for x in ids]], pa.list_(pa.int64())), "symbols": pa.array([_as_bytes(symbols)]),
            "rules": pa.array([_as_bytes(rules)]), "expansions": pa.array([_as_bytes(expansion_lengths(rules, first))])})

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids: list[np.ndarray] = []
        names: list[int | None] = []
        with encoding(definition.value) as own:
            for part in many_bytes(few_rows(batches, 500), 2 * shard_ids):
                ids += own.encode(part.column("text").to_pylist(), end)
                names += part.column("doc_id").to_pylist()
                if sum(map(len, ids)) >= shard_ids:
                    yield shard(number, own.size, names, ids)
                    ids, names, number = [], [], number + 1
            if ids:
                yield shard(number, own.size, names, ids)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with short_batches(spark):
        (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(parts, "doc_id")
         .sortWithinPartitions("doc_id", "text").mapInArrow(shards, _FORMAT).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in a folder of token files: ``doc_id``, ``start`` (ids of
    all documents before it) and ``ids`` (32-bit little-endian, as binary)."""
    files = spark.read.parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = files.select("shard", F.aggregate("doc_lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    offsets = sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                x = {k: batch.column(k)[row].as_py() for k in batch.schema.names}
                symbols, rules, expansions = (np.frombuffer(x[k], dtype="<u4") for k in ("symbols", "rules", "expansions"))
                ids = decode(symbols, rules.reshape(-1, 2).astype(np.int64), expansions, x["first_symbol"]).astype("<u4", copy=False)
                ends = np.cumsum(x["doc_lengths"])
                starts = ends - x["doc_lengths"]
                for at in range(0, len(ends), 1000):
                    a, b = starts[at:at + 1000], ends[at:at + 1000]
                    yield pa.RecordBatch.from_pydict({
                        "shard": pa.array([x["shard"]] * len(a)), "doc_id": pa.array(x["doc_ids"][at:at + 1000], pa.int64()),
                        "within": pa.array(a), "ids": pa.array([ids[i:j].tobytes() for i, j in zip(a, b)], pa.binary())})

    rows = files.mapInArrow(documents, "shard long, doc_id long, within long, ids binary")
    return rows.join(F.broadcast(offsets), "shard").select("doc_id", (F.col("offset") + F.col("within")).alias("start"), "ids")


def token_files_job(spark: SparkSession, root: str, path: str | None = None, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of all documents, read them back and digest them."""
    path = path or new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, tokenizer)
    return read_token_files(spark, path).select("doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
                                                F.crc32("ids").alias("ids_crc32"))
