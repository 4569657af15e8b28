"""Documents whose word n-grams are alike: a similarity join by banded MinHash.

1. Every text becomes the set of its n-grams (hashed).  Texts with equal sets
   are copies; they share a fingerprint and go through the rest as one text.
2. Least hash values are joined into bands.  Texts that agree in a band share
   a bucket; :func:`choose_bands` takes as many bands as the target recall needs.
3. Within a bucket, pairs are compared on their whole n-gram sets.  Buckets
   are dealt out in blocks, so neither a task nor an output grows with the
   bucket: a task reports, per text, how many documents it is linked with and
   one text of the group of links it belongs to, never the pairs.  A pair that
   shares several bands is counted in the first one only.
4. Connected links make classes (alternating star contraction).

Results in odd cases: texts shorter than an n-gram count as one n-gram; texts
without words have no links and are a class of their own each; a null id
takes part but names no class if another id can; repeated rows are copies; an
empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.columns import few_rows, fresh, give_back
from martworks.llm.fm_index import words_in
from martworks.session import checkpointed, new_run_dir
from martworks.sources.tables import read_table

#: Rows of a bucket that are compared at once.
BLOCK = 1000
#: Document keys that are sent to all tasks at most, some 100 MB.
SENT_KEYS = 2_000_000
_WIDTH = 4096


def choose_bands(threshold: float, recall: float, rows: int = 5) -> int:
    """Bands of ``rows`` hash values each, so that texts as alike as the
    threshold share one with the given probability at least."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - threshold ** rows)))


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the n-grams of a text's words."""
    words = words_in(text)
    if not words:
        return np.zeros(0, dtype=np.uint64)
    codes, distinct = pd.factorize(np.array(words, dtype=object))
    hashes = pd.util.hash_array(distinct, categorize=False)[codes]
    n = min(n, len(words))
    total = np.zeros(len(words) - n + 1, dtype=np.uint64)
    for i in range(n):
        total = (total ^ total >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(words) - n + 1 + i]
    total = (total ^ total >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(total ^ total >> np.uint64(32))


def fingerprint(ngrams: np.ndarray) -> bytes | None:
    """16 bytes that equal sets share; None for an empty set."""
    return blake2b(ngrams.tobytes(), digest_size=16).digest() if len(ngrams) else None


def band_values(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One number for each band of each set; the sets must not be empty."""
    rng = np.random.default_rng(5)
    joined, starts = np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.zeros((len(sets), bands), dtype=np.uint64)
    for band in range(bands):
        for _ in range(rows):
            salt, factor = rng.integers(0, 1 << 63, 2, dtype=np.uint64)
            least = np.minimum.reduceat((joined ^ salt) * (factor | np.uint64(1)), starts)
            out[:, band] = (out[:, band] ^ least ^ least >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)
    return out.view(np.int64)


def _row_key(docs: DataFrame) -> Column:
    """Tells rows apart that differ in ``doc_id`` or ``text``."""
    return F.unhex(F.md5(F.concat(F.coalesce(docs["doc_id"].cast("string"), F.lit("null")), F.lit(":"), F.coalesce(docs["text"], F.lit("")))
                         .cast("binary")))


def sketch_documents(docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.999, rows: int = 5) -> DataFrame:
    """Write one row for each document to a new folder and read it, so that
    each text is cut into n-grams once: ``doc_id``, ``row_key``, ``print``,
    ``bands``, and ``ngrams`` (32 bits of each hash, which is what pairs are
    compared on).  Texts without words have null prints."""
    bands = choose_bands(threshold, recall, rows)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches, 1000):
            sets = [ngram_set(t, n) for t in batch.column("text").to_pylist()]
            full = [s for s in sets if len(s)]
            values = iter(band_values(full, bands, rows) if full else ())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "row_key": batch.column("row_key"),
                "print": pa.array([fingerprint(s) for s in sets], pa.binary()),
                "bands": pa.array([next(values) if len(s) else None for s in sets], pa.list_(pa.int64())),
                "ngrams": pa.array([np.unique((s >> np.uint64(32)).astype(np.uint32)).tobytes() for s in sets], pa.binary())})

    path = new_run_dir(docs.sparkSession, "ngram-sketches")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), _row_key(docs).alias("row_key"), "text")
     .mapInArrow(sketch, "doc_id long, row_key binary, print binary, bands array<long>, ngrams binary").write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def _links(sets: list[np.ndarray], bands: np.ndarray, band: int, left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which texts of a block are alike (a symmetric matrix), of the pairs
    between ``left`` and ``right`` that share no band before this one."""
    sizes = np.array([len(s) for s in sets], dtype=np.float32)
    wanted = left[:, None] & right[None, :] | right[:, None] & left[None, :]
    np.fill_diagonal(wanted, False)
    wanted &= np.minimum.outer(sizes, sizes) >= threshold * np.maximum.outer(sizes, sizes)
    for earlier in range(band):
        wanted &= bands[:, earlier][:, None] != bands[:, earlier][None, :]
    if not wanted.any():
        return wanted
    used = np.flatnonzero(wanted.any(axis=1))
    values, column, often = np.unique(np.concatenate([sets[i] for i in used]), return_inverse=True, return_counts=True)
    row = np.repeat(used, sizes[used].astype(np.int64))
    shared = often > 1
    on, number = shared[column], np.cumsum(shared) - 1
    row, column = row[on], number[column[on]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(shared.sum()), _WIDTH):
        a, b = np.searchsorted(column, [start, start + _WIDTH])
        part = np.zeros((len(sets), _WIDTH), dtype=np.float32)
        part[row[a:b], column[a:b] - start] = 1
        common += part @ part.T
    return wanted & (common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3)


def _compare(threshold: float):
    """Links of each group of equal (band, value, low, high) in sorted batches."""
    def report(rows: pd.DataFrame) -> pd.DataFrame | None:
        if len(rows) < 2:
            return None
        first = rows.iloc[0]
        side = rows["block"].to_numpy()
        alike = _links([np.frombuffer(x, dtype=np.uint32) for x in rows["ngrams"]], np.stack(rows["bands"].to_numpy()),
                       int(first["band"]), side == first["low"], side == first["high"], threshold)
        if not alike.any():
            return None
        label, before = np.arange(len(rows)), None
        while before is None or (label != before).any():
            before = label
            label = np.minimum(label, np.where(alike, label[None, :], len(rows)).min(axis=1))
        on = alike.any(axis=1)
        prints = rows["print"].to_numpy()
        return pd.DataFrame({"print": prints[on], "other": prints[label[on]],
                             "n_links": (alike @ rows["copies"].to_numpy())[on]})

    def groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = rows[["band", "value", "low", "high"]].to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            edges = [0, *cuts.tolist()]
            found = [r for a, b in zip(edges, edges[1:]) if (r := report(rows.iloc[a:b])) is not None]
            rest = rows.iloc[edges[-1]:]
            if found:
                yield pd.concat(found, ignore_index=True)
        if rest is not None and (r := report(rest)) is not None:
            yield r
        rest = batch = rows = keys = found = None
        give_back()

    return groups


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b), where root is the
    least node it is connected with."""
    def toward_least(pairs: DataFrame, larger_only: bool) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        joined = pairs.join(least, "a")
        if larger_only:
            return joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        return joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.withColumnRenamed("m", "b"))

    edges = edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = toward_least(both, True).where(F.col("a") != F.col("b")).distinct()
        small = toward_least(large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), False)
        edges = checkpointed(small.where(F.col("a") != F.col("b")).distinct())
        state = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state


def text_classes(sketches: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per different n-gram set of :func:`sketch_documents`: its
    ``print``, the least ``doc_id`` that has it, ``n_links`` (the other
    documents each of its copies is linked with), and of its class the
    ``class_id`` (least id) and ``class_key`` (the ``row_key`` of that document)."""
    sketches = sketches.where(F.col("print").isNotNull())
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first")
    texts = checkpointed(sketches.groupBy("print").agg(first, F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands")))
    # Dealt out once, for counting as well as for the join with the counts.
    entries = texts.select("print", F.posexplode("bands").alias("band", "value")).repartition("band", "value")
    buckets = entries.groupBy("band", "value").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = entries.join(buckets, ["band", "value"]).withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
    ngrams = sketches.groupBy("print").agg(F.first("ngrams").alias("ngrams"))
    block = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    dealt = (members.join(texts.select("print", "copies", "bands"), "print").join(ngrams, "print")
             .withColumn("block", block).withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("band", "value", F.least("block", "other_block").alias("low"), F.greatest("block", "other_block").alias("high"),
                     "block", "print", "copies", "bands", "ngrams"))
    keys = ["band", "value", "low", "high"]
    links = checkpointed(dealt.repartition(*keys).sortWithinPartitions(*keys)
                         .mapInPandas(_compare(threshold), "print binary, other binary, n_links long"))
    roots = connected(links.select(F.col("print").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("print").agg(F.sum("n_links").alias("linked"))
    classed = (texts.join(roots.withColumnRenamed("node", "print"), "print", "left").join(counts, "print", "left")
               .select("print", "first", F.coalesce("root", "print").alias("class_print"),
                       (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    least = classed.groupBy("class_print").agg(F.min("first").alias("least"))
    return checkpointed(classed.join(least, "class_print").select(
        "print", "first.doc_id", "n_links", F.col("least.doc_id").alias("class_id"), F.col("least.row_key").alias("class_key")))


def similar_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of links of every document."""
    sketches = sketch_documents(read_table(spark, root, "documents"))
    classes = text_classes(sketches).select("print", "class_id", "n_links")
    return (sketches.select("doc_id", "print").join(classes, "print", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))


def _sent_if_small(keys: DataFrame) -> DataFrame:
    """Keys of 16 bytes, marked to be sent to all tasks if they are at most
    ``SENT_KEYS``.  Otherwise the documents are shuffled to meet them."""
    keys = checkpointed(keys)
    return F.broadcast(keys) if keys.count() <= SENT_KEYS else keys


def one_of_each_class(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pipeline stage: of each class the document with the least id stays,
    unchanged; so do all documents without words."""
    sketches = sketch_documents(docs)
    (key,) = fresh(docs, "row_key")
    rows = docs.withColumn(key, _row_key(docs))
    chosen = text_classes(sketches).select(F.col("class_key").alias(key)).distinct()
    full = sketches.where(F.col("print").isNotNull()).groupBy(F.col("row_key").alias(key)).agg(F.count(F.lit(1)).alias("rows"))
    # Few rows go and fewer are repeated, so documents are held against these.
    repeated = full.where("rows > 1").select(key)
    gone = _sent_if_small(full.join(chosen, key, "left_anti").select(key).unionByName(repeated))
    once = rows.join(_sent_if_small(repeated.join(chosen, key, "left_semi")), key, "left_semi").dropDuplicates([key])
    return rows.join(gone, key, "left_anti").unionByName(once).drop(key)
