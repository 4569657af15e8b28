"""Drawing the documents that most resemble a target collection.

1. Every text becomes the buckets of its word runs: the CRC-32 of a run modulo
   the number of buckets.  They are written once; the later steps read them
   instead of the texts.
2. A bucket's gain is the logarithm of how much likelier it is in the target
   than in the documents, in thousandths.  A document's weight is the sum of
   the gains of its runs, looked up in one array.
3. Gumbel noise that depends only on the id makes the highest scores a random
   draw in proportion to the weights, without replacement.
4. The scores are written.  Counting jobs over them narrow the range in which
   the cutoff lies until one number is left, and then that of the ids tied
   there.  Only the drawn rows are sorted, by ranges, for their ranks.

Only the counts of the buckets and a few counts of rows reach the driver.

Results in odd cases: a null text has no words and weighs 0; a null id is drawn
after all others of its score; rows equal in id and score are interchangeable,
and as many of them are drawn as there is room for; an empty table gives an
empty one; columns other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.columns import few_rows
from martworks.llm.fm_index import words_in
from martworks.operators.ranking import global_rank
from martworks.session import new_run_dir
from martworks.sources.tables import read_table

#: Buckets of word runs that a task remembers before it starts anew.
_REMEMBERED = 200_000
#: Thresholds that one counting job tries.
_TRIED = 15


class _Buckets(dict):
    """Bucket of each run, computed when first asked for."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, run: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        found = self[run] = crc32(run) % self.buckets
        return found


def hashed_runs(docs: DataFrame, longest: int = 1, buckets: int = 10_000) -> DataFrame:
    """Write and read again, for each row of ``docs``, its ``doc_id``,
    ``n_words``, ``n_features`` and the buckets of all runs of 1 to
    ``longest`` words as an array of the smallest unsigned type that holds them."""
    kind = np.min_scalar_type(buckets - 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = _Buckets(buckets).__getitem__
        for batch in few_rows(batches):
            n_words, found = [], []
            for text in batch.column("text").to_pylist():
                words = words_in(text)
                runs = list(map(bucket, words))
                for n in range(2, longest + 1):
                    runs += [bucket(b" ".join(words[i:i + n])) for i in range(len(words) - n + 1)]
                n_words.append(len(words))
                found.append(np.array(runs, dtype=kind))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_words": pa.array(n_words, pa.int64()),
                "n_features": pa.array([len(x) for x in found], pa.int64()),
                "buckets": pa.array([x.tobytes() for x in found], pa.binary())})

    path = new_run_dir(docs.sparkSession, "hashed-runs")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .mapInArrow(cut, "doc_id long, n_words long, n_features long, buckets binary").write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def count_buckets(hashed: DataFrame, buckets: int = 10_000) -> np.ndarray:
    """How many runs of all rows of :func:`hashed_runs` lie in each bucket.
    Tasks count their own rows first."""
    kind = np.min_scalar_type(buckets - 1)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in few_rows(batches):
            counts += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=kind), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": counts[used]})

    out = np.zeros(buckets, dtype=np.int64)
    for row in hashed.select("buckets").mapInArrow(tally, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the natural logarithm of the ratio of the smoothed
    shares that each bucket has in the target and in the source, rounded down."""
    k, s_all, t_all = len(source), float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + k) / ((s + 1.0) * (t_all + k))))
                     for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from the SHA-256 of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("null"))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0))).cast("long")


def importance_scores(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Write and read again ``doc_id``, ``n_words``, ``n_features``,
    ``weight`` and ``score`` of every document; ``target`` needs a column ``text``."""
    hashed = hashed_runs(docs, longest, buckets)
    wanted = hashed_runs(target.select(F.lit(None).alias("doc_id"), "text"), longest, buckets)
    gains = bucket_gains(count_buckets(hashed, buckets), count_buckets(wanted, buckets))
    kind = np.min_scalar_type(buckets - 1)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            sums = [int(gains[np.frombuffer(x, dtype=kind)].sum()) for x in batch.column("buckets").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "n_words", "n_features", "weight"])

    path = new_run_dir(docs.sparkSession, "importance-scores")
    (hashed.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
     .withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)).write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def find_cutoff(rows: DataFrame, value: Column, wanted: int) -> int:
    """The greatest whole number that at least ``wanted`` values reach, of a
    column without nulls that has so many.  Each job counts the rows beyond a
    few thresholds and leaves one of the ranges between them."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        tried = sorted({low + max(1, (high - low) * i // _TRIED) for i in range(1, _TRIED + 1)})
        counts = rows.agg(*[F.count(F.when(value >= F.lit(t), 1)) for t in tried]).first()
        reached = sum(n >= wanted for n in counts)
        high = tried[reached] - 1 if reached < len(tried) else high
        low = tried[reached - 1] if reached else low
    return low


def draw_highest(scored: DataFrame, percent: int = 10, min_words: int = 20) -> DataFrame:
    """Add ``rank`` to rows of :func:`importance_scores`: 1, 2, 3 ... for the
    given share of the documents that have ``min_words`` words, by falling
    score and rising id; null for the rest."""
    able = scored.where(F.col("n_words") >= min_words)
    wanted = able.count() * percent // 100
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    # Rises as the id falls, and has no overflow; a null id counts as the last.
    before = F.bitwise_not(F.coalesce("doc_id", F.lit((1 << 63) - 1)))
    score = F.col("score")
    lowest = find_cutoff(able, score, wanted)
    tied = able.where(score == lowest)
    last = find_cutoff(tied, before, wanted - able.where(score > lowest).count())
    drawn = (F.col("n_words") >= min_words) & ((score > lowest) | ((score == lowest) & (before >= F.lit(last))))
    ranked = global_rank(scored.where(drawn), [score.desc(), before.desc()], rank_col="rank")
    # Copies of the last row may reach beyond the share.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")).unionByName(ranked)


def resampled_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Weight, score and rank of every document, drawn to resemble the texts of ``benchmark``."""
    scored = importance_scores(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return draw_highest(scored).select("doc_id", "n_features", "weight", "score", "rank")
