"""Document quality learned from preference pairs (Bradley-Terry model).

A document's strength is a weighted sum of statistics of its text.  The
weights make labelled good documents beat labelled poor ones: the loss is
logistic in the difference of a pair's statistics.  A quantile of the
strengths, at the share of poor documents among the labelled ones, becomes
the threshold, and strengths are mapped to scores from 0 to 1 so that the
threshold lies at ``CUT``.

All labelled documents take part.  The statistics are computed by DataFrame
functions within each row, pairs are formed by a join, and each step of the fit
adds up its sums over the pairs in the tasks, so only these sums reach the driver.

Results in odd cases: a null text counts as an empty one and gets a score
too; labels that are null are left out, repeated ones count again; without
good and poor examples every document scores 0.5; other columns pass through
and ``score`` replaces a column of that name; an empty table gives an empty one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.columns import let, remainder, words_of
from martworks.operators.ranking import global_rank
from martworks.session import checkpointed
from martworks.sources.tables import read_table

#: Score at the threshold: documents below it are rejected.
CUT = 0.3
#: Length of :func:`text_statistics`.
STATISTICS = 12
#: Documents of the rarer kind that each one of the commoner kind is compared with.
PARTNERS = 4


def text_statistics(text: Column) -> Column:
    """What a text's quality is judged by, as an array of doubles."""
    full = F.coalesce(text, F.lit(""))
    # All but small letters, letters without case, digits and white space: few characters.
    odd = F.regexp_replace(full, "[\\p{Ll}\\p{Lo}\\p{M}\\p{N}\\s]+", "")

    def share(part: Column, whole: Column) -> Column:
        return F.log1p(part * 100.0 / F.greatest(whole, F.lit(1)))

    def by_marks(x: Column) -> Column:
        chars, marks = x["chars"], F.regexp_replace(x["odd"], "\\p{L}+", "")
        return F.array(share(F.length(x["odd"]) - F.length(marks), chars), share(F.length(marks), chars),
                       *[share(F.length(marks) - F.length(F.translate(marks, group, "")), chars)
                         for group in ("#*$%&<>", "|»›•·", "!?", ".,;:")])

    def by_words(w: Column) -> Column:
        n = F.size(w)
        return F.array(F.log1p(n.cast("double")), share(n - F.size(F.array_distinct(w)), n),
                       share(F.size(F.filter(w, lambda x, i: F.get(w, i + 1) == x)), n),
                       F.length(F.array_join(w, "")) * 1.0 / F.greatest(n, F.lit(1)))

    def by_lines(x: Column) -> Column:
        return F.array(F.log1p(F.size(x).cast("double")), share(F.size(x) - F.size(F.array_distinct(x)), F.size(x)))

    return F.concat(let(F.struct(F.length(full).alias("chars"), odd.alias("odd")), by_marks),
                    let(words_of(full), by_words), let(F.split(full, "\n"), by_lines))


def strength(statistics: Column, weights: Sequence[float]) -> Column:
    """Weighted sum of the statistics."""
    products = F.zip_with(statistics, F.array(*map(F.lit, weights)), lambda x, w: x * w)
    return F.aggregate(products, F.lit(0.0), lambda a, b: a + b)


@dataclass(frozen=True)
class Ranker:
    """Weights of the statistics, and the strength at the threshold."""

    weights: tuple[float, ...]
    threshold: float

    def score(self, statistics: Column) -> Column:
        """0 to 1; ``CUT`` at the threshold."""
        return 1 / (1 + F.exp(F.lit(self.threshold - math.log(CUT / (1 - CUT))) - strength(statistics, self.weights)))


def _pairs(known: DataFrame, poor: int, good: int) -> DataFrame:
    """Differences ``d`` of the statistics of a good and a poor document.

    ``known`` holds poor documents numbered from 1 and after them the good
    ones.  Each document of the commoner kind meets ``PARTNERS`` of the other
    kind, who take turns, so every document is in a pair."""
    few = min(poor, good)
    common = F.col("good") == F.lit(good > poor)
    number = F.col("number") - 1 - F.when(F.col("good"), F.lit(poor)).otherwise(F.lit(0))
    many = known.where(common).select("x", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(PARTNERS - 1)), lambda k: (number * PARTNERS + k) % few)).alias("turn"))
    others = known.where(~common).select(number.alias("turn"), F.col("x").alias("y"))
    first, second = ("x", "y") if good > poor else ("y", "x")
    return many.join(others, "turn").select(F.zip_with(first, second, lambda a, b: a - b).alias("d"))


def _slope_and_bend(pairs: DataFrame, scale: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivatives of the pairs' mean log-likelihood."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, slope, bend = 0, np.zeros(len(w)), np.zeros((len(w), len(w)))
        for batch in batches:
            d = batch.column("d").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(w)) / scale
            lost = 1 / (1 + np.exp(np.clip(d @ w, -30, 30)))  # the chance given to the poor document
            count, slope, bend = count + len(d), slope + d.T @ lost, bend + (d * (lost * (1 - lost))[:, None]).T @ d
        yield pa.RecordBatch.from_pydict({"sums": pa.array([[float(count), *slope, *bend.ravel()]], pa.list_(pa.float64()))})

    sums = np.sum([r.sums for r in pairs.mapInArrow(add_up, "sums array<double>").collect()], axis=0)
    return sums[1:len(w) + 1] / sums[0], sums[len(w) + 1:].reshape(len(w), len(w)) / sums[0]


def train_ranker(docs: DataFrame, labels: DataFrame, label: str = "quality", ridge: float = 1e-3, steps: int = 30) -> Ranker:
    """Learn from all labelled documents, by Newton's method."""
    marked = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", (F.col(label) == 1).alias("good"))
    # Statistics are far smaller than texts, so they are what the join moves.
    known = checkpointed(docs.select("doc_id", text_statistics(F.col("text")).alias("x")).join(marked, "doc_id"))
    x = [F.get("x", F.lit(i)) for i in range(STATISTICS)]
    found = known.agg(F.count_if("good"), F.count_if(~F.col("good")), *map(F.stddev_pop, x)).first()
    good, poor = found[:2]
    if not good or not poor:
        return Ranker((0.0,) * STATISTICS, math.log(CUT / (1 - CUT)))
    known = global_rank(known, ["good", F.xxhash64("doc_id"), "doc_id", "x"], "number")
    pairs, scale, w = checkpointed(_pairs(known, poor, good)), np.array(found[2:]) + 1e-9, np.zeros(STATISTICS)
    for _ in range(steps):
        slope, bend = _slope_and_bend(pairs, scale, w)
        step = np.linalg.solve(bend + ridge * np.eye(len(w)), slope - ridge * w)
        w += step
        if np.abs(step).max() < 1e-9:
            break
    weights = (w / scale).tolist()
    # The strengths between which the share of poor documents ends.
    strengths = global_rank(known.select(strength(F.col("x"), weights).alias("strength"), "number"), ["strength", "number"])
    return Ranker(tuple(weights), strengths.where(F.col("rank").isin(poor, poor + 1)).agg(F.avg("strength")).first()[0])


def score_documents(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Add ``score``."""
    return docs.withColumn("score", ranker.score(text_statistics(F.col("text"))))


def _learned(spark: SparkSession, docs: DataFrame, root: str) -> Ranker:
    """Learn from the labels outside the held-out fifth."""
    return train_ranker(docs, read_table(spark, root, "labels").where(remainder(F.col("doc_id"), 5) != 0))


def quality_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Score of every document, learned without the held-out fifth."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_documents(docs, _learned(spark, docs, root))
    return scored.select("doc_id", (remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= CUT).cast("int").alias("predicted"))


def keep_strong_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pipeline stage: documents that score at least the threshold, unchanged.
    The labels speak of the texts in the table ``documents``, so these are learned from."""
    ranker = _learned(spark, read_table(spark, root, "documents"), root)
    return docs.where(ranker.score(text_statistics(F.col("text"))) >= CUT)
