"""Reproducible shuffling of a table into shards.

Rows are numbered 0 to n-1 over the whole table.  A Feistel network permutes
the numbers 0 to 4^k - 1, where 4^k is the least such power that is not below
n; results beyond n-1 are permuted again until they fall below n ("cycle
walking"), which leaves a permutation of 0 to n-1.  The new number gives the
shard (its remainder by the number of shards) and the slot (its quotient).
So shard sizes differ by one at most, and where a row goes can be computed
from its number and n alone, also without Spark (:func:`place`).

Only the numbering moves data.  Nothing depends on what a row holds, so hot
sources and groups of copies are spread like all other rows.

Results in odd cases: rows with a null in an ordering column are numbered
first; rows equal in all ordering columns are interchangeable; an empty table
gives an empty one; other columns pass through, and an output column replaces
an input column of the same name.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.columns import fresh, text_crc32
from martworks.operators.ranking import global_rank
from martworks.sources.tables import read_table

#: Rounds of the network.
ROUNDS = 6


def _feistel(x: np.ndarray, half: int, seed: int) -> np.ndarray:
    low = np.uint64((1 << half) - 1)
    left, right = x >> np.uint64(half), x & low
    for i in range(ROUNDS):
        key = (seed * ROUNDS + i + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1
        mixed = (right + np.uint64(key)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
        left, right = right, left ^ (mixed >> np.uint64(33) & low)
    return left << np.uint64(half) | right


def permute(numbers: np.ndarray, rows: int, seed: int = 0) -> np.ndarray:
    """The place of each row number (from 0) in the shuffled order."""
    half = max(1, ((max(rows, 2) - 1).bit_length() + 1) // 2)
    out = _feistel(np.asarray(numbers, dtype=np.uint64), half, seed)
    while (beyond := out >= rows).any():
        out[beyond] = _feistel(out[beyond], half, seed)
    return out.astype(np.int64)


def place(number: int, rows: int, shards: int, seed: int = 0) -> tuple[int, int]:
    """Shard and slot of one row, from its number (from 0) and the number of rows."""
    new = int(permute(np.array([number]), rows, seed)[0])
    return new % shards, new // shards


def assign_shards(df: DataFrame, order_by: Sequence, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards-1) and ``slot`` (gapless from 0 in each
    shard).  Rows are numbered in the order of ``order_by``.  All columns of
    ``df`` go through one range shuffle, so select what you need."""
    rank, total = fresh(df, "row_rank", "row_total")

    @F.pandas_udf("long")
    def shuffled(number: pd.Series, rows: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), int(rows.iloc[0]), seed) if len(number) else number)

    new, = fresh(df, "new_number")
    numbered = global_rank(df, order_by, rank_col=rank, total_col=total)
    return (numbered.withColumn(new, shuffled(F.col(rank) - 1, F.col(total)))
            .withColumns({"shard": (F.col(new) % shards).cast("int"), "slot": F.floor(F.col(new) / shards)})
            .drop(rank, total, new))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write one folder per shard, its rows in the order of their slots."""
    (assigned.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.mode("errorifexists").partitionBy("shard").parquet(path))


def shards_job(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document.  Sizes count the bytes of the text
    and 16 bytes for the record around it."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), text_crc32(F.col("text")).alias("text_crc32"))
    return assign_shards(docs, ["doc_id", "text_crc32", "size"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
