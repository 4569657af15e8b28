"""Tables of the newest row per key that a stream updates batch by batch.

Each micro-batch adds the rows it changed.  Now and then all changes so far are
folded into a snapshot, so a batch reads the latest snapshot and the few
batches since, and of these only the buckets that hold its own keys.

Nothing is changed in place.  A snapshot counts once Spark has marked it as
complete, and covers the batches up to the number in its name.  So a batch that
is retried, also one that was cut off while folding, finds the state as it was
before it and writes the same rows again.  Files that a snapshot has made
superfluous are no longer read; removing them is left to the storage's own
retention rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.operators.relational import latest_per_key
from martworks.sources.tables import file_names, read_if_exists


@dataclass(frozen=True)
class StateTable:
    """Rows by ``keys`` under ``path``, in ``buckets`` parts, with a snapshot
    after every ``fold_every`` batches.  NULL is a key like any other.  The
    number of buckets must stay the same for the life of the table."""

    path: str
    keys: Sequence[str]
    buckets: int = 16
    fold_every: int = 10

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def snapshots(self, spark: SparkSession) -> list[int]:
        """Last batch of each complete snapshot."""
        folder = f"{self.path}/snapshots"
        return sorted(int(name[5:]) for name in file_names(spark, folder)
                      if name.startswith("upto=") and "_SUCCESS" in file_names(spark, f"{folder}/{name}"))

    def read(self, spark: SparkSession, before: int | None = None, buckets: Sequence[int] | None = None) -> DataFrame | None:
        """Newest row per key, over the batches below ``before`` if given and
        in the given buckets; None if nothing has been stored yet."""
        past = [n for n in self.snapshots(spark) if before is None or n < before]
        since = F.col("batch_id") > (past[-1] if past else -1)
        if before is not None:
            since = since & (F.col("batch_id") < before)
        changes = read_if_exists(spark, f"{self.path}/changes")
        parts = [] if changes is None else [changes.where(since)]
        if past and (folded := read_if_exists(spark, f"{self.path}/snapshots/upto={past[-1]}")) is not None:
            parts.append(folded.withColumn("batch_id", F.lit(past[-1])))
        if not parts:
            return None
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        if buckets is not None:
            rows = rows.where(F.col("bucket").isin(list(buckets)))
        columns = [c for c in rows.columns if c not in ("batch_id", "bucket")]
        return latest_per_key(rows, self.keys, ["batch_id"], columns).select(*columns)

    def read_matching(self, rows: DataFrame, before: int) -> DataFrame | None:
        """State before a batch for the buckets that hold the keys of ``rows``."""
        touched = [r[0] for r in rows.select(self._bucket()).distinct().collect()]  # at most one number per bucket
        return self.read(rows.sparkSession, before, touched)

    def store(self, rows: DataFrame, batch_id: int) -> None:
        """Store the new rows of a batch, one for each key at most, and fold
        when it is time.  A retried batch replaces its own rows."""
        self._write(rows.withColumn("batch_id", F.lit(int(batch_id))), f"{self.path}/changes", ["batch_id", "bucket"], "dynamic")
        if (batch_id + 1) % self.fold_every == 0:
            self.fold(rows.sparkSession, batch_id)

    def fold(self, spark: SparkSession, batch_id: int) -> None:
        """Write the state after ``batch_id`` as a snapshot."""
        state = self.read(spark, batch_id + 1)
        if state is not None:
            self._write(state, f"{self.path}/snapshots/upto={int(batch_id)}", ["bucket"], "static")

    def _write(self, rows: DataFrame, path: str, partitions: list[str], mode: str) -> None:
        (rows.withColumn("bucket", self._bucket()).hint("rebalance", "bucket").write.mode("overwrite")
         .option("partitionOverwriteMode", mode).partitionBy(*partitions).parquet(path))
