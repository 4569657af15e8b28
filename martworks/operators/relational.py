"""Row-level relational operators: deduplication, slices, runs and edges."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martworks.functions.columns import timestamp_literal


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence, keep: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the greatest by ``order_by`` (a list of columns,
    ascending means "later wins").

    Implemented as a grouped ``max`` over a struct whose leading fields are the
    ordering, so it is a single hash aggregation with map-side partial
    aggregation: a hot key is reduced on the map side instead of being
    buffered in one window partition.  Give ``order_by`` a total order
    (end with a unique column) for a deterministic pick.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c not in keys]
    order = _cols(order_by)
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c).alias(c) for c in keep])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in keep])


def earliest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence, keep: Sequence[str] | None = None) -> DataFrame:
    """Like :func:`latest_per_key` but the least row by ``order_by`` wins."""
    keep = [c for c in (keep if keep is not None else df.columns) if c not in keys]
    order = _cols(order_by)
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c).alias(c) for c in keep])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in keep])


def dedupe(df: DataFrame, keys: Sequence[str], order_by: Sequence | None = None, keep_least: bool = True) -> DataFrame:
    """One row per key.  With ``order_by`` the least row (or greatest, with
    ``keep_least=False``) wins; without it the key's rows must be copies."""
    if order_by is None:
        return df.dropDuplicates(list(keys))
    pick = earliest_per_key if keep_least else latest_per_key
    return pick(df, keys, order_by).select(*df.columns)


def day_slice(df: DataFrame, ts_col: str, start, end=None) -> DataFrame:
    """Rows whose ``ts_col`` falls on the days ``start`` to ``end`` (inclusive;
    one day when ``end`` is omitted), as a half-open timestamp range so the
    filter reaches the Parquet scan."""
    start_d = _as_date(start)
    end_d = _as_date(end) if end is not None else start_d
    lo = dt.datetime.combine(start_d, dt.time())
    hi = dt.datetime.combine(end_d + dt.timedelta(days=1), dt.time())
    c = F.col(ts_col)
    return df.where((c >= timestamp_literal(lo)) & (c < timestamp_literal(hi)))


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def consecutive_runs(df: DataFrame, keys: Sequence[str], day_col: str) -> DataFrame:
    """Gaps and islands: maximal runs of consecutive calendar days per key.

    Input rows are (keys..., day); repeated days count once.  Returns
    (keys..., start_date, end_date, days).  The run id is ``day - dense
    rank``; the dense rank is a window over (keys) ordered by day, applied
    after the days are made distinct, so each window row is one key-day.
    """
    days = df.select(*keys, F.col(day_col).alias("_d")).where(F.col("_d").isNotNull()).distinct()
    w = Window.partitionBy(*keys).orderBy("_d")
    grouped = days.withColumn("_grp", F.date_sub(F.col("_d"), F.row_number().over(w).cast("int")))
    runs = grouped.groupBy(*keys, "_grp").agg(F.min("_d").alias("start_date"), F.max("_d").alias("end_date"))
    return runs.select(
        *keys, "start_date", "end_date", (F.datediff("end_date", "start_date") + 1).cast("int").alias("days")
    )


def symmetric_edges(df: DataFrame, src: str, dst: str, out_src: str = "src", out_dst: str = "dst") -> DataFrame:
    """Distinct union of the edges and their reverses, with non-NULL ends."""
    edges = df.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
    both = F.array(*[F.struct(F.col(a).alias(out_src), F.col(b).alias(out_dst)) for a, b in ((src, dst), (dst, src))])
    return edges.select(F.inline(both)).distinct()


def top_k(df: DataFrame, k: int, order_by: Sequence) -> DataFrame:
    """The first ``k`` rows by ``order_by`` (give it a total order)."""
    return df.orderBy(*_cols(order_by)).limit(k)


def scalar(df: DataFrame, expr: Column) -> Column:
    """A one-row aggregate of ``df`` as a scalar subquery column, so it stays
    inside the plan instead of taking a round trip through the driver."""
    return df.agg(expr.alias("_v")).scalar()
