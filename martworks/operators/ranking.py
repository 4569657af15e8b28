"""Whole-table ranks and equal-count tiles without a single-task window.

``Window.orderBy`` without a partition runs in one task.  Here the table is
range-partitioned on the (total) order, each partition is sorted, and the
position inside a partition comes from ``monotonically_increasing_id``
(partition index in the upper bits, row index in the lower 33 bits).  The
partition sizes - one small row per partition - give each partition's
offset, which is broadcast back.  The ranged table is checkpointed so the
sizes and the ranks see the same partitioning even if an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martworks.session import checkpointed, shared_dir

_LOW_BITS = (1 << 33) - 1


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def global_rank(df: DataFrame, order_by: Sequence, rank_col: str = "rank", total_col: str | None = None,
                partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: 1..n in ascending ``order_by``, which must be a total
    order (end with a unique column).  With ``total_col`` also add n."""
    spark = df.sparkSession
    shared_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _cols(order_by)
    ranged = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_rid"), 33)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    whole = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(whole).alias("_total"),
    )
    ranked = ranged.join(F.broadcast(offsets), part == F.col("_part"))
    ranked = ranked.withColumn(rank_col, F.col("_offset") + F.col("_rid").bitwiseAND(F.lit(_LOW_BITS)) + 1)
    if total_col:
        ranked = ranked.withColumn(total_col, F.col("_total"))
    return ranked.drop("_rid", "_part", "_offset", "_total")


def tile_of_rank(rank: Column, total: Column, tiles: int) -> Column:
    """Tile (1..tiles) of a 1-based rank, as SQL ``ntile``: with q = n div
    tiles and r = n mod tiles, tiles 1..r hold q+1 rows and the rest q."""
    q = F.floor(total / tiles)
    r = total - q * tiles
    big = r * (q + 1)
    first = F.floor((rank - 1) / (q + 1)) + 1
    rest = r + F.floor((rank - 1 - big) / F.greatest(q, F.lit(1))) + 1
    return F.when(rank <= big, first).otherwise(rest).cast("int")


def quantile_score(df: DataFrame, metric, tie_break: str, out_col: str, tiles: int = 5) -> DataFrame:
    """Equal-count score 1..tiles over the whole table, ascending by
    (metric, tie_break): the largest metrics get the highest score."""
    ranked = global_rank(df, [metric, tie_break], rank_col="_rank", total_col="_n")
    return ranked.withColumn(out_col, tile_of_rank(F.col("_rank"), F.col("_n"), tiles)).drop("_rank", "_n")


def dense_ids(df: DataFrame, order_by: Sequence, id_col: str, start: Column | int = 0) -> DataFrame:
    """Number the rows 1..n (plus ``start``) in ``order_by`` order; the rows
    should be distinct in the ordering columns."""
    ranked = global_rank(df, order_by, rank_col="_rank")
    offset = start if isinstance(start, Column) else F.lit(start)
    return ranked.withColumn(id_col, (F.col("_rank") + offset).cast("int")).drop("_rank")


def ordered_lag(df: DataFrame, keys: Sequence[str], order_by: Sequence, cols: Sequence[str],
                prefix: str = "previous_") -> DataFrame:
    """Previous row's ``cols`` within each key, in ``order_by`` order (which
    with ``keys`` must be a total order), as ``prefix + col``; NULL for a
    key's first row.

    Equivalent to ``lag`` over ``Window.partitionBy(keys).orderBy(order_by)``
    but without gathering a key into one task: rows are ranked over the
    whole table in (keys, order_by) order, and each row is joined to the row
    ranked just before it.  Both steps spread a hot key over many tasks.
    """
    ranked = global_rank(df, [*keys, *order_by], rank_col="_rank")
    prev = ranked.select((F.col("_rank") + 1).alias("_next"),
                         *[F.col(k).alias(f"_pk_{k}") for k in keys],
                         *[F.col(c).alias(f"{prefix}{c}") for c in cols])
    joined = ranked.join(prev, ranked["_rank"] == prev["_next"], "left")
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_pk_{k}"))
    out = joined
    for c in cols:
        out = out.withColumn(f"{prefix}{c}", F.when(same, F.col(f"{prefix}{c}")))
    return out.drop("_rank", "_next", *[f"_pk_{k}" for k in keys])


def quantile_scores(df: DataFrame, metrics: dict[str, str], tie_break: str, tiles: int = 5) -> DataFrame:
    """Several equal-count scores in one pass: ``metrics`` maps an output
    column to the metric it scores (ascending by (metric, tie_break)).

    The metrics are stacked into one frame keyed by metric number, ranked
    once over (metric number, value, tie_break), and folded back per
    ``tie_break`` value, which must be unique.  One range shuffle and one
    aggregation instead of one ranked pass per metric.  ``df`` is computed
    once and kept, since each metric and the result read it.
    """
    df = checkpointed(df)
    names = list(metrics)
    value_cols = [f"_v{i}" for i in range(len(names))]
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for i, name in enumerate(names):
        vals = [F.col(metrics[name]).alias(v) if j == i else F.lit(None).cast(types[metrics[names[j]]]).alias(v)
                for j, v in enumerate(value_cols)]
        parts.append(df.select(F.lit(i).alias("_m"), *vals, F.col(tie_break)))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    ranked = global_rank(stacked, ["_m", *value_cols, tie_break], rank_col="_rank", total_col="_n")
    per_metric = F.col("_n") / F.lit(len(names))
    local = F.col("_rank") - F.col("_m") * per_metric
    scored = ranked.select(tie_break, "_m", tile_of_rank(local, per_metric, tiles).alias("_s"))
    folded = scored.groupBy(tie_break).agg(*[F.max(F.when(F.col("_m") == i, F.col("_s"))).alias(n)
                                             for i, n in enumerate(names)])
    return df.join(folded, tie_break)
