"""Customer segments (RFM), order status history and the source audit.

Users are scored 1..5 on recency (last closed order), frequency (closed
orders) and monetary value (closed spend).  Scores are equal-count tiles
over all users, computed with a distributed whole-table rank rather than a
single-task ``ntile`` window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.functions.columns import seconds_between, timestamp_literal
from martworks.operators.quality import bucket_balance, count_null_rows, profile
from martworks.operators.ranking import ordered_lag, quantile_scores
from martworks.sources.sinks import write_parquet

SCORES = ("recency", "frequency", "monetary_value")


def rfm_metrics(users: DataFrame, orders: DataFrame, since=None) -> DataFrame:
    """Per user: last closed order time, closed order count and spend.

    ``users`` has ``user_id``; ``orders`` has ``user_id``, ``order_ts``,
    ``payment`` and a boolean ``closed``.  A user without closed orders gets
    count 0, spend 0 and, as last time, the earliest order time of the
    whole (``since``-filtered) order table.  Orders of unknown users are
    ignored.  Users and orders meet in one union + aggregation, so there is
    a single shuffle and the orders are pre-aggregated map-side.
    """
    if since is not None:
        orders = orders.where(F.col("order_ts") >= timestamp_literal(since))
    fallback = orders.agg(F.min(F.col("order_ts").cast("timestamp"))).scalar()
    closed = F.coalesce(F.col("closed"), F.lit(False))
    from_orders = orders.select(
        F.col("user_id").cast("long").alias("user_id"),
        F.lit(False).alias("_is_user"),
        F.when(closed, F.col("order_ts").cast("timestamp")).alias("_closed_ts"),
        F.when(closed, F.lit(1)).alias("_closed"),
        F.when(closed, F.col("payment").cast("decimal(18,2)")).alias("_pay"),
    )
    from_users = users.select(
        F.col("user_id").cast("long").alias("user_id"),
        F.lit(True).alias("_is_user"),
        F.lit(None).cast("timestamp").alias("_closed_ts"),
        F.lit(None).cast("int").alias("_closed"),
        F.lit(None).cast("decimal(18,2)").alias("_pay"),
    )
    per_user = from_users.unionByName(from_orders).groupBy("user_id").agg(
        F.max("_is_user").alias("_is_user"),
        F.max("_closed_ts").alias("_last"),
        F.count("_closed").alias("order_count"),
        F.sum("_pay").alias("_spend"),
    )
    return per_user.where(F.col("_is_user")).select(
        "user_id",
        F.coalesce(F.col("_last"), fallback).alias("last_order_ts"),
        F.col("order_count").cast("long").alias("order_count"),
        F.coalesce(F.col("_spend"), F.lit(0)).cast("decimal(38,2)").alias("spend"),
    )


def rfm_scores(metrics: DataFrame, tiles: int = 5) -> DataFrame:
    """Score each metric 1..tiles, ascending by (metric, user_id), 5 best."""
    scored = quantile_scores(metrics, {"recency": "last_order_ts", "frequency": "order_count",
                                       "monetary_value": "spend"}, "user_id", tiles)
    return scored.select("user_id", "recency", "frequency", "monetary_value")


def rfm_segments(users: DataFrame, orders: DataFrame, since=None, tiles: int = 5) -> DataFrame:
    """The segment mart: (user_id, recency, frequency, monetary_value)."""
    return rfm_scores(rfm_metrics(users, orders, since), tiles)


def rfm_bucket_balance(segments: DataFrame, tiles: int = 5) -> DataFrame:
    """Users per (dimension, score) and whether each dimension is balanced."""
    return bucket_balance(segments, SCORES, tiles)


def check_segments(segments: DataFrame, users: DataFrame, tiles: int = 5) -> None:
    """Raise unless every score is balanced and every user appears once."""
    balance = rfm_bucket_balance(segments, tiles)
    unbalanced = balance.where(~F.col("balanced")).select("dimension").distinct().collect()
    if unbalanced:
        raise ValueError(f"unbalanced scores: {[r[0] for r in unbalanced]}")
    stats = segments.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("ids")).first()
    expected = users.select("user_id").distinct().count()
    if not (stats["rows"] == stats["ids"] == expected):
        raise ValueError(f"segment rows {stats['rows']}, distinct users {stats['ids']}, expected {expected}")


def publish_rfm_segments(users: DataFrame, orders: DataFrame, mart_path: str, since=None, tiles: int = 5) -> DataFrame:
    """Whole segment job: score, replace the mart at ``mart_path``, check it,
    and return the mart as written."""
    spark = users.sparkSession
    write_parquet(rfm_segments(users, orders, since, tiles), mart_path)
    mart = spark.read.parquet(mart_path)
    check_segments(mart, users, tiles)
    return mart


def orders_current(status_log: DataFrame) -> DataFrame:
    """Each order with the status and time of its log row with the highest
    status id (even when a lower status is later in time).

    ``status_log`` has ``order_id``, ``user_id``, ``status_id``, ``dttm``.
    """
    best = status_log.where(F.col("status_id").isNotNull()).groupBy("order_id").agg(
        F.max(F.struct("status_id", "dttm", "user_id")).alias("_b"))
    return best.select(
        F.col("order_id").cast("long").alias("order_id"),
        F.col("_b.user_id").cast("long").alias("user_id"),
        F.col("_b.status_id").cast("int").alias("status"),
        F.col("_b.dttm").cast("timestamp").alias("order_ts"),
    )


def order_gaps(status_log: DataFrame, closed_status: int = 4) -> DataFrame:
    """Gap between each user's consecutive closed orders, from closing rows
    only: (user_id, order_id, previous_close_time, close_time, gap_seconds).

    The previous close time comes from :func:`ordered_lag`, so a user with a
    large share of all orders is still spread over many tasks.
    """
    closing = status_log.where(F.col("status_id") == closed_status).groupBy("order_id").agg(
        F.min("dttm").cast("timestamp").alias("close_time"), F.max("user_id").alias("user_id"))
    closing = closing.select(F.col("user_id").cast("long").alias("user_id"),
                             F.col("order_id").cast("long").alias("order_id"), "close_time")
    lagged = ordered_lag(closing, ["user_id"], ["close_time", "order_id"], ["close_time"])
    return lagged.select("user_id", "order_id", "previous_close_time", "close_time",
                         seconds_between("previous_close_time", "close_time").alias("gap_seconds"))


def order_gap_extremes(gaps: DataFrame) -> DataFrame:
    """Count, min, max and mean of the non-NULL gaps, as one row."""
    g = F.col("gap_seconds")
    return gaps.agg(
        F.count(g).cast("long").alias("gaps"),
        F.min(g).cast("long").alias("min_gap_seconds"),
        F.max(g).cast("long").alias("max_gap_seconds"),
        F.avg(g).cast("double").alias("avg_gap_seconds"),
    )


def source_audit(frames: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: profile, plus the table's count of rows with a
    NULL and of first-column values that occur more than once."""
    parts = []
    for name, df in frames.items():
        key = df.columns[0]
        null_rows = df.agg(count_null_rows(df)).scalar()
        duplicate_keys = (df.groupBy(key).count().where(F.col("count") > 1)
                          .agg(F.count(F.lit(1))).scalar())
        parts.append(profile(df, name).withColumn("null_rows", null_rows).withColumn("duplicate_keys", duplicate_keys))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "data_type", F.col("rows").cast("long"),
                      F.col("non_null").cast("long"), F.col("distinct_values").cast("long"),
                      "min_value", "max_value", F.col("null_rows").cast("long"), F.col("duplicate_keys").cast("long"))
