"""Couriers: unpack paged REST snapshots and derive the tables of the courier
warehouse (dimensions, orders, time dimension, delivery fact) and monthly
courier payouts with rating tiers and floors.
:mod:`martworks.plans.courier_loads` keeps them up to date, load by load.

Snapshots arrive as rows of (page id, entity, JSON array text, fetch time).
Each page is parsed once with ``from_json`` into typed elements, so parsing
is spread over the pages.  The newest version of every object is chosen by
a grouped ``max`` over (fetch time, tie-breaks), which is the same result as
replaying the fetches in order with an upsert by natural key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from martworks.functions.columns import parse_timestamp, time_of_day
from martworks.operators.loading import latest_snapshot
from martworks.operators.quality import check_rows, find_orphans, row_counts
from martworks.sources.files import INTEGER_TEXT

NAMED_OBJECT = StructType([StructField("_id", StringType()), StructField("name", StringType())])

#: Delivery fields as text; typing happens after parsing so a bad value is NULL, not a lost row.
DELIVERY_TEXT = StructType([StructField(n, StringType()) for n in (
    "order_id", "order_ts", "delivery_id", "courier_id", "address", "delivery_ts", "rate", "sum", "tip_sum")])

DELIVERY_COLUMNS = ["delivery_id", "order_id", "courier_id", "address", "order_ts", "delivery_ts", "rate", "sum", "tip_sum"]

#: Payout tiers by the order's mean rating: (lower bound of rating, share of the order sum, floor).
PAYOUT_TIERS = [(4.9, "0.10", 200), (4.5, "0.08", 175), (4.0, "0.07", 150), (None, "0.05", 100)]


def snapshot_journal(raw: DataFrame) -> DataFrame:
    """One entry per (entity, fetch): pages, parsed objects (0 for a page
    that does not parse) and whether it is the entity's newest fetch."""
    per_fetch = raw.groupBy("entity", "update_ts").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.coalesce(F.json_array_length("object_value"), F.lit(0))).cast("long").alias("objects"),
    )
    newest = F.max("update_ts").over(Window.partitionBy("entity"))
    return per_fetch.select("entity", "update_ts", "pages", "objects", (F.col("update_ts") == newest).alias("is_latest"))


def parse_deliveries(pages: DataFrame) -> DataFrame:
    """One typed row per element of each deliveries page, with ``page_id``,
    ``position`` (0-based) and ``update_ts``."""
    elems = pages.select(
        F.col("id").alias("page_id"), "update_ts",
        F.posexplode(F.from_json("object_value", "array<string>")).alias("position", "_json"))
    parsed = elems.withColumn("_d", F.from_json("_json", DELIVERY_TEXT))

    def d(c):
        return F.col(f"_d.{c}")

    return parsed.select(
        F.col("page_id").cast("long"), F.col("position").cast("int"),
        d("order_id").alias("order_id"), parse_timestamp(d("order_ts")).alias("order_ts"),
        d("delivery_id").alias("delivery_id"), d("courier_id").alias("courier_id"), d("address").alias("address"),
        parse_timestamp(d("delivery_ts")).alias("delivery_ts"),
        F.when(d("rate").rlike(INTEGER_TEXT), d("rate").try_cast("int")).alias("rate"),
        d("sum").try_cast("decimal(14,2)").alias("sum"), d("tip_sum").try_cast("decimal(14,2)").alias("tip_sum"),
        "update_ts",
    )


def latest_delivery_snapshot(raw: DataFrame) -> DataFrame:
    """Deliveries of the newest journalled fetch, one row per element."""
    return parse_deliveries(latest_snapshot(raw, "deliveries")).select(
        "page_id", "position", "order_id", "order_ts", "delivery_id", "courier_id", "address", "delivery_ts",
        "rate", "sum", "tip_sum", "update_ts")


def named_dimension(raw: DataFrame, entity: str, id_col: str, name_col: str) -> DataFrame:
    """Every object the service ever listed for ``entity``, named as in the
    newest fetch that lists it (the greater name if that fetch has two)."""
    return newest_names(raw, entity, id_col, name_col).drop("update_ts")


def newest_names(raw: DataFrame, entity: str, id_col: str, name_col: str) -> DataFrame:
    """:func:`named_dimension` with the time of the fetch that gave the name."""
    objs = raw.where(F.col("entity") == entity).select(
        "update_ts", F.explode(F.from_json("object_value", "array<struct<_id:string,name:string>>")).alias("_o"))
    objs = objs.where(F.col("_o._id").isNotNull())
    best = objs.groupBy(F.col("_o._id").alias(id_col)).agg(F.max(F.struct("update_ts", F.col("_o.name").alias("n"))).alias("_b"))
    return best.select(id_col, F.col("_b.n").alias(name_col), "_b.update_ts")


def courier_dimension(raw: DataFrame) -> DataFrame:
    return named_dimension(raw, "couriers", "courier_id", "courier_name")


def restaurant_dimension(raw: DataFrame) -> DataFrame:
    return named_dimension(raw, "restaurants", "restaurant_id", "restaurant_name")


def delivery_versions(raw: DataFrame) -> DataFrame:
    """Newest version of every delivery over all fetches, nothing dropped:
    the newest fetch wins, then the greater (rate, tip_sum)."""
    return newest_versions(parse_deliveries(raw.where(F.col("entity") == "deliveries")), ["delivery_id"], "update_ts").drop("update_ts")


def newest_versions(deliveries: DataFrame, keys: list[str], fetch_col: str) -> DataFrame:
    """Newest row by ``fetch_col`` per key, then that of the greater (rate, tip_sum)."""
    order = [c for c in [fetch_col, "rate", "tip_sum", "order_id", "courier_id", "address", "order_ts", "delivery_ts", "sum"] if c not in keys]
    best = deliveries.where(F.col("delivery_id").isNotNull()).groupBy(*keys).agg(F.max(F.struct(*order)).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in order])


def delivery_rules() -> dict:
    """Table rules of the delivery fact; a rule whose test is NULL passes."""
    rate, s, tip = F.col("rate"), F.col("sum"), F.col("tip_sum")
    return {
        "rate_not_null": rate.isNotNull(),
        "rate_range": rate.between(1, 5),
        "sum_not_negative": s >= 0,
        "tip_not_negative": tip >= 0,
        "delivered_after_order": F.col("delivery_ts") >= F.col("order_ts"),
    }


def delivery_rule_check(raw: DataFrame) -> DataFrame:
    """Deliveries (newest versions) that break a rule, with the failed rules."""
    _, bad = check_rows(delivery_versions(raw), delivery_rules())
    return bad.select("delivery_id", "failed")


def delivery_orphans(raw: DataFrame, couriers: DataFrame | None = None) -> DataFrame:
    """Deliveries whose non-NULL courier the service never listed."""
    couriers = couriers if couriers is not None else courier_dimension(raw)
    return find_orphans(delivery_versions(raw), couriers, ["courier_id"]).select("delivery_id", "courier_id")


def courier_deliveries(raw: DataFrame, couriers: DataFrame | None = None) -> DataFrame:
    """Delivery fact: newest versions with a rating of 1..5 and a known
    courier."""
    couriers = couriers if couriers is not None else courier_dimension(raw)
    versions = delivery_versions(raw).where(F.col("rate").between(1, 5))
    known = versions.join(couriers.select("courier_id"), "courier_id", "left_semi")
    return known.select(*DELIVERY_COLUMNS)


def courier_orders(deliveries: DataFrame) -> DataFrame:
    """Orders of the delivery fact: order time from the delivery with the
    latest delivery_ts (ties to the greater delivery_id) and the number of
    deliveries."""
    agg = deliveries.groupBy("order_id").agg(
        F.max(F.struct("delivery_ts", "delivery_id", "order_ts")).alias("_b"),
        F.count(F.lit(1)).alias("deliveries"))
    return agg.select("order_id", F.col("_b.order_ts").alias("order_ts"), F.col("deliveries").cast("long"))


def timestamp_dimension(deliveries: DataFrame) -> DataFrame:
    """Each distinct order or delivery time, split into parts."""
    ts = deliveries.select(F.explode(F.array("order_ts", "delivery_ts")).alias("ts")).where(F.col("ts").isNotNull()).distinct()
    return ts.select("ts", F.year("ts").alias("year"), F.month("ts").alias("month"), F.dayofmonth("ts").alias("day"),
                     time_of_day("ts").alias("time"), F.to_date("ts").alias("date"))


def payout(rate_avg, order_sum):
    """Payout of one order, from its mean rating and its sum."""
    pay = None
    for bound, share, floor in PAYOUT_TIERS:
        amount = F.greatest(F.lit(share).cast("decimal(3,2)") * order_sum, F.lit(floor).cast("decimal(14,2)"))
        if bound is None:
            pay = pay.otherwise(amount) if pay is not None else amount
        else:
            cond = rate_avg >= F.lit(bound)
            pay = F.when(cond, amount) if pay is None else pay.when(cond, amount)
    return pay


def courier_ledger(deliveries: DataFrame, couriers: DataFrame) -> DataFrame:
    """Monthly payout per courier, by month of delivery.

    Per (courier, month, order) the payout is max(share x order sum, floor)
    with the tier chosen by that order's mean rating; per (courier, month)
    the payouts, sums, tips and counts add up.  Money is rounded half up to
    two places at the end.  Two map-side-combined aggregations.
    """
    d = deliveries.withColumn("settlement_year", F.year("delivery_ts")).withColumn("settlement_month", F.month("delivery_ts"))
    per_order = d.groupBy("courier_id", "settlement_year", "settlement_month", "order_id").agg(
        F.avg("rate").alias("_r"), F.max("sum").alias("_order_sum"),
        F.count(F.lit(1)).alias("_n"), F.sum("sum").alias("_sum"), F.sum("rate").alias("_rates"),
        F.sum("tip_sum").alias("_tips"))
    per_order = per_order.withColumn("_pay", payout(F.col("_r"), F.col("_order_sum")))
    monthly = per_order.groupBy("courier_id", "settlement_year", "settlement_month").agg(
        F.sum("_n").alias("orders_count"), F.sum("_sum").alias("total"), F.sum("_rates").alias("rates"),
        F.sum("_pay").alias("pay"), F.sum("_tips").alias("tips"))
    out = ledger_columns(monthly, F.col("settlement_year"), F.col("settlement_month"))
    return out.join(couriers.select("courier_id", "courier_name"), "courier_id", "left").select(
        "courier_id", "courier_name", "settlement_year", "settlement_month", *LEDGER_MEASURES)


#: What the ledger says about a courier's month.
LEDGER_MEASURES = ["orders_count", "order_total_sum", "rate_avg", "order_processing_fee", "courier_order_sum", "courier_tips_sum",
                   "courier_reward_sum"]


def ledger_columns(monthly: DataFrame, year: Column, month: Column) -> DataFrame:
    """Ledger measures from the sums of a courier's month: ``orders_count``,
    ``total``, ``rates``, ``pay`` and ``tips``.  Other columns stay."""
    def money(c):
        return F.round(c, 2).cast("decimal(20,2)")

    tips = F.coalesce(F.col("tips"), F.lit(0))
    used = ["orders_count", "total", "rates", "pay", "tips", "year", "month", "settlement_year", "settlement_month"]
    return monthly.select(
        *[c for c in monthly.columns if c not in used], year.cast("int").alias("settlement_year"), month.cast("int").alias("settlement_month"),
        F.col("orders_count").cast("long").alias("orders_count"), money(F.col("total")).alias("order_total_sum"),
        (F.col("rates") / F.col("orders_count")).cast("double").alias("rate_avg"),
        money(F.col("total") * F.lit("0.25").cast("decimal(3,2)")).alias("order_processing_fee"),
        money(F.col("pay")).alias("courier_order_sum"), money(tips).alias("courier_tips_sum"),
        money(F.col("pay") + F.lit("0.95").cast("decimal(3,2)") * tips).alias("courier_reward_sum"))


def courier_layer_row_counts(raw: DataFrame) -> DataFrame:
    """Row count of every courier warehouse table after a full load."""
    couriers = courier_dimension(raw)
    deliveries = courier_deliveries(raw, couriers)
    return row_counts({
        "stg_pages": raw,
        "dm_couriers": couriers,
        "dm_orders": courier_orders(deliveries),
        "dm_timestamps": timestamp_dimension(deliveries),
        "fct_deliveries": deliveries,
        "cdm_courier_ledger": courier_ledger(deliveries, couriers),
    })


# Jobs over a folder of raw tables ------------------------------------------------

def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    from martworks.sources.tables import read_table
    return read_table(spark, tables_dir, "api_snapshots")


def courier_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return courier_dimension(_pages(spark, tables_dir))


def restaurant_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restaurant_dimension(_pages(spark, tables_dir))


def latest_delivery_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_delivery_snapshot(_pages(spark, tables_dir))


def courier_deliveries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return courier_deliveries(_pages(spark, tables_dir))


def courier_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return courier_orders(courier_deliveries(_pages(spark, tables_dir)))


def timestamp_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timestamp_dimension(courier_deliveries(_pages(spark, tables_dir)))


def delivery_rule_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_rule_check(_pages(spark, tables_dir))


def delivery_orphans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_orphans(_pages(spark, tables_dir))


def snapshot_journal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_journal(_pages(spark, tables_dir))


def courier_layer_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return courier_layer_row_counts(_pages(spark, tables_dir))


# Expected results as SQL (DuckDB dialect, over the raw table as a view) -----------------------

_DELIVERY_ELEMENTS = """
WITH e AS (
  SELECT id AS page_id, update_ts, entity, unnest(json_extract(object_value, '$[*]')) AS j,
         unnest(range(CAST(coalesce(json_array_length(object_value), 0) AS BIGINT))) AS position
  FROM api_snapshots WHERE entity = 'deliveries' AND json_valid(object_value)),
d AS (
  SELECT page_id, CAST(position AS INTEGER) AS position, update_ts,
    json_extract_string(j, '$.order_id') AS order_id,
    coalesce(try_strptime(json_extract_string(j, '$.order_ts'), '%Y-%m-%d %H:%M:%S.%f'),
             try_strptime(json_extract_string(j, '$.order_ts'), '%Y-%m-%d %H:%M:%S')) AS order_ts,
    json_extract_string(j, '$.delivery_id') AS delivery_id,
    json_extract_string(j, '$.courier_id') AS courier_id,
    json_extract_string(j, '$.address') AS address,
    coalesce(try_strptime(json_extract_string(j, '$.delivery_ts'), '%Y-%m-%d %H:%M:%S.%f'),
             try_strptime(json_extract_string(j, '$.delivery_ts'), '%Y-%m-%d %H:%M:%S')) AS delivery_ts,
    CASE WHEN regexp_full_match(json_extract_string(j, '$.rate'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(j, '$.rate') AS INTEGER) END AS rate,
    TRY_CAST(json_extract_string(j, '$.sum') AS DECIMAL(14,2)) AS sum,
    TRY_CAST(json_extract_string(j, '$.tip_sum') AS DECIMAL(14,2)) AS tip_sum
  FROM e),
couriers AS (
  SELECT courier_id, courier_name FROM (
    SELECT json_extract_string(j, '$._id') AS courier_id, json_extract_string(j, '$.name') AS courier_name,
           row_number() OVER (PARTITION BY json_extract_string(j, '$._id')
                              ORDER BY update_ts DESC, json_extract_string(j, '$.name') DESC NULLS LAST) AS rn
    FROM (SELECT update_ts, unnest(json_extract(object_value, '$[*]')) AS j FROM api_snapshots
          WHERE entity = 'couriers' AND json_valid(object_value))
    WHERE json_extract_string(j, '$._id') IS NOT NULL) WHERE rn = 1),
versions AS (
  SELECT delivery_id, order_id, courier_id, address, order_ts, delivery_ts, rate, sum, tip_sum FROM (
    SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY update_ts DESC, rate DESC NULLS LAST,
      tip_sum DESC NULLS LAST, order_id DESC NULLS LAST, courier_id DESC NULLS LAST, address DESC NULLS LAST,
      order_ts DESC NULLS LAST, delivery_ts DESC NULLS LAST, sum DESC NULLS LAST) AS rn
    FROM d WHERE delivery_id IS NOT NULL) WHERE rn = 1),
fact AS (
  SELECT v.* FROM versions v WHERE rate BETWEEN 1 AND 5 AND courier_id IN (SELECT courier_id FROM couriers))
"""

COURIER_DIMENSION_SQL = _DELIVERY_ELEMENTS + "SELECT * FROM couriers"

LATEST_DELIVERY_SNAPSHOT_SQL = _DELIVERY_ELEMENTS + """
SELECT page_id, position, order_id, order_ts, delivery_id, courier_id, address, delivery_ts, rate, sum, tip_sum, update_ts
FROM d WHERE update_ts = (SELECT max(update_ts) FROM api_snapshots WHERE entity = 'deliveries')
"""

COURIER_DELIVERIES_SQL = _DELIVERY_ELEMENTS + "SELECT * FROM fact"

DELIVERY_ORPHANS_SQL = _DELIVERY_ELEMENTS + """
SELECT delivery_id, courier_id FROM versions
WHERE courier_id IS NOT NULL AND courier_id NOT IN (SELECT courier_id FROM couriers)
"""

DELIVERY_RULE_CHECK_SQL = _DELIVERY_ELEMENTS + """
SELECT delivery_id, failed FROM (
  SELECT delivery_id, list_sort(list_filter([
    CASE WHEN NOT coalesce(delivery_ts >= order_ts, true) THEN 'delivered_after_order' END,
    CASE WHEN NOT coalesce(rate BETWEEN 1 AND 5, true) THEN 'rate_range' END,
    CASE WHEN rate IS NULL THEN 'rate_not_null' END,
    CASE WHEN NOT coalesce(sum >= 0, true) THEN 'sum_not_negative' END,
    CASE WHEN NOT coalesce(tip_sum >= 0, true) THEN 'tip_not_negative' END], lambda x: x IS NOT NULL)) AS failed
  FROM versions) WHERE len(failed) > 0
"""

COURIER_ORDERS_SQL = _DELIVERY_ELEMENTS + """
SELECT order_id, order_ts, deliveries FROM (
  SELECT order_id, order_ts, count(*) OVER (PARTITION BY order_id) AS deliveries,
         row_number() OVER (PARTITION BY order_id ORDER BY delivery_ts DESC NULLS LAST, delivery_id DESC NULLS LAST,
                                                          order_ts DESC NULLS LAST) AS rn
  FROM fact) WHERE rn = 1
"""

TIMESTAMP_DIMENSION_SQL = _DELIVERY_ELEMENTS + """
SELECT ts, year(ts) AS year, month(ts) AS month, day(ts) AS day, strftime(ts, '%H:%M:%S') AS time,
       CAST(ts AS DATE) AS date
FROM (SELECT order_ts AS ts FROM fact UNION SELECT delivery_ts FROM fact) WHERE ts IS NOT NULL
"""

SNAPSHOT_JOURNAL_SQL = """
SELECT entity, update_ts, count(*) AS pages,
  CAST(sum(CASE WHEN json_valid(object_value) THEN coalesce(json_array_length(object_value), 0) ELSE 0 END) AS BIGINT) AS objects,
  update_ts = max(update_ts) OVER (PARTITION BY entity) AS is_latest
FROM api_snapshots GROUP BY entity, update_ts
"""

COURIER_LEDGER_SQL = _DELIVERY_ELEMENTS + """,
per_order AS (
  SELECT courier_id, year(delivery_ts) AS y, month(delivery_ts) AS m, order_id, avg(rate) AS r, max(sum) AS s
  FROM fact GROUP BY ALL),
pay AS (
  SELECT courier_id, y, m, sum(CASE
    WHEN r >= 4.9 THEN greatest(0.10 * s, 200) WHEN r >= 4.5 THEN greatest(0.08 * s, 175)
    WHEN r >= 4.0 THEN greatest(0.07 * s, 150) ELSE greatest(0.05 * s, 100) END) AS p
  FROM per_order GROUP BY ALL),
monthly AS (
  SELECT courier_id, year(delivery_ts) AS y, month(delivery_ts) AS m, count(*) AS n, sum(sum) AS total,
         avg(rate) AS rate_avg, coalesce(sum(tip_sum), 0) AS tips
  FROM fact GROUP BY ALL)
SELECT x.courier_id, c.courier_name, CAST(x.y AS INTEGER) AS settlement_year, CAST(x.m AS INTEGER) AS settlement_month,
  x.n AS orders_count, CAST(round(x.total, 2) AS DECIMAL(20,2)) AS order_total_sum, CAST(x.rate_avg AS DOUBLE) AS rate_avg,
  CAST(round(x.total * 0.25, 2) AS DECIMAL(20,2)) AS order_processing_fee,
  CAST(round(p.p, 2) AS DECIMAL(20,2)) AS courier_order_sum,
  CAST(round(x.tips, 2) AS DECIMAL(20,2)) AS courier_tips_sum,
  CAST(round(p.p + 0.95 * x.tips, 2) AS DECIMAL(20,2)) AS courier_reward_sum
FROM monthly x JOIN pay p USING (courier_id, y, m) LEFT JOIN couriers c USING (courier_id)
"""


def courier_layer_reset(spark: SparkSession, raw: DataFrame, database: str, location: str) -> DataFrame:
    """Create the courier warehouse tables as a catalog layer, fill them
    from a full load, then empty them as before a reload.  Returns per
    table the rows after the load and after the reset."""
    from martworks.operators.quality import row_counts
    from martworks.sources.sinks import reset_tables

    couriers = courier_dimension(raw)
    deliveries = courier_deliveries(raw, couriers)
    tables = {
        "stg_pages": raw, "stg_journal": snapshot_journal(raw), "dm_couriers": couriers,
        "dm_restaurants": restaurant_dimension(raw), "fct_deliveries": deliveries,
        "dm_orders": courier_orders(deliveries), "dm_timestamps": timestamp_dimension(deliveries),
        "cdm_courier_ledger": courier_ledger(deliveries, couriers),
    }
    reset_tables(spark, database, {n: df.schema for n, df in tables.items()}, "create", location)
    for name, df in tables.items():
        df.write.insertInto(f"`{database}`.`{name}`", overwrite=True)
    loaded = row_counts({n: spark.table(f"`{database}`.`{n}`") for n in tables}).withColumnRenamed("row_count", "rows_loaded")
    loaded = loaded.collect()
    reset_tables(spark, database, {n: df.schema for n, df in tables.items()}, "truncate")
    after = row_counts({n: spark.table(f"`{database}`.`{n}`") for n in tables}).withColumnRenamed("row_count", "rows_after_reset")
    before = spark.createDataFrame(loaded, "table_name string, rows_loaded long")
    return before.join(after, "table_name")


def warehouse_layer_reset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    import uuid

    from martworks.session import new_run_dir
    return courier_layer_reset(spark, _pages(spark, tables_dir), f"couriers_{uuid.uuid4().hex[:8]}",
                               new_run_dir(spark, "courier_layer"))

RESTAURANT_DIMENSION_SQL = """
SELECT restaurant_id, restaurant_name FROM (
  SELECT json_extract_string(j, '$._id') AS restaurant_id, json_extract_string(j, '$.name') AS restaurant_name,
         row_number() OVER (PARTITION BY json_extract_string(j, '$._id')
                            ORDER BY update_ts DESC, json_extract_string(j, '$.name') DESC NULLS LAST) AS rn
  FROM (SELECT update_ts, unnest(json_extract(object_value, '$[*]')) AS j FROM api_snapshots
        WHERE entity = 'restaurants' AND json_valid(object_value))
  WHERE json_extract_string(j, '$._id') IS NOT NULL) WHERE rn = 1
"""
