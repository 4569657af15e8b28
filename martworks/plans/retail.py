"""Retail: stage order-log increments, keep dimensions, load the daily sales
fact idempotently, and report weekly customer retention per item."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DecimalType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from martworks.functions.columns import day_id, week_start
from martworks.operators.loading import conform, upsert
from martworks.operators.relational import day_slice, latest_per_key, scalar
from martworks.sources.sinks import read_days, replace_days, write_parquet
from martworks.sources.tables import read_if_exists

#: Current layout of the order log; older increments lack ``status``.
ORDER_LOG_SCHEMA = StructType([
    StructField("id", LongType()), StructField("date_time", TimestampType()),
    StructField("city_id", IntegerType()), StructField("city_name", StringType()),
    StructField("customer_id", LongType()), StructField("first_name", StringType()),
    StructField("last_name", StringType()), StructField("item_id", IntegerType()),
    StructField("item_name", StringType()), StructField("quantity", LongType()),
    StructField("payment_amount", DecimalType(10, 2)), StructField("status", StringType()),
])

SALES_COLUMNS = ["id", "date_id", "item_id", "customer_id", "city_id", "quantity", "payment_amount", "status"]


def stage_order_log(increment: DataFrame) -> DataFrame:
    """One row per id (rows sharing an id are copies), conformed to the
    current schema with a missing status read as ``shipped``."""
    return conform(increment, ORDER_LOG_SCHEMA, {"status": "shipped"}).dropDuplicates(["id"])


def sales_fact(staged: DataFrame, start=None, end=None) -> DataFrame:
    """Sales rows with refunds negated; quantity keeps its sign.  ``start``
    and ``end`` (days, inclusive) select a range."""
    if start is not None:
        staged = day_slice(staged, "date_time", start, end if end is not None else start)
    shipped = F.col("status") == "shipped"
    return staged.select(
        "id", day_id("date_time").alias("date_id"), "item_id", "customer_id", "city_id", "quantity",
        F.when(shipped, F.col("payment_amount")).otherwise(-F.col("payment_amount")).cast("decimal(10,2)").alias("payment_amount"),
        "status",
    )


def retail_customer_dimension(staged: DataFrame) -> DataFrame:
    """One member per customer with the name and city of their latest row."""
    return latest_per_key(staged, ["customer_id"], ["date_time", "id"], ["first_name", "last_name", "city_id"])


def retail_item_dimension(staged: DataFrame) -> DataFrame:
    return latest_per_key(staged, ["item_id"], ["date_time", "id"], ["item_name"])


def retail_city_dimension(staged: DataFrame) -> DataFrame:
    return latest_per_key(staged, ["city_id"], ["date_time", "id"], ["city_name"])


def calendar(staged: DataFrame) -> DataFrame:
    """One row per day from the first to the last day of ``staged``."""
    bounds = staged.agg(F.min(F.to_date("date_time")).alias("lo"), F.max(F.to_date("date_time")).alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date_actual"))
    return days.select(day_id("date_actual").alias("date_id"), "date_actual",
                       F.weekofyear("date_actual").alias("week_of_year"))


def customer_retention(sales: DataFrame) -> DataFrame:
    """Weekly new, returning and refunding customers per item.

    ``period_id`` is the ISO week number (weeks of different years share a
    number).  "New" means one row for that item in that week, "returning"
    more than one.  Two aggregations: per (week, customer, item), then per
    (week, item); both are map-side combined, so popular items do not skew.
    """
    day = F.to_date(F.col("date_id").cast("string"), "yyyyMMdd")
    per_customer = sales.withColumn("period_id", F.weekofyear(day)).groupBy("period_id", "customer_id", "item_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("payment_amount").alias("revenue"),
        F.count(F.when(F.col("status") == "refunded", F.lit(1))).alias("refunds"),
    )
    new, ret = F.col("n") == 1, F.col("n") > 1
    out = per_customer.groupBy("period_id", "item_id").agg(
        F.count(F.when(new, F.lit(1))).alias("new_customers_count"),
        F.count(F.when(ret, F.lit(1))).alias("returning_customers_count"),
        F.count(F.when(F.col("refunds") > 0, F.lit(1))).alias("refunded_customer_count"),
        F.sum("refunds").alias("customers_refunded"),
        F.sum(F.when(new, F.col("revenue"))).alias("new_customers_revenue"),
        F.sum(F.when(ret, F.col("revenue"))).alias("returning_customers_revenue"),
    )
    return out.select(
        F.lit("weekly").alias("period_name"), F.col("period_id").cast("int"), F.col("item_id").cast("int"),
        F.col("new_customers_count").cast("long"), F.col("returning_customers_count").cast("long"),
        F.col("refunded_customer_count").cast("long"), F.col("customers_refunded").cast("long"),
        F.col("new_customers_revenue").cast("decimal(20,2)"), F.col("returning_customers_revenue").cast("decimal(20,2)"),
    )


def retention_cohorts(sales: DataFrame) -> DataFrame:
    """How many customers who first bought in the same week buy again in each
    later week, up to the last week with sales, and what they bring in.

    Rows are first summed per customer and week, so a customer's window and a
    cohort's list hold one entry a week at most."""
    day = F.to_date(F.col("date_id").cast("string"), "yyyyMMdd")
    bought = F.col("purchases") > 0
    weekly = sales.groupBy("customer_id", week_start(day).alias("week")).agg(
        F.count(F.when(F.col("status") == "shipped", F.lit(1))).alias("purchases"), F.sum("payment_amount").alias("revenue"))
    first = F.min(F.when(bought, F.col("week"))).over(Window.partitionBy("customer_id"))
    cohorts = weekly.withColumn("cohort_week", first).where(F.col("week") >= F.col("cohort_week")).groupBy("cohort_week", "week").agg(
        F.count(F.when(bought, F.lit(1))).alias("buyers"), F.sum("revenue").alias("revenue")) \
        .groupBy("cohort_week").agg(F.map_from_entries(F.collect_list(F.struct("week", F.struct("buyers", "revenue")))).alias("weeks"))
    weeks = F.sequence(F.col("cohort_week"), scalar(sales, F.max(week_start(day))), F.expr("INTERVAL 7 DAYS"))
    rows = cohorts.select("cohort_week", F.try_element_at("weeks", F.col("cohort_week"))["buyers"].alias("customers"), "weeks",
                          F.posexplode(weeks).alias("weeks_since", "week")).withColumn("now", F.try_element_at("weeks", F.col("week")))
    buyers = F.coalesce("now.buyers", F.lit(0))
    return rows.select("cohort_week", "weeks_since", "customers", buyers.alias("buyers"), (buyers / F.col("customers")).alias("retention"),
                       F.coalesce("now.revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"))


def _upsert_table(spark: SparkSession, path: str, rows: DataFrame, keys: list[str]) -> None:
    """Upsert ``rows`` into the Parquet table at ``path``.  The merged rows
    are materialised before the old table is replaced."""
    from martworks.session import checkpointed
    current = read_if_exists(spark, path)
    merged = rows if current is None else upsert(current, rows, keys)
    write_parquet(checkpointed(merged), path)


def _keep_newest(spark: SparkSession, path: str, increment: DataFrame, key: str, attributes: list[str]) -> None:
    """Upsert the members of a dimension.  Each keeps the time and id of the
    log row that its attributes come from, so that loading an earlier day
    again doesn't bring back old names; the same row loaded again wins."""
    from martworks.session import checkpointed
    source = ["date_time", "id"]
    rows = increment.select(key, *source, *attributes).withColumn("_load", F.lit(1))
    current = read_if_exists(spark, path)
    if current is not None:
        rows = rows.unionByName(current.withColumn("_load", F.lit(0)))
    write_parquet(checkpointed(latest_per_key(rows, [key], [*source, "_load"], [*attributes, *source])), path)


def retail_daily_load(spark: SparkSession, log: DataFrame, root: str, first, last=None) -> DataFrame:
    """Load the days ``first``..``last`` of ``log`` into the warehouse at
    ``root``: stage the increment, upsert the item, customer and city
    dimensions and the calendar, and replace only those days of the sales
    fact.  Returns the fact.  Rerunning a day or a range is idempotent."""
    first_d = dt.date.fromisoformat(str(first)[:10])
    last_d = dt.date.fromisoformat(str(last)[:10]) if last is not None else first_d
    root = root.rstrip("/")
    increment = stage_order_log(day_slice(log, "date_time", first_d, last_d))
    _keep_newest(spark, f"{root}/d_item", increment, "item_id", ["item_name"])
    _keep_newest(spark, f"{root}/d_customer", increment, "customer_id", ["first_name", "last_name", "city_id"])
    _keep_newest(spark, f"{root}/d_city", increment, "city_id", ["city_name"])
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first_d), F.lit(last_d))).alias("date_actual"))
    cal = days.select(day_id("date_actual").alias("date_id"), "date_actual", F.weekofyear("date_actual").alias("week_of_year"))
    _upsert_table(spark, f"{root}/d_calendar", cal, ["date_id"])
    replace_days(sales_fact(increment), f"{root}/f_sales", "date_id", *(int(f"{d:%Y%m%d}") for d in (first_d, last_d)))
    return read_days(spark, f"{root}/f_sales", "date_id").select(*SALES_COLUMNS)


# Jobs over a folder of raw tables ------------------------------------------------

def _order_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    from martworks.sources.tables import read_table
    return read_table(spark, tables_dir, "user_order_log")


def stage_order_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_order_log(_order_log(spark, tables_dir))


def sales_fact_job(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return sales_fact(stage_order_log(_order_log(spark, tables_dir)), start, end)


def retail_customer_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail_customer_dimension(stage_order_log(_order_log(spark, tables_dir)))


def customer_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_retention(sales_fact(stage_order_log(_order_log(spark, tables_dir))))


def retention_cohorts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention_cohorts(sales_fact(stage_order_log(_order_log(spark, tables_dir))))


def retail_daily_load_job(spark: SparkSession, tables_dir: str, first=None, last=None) -> DataFrame:
    """Load the given days (all days of the log by default) into a new,
    empty warehouse folder."""
    from martworks.session import new_run_dir
    log = _order_log(spark, tables_dir)
    if first is None:
        bounds = log.agg(F.min(F.to_date("date_time")).alias("lo"), F.max(F.to_date("date_time")).alias("hi")).first()
        first, last = bounds["lo"], bounds["hi"]
    return retail_daily_load(spark, log, new_run_dir(spark, "retail"), first, last)


# Expected results as SQL (DuckDB dialect, over the raw table as a view) -----------------------

STAGE_ORDER_LOG_SQL = """
SELECT id, date_time, city_id, city_name, customer_id, first_name, last_name, item_id, item_name, quantity,
       payment_amount, coalesce(status, 'shipped') AS status
FROM (SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM user_order_log) WHERE rn = 1
"""

SALES_FACT_SQL = """
SELECT id, CAST(strftime(date_time, '%Y%m%d') AS INTEGER) AS date_id, item_id, customer_id, city_id, quantity,
       CAST(CASE WHEN status = 'shipped' THEN payment_amount ELSE -payment_amount END AS DECIMAL(10,2)) AS payment_amount,
       status
FROM (""" + STAGE_ORDER_LOG_SQL + """)
"""

RETAIL_CUSTOMER_DIMENSION_SQL = """
SELECT customer_id, first_name, last_name, city_id FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY date_time DESC, id DESC) AS rn
  FROM (""" + STAGE_ORDER_LOG_SQL + """)) WHERE rn = 1
"""

CUSTOMER_RETENTION_SQL = """
WITH s AS (SELECT *, CAST(weekofyear(strptime(CAST(date_id AS VARCHAR), '%Y%m%d')) AS INTEGER) AS period_id
           FROM (""" + SALES_FACT_SQL + """)),
c AS (SELECT period_id, customer_id, item_id, count(*) AS n, sum(payment_amount) AS revenue,
             count(*) FILTER (WHERE status = 'refunded') AS refunds
      FROM s GROUP BY ALL)
SELECT 'weekly' AS period_name, period_id, item_id,
  count(*) FILTER (WHERE n = 1) AS new_customers_count,
  count(*) FILTER (WHERE n > 1) AS returning_customers_count,
  count(*) FILTER (WHERE refunds > 0) AS refunded_customer_count,
  CAST(sum(refunds) AS BIGINT) AS customers_refunded,
  CAST(sum(revenue) FILTER (WHERE n = 1) AS DECIMAL(20,2)) AS new_customers_revenue,
  CAST(sum(revenue) FILTER (WHERE n > 1) AS DECIMAL(20,2)) AS returning_customers_revenue
FROM c GROUP BY period_id, item_id
"""

RETENTION_COHORTS_SQL = """
WITH s AS (SELECT *, CAST(date_trunc('week', strptime(CAST(date_id AS VARCHAR), '%Y%m%d')) AS DATE) AS week FROM (""" + SALES_FACT_SQL + """)),
c AS (SELECT customer_id, min(week) AS cohort_week FROM s WHERE status = 'shipped' GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS customers FROM c GROUP BY 1),
grid AS (SELECT *, CAST(unnest(generate_series(CAST(cohort_week AS TIMESTAMP), (SELECT CAST(max(week) AS TIMESTAMP) FROM s), INTERVAL 7 DAYS)) AS DATE) AS week FROM sizes),
sums AS (SELECT cohort_week, week, count(DISTINCT customer_id) FILTER (WHERE status = 'shipped') AS buyers, sum(payment_amount) AS revenue
         FROM s JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since, customers, coalesce(buyers, 0) AS buyers,
  coalesce(buyers, 0) / customers AS retention, CAST(coalesce(revenue, 0) AS DECIMAL(20,2)) AS revenue
FROM grid LEFT JOIN sums USING (cohort_week, week)
"""
