"""The courier warehouse as a series of loads, and the ledger as each left it.

A load takes one or more fetches of the courier service.  Whatever the order
of the loads, the newest fetch that names a courier or lists a delivery wins,
so a load that is repeated or comes late changes nothing it should not.

Tables under the root folder:

- ``stg_pages``, ``stg_journal``: raw pages and the entry about them, by fetch.
- ``key_couriers``, ``key_restaurants``, ``key_orders``: surrogate keys, only added to.
- ``dm_couriers``, ``dm_restaurants``, ``dm_orders``, ``dm_timestamps``: dimensions.
- ``fct_deliveries``: the newest version of every delivery, by month.
  ``dropped`` says why a row is no part of the fact; :func:`read_deliveries` leaves those out.
- ``report_dropped``: the deliveries left out, for the load report.
- ``cdm_courier_ledger``: monthly payouts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.operators.loading import issue_keys
from martworks.operators.relational import latest_per_key
from martworks.plans import couriers
from martworks.plans.couriers import DELIVERY_COLUMNS
from martworks.session import checkpointed, new_run_dir
from martworks.sources.sinks import read_days, replace_days, write_parquet
from martworks.sources.tables import read_if_exists, read_table

STAR_COLUMNS = ["delivery_id", "courier_key", "courier_id", "order_key", "order_id", "address", "delivery_ts", "rate", "tip_sum"]


def land_pages(pages: DataFrame, root: str) -> None:
    """Store raw pages and then their journal entries, one partition for each
    fetch, so that a reader who trusts the journal finds all pages of a fetch
    and a repeated load replaces its own."""
    journal = couriers.snapshot_journal(pages).drop("is_latest")
    for rows, name in ((pages, "stg_pages"), (journal, "stg_journal")):
        by_fetch = rows.withColumn("fetch", F.date_format("update_ts", "yyyyMMdd_HHmmss_SSSSSS"))
        (by_fetch.hint("rebalance", "fetch").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("fetch").parquet(f"{root}/{name}"))


def _load_names(spark: SparkSession, pages: DataFrame, root: str, entity: str, what: str) -> DataFrame:
    """Issue keys to newly listed members and keep the newest name of each."""
    id_col, name_col, path = f"{what}_id", f"{what}_name", f"{root}/dm_{entity}"
    listed = checkpointed(couriers.newest_names(pages, entity, id_col, name_col))
    keys = issue_keys(spark, f"{root}/key_{entity}", listed, id_col, f"{what}_key")
    known = read_if_exists(spark, path)
    if known is not None:
        listed = latest_per_key(known.select(*listed.columns).unionByName(listed), [id_col], ["update_ts", name_col], [name_col, "update_ts"])
    write_parquet(checkpointed(listed.join(keys, id_col)), path)
    return spark.read.parquet(path)


def load_fetches(spark: SparkSession, pages: DataFrame, root: str) -> DataFrame:
    """Load fetches of the courier service into the warehouse at ``root`` and
    return the delivery fact with its surrogate keys.

    Dimensions come before the fact.  Only the months from the first to the
    last one that the load touches are written anew: those of its deliveries,
    of the versions they replace, and of deliveries whose courier had been
    unknown until now.
    """
    root, path = root.rstrip("/"), f"{root.rstrip('/')}/fct_deliveries"
    land_pages(pages, root)
    known_couriers = _load_names(spark, pages, root, "couriers", "courier").select("courier_id", "courier_key")
    _load_names(spark, pages, root, "restaurants", "restaurant")
    listed = couriers.parse_deliveries(pages.where(F.col("entity") == "deliveries"))
    month = F.coalesce(F.trunc("delivery_ts", "month"), F.trunc("update_ts", "month"))
    rows = checkpointed(couriers.newest_versions(listed, ["delivery_id"], "update_ts").withColumn("month", month))
    order_keys = issue_keys(spark, f"{root}/key_orders", rows, "order_id", "order_key")

    touched, stored = rows.select("month"), None
    if read_if_exists(spark, path) is not None:
        stored = read_days(spark, path, "month")
        touched = (touched.unionByName(stored.join(rows, "delivery_id", "left_semi").select("month"))
                   .unionByName(stored.where(F.col("courier_key").isNull()).join(known_couriers, "courier_id", "left_semi").select("month")))
    first, last = touched.agg(F.min("month"), F.max("month")).first()
    if first is not None:
        if stored is not None:
            held = stored.where(F.col("month").between(F.lit(first), F.lit(last))).select(*rows.columns)
            rows = couriers.newest_versions(held.unionByName(rows), ["delivery_id"], "update_ts").withColumn("month", month)
        dropped = F.when(~F.coalesce(F.col("rate").between(1, 5), F.lit(False)), "rating").when(F.col("courier_key").isNull(), "unknown courier")
        rows = rows.join(known_couriers, "courier_id", "left").join(order_keys, "order_id", "left").withColumn("dropped", dropped)
        replace_days(checkpointed(rows), path, "month", first, last)
        write_parquet(read_days(spark, path, "month").where("dropped is not null").select("delivery_id", "courier_id", "dropped"), f"{root}/report_dropped")
    return read_deliveries(spark, root)


def read_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The delivery fact: rated deliveries of known couriers."""
    path = f"{root.rstrip('/')}/fct_deliveries"
    if read_if_exists(spark, path) is None:
        return spark.createDataFrame([], "delivery_id string, courier_key long, courier_id string, order_key long, order_id string, address string, "
                                         "order_ts timestamp, delivery_ts timestamp, rate int, sum decimal(14,2), tip_sum decimal(14,2)")
    return read_days(spark, path, "month").where("dropped is null").select("courier_key", "order_key", *DELIVERY_COLUMNS)


def load_courier_warehouse(spark: SparkSession, pages: DataFrame, root: str) -> DataFrame:
    """Load fetches, then derive orders, times and the ledger from the whole
    fact.  Returns the ledger."""
    root = root.rstrip("/")
    facts = load_fetches(spark, pages, root)
    orders = couriers.courier_orders(facts).join(facts.select("order_id", "order_key").distinct(), "order_id", "left")
    tables = {"dm_orders": orders, "dm_timestamps": couriers.timestamp_dimension(facts),
              "cdm_courier_ledger": couriers.courier_ledger(facts, spark.read.parquet(f"{root}/dm_couriers"))}
    for name, rows in tables.items():
        write_parquet(rows, f"{root}/{name}")
    return spark.read.parquet(f"{root}/cdm_courier_ledger")


# The ledger as each load left it -------------------------------------------------

_SUMS = ["orders_count", "total", "rates", "pay", "tips"]


def _until_next(rows: DataFrame, keys: list[str], loads: int) -> DataFrame:
    """Add ``until``: the ``load`` of the key's next row, or one past the last load."""
    later = F.lead("load").over(Window.partitionBy(*keys).orderBy("load"))
    return rows.withColumn("until", F.coalesce(later, F.lit(loads + 1)))


def courier_ledger_history(pages: DataFrame) -> DataFrame:
    """Ledger rows as each load left them, and whether the load changed them.

    Every version of a delivery counts from the load that brought it to the one
    that replaces it.  An order's payout is computed at the loads where one of
    its deliveries changes, the differences are added up per courier and month,
    and running sums of these are the ledger after each load.  So the work
    follows the changes, not the number of loads times the deliveries; windows
    hold at most one row for each load.
    """
    loads = pages.select("update_ts").distinct().withColumn("load", F.row_number().over(Window.orderBy("update_ts")))  # one row for each fetch
    loads = checkpointed(loads)
    n = loads.count()
    pages = pages.join(loads, "update_ts")
    named = pages.where(F.col("entity") == "couriers").select(
        "load", F.explode(F.from_json("object_value", "array<struct<_id:string,name:string>>")).alias("o")).where(F.col("o._id").isNotNull())
    names = checkpointed(_until_next(named.groupBy(F.col("o._id").alias("courier_id"), "load").agg(F.max("o.name").alias("courier_name")), ["courier_id"], n))
    known = names.groupBy("courier_id").agg(F.min("load").alias("known_from"))

    numbered = couriers.parse_deliveries(pages.where(F.col("entity") == "deliveries")).join(loads, "update_ts")
    versions = _until_next(couriers.newest_versions(numbered, ["delivery_id", "load"], "load"), ["delivery_id"], n)
    valid = (versions.where(F.col("rate").between(1, 5)).join(known, "courier_id")
             .withColumn("load", F.greatest("load", "known_from")).where(F.col("load") < F.col("until")))
    order = ["courier_id", "year", "month", "order_id"]
    # NULL ids and times are groups like any other.
    valid = checkpointed(valid.withColumns({"year": F.year("delivery_ts"), "month": F.month("delivery_ts")})
                         .withColumn("group", F.struct(*order)).select("group", "load", "until", "rate", "sum", "tip_sum"))
    points = valid.select("group", F.explode(F.array("load", "until")).alias("at")).where(F.col("at") <= n).distinct()
    counted = (F.col("load") <= F.col("at")) & (F.col("at") < F.col("until"))

    def of(column: str):
        return F.when(counted, F.col(column))

    states = (points.join(valid, "group").groupBy("group", "at").agg(
        F.count(of("rate")).alias("orders_count"), F.sum(of("sum")).alias("total"), F.sum(of("rate")).alias("rates"),
        F.sum(of("tip_sum")).alias("tips"), couriers.payout(F.avg(of("rate")), F.max(of("sum"))).alias("pay")))
    # A sum is NULL where no value is known, so known values are counted too.
    states = states.withColumn("pay", F.when(F.col("orders_count") > 0, F.col("pay")))
    for c in ("total", "pay"):
        states = states.withColumn(f"known_{c}", F.col(c).isNotNull().cast("int"))
    added = [*_SUMS, "known_total", "known_pay"]
    before = Window.partitionBy("group").orderBy("at")
    changes = states.select("group.*", "at", *[
        (F.coalesce(c, F.lit(0)) - F.coalesce(F.lag(c).over(before), F.lit(0))).alias(c) for c in added])
    month = ["courier_id", "year", "month"]
    per_load = changes.groupBy(*month, F.col("at").alias("load")).agg(*[F.sum(c).alias(c) for c in added])
    so_far = Window.partitionBy(*month).orderBy("load").rowsBetween(Window.unboundedPreceding, 0)
    running = _until_next(per_load.select(*month, "load", *[F.sum(c).over(so_far).alias(c) for c in added]), month, n)
    for c in ("total", "pay"):
        running = running.withColumn(c, F.when(F.col(f"known_{c}") > 0, F.col(c)))
    rows = couriers.ledger_columns(running.where("orders_count > 0"), F.col("year"), F.col("month")).select("load", "until", "*")
    measures = [c for c in couriers.LEDGER_MEASURES]
    key = ["courier_id", "settlement_year", "settlement_month"]
    every = rows.select(F.explode(F.sequence("load", F.col("until") - 1)).alias("at"), *key, *measures)
    previous = Window.partitionBy(*key).orderBy("at")
    same = F.lit(True)
    for c in measures:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(previous))
    change = F.when(F.coalesce(F.lag("at").over(previous) != F.col("at") - 1, F.lit(True)), "new").when(same, "same").otherwise("changed")
    every = every.withColumn("change", change)
    return (every.join(names, (every["courier_id"] == names["courier_id"]) & (F.col("load") <= F.col("at")) & (F.col("at") < F.col("until")))
            .drop(names["courier_id"]).drop("load", "until").join(loads.withColumnRenamed("load", "at"), "at")
            .select(F.col("update_ts").alias("load_ts"), "courier_id", "courier_name", *key[1:], *measures, "change"))


# Jobs over a folder of raw tables ------------------------------------------------

def courier_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_courier_warehouse(spark, read_table(spark, tables_dir, "api_snapshots"), new_run_dir(spark, "couriers"))


def courier_star_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all fetches into a new warehouse, one after another, oldest first."""
    pages, root = read_table(spark, tables_dir, "api_snapshots"), new_run_dir(spark, "courier_star")
    for fetch in pages.select("update_ts").distinct().orderBy("update_ts").select(F.col("update_ts").cast("string").alias("t")).collect():
        load_fetches(spark, pages.where(F.col("update_ts") == F.lit(fetch.t).cast("timestamp")), root)
    return read_deliveries(spark, root).select(*STAR_COLUMNS)


def courier_ledger_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return courier_ledger_history(read_table(spark, tables_dir, "api_snapshots"))
