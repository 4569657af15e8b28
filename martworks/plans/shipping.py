"""Shipping: normalise a state-change log into dimensions and facts, and
report duration, lateness, tax and profit per shipment.

The log has one row per state change.  Everything per shipment comes from
a single grouped aggregation (latest row, first booking, last receipt), so
the mart needs one shuffle of the log; the dimensions are small distinct
sets joined back without shuffling the facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.functions.columns import full_days_between, split_part, timestamp_literal
from martworks.operators.loading import build_dimension, resolve_keys
from martworks.operators.ranking import global_rank
from martworks.session import checkpointed
from martworks.sources.sinks import publish_views, write_many

#: Shipment states in lifecycle order; a later state wins a tie in time.
STATE_ORDER = ["booked", "fulfillment", "queued", "transition", "pending", "recieved", "returned"]

PACKED_SEP = ":+"

_ATTRS = ["vendorid", "payment_amount", "shipping_plan_datetime", "status", "state",
          "shipping_transfer_description", "shipping_transfer_rate", "shipping_country",
          "shipping_country_base_rate", "vendor_agreement_description"]


def state_rank(col: str = "state") -> Column:
    """Position of the state in :data:`STATE_ORDER` (0 when unknown)."""
    return F.array_position(F.array(*[F.lit(s) for s in STATE_ORDER]), F.col(col))


def transfer_parts(description: str = "shipping_transfer_description") -> tuple[Column, Column]:
    return split_part(description, PACKED_SEP, 1), split_part(description, PACKED_SEP, 2)


def agreement_parts(description: str = "vendor_agreement_description") -> dict[str, Column]:
    return {
        "agreementid": split_part(description, PACKED_SEP, 1, "bigint"),
        "agreement_number": split_part(description, PACKED_SEP, 2),
        "agreement_rate": split_part(description, PACKED_SEP, 3, "decimal(2,2)"),
        "agreement_commission": split_part(description, PACKED_SEP, 4, "decimal(2,2)"),
    }


def shipment_summary(log: DataFrame) -> DataFrame:
    """One row per shipment: attributes of its latest row (greatest
    state_datetime, ties to the later state), earliest booking and latest
    receipt."""
    latest = F.struct(F.col("state_datetime").alias("_t"), state_rank().alias("_r"),
                      *[F.col(c) for c in _ATTRS])
    agg = log.groupBy("shippingid").agg(
        F.max(latest).alias("_l"),
        F.min(F.when(F.col("state") == "booked", F.col("state_datetime"))).alias("shipping_start_fact_datetime"),
        F.max(F.when(F.col("state") == "recieved", F.col("state_datetime"))).alias("shipping_end_fact_datetime"),
    )
    return agg.select("shippingid", *[F.col(f"_l.{c}").alias(c) for c in _ATTRS],
                      "shipping_start_fact_datetime", "shipping_end_fact_datetime")


def shipping_country_rates(log: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Country dimension: each (country, base rate) pair with a dense id in
    ascending (rate, country) order; with ``existing``, old ids are kept and
    new pairs are numbered after them."""
    dim = build_dimension(log, ["shipping_country", "shipping_country_base_rate"],
                          order_by=["shipping_country_base_rate", "shipping_country"],
                          id_col="shipping_country_id",
                          existing=existing)
    return dim.select(F.col("shipping_country_id").cast("int"), "shipping_country", "shipping_country_base_rate")


def country_dimension_increment(log: DataFrame, cut) -> DataFrame:
    """Build the country dimension from rows before ``cut``, then extend it
    with the pairs of the whole log, keeping the ids already issued."""
    first = shipping_country_rates(log.where(F.col("state_datetime") < timestamp_literal(cut)))
    return shipping_country_rates(log, existing=first)


def shipping_agreements(log: DataFrame) -> DataFrame:
    """Vendor agreement dimension: the four parts of each distinct agreement
    string (a part that is missing or does not convert is NULL)."""
    d = log.select("vendor_agreement_description").where(F.col("vendor_agreement_description").isNotNull()).distinct()
    parts = agreement_parts()
    return d.select("vendor_agreement_description", *[v.alias(k) for k, v in parts.items()])


def shipping_transfers(log: DataFrame) -> DataFrame:
    """Transfer dimension: (type, model, rate) with a dense id in that order."""
    t, m = transfer_parts()
    members = log.select(t.alias("transfer_type"), m.alias("transfer_model"), "shipping_transfer_rate")
    dim = build_dimension(members, ["transfer_type", "transfer_model", "shipping_transfer_rate"],
                          id_col="transfer_type_id")
    return dim.select(F.col("transfer_type_id").cast("int"), "transfer_type", "transfer_model", "shipping_transfer_rate")


def shipping_info(log: DataFrame, summary: DataFrame | None = None, transfers: DataFrame | None = None,
                  countries: DataFrame | None = None) -> DataFrame:
    """One row per shipment with vendor, payment, plan time and the ids of
    its transfer, country (matched on name and rate) and agreement."""
    s = summary if summary is not None else shipment_summary(log)
    transfers = transfers if transfers is not None else shipping_transfers(log)
    countries = countries if countries is not None else shipping_country_rates(log)
    t, m = transfer_parts()
    s = s.withColumn("transfer_type", t).withColumn("transfer_model", m)
    s = resolve_keys(s, transfers, ["transfer_type", "transfer_model", "shipping_transfer_rate"], "transfer_type_id")
    s = resolve_keys(s, countries, ["shipping_country", "shipping_country_base_rate"], "shipping_country_id")
    return s.select("shippingid", "vendorid", "payment_amount", "shipping_plan_datetime",
                    F.col("transfer_type_id").cast("int"), F.col("shipping_country_id").cast("int"),
                    agreement_parts()["agreementid"].alias("agreementid"))


def shipping_status(log: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Final status and state with actual start (first booking) and end
    (last receipt) times."""
    s = summary if summary is not None else shipment_summary(log)
    return s.select("shippingid", "status", "state", "shipping_start_fact_datetime", "shipping_end_fact_datetime")


def shipping_datamart(log: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Duration, lateness, tax and profit per shipment."""
    s = summary if summary is not None else shipment_summary(log)
    start, end, plan = F.col("shipping_start_fact_datetime"), F.col("shipping_end_fact_datetime"), F.col("shipping_plan_datetime")
    a = agreement_parts()
    late = F.coalesce(end > plan, F.lit(False))
    rate_sum = F.col("shipping_country_base_rate") + a["agreement_rate"] + F.col("shipping_transfer_rate")
    return s.select(
        "shippingid",
        "vendorid",
        transfer_parts()[0].alias("transfer_type"),
        full_days_between(start, end).alias("full_day_at_shipping"),
        late.cast("int").alias("is_delay"),
        (F.col("status") == "finished").cast("int").alias("is_shipping_finished"),
        F.when(late, full_days_between(plan, end)).otherwise(F.lit(0)).cast("int").alias("delay_day_at_shipping"),
        F.col("payment_amount").cast("decimal(14,2)").alias("payment_amount"),
        (F.col("payment_amount") * rate_sum).cast("decimal(20,7)").alias("vat"),
        (F.col("payment_amount") * a["agreement_commission"]).cast("decimal(20,7)").alias("profit"),
    )


def shipping_stage_times(log: DataFrame) -> DataFrame:
    """How long received shipments stay in each state before receipt, for late
    and punctual ones of each transfer type.

    States follow each other by their first entry, ties in lifecycle order.
    There are few groups and each may hold a large part of all stages, so the
    90th percentile is the row with that rank in one whole-table order."""
    entered = log.groupBy("shippingid").agg(*[F.min(F.when(F.col("state") == s, F.col("state_datetime"))).alias(s) for s in STATE_ORDER])
    mart = shipping_datamart(log).select("shippingid", "transfer_type", "is_delay")
    visits = F.array_sort(F.filter(F.array(*[
        F.struct(F.unix_micros(s).alias("at"), F.lit(i).alias("rank"), F.lit(s).alias("state")) for i, s in enumerate(STATE_ORDER)]), lambda v: v["at"].isNotNull()))
    stay = lambda v, i: F.struct(v["state"].alias("state"), (F.get(F.col("visits"), i + 1)["at"] - v["at"]).alias("micros"))
    before = F.array_position(F.transform("visits", lambda v: v["state"]), "recieved").cast("int") - 1
    group = ["transfer_type", "state", "is_delay"]
    stages = entered.where(F.col("recieved").isNotNull()).withColumn("visits", visits).join(mart, "shippingid").select(
        "shippingid", "transfer_type", "is_delay", F.inline(F.slice(F.transform("visits", stay), F.lit(1), before)))
    ranked = global_rank(stages, [*group, "micros", "shippingid"])
    groups = ranked.groupBy(*group).agg(F.count(F.lit(1)).alias("stages"), F.sum("micros").alias("total"), F.min("rank").alias("first"))
    # The least rank with nine tenths of the group up to it, in whole numbers.
    groups = groups.withColumn("rank", F.col("first") + F.expr("(9 * stages + 9) div 10") - 1)
    return groups.join(ranked.select("rank", "micros"), "rank").select(
        *group, "stages", (F.col("total") / F.col("stages") / 1e6).alias("mean_seconds"), (F.col("micros") / 1e6).alias("p90_seconds"))


def publish_shipping(spark: SparkSession, log: DataFrame, root: str, view_name: str = "shipping_datamart") -> DataFrame:
    """Whole shipping job: write the three dimensions, the info and status
    tables and the mart under ``root``, and publish the mart as a view.
    Every table is replaced, so a rerun on the same log changes nothing."""
    summary = checkpointed(shipment_summary(log))
    countries = shipping_country_rates(log)
    transfers = shipping_transfers(log)
    tables = {
        "shipping_country_rates": countries,
        "shipping_agreements": shipping_agreements(log),
        "shipping_transfers": transfers,
        "shipping_info": shipping_info(log, summary, transfers, countries),
        "shipping_status": shipping_status(log, summary),
        "shipping_datamart": shipping_datamart(log, summary),
    }
    paths = write_many(tables, root)
    mart = spark.read.parquet(paths["shipping_datamart"])
    publish_views({view_name: mart})
    return mart


# Jobs over a folder of raw tables ------------------------------------------------

def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    from martworks.sources.tables import read_table
    return read_table(spark, tables_dir, "shipping_log")


def shipping_datamart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from martworks.session import table_path
    return publish_shipping(spark, _log(spark, tables_dir), table_path(spark, "shipping", "")).select(
        "shippingid", "vendorid", "transfer_type", "full_day_at_shipping", "is_delay", "is_shipping_finished",
        "delay_day_at_shipping", "payment_amount", "vat", "profit")


def shipping_country_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shipping_country_rates(_log(spark, tables_dir))


def shipping_agreements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shipping_agreements(_log(spark, tables_dir))


def shipping_transfers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shipping_transfers(_log(spark, tables_dir))


def shipping_info_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shipping_info(_log(spark, tables_dir))


def shipping_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shipping_status(_log(spark, tables_dir))


def shipping_stage_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shipping_stage_times(_log(spark, tables_dir))


def country_dimension_increment_job(spark: SparkSession, tables_dir: str, cut: str = "2024-04-01 00:00:00") -> DataFrame:
    return country_dimension_increment(_log(spark, tables_dir), cut)


# Expected results as SQL (DuckDB dialect, over the raw table as a view) -----------------------

_LATEST_SHIPMENT_ROWS = """
WITH s AS (
  SELECT *, coalesce(list_position(['booked','fulfillment','queued','transition','pending','recieved','returned'], state), 0) AS r
  FROM shipping_log),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY shippingid ORDER BY state_datetime DESC, r DESC,
      vendorid DESC NULLS LAST, payment_amount DESC NULLS LAST, shipping_plan_datetime DESC NULLS LAST,
      status DESC NULLS LAST, state DESC NULLS LAST, shipping_transfer_description DESC NULLS LAST,
      shipping_transfer_rate DESC NULLS LAST, shipping_country DESC NULLS LAST,
      shipping_country_base_rate DESC NULLS LAST, vendor_agreement_description DESC NULLS LAST) AS rn
    FROM s) WHERE rn = 1),
ends AS (
  SELECT shippingid,
         min(state_datetime) FILTER (WHERE state = 'booked') AS st,
         max(state_datetime) FILTER (WHERE state = 'recieved') AS en
  FROM shipping_log GROUP BY shippingid)
"""

SHIPPING_STATUS_SQL = _LATEST_SHIPMENT_ROWS + """
SELECT l.shippingid, l.status, l.state, e.st AS shipping_start_fact_datetime, e.en AS shipping_end_fact_datetime
FROM latest l JOIN ends e USING (shippingid)
"""

SHIPPING_DATAMART_SQL = _LATEST_SHIPMENT_ROWS + """
SELECT l.shippingid, l.vendorid,
  regexp_split_to_array(l.shipping_transfer_description, ':+')[1] AS transfer_type,
  CAST(trunc((epoch_us(e.en) - epoch_us(e.st)) / 86400000000.0) AS INTEGER) AS full_day_at_shipping,
  CASE WHEN e.en > l.shipping_plan_datetime THEN 1 ELSE 0 END AS is_delay,
  CASE WHEN l.status = 'finished' THEN 1 ELSE 0 END AS is_shipping_finished,
  CASE WHEN e.en > l.shipping_plan_datetime
       THEN CAST(trunc((epoch_us(e.en) - epoch_us(l.shipping_plan_datetime)) / 86400000000.0) AS INTEGER) ELSE 0 END
    AS delay_day_at_shipping,
  l.payment_amount,
  CAST(l.payment_amount * (l.shipping_country_base_rate
       + TRY_CAST(regexp_split_to_array(l.vendor_agreement_description, ':+')[3] AS DECIMAL(2,2))
       + l.shipping_transfer_rate) AS DECIMAL(20,7)) AS vat,
  CAST(l.payment_amount * TRY_CAST(regexp_split_to_array(l.vendor_agreement_description, ':+')[4] AS DECIMAL(2,2))
       AS DECIMAL(20,7)) AS profit
FROM latest l JOIN ends e USING (shippingid)
"""

SHIPPING_STAGE_TIMES_SQL = """
WITH mart AS (""" + SHIPPING_DATAMART_SQL + """),
v AS (
  SELECT shippingid, state, min(state_datetime) AS t,
         list_position(['booked','fulfillment','queued','transition','pending','recieved','returned'], state) AS r
  FROM shipping_log GROUP BY shippingid, state HAVING r IS NOT NULL),
n AS (SELECT *, lead(t) OVER w AS next_t, row_number() OVER w AS k FROM v WINDOW w AS (PARTITION BY shippingid ORDER BY t, r)),
s AS (
  SELECT transfer_type, n.state AS state, is_delay, epoch_us(n.next_t) - epoch_us(n.t) AS us
  FROM n JOIN n e ON e.shippingid = n.shippingid AND e.state = 'recieved' AND n.k < e.k JOIN mart m ON m.shippingid = n.shippingid)
SELECT transfer_type, state, is_delay, count(*) AS stages, avg(us) / 1e6 AS mean_seconds,
       list_sort(list(us))[CAST((9 * count(*) + 9) // 10 AS INTEGER)] / 1e6 AS p90_seconds
FROM s GROUP BY 1, 2, 3
"""

SHIPPING_COUNTRY_RATES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY shipping_country_base_rate ASC NULLS FIRST, shipping_country ASC NULLS FIRST) AS INTEGER)
         AS shipping_country_id, shipping_country, shipping_country_base_rate
FROM (SELECT DISTINCT shipping_country, shipping_country_base_rate FROM shipping_log)
"""

COUNTRY_DIMENSION_INCREMENT_SQL = """
WITH old AS (
  SELECT row_number() OVER (ORDER BY shipping_country_base_rate ASC NULLS FIRST, shipping_country ASC NULLS FIRST) AS id,
         shipping_country, shipping_country_base_rate
  FROM (SELECT DISTINCT shipping_country, shipping_country_base_rate FROM shipping_log
        WHERE state_datetime < TIMESTAMPTZ '2024-04-01 00:00:00+00')),
new AS (
  SELECT DISTINCT shipping_country, shipping_country_base_rate FROM shipping_log a
  WHERE NOT EXISTS (SELECT 1 FROM old o WHERE o.shipping_country IS NOT DISTINCT FROM a.shipping_country
                    AND o.shipping_country_base_rate IS NOT DISTINCT FROM a.shipping_country_base_rate))
SELECT CAST(id AS INTEGER) AS shipping_country_id, shipping_country, shipping_country_base_rate FROM old
UNION ALL
SELECT CAST((SELECT coalesce(max(id), 0) FROM old)
            + row_number() OVER (ORDER BY shipping_country_base_rate ASC NULLS FIRST, shipping_country ASC NULLS FIRST) AS INTEGER),
       shipping_country, shipping_country_base_rate FROM new
"""

SHIPPING_AGREEMENTS_SQL = """
SELECT vendor_agreement_description,
  TRY_CAST(regexp_split_to_array(vendor_agreement_description, ':+')[1] AS BIGINT) AS agreementid,
  regexp_split_to_array(vendor_agreement_description, ':+')[2] AS agreement_number,
  TRY_CAST(regexp_split_to_array(vendor_agreement_description, ':+')[3] AS DECIMAL(2,2)) AS agreement_rate,
  TRY_CAST(regexp_split_to_array(vendor_agreement_description, ':+')[4] AS DECIMAL(2,2)) AS agreement_commission
FROM (SELECT DISTINCT vendor_agreement_description FROM shipping_log WHERE vendor_agreement_description IS NOT NULL)
"""

SHIPPING_TRANSFERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY transfer_type ASC NULLS FIRST, transfer_model ASC NULLS FIRST,
                                 shipping_transfer_rate ASC NULLS FIRST) AS INTEGER) AS transfer_type_id,
       transfer_type, transfer_model, shipping_transfer_rate
FROM (SELECT DISTINCT regexp_split_to_array(shipping_transfer_description, ':+')[1] AS transfer_type,
             regexp_split_to_array(shipping_transfer_description, ':+')[2] AS transfer_model,
             shipping_transfer_rate FROM shipping_log)
"""

SHIPPING_INFO_SQL = _LATEST_SHIPMENT_ROWS + """,
countries AS (""" + SHIPPING_COUNTRY_RATES_SQL + """),
transfers AS (""" + SHIPPING_TRANSFERS_SQL + """)
SELECT l.shippingid, l.vendorid, l.payment_amount, l.shipping_plan_datetime, t.transfer_type_id, c.shipping_country_id,
       TRY_CAST(regexp_split_to_array(l.vendor_agreement_description, ':+')[1] AS BIGINT) AS agreementid
FROM latest l
LEFT JOIN transfers t
  ON t.transfer_type IS NOT DISTINCT FROM regexp_split_to_array(l.shipping_transfer_description, ':+')[1]
 AND t.transfer_model IS NOT DISTINCT FROM regexp_split_to_array(l.shipping_transfer_description, ':+')[2]
 AND t.shipping_transfer_rate IS NOT DISTINCT FROM l.shipping_transfer_rate
LEFT JOIN countries c
  ON c.shipping_country IS NOT DISTINCT FROM l.shipping_country
 AND c.shipping_country_base_rate IS NOT DISTINCT FROM l.shipping_country_base_rate
"""
