"""Payments: clean operations and exchange rates, and report daily turnover
per currency converted to a base currency.

The daily job extracts one day (or a backfill range) from the source with
the range pushed to the scan, lands it as headerless ``;`` text, stages it
with a reject table, validates and deduplicates it into a day-partitioned
detail layer, and merges daily metrics into the mart by (day, currency).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (LongType, ShortType, StringType, StructField, StructType,
                               TimestampType)

from martworks.functions.columns import all_present
from martworks.operators.quality import find_duplicates, find_null_rows
from martworks.operators.relational import day_slice, earliest_per_key
from martworks.session import checkpointed
from martworks.sources.sinks import EXACT_CSV, read_days, replace_days, write_clustered, write_csv

TRANSACTION_SCHEMA = StructType([
    StructField("operation_id", StringType()), StructField("account_number_from", LongType()),
    StructField("account_number_to", LongType()), StructField("currency_code", ShortType()),
    StructField("country", StringType()), StructField("status", StringType()),
    StructField("transaction_type", StringType()), StructField("amount", LongType()),
    StructField("transaction_dt", TimestampType()),
])
TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]
RATE_COLUMNS = ["date_update", "currency_code", "currency_code_with", "currency_with_div"]

#: Currency the turnover mart reports in (US dollars).
BASE_CURRENCY = 420


def clean_transactions(raw: DataFrame, day=None) -> DataFrame:
    """Valid operations (all nine columns present, positive sender account),
    one per (operation_id, transaction_dt).  Validation runs first, so a
    damaged copy never displaces a good row; among differing valid copies
    the least by the remaining columns wins."""
    if day is not None:
        raw = day_slice(raw, "transaction_dt", day)
    valid = raw.where(all_present(TRANSACTION_COLUMNS) & (F.col("account_number_from") > 0))
    rest = [c for c in TRANSACTION_COLUMNS if c not in ("operation_id", "transaction_dt")]
    return earliest_per_key(valid, ["operation_id", "transaction_dt"], rest, rest).select(*TRANSACTION_COLUMNS)


def clean_rates(raw: DataFrame, day=None) -> DataFrame:
    """Complete rates, one per (currency, currency_with, day); the least
    rate wins if copies differ."""
    if day is not None:
        raw = day_slice(raw, "date_update", day)
    valid = raw.where(all_present(RATE_COLUMNS))
    return valid.groupBy("currency_code", "currency_code_with", "date_update").agg(
        F.min("currency_with_div").alias("currency_with_div")).select(*RATE_COLUMNS)


def global_metrics(operations: DataFrame, rates: DataFrame, base: int = BASE_CURRENCY,
                   include_base: bool = False) -> DataFrame:
    """Daily turnover per source currency in the base currency.

    Done operations join the same day's rate into ``base``; those without one
    drop out, except base-currency operations when ``include_base`` (rate 1).
    The rate table holds one row per day and currency, so the join
    broadcasts it when adaptive execution measures it small and shuffles
    otherwise.  Distinct senders are counted exactly.
    """
    done = operations.where(F.col("status") == "done").withColumn("_day", F.to_date("transaction_dt"))
    to_base = rates.where(F.col("currency_code_with") == F.lit(base)).select(
        F.to_date("date_update").alias("_day"), F.col("currency_code").alias("_cur"), F.col("currency_with_div").alias("_rate"))
    joined = done.join(to_base, (done["_day"] == to_base["_day"]) & (done["currency_code"] == to_base["_cur"]), "left") \
        .drop(to_base["_day"])
    rate = F.col("_rate")
    if include_base:
        rate = F.when(F.col("currency_code") == F.lit(base), F.lit(1).cast("decimal(5,3)")).otherwise(rate)
    priced = joined.withColumn("_rate", rate).where(F.col("_rate").isNotNull())
    agg = priced.groupBy("_day", "currency_code").agg(
        F.sum(F.col("amount").cast("decimal(20,0)") * F.col("_rate")).alias("amount_total"),
        F.count(F.lit(1)).alias("cnt_transactions"),
        F.count_distinct("account_number_from").alias("cnt_accounts_make_transactions"),
    )
    ratio = F.col("cnt_transactions").cast("decimal(20,0)") / F.col("cnt_accounts_make_transactions").cast("decimal(20,0)")
    return agg.select(
        F.col("_day").alias("date_update"),
        F.col("currency_code").cast("smallint").alias("currency_from"),
        F.col("amount_total").cast("decimal(38,3)"),
        F.col("cnt_transactions").cast("long"),
        F.round(ratio, 3).cast("decimal(17,3)").alias("avg_transactions_per_account"),
        F.col("cnt_accounts_make_transactions").cast("long"),
    )


def turnover_drivers(operations: DataFrame, rates: DataFrame, base: int = BASE_CURRENCY) -> DataFrame:
    """Why a currency's daily turnover in ``base`` moved since its previous
    day with operations and a rate: the change of the amount at the old rate,
    and the change of the rate for the new amount.  Both are exact decimals and
    add up to the whole change.  Days of a currency are few, so a window holds them."""
    amounts = operations.where(F.col("status") == "done").groupBy(F.to_date("transaction_dt").alias("date_update"), "currency_code").agg(
        F.sum(F.col("amount").cast("decimal(20,0)")).alias("a"))
    to_base = rates.where(F.col("currency_code_with") == F.lit(base)).groupBy(F.to_date("date_update").alias("date_update"), "currency_code").agg(
        F.min("currency_with_div").alias("r"))
    days = Window.partitionBy("currency_code").orderBy("date_update")
    rows = amounts.join(to_base, ["date_update", "currency_code"]).select("*", *[
        F.lag(c).over(days).alias(name) for c, name in (("date_update", "previous_date"), ("a", "a0"), ("r", "r0"))])

    def exact(value: Column, name: str) -> Column:
        return value.cast("decimal(38,3)").alias(name)

    a, r, a0, r0 = map(F.col, ("a", "r", "a0", "r0"))
    return rows.select("date_update", F.col("currency_code").cast("smallint").alias("currency_from"), exact(a * r, "amount_total"), "previous_date",
                       exact(a * r - a0 * r0, "amount_change"), exact((a - a0) * r0, "volume_effect"), exact(a * (r - r0), "rate_effect"))


def payments_reconciliation(raw: DataFrame, currencies: DataFrame, base: int = BASE_CURRENCY) -> DataFrame:
    """Where every raw operation went: rows and their amount per day, currency
    and outcome, the first that applies of ``incomplete`` (a NULL column),
    ``service_account``, ``repeated`` (a valid row that cleaning dropped),
    ``not_done``, ``counted`` (in the turnover), ``base_currency`` and
    ``no_rate``.  Repeated rows are the valid ones less those kept, subtracted
    per day and currency, so no copies are ever gathered."""
    n, amount = F.lit(1).cast("long"), F.col("amount").cast("decimal(20,0)")

    def sums(rows: DataFrame, *by: Column | str, sign: int = 1) -> DataFrame:
        return rows.groupBy(F.to_date("transaction_dt").alias("day"), "currency_code", *by).agg(
            F.sum(n * sign).alias("source_rows"), F.sum(amount * sign).alias("amount_sum"))

    first = F.when(~all_present(TRANSACTION_COLUMNS), "incomplete").when(F.col("account_number_from") <= 0, "service_account").otherwise("repeated")
    kept = clean_transactions(raw)
    rates = clean_rates(currencies).where(F.col("currency_code_with") == F.lit(base)).select(
        F.to_date("date_update").alias("day"), "currency_code", F.lit(True).alias("rated")).distinct()
    last = F.when(~F.col("done"), "not_done").when(F.col("rated"), "counted").when(F.col("currency_code") == F.lit(base), "base_currency").otherwise("no_rate")
    parts = [sums(raw, first.alias("outcome")), sums(kept, F.lit("repeated").alias("outcome"), sign=-1),
             sums(kept, (F.col("status") == "done").alias("done")).join(rates, ["day", "currency_code"], "left").withColumn("outcome", last)]
    columns = ["day", "currency_code", "outcome", "source_rows", "amount_sum"]
    rows = reduce(DataFrame.unionByName, [p.select(*columns) for p in parts])
    return rows.groupBy("day", "currency_code", "outcome").agg(F.sum("source_rows").alias("source_rows"), F.sum("amount_sum").alias("amount_sum")) \
        .where(F.col("source_rows") > 0).select(
            "day", F.col("currency_code").cast("smallint"), "outcome", "source_rows", F.coalesce("amount_sum", F.lit(0)).cast("decimal(38,0)").alias("amount_sum"))


def daily_senders_approx(operations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Done operations and an estimate of distinct senders per (day,
    currency), by HyperLogLog++ with relative standard deviation ``rsd``."""
    done = operations.where(F.col("status") == "done")
    return done.groupBy(F.to_date("transaction_dt").alias("day"), "currency_code").agg(
        F.count(F.lit(1)).alias("operations"),
        F.approx_count_distinct("account_number_from", rsd).cast("long").alias("senders"),
    ).select("day", F.col("currency_code").cast("smallint"), "operations", "senders")


def transactions_duplicate_keys(raw: DataFrame) -> DataFrame:
    """Keys (operation_id, transaction_dt) in more than one raw row, with
    their number of rows and of distinct whole rows."""
    return find_duplicates(raw.select(*TRANSACTION_COLUMNS), ["operation_id", "transaction_dt"]).select(
        "operation_id", "transaction_dt", F.col("copies").cast("long"), F.col("variants").cast("long"))


def transactions_null_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with a NULL, and the names of their NULL columns."""
    return find_null_rows(raw.select(*TRANSACTION_COLUMNS))


def extract_day(raw: DataFrame, day, path: str) -> DataFrame:
    """Write the raw operations of ``day`` (the range applied at the scan) as
    headerless ``;`` text to ``path``; returns the extracted rows."""
    rows = day_slice(raw.select(*TRANSACTION_COLUMNS), "transaction_dt", day)
    write_csv(rows, path)
    return rows


def _read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Landed text as typed rows with ``rejected``: the text of a record that
    does not parse or lacks its key, else NULL.  Records without any value
    only mark that a day was extracted."""
    record = StructField("_record", StringType())
    landed = spark.read.schema(StructType([*TRANSACTION_SCHEMA.fields, record])).options(
        **EXACT_CSV, multiLine="true", columnNameOfCorruptRecord="_record").csv(path).dropna(how="all", subset=[*TRANSACTION_COLUMNS, "_record"])
    incomplete = F.col("operation_id").isNull() | F.col("transaction_dt").isNull()
    text = F.coalesce("_record", F.to_csv(F.struct(*TRANSACTION_COLUMNS), {"sep": ";"}))
    return checkpointed(landed.withColumn("rejected", F.when(F.col("_record").isNotNull() | incomplete, text)).drop("_record"))


def stage_extract(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Landed ``;`` text as (good typed rows, rejected records)."""
    parsed = _read_landed(spark, path)
    return (parsed.where(F.col("rejected").isNull()).select(*TRANSACTION_COLUMNS),
            parsed.where(F.col("rejected").isNotNull()).select(F.col("rejected").alias("line")))


def store_operations(operations: DataFrame, table: str, path: str, buckets: int = 16) -> None:
    """Store operations partitioned by day, hashed by operation_id and
    sorted by (transaction_dt, operation_id) within files."""
    write_clustered(operations.withColumn("day", F.to_date("transaction_dt")), table, path, "day",
                    ["operation_id"], ["transaction_dt", "operation_id"], buckets)


def _days(first, last) -> tuple[dt.date, dt.date]:
    f = dt.date.fromisoformat(str(first)[:10])
    return f, dt.date.fromisoformat(str(last)[:10]) if last is not None else f


def payments_daily_load(spark: SparkSession, transactions: DataFrame, currencies: DataFrame, root: str,
                        first, last=None, base: int = BASE_CURRENCY, include_base: bool = False) -> DataFrame:
    """Run the daily payments job for the days ``first``..``last`` into the
    warehouse at ``root`` and return the metrics mart.

    One distributed pass handles the whole range: extract (range pushed to
    the source scan, one text file set per day), stage with rejects, clean
    into the day-partitioned detail layer, then replace the range's metrics
    in the mart.  Only the range's days
    are rewritten, so reruns and overlapping backfills are idempotent.
    """
    lo, hi = _days(first, last)
    root = root.rstrip("/")
    extract = day_slice(transactions.select(*TRANSACTION_COLUMNS), "transaction_dt", lo, hi)
    landed = f"{root}/stg/transactions"
    days = spark.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day"))  # a day without operations is landed too
    (extract.withColumn("day", F.to_date("transaction_dt")).unionByName(days, allowMissingColumns=True).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").options(**EXACT_CSV).csv(landed))
    parsed = _read_landed(spark, landed).where(F.col("day").between(F.lit(lo), F.lit(hi)))
    replace_days(parsed.where(F.col("rejected").isNotNull()).select(F.col("rejected").alias("line"), "day"),
                 f"{root}/stg/transactions_rejected", "day", lo, hi)
    staged = parsed.where(F.col("rejected").isNull()).select(*TRANSACTION_COLUMNS)
    detail = clean_transactions(staged).withColumn("day", F.to_date("transaction_dt"))
    replace_days(detail, f"{root}/dds/operations", "day", lo, hi)
    ops = read_days(spark, f"{root}/dds/operations", "day").where(F.col("day").between(F.lit(lo), F.lit(hi)))
    rates = clean_rates(day_slice(currencies, "date_update", lo, hi))
    fresh = global_metrics(ops, rates, base, include_base)
    mart_path = f"{root}/cdm/global_metrics"
    replace_days(checkpointed(fresh), mart_path, "date_update", lo, hi)
    return read_days(spark, mart_path, "date_update").select(*fresh.columns)


def whole_range(df: DataFrame, ts_col: str) -> tuple[dt.date, dt.date]:
    """First and last day present in ``df`` (one small aggregate)."""
    row = df.agg(F.min(F.to_date(ts_col)).alias("lo"), F.max(F.to_date(ts_col)).alias("hi")).first()
    return row["lo"], row["hi"]


# Jobs over a folder of raw tables ------------------------------------------------

def _raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    from martworks.sources.tables import read_table
    return read_table(spark, tables_dir, name)


def clean_transactions_job(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    return clean_transactions(_raw(spark, tables_dir, "transactions"), day)


def clean_rates_job(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    return clean_rates(_raw(spark, tables_dir, "currencies"), day)


def global_metrics_job(spark: SparkSession, tables_dir: str, base: int = BASE_CURRENCY, include_base: bool = False) -> DataFrame:
    return global_metrics(clean_transactions(_raw(spark, tables_dir, "transactions")),
                          clean_rates(_raw(spark, tables_dir, "currencies")), base, include_base)


def turnover_drivers_job(spark: SparkSession, tables_dir: str, base: int = BASE_CURRENCY) -> DataFrame:
    return turnover_drivers(clean_transactions(_raw(spark, tables_dir, "transactions")), clean_rates(_raw(spark, tables_dir, "currencies")), base)


def payments_reconciliation_job(spark: SparkSession, tables_dir: str, base: int = BASE_CURRENCY) -> DataFrame:
    return payments_reconciliation(_raw(spark, tables_dir, "transactions"), _raw(spark, tables_dir, "currencies"), base)


def daily_senders_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_senders_approx(clean_transactions(_raw(spark, tables_dir, "transactions")))


def transactions_duplicate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions_duplicate_keys(_raw(spark, tables_dir, "transactions"))


def transactions_null_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions_null_rows(_raw(spark, tables_dir, "transactions"))


def transactions_day_extract_job(spark: SparkSession, tables_dir: str, day: str = "2024-04-15") -> DataFrame:
    """Extract ``day`` to a headerless ``;`` file set and return all its rows as read back."""
    from martworks.session import table_path
    path = table_path(spark, "stg", f"transactions_extract/{day}")
    extract_day(_raw(spark, tables_dir, "transactions"), day, path)
    return _read_landed(spark, path).select(*TRANSACTION_COLUMNS)


def operations_clustered_write_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from martworks.session import table_path
    store_operations(clean_transactions(_raw(spark, tables_dir, "transactions")), "dds_operations",
                     table_path(spark, "dds", "operations_clustered"))
    return spark.table("dds_operations").select(*TRANSACTION_COLUMNS)


def payments_daily_load_job(spark: SparkSession, tables_dir: str, first=None, last=None,
                            base: int = BASE_CURRENCY, include_base: bool = False) -> DataFrame:
    """Run the daily job over the given days (all days by default) into a
    new, empty warehouse folder."""
    from martworks.session import new_run_dir
    tx = _raw(spark, tables_dir, "transactions")
    if first is None:
        first, last = whole_range(tx, "transaction_dt")
    return payments_daily_load(spark, tx, _raw(spark, tables_dir, "currencies"), new_run_dir(spark, "payments"),
                               first, last, base, include_base)


# Expected results as SQL (DuckDB dialect, over the raw tables as views) -----------------------

CLEAN_TRANSACTIONS_SQL = """
SELECT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type,
       amount, transaction_dt FROM (
  SELECT *, row_number() OVER (PARTITION BY operation_id, transaction_dt
    ORDER BY account_number_from, account_number_to, currency_code, country, status, transaction_type, amount) AS rn
  FROM transactions
  WHERE operation_id IS NOT NULL AND account_number_from IS NOT NULL AND account_number_to IS NOT NULL
    AND currency_code IS NOT NULL AND country IS NOT NULL AND status IS NOT NULL AND transaction_type IS NOT NULL
    AND amount IS NOT NULL AND transaction_dt IS NOT NULL AND account_number_from > 0) WHERE rn = 1
"""

CLEAN_RATES_SQL = """
SELECT date_update, currency_code, currency_code_with, min(currency_with_div) AS currency_with_div
FROM currencies
WHERE date_update IS NOT NULL AND currency_code IS NOT NULL AND currency_code_with IS NOT NULL
  AND currency_with_div IS NOT NULL
GROUP BY date_update, currency_code, currency_code_with
"""

GLOBAL_METRICS_SQL = """
WITH ops AS (SELECT * FROM (""" + CLEAN_TRANSACTIONS_SQL + """) WHERE status = 'done'),
r AS (SELECT * FROM (""" + CLEAN_RATES_SQL + """) WHERE currency_code_with = 420)
SELECT CAST(o.transaction_dt AS DATE) AS date_update, o.currency_code AS currency_from,
  CAST(sum(CAST(o.amount AS DECIMAL(20,0)) * r.currency_with_div) AS DECIMAL(38,3)) AS amount_total,
  count(*) AS cnt_transactions,
  CAST(round(CAST(count(*) AS DECIMAL(38,10)) / count(DISTINCT o.account_number_from), 3) AS DECIMAL(17,3))
    AS avg_transactions_per_account,
  count(DISTINCT o.account_number_from) AS cnt_accounts_make_transactions
FROM ops o JOIN r ON CAST(r.date_update AS DATE) = CAST(o.transaction_dt AS DATE) AND r.currency_code = o.currency_code
GROUP BY 1, 2
"""

TURNOVER_DRIVERS_SQL = """
WITH a AS (SELECT CAST(transaction_dt AS DATE) AS d, currency_code AS c, CAST(sum(CAST(amount AS DECIMAL(20,0))) AS DECIMAL(30,0)) AS a
           FROM (""" + CLEAN_TRANSACTIONS_SQL + """) WHERE status = 'done' GROUP BY 1, 2),
r AS (SELECT CAST(date_update AS DATE) AS d, currency_code AS c, CAST(min(currency_with_div) AS DECIMAL(5,3)) AS r
      FROM (""" + CLEAN_RATES_SQL + """) WHERE currency_code_with = 420 GROUP BY 1, 2),
x AS (SELECT *, lag(d) OVER w AS d0, lag(a) OVER w AS a0, lag(r) OVER w AS r0 FROM a JOIN r USING (d, c) WINDOW w AS (PARTITION BY c ORDER BY d))
SELECT d AS date_update, c AS currency_from, CAST(a * r AS DECIMAL(38,3)) AS amount_total, d0 AS previous_date,
  CAST(a * r - a0 * r0 AS DECIMAL(38,3)) AS amount_change, CAST((a - a0) * r0 AS DECIMAL(38,3)) AS volume_effect,
  CAST(a * (r - r0) AS DECIMAL(38,3)) AS rate_effect
FROM x
"""

PAYMENTS_RECONCILIATION_SQL = """
WITH t AS (
  SELECT *, operation_id IS NULL OR account_number_from IS NULL OR account_number_to IS NULL OR currency_code IS NULL OR country IS NULL
         OR status IS NULL OR transaction_type IS NULL OR amount IS NULL OR transaction_dt IS NULL AS incomplete FROM transactions),
n AS (
  SELECT *, row_number() OVER (PARTITION BY operation_id, transaction_dt, incomplete OR account_number_from <= 0
    ORDER BY account_number_from, account_number_to, currency_code, country, status, transaction_type, amount) AS rn FROM t),
r AS (SELECT DISTINCT CAST(date_update AS DATE) AS day, currency_code FROM (""" + CLEAN_RATES_SQL + """) WHERE currency_code_with = 420)
SELECT CAST(transaction_dt AS DATE) AS day, n.currency_code AS currency_code,
  CASE WHEN incomplete THEN 'incomplete' WHEN account_number_from <= 0 THEN 'service_account' WHEN rn > 1 THEN 'repeated'
       WHEN status <> 'done' THEN 'not_done' WHEN r.day IS NOT NULL THEN 'counted' WHEN n.currency_code = 420 THEN 'base_currency'
       ELSE 'no_rate' END AS outcome,
  count(*) AS source_rows, CAST(coalesce(sum(CAST(amount AS DECIMAL(20,0))), 0) AS DECIMAL(38,0)) AS amount_sum
FROM n LEFT JOIN r ON r.day = CAST(transaction_dt AS DATE) AND r.currency_code = n.currency_code
GROUP BY 1, 2, 3
"""

TRANSACTIONS_DUPLICATE_KEYS_SQL = """
SELECT operation_id, transaction_dt, count(*) AS copies,
  count(DISTINCT (account_number_from, account_number_to, currency_code, country, status, transaction_type, amount))
    AS variants
FROM transactions GROUP BY operation_id, transaction_dt HAVING count(*) > 1
"""

TRANSACTIONS_NULL_ROWS_SQL = """
SELECT *, list_filter([
  CASE WHEN operation_id IS NULL THEN 'operation_id' END, CASE WHEN account_number_from IS NULL THEN 'account_number_from' END,
  CASE WHEN account_number_to IS NULL THEN 'account_number_to' END, CASE WHEN currency_code IS NULL THEN 'currency_code' END,
  CASE WHEN country IS NULL THEN 'country' END, CASE WHEN status IS NULL THEN 'status' END,
  CASE WHEN transaction_type IS NULL THEN 'transaction_type' END, CASE WHEN amount IS NULL THEN 'amount' END,
  CASE WHEN transaction_dt IS NULL THEN 'transaction_dt' END], lambda x: x IS NOT NULL) AS null_columns
FROM transactions
WHERE operation_id IS NULL OR account_number_from IS NULL OR account_number_to IS NULL OR currency_code IS NULL
   OR country IS NULL OR status IS NULL OR transaction_type IS NULL OR amount IS NULL OR transaction_dt IS NULL
"""

TRANSACTIONS_DAY_EXTRACT_SQL = """
SELECT * FROM transactions
WHERE transaction_dt >= TIMESTAMPTZ '2024-04-15 00:00:00+00' AND transaction_dt < TIMESTAMPTZ '2024-04-16 00:00:00+00'
"""
