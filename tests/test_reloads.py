"""Loading into the same folder again leaves what one fresh load of the
newest source data would.  All rows are made up for the tests."""

import json
import os

from pyspark.sql import functions as F

from martworks.plans import courier_loads, payments, retail


def _log(spark, *rows):
    names = "id long, date_time string, customer_id long, first_name string"
    return spark.createDataFrame(rows, names).select(
        "id", F.to_timestamp("date_time").alias("date_time"), F.lit(1).alias("city_id"), F.lit("Oslo").alias("city_name"), "customer_id",
        "first_name", F.lit("Berg").alias("last_name"), F.lit(5).alias("item_id"), F.lit("cup").alias("item_name"),
        F.lit(1).cast("long").alias("quantity"), F.lit(2).cast("decimal(10,2)").alias("payment_amount"), F.lit("shipped").alias("status"))


def test_retail_reload_keeps_newest_names_and_clears_emptied_days(spark, scratch):
    first, second = (1, "2024-04-01 10:00:00", 7, "Old"), (2, "2024-04-02 10:00:00", 7, "New")
    load = lambda log, *days: sorted(r.id for r in retail.retail_daily_load(spark, log, scratch, *days).collect())
    assert load(_log(spark, first, second), "2024-04-01", "2024-04-02") == [1, 2]
    assert load(_log(spark, first, second), "2024-04-01") == [1, 2]
    assert [r.first_name for r in spark.read.parquet(scratch + "/d_customer").collect()] == ["New"]
    assert load(_log(spark, second), "2024-04-01", "2024-04-02") == [2]
    assert load(_log(spark, first, second), "2024-04-01", "2024-04-02") == [1, 2]


def test_payments_reload_clears_emptied_days(spark, scratch):
    raw = spark.createDataFrame([(f"op{d}", 1, 2, 430, "NO", "done", "sale", 100, f"2024-04-0{d} 10:00:00") for d in (1, 2)],
                                "operation_id string, account_number_from long, account_number_to long, currency_code short, country string, "
                                "status string, transaction_type string, amount long, t string")
    raw = raw.withColumn("transaction_dt", F.to_timestamp("t")).drop("t")
    rates = spark.sql("select timestamp(d) date_update, 430S currency_code, 420S currency_code_with, 1.5BD currency_with_div "
                      "from values ('2024-04-01'), ('2024-04-02') as t(d)")
    load = lambda rows: sorted(r.date_update.day for r in payments.payments_daily_load(spark, rows, rates, scratch, "2024-04-01", "2024-04-02").collect())
    assert load(raw) == [1, 2]
    assert load(raw.where("operation_id = 'op2'")) == [2]
    assert load(raw) == [1, 2]


def _pages(spark, *fetches):
    rows = []
    for day, rate in fetches:
        delivery = {"order_id": "o", "order_ts": "2024-04-01 10:00:00", "delivery_id": "d", "courier_id": "c", "address": "a",
                    "delivery_ts": "2024-04-01 11:00:00", "rate": rate, "sum": 100, "tip_sum": 5}
        rows += [(day * 2, "couriers", json.dumps([{"_id": "c", "name": "Kim"}]), f"2024-04-0{day} 00:00:00"),
                 (day * 2 + 1, "deliveries", json.dumps([delivery]), f"2024-04-0{day} 00:00:00")]
    return spark.createDataFrame(rows, "id long, entity string, object_value string, t string").withColumn("update_ts", F.to_timestamp("t")).drop("t")


def test_courier_delivery_that_became_invalid_leaves_the_warehouse(spark, scratch):
    assert courier_loads.load_courier_warehouse(spark, _pages(spark, (2, 5)), scratch).count() == 1
    assert courier_loads.load_courier_warehouse(spark, _pages(spark, (2, 5), (3, 9)), scratch).count() == 0
    assert courier_loads.read_deliveries(spark, scratch).count() == 0
    assert all(spark.read.parquet(os.path.join(scratch, t)).count() == 0 for t in ("dm_orders", "dm_timestamps"))
