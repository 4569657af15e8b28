import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martworks.plans import couriers, groups, payments, retail, rfm, shipping, social


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_rfm_user_without_orders_is_scored(spark):
    users = spark.createDataFrame([(i,) for i in range(7)], "user_id long")
    orders = spark.createDataFrame(
        [(i, ts(f"2024-01-0{i + 1} 00:00:00"), Decimal("10.00") * i, i % 2 == 0) for i in range(1, 7)],
        "user_id long, order_ts timestamp, payment decimal(18,2), closed boolean")
    seg = rfm.rfm_segments(users, orders)
    assert seg.count() == 7
    sizes = [r["count"] for r in seg.groupBy("frequency").count().orderBy("frequency").collect()]
    assert sizes == [2, 2, 1, 1, 1]
    metrics = {r.user_id: r for r in rfm.rfm_metrics(users, orders).collect()}
    assert metrics[0].order_count == 0 and metrics[0].spend == 0 and metrics[0].last_order_ts == ts("2024-01-02 00:00:00")


def _shipping_rows(spark, rows):
    return spark.createDataFrame(rows, shipping_schema())


def shipping_schema():
    return ("shippingid long, vendorid long, payment_amount decimal(14,2), shipping_plan_datetime timestamp, status string, "
            "state string, state_datetime timestamp, shipping_transfer_description string, shipping_transfer_rate decimal(4,3), "
            "shipping_country string, shipping_country_base_rate decimal(2,2), vendor_agreement_description string")


def test_shipping_days_delay_vat_profit(spark):
    common = (1, Decimal("1000.00"), ts("2024-03-02 00:00:00"))
    tail = ("1p:train", Decimal("0.020"), "ardenia", Decimal("0.03"), "9:vspn-1:0.14:0.02")
    log = _shipping_rows(spark, [
        (1, *common, "in_progress", "booked", ts("2024-03-01 23:00:00"), *tail),
        (1, *common, "finished", "recieved", ts("2024-03-02 01:00:00"), *tail),
    ])
    row = shipping.shipping_datamart(log).first()
    assert row.full_day_at_shipping == 0 and row.is_delay == 1 and row.delay_day_at_shipping == 0
    assert row.is_shipping_finished == 1
    assert row.vat == Decimal("190.0000000") and row.profit == Decimal("20.0000000")


def test_shipping_country_shared_rate_does_not_repeat(spark):
    tail = ("1p:train", Decimal("0.020"))
    log = _shipping_rows(spark, [
        (1, 1, Decimal("1"), ts("2024-03-02 00:00:00"), "in_progress", "booked", ts("2024-03-01 00:00:00"), *tail, "a", Decimal("0.05"), "1:x:0.1:0.1"),
        (2, 1, Decimal("1"), ts("2024-03-02 00:00:00"), "in_progress", "booked", ts("2024-03-01 00:00:00"), *tail, "b", Decimal("0.05"), "1:x:0.1:0.1"),
    ])
    info = shipping.shipping_info(log)
    assert info.count() == 2 and info.select("shipping_country_id").distinct().count() == 2


def test_retention_refund_case(spark):
    sales = spark.createDataFrame([(1, 20240304, 7, 1, 1, 1, Decimal("100.00"), "shipped"),
                                   (2, 20240305, 7, 1, 1, 1, Decimal("-100.00"), "refunded")],
                                  "id long, date_id int, item_id int, customer_id long, city_id int, quantity long, "
                                  "payment_amount decimal(10,2), status string")
    r = retail.customer_retention(sales).first()
    assert (r.new_customers_count, r.returning_customers_count, r.refunded_customer_count, r.customers_refunded) == (0, 1, 1, 1)
    assert r.new_customers_revenue is None and r.returning_customers_revenue == 0


def test_retail_daily_load_is_idempotent(spark, scratch):
    log = spark.createDataFrame(
        [(i, ts(f"2024-03-0{1 + i % 3} 10:00:00"), 1, "C", 5, "F", "L", 2, "I", 1, Decimal("3.00"), None) for i in range(9)],
        retail.ORDER_LOG_SCHEMA)
    first = sorted(tuple(r) for r in retail.retail_daily_load(spark, log, scratch, "2024-03-01", "2024-03-03").collect())
    again = sorted(tuple(r) for r in retail.retail_daily_load(spark, log, scratch, "2024-03-02").collect())
    assert first == again and len(first) == 9 and all(r[-1] == "shipped" for r in first)


def test_courier_ledger_tiers_and_floors(spark):
    d = spark.createDataFrame([
        ("d1", "o1", "c1", "addr", ts("2024-03-01 10:00:00"), ts("2024-03-01 11:00:00"), 3, Decimal("1000.00"), Decimal("0.00")),
        ("d2", "o2", "c1", "addr", ts("2024-03-02 10:00:00"), ts("2024-03-02 11:00:00"), 5, Decimal("3000.00"), Decimal("100.00")),
    ], "delivery_id string, order_id string, courier_id string, address string, order_ts timestamp, delivery_ts timestamp, "
       "rate int, sum decimal(14,2), tip_sum decimal(14,2)")
    c = spark.createDataFrame([("c1", "Courier One")], "courier_id string, courier_name string")
    r = couriers.courier_ledger(d, c).first()
    assert r.order_processing_fee == Decimal("1000.00") and r.courier_order_sum == Decimal("400.00")
    assert r.courier_reward_sum == Decimal("495.00") and r.orders_count == 2


def test_group_log_goes_to_staging_and_reject_tables(spark, scratch):
    # made-up group log lines for the test
    lines = spark.createDataFrame([(1, "7,1,,create,2024-04-01 10:00:00"), (2, "seven,1,,add,"), (3, "7,2,1,add,")], "line_no long, line string")
    rows = groups.store_group_log(spark, lines, scratch)
    want = groups.group_log_load(lines)
    assert rows.columns == want.columns and sorted(map(tuple, rows.collect())) == sorted(map(tuple, want.collect()))
    assert sorted(r.line_no for r in spark.read.parquet(f"{scratch}/stg_group_log").collect()) == [1, 3]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/stg_group_log_rejected").collect()] == [(2, "seven,1,,add,")]


def test_group_vault_reload_and_second_add(spark, scratch):
    # made-up group log lines for the test
    lines = spark.createDataFrame([(1, "10,1,,create,2024-03-01 00:00:00"), (2, "10,2,1,add,2024-03-02 00:00:00")],
                                  "line_no long, line string")
    groups.group_vault_load(spark, lines, scratch)
    good = groups.split_group_log(lines)[0]
    assert all(df.count() == 0 for df in groups.load_group_vault(spark, good, scratch).values())
    more = spark.createDataFrame([(3, "10,3,1,add,2024-03-03 00:00:00")], "line_no long, line string")
    added = groups.load_group_vault(spark, groups.split_group_log(lines.unionByName(more))[0], scratch)
    assert added["s_auth_history"].count() == 1


def test_home_city_needs_28_days(spark):
    stays = spark.createDataFrame([(1, 1, dt.date(2024, 3, 1), dt.date(2024, 3, 27), 27),
                                   (2, 2, dt.date(2024, 3, 1), dt.date(2024, 3, 28), 28)],
                                  "user_id long, city_id int, start_date date, end_date date, days int")
    assert [r.user_id for r in social.user_home_city(stays).collect()] == [2]


def test_zone_counts_events_without_message_id(spark):
    labelled = spark.createDataFrame([("reaction", None, 5, None, dt.date(2024, 3, 4), 1),
                                      ("reaction", None, 6, None, dt.date(2024, 3, 4), 1)],
                                     "event_type string, message_id long, actor long, event_ts timestamp, date date, city_id int")
    r = social.zone_activity(labelled).first()
    assert r.week_reaction == 2 and r.week_user == 2


def test_global_metrics_example(spark):
    ops = spark.createDataFrame([(f"op{i}", a, 9, 430, "x", "done", "t", amt, ts("2024-03-01 10:00:00"))
                                 for i, (a, amt) in enumerate([(1, 100), (1, 200), (2, 300)])],
                                payments.TRANSACTION_SCHEMA)
    rates = spark.createDataFrame([(ts("2024-03-01 00:00:00"), 430, 420, Decimal("0.900"))],
                                  "date_update timestamp, currency_code smallint, currency_code_with smallint, currency_with_div decimal(5,3)")
    r = payments.global_metrics(ops, rates).first()
    assert (r.amount_total, r.cnt_transactions, r.cnt_accounts_make_transactions, r.avg_transactions_per_account) == \
        (Decimal("540.000"), 3, 2, Decimal("1.500"))


def test_clean_transactions_validates_before_dedupe(spark):
    good = ("op", 5, 9, 430, "x", "done", "t", 100, ts("2024-03-01 10:00:00"))
    damaged = ("op", 1, 9, 430, None, "done", "t", 100, ts("2024-03-01 10:00:00"))
    df = spark.createDataFrame([good, damaged], payments.TRANSACTION_SCHEMA)
    assert [tuple(r) for r in payments.clean_transactions(df).collect()] == [good]


def test_shipping_job_publishes_view_and_reruns_unchanged(spark, scratch):
    common = (1, Decimal("10.00"), ts("2024-03-05 00:00:00"))
    tail = ("1p:ship", Decimal("0.015"), "caldria", Decimal("0.10"), "7:vspn-2:0.05:0.01")
    log = _shipping_rows(spark, [
        (1, *common, "in_progress", "booked", ts("2024-03-01 08:00:00"), *tail),
        (1, *common, "finished", "recieved", ts("2024-03-04 09:00:00"), *tail),
        (2, *common, "in_progress", "booked", ts("2024-03-02 08:00:00"), *tail),
    ])
    first = sorted(tuple(r) for r in shipping.publish_shipping(spark, log, scratch).collect())
    again = sorted(tuple(r) for r in shipping.publish_shipping(spark, log, scratch).collect())
    assert first == again and len(first) == 2
    assert spark.sql("SELECT count(*) AS n FROM shipping_datamart").first().n == 2
