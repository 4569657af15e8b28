"""Small made-up histories: members, moves between cities, turnover and a city list with awkward names."""

import datetime as dt
from decimal import Decimal
from itertools import permutations

from pyspark.sql import functions as F

from martworks.plans import groups, payments, social


def test_members_follow_the_last_leave_whatever_the_order(spark):
    events = [(1, 7, "add", 1), (1, 7, "add", 2), (1, 7, "leave", 3), (1, 7, "add", 5), (1, 7, "add", 6), (1, 7, "leave", 9),
              (1, 8, "add", 4), (1, 8, "leave", 4), (2, 8, "leave", 1), (2, 8, "add", 2), (2, None, "add", 1), (2, 9, "add", None)]
    for order in (events, events[::-1], events[6:] + events[:6] * 2):
        rows = spark.createDataFrame(order, "group_id long, user_id long, event string, day int").withColumn(
            "event_dt", F.to_timestamp(F.concat(F.lit("2024-04-0"), "day")))
        members = {day: sorted((r.group_id, r.user_id, r.member_since.day) for r in groups.group_members_at(rows, f"2024-04-0{day}").collect()) for day in (2, 4, 8, 9)}
        assert members == {2: [(1, 7, 1), (2, 8, 2)], 4: [(2, 8, 2)], 8: [(1, 7, 5), (2, 8, 2)], 9: [(2, 8, 2)]}


def test_moves_join_consecutive_stays_in_different_cities(spark):
    stays = [(1, 10, 1), (1, 20, 3), (1, 20, 6), (1, 10, 8), (1, 20, 9), (2, 20, 2), (2, 10, 2), (3, 10, 1)]
    for order in list(permutations(stays))[:2]:
        rows = spark.createDataFrame(order, "user_id long, city_id int, start_date int")
        assert sorted(map(tuple, social.city_travel_flows(rows).collect())) == [(10, 20, 3, 2), (20, 10, 1, 1)]


def test_effects_add_up_over_uneven_days(spark):
    done = [("2024-04-01", 430, 100), ("2024-04-01", 430, -30), ("2024-04-04", 430, 50), ("2024-04-05", 430, 10), ("2024-04-02", 440, 5)]
    operations = spark.createDataFrame(done, "d string, currency_code short, amount long").select(
        F.to_timestamp("d").alias("transaction_dt"), "currency_code", "amount", F.lit("done").alias("status"))
    rates = spark.createDataFrame([("2024-04-01 00:00:00", "1.5"), ("2024-04-01 09:00:00", "1.25"), ("2024-04-04 00:00:00", "2")], "d string, r string").select(
        F.to_timestamp("d").alias("date_update"), F.lit(430).cast("short").alias("currency_code"), F.lit(420).cast("short").alias("currency_code_with"),
        F.col("r").cast("decimal(5,3)").alias("currency_with_div"))
    first, second = payments.turnover_drivers(operations, rates).orderBy("date_update").collect()
    assert tuple(first)[2:] == (Decimal("87.5"), None, None, None, None)
    assert tuple(second)[2:] == (100, dt.date(2024, 4, 1), Decimal("12.5"), -25, Decimal("37.5"))


def test_city_file_keeps_every_text(spark, scratch):
    texts = ["", None, " outer ", "a;b", 'say "no"', '"', "two\nlines", "back\r\nand\rforth", "\\N", "\\", "\\\\N", "end\\", "Ñandú, Київ", "#x", "\t", "null"]
    rows = spark.createDataFrame([(str(i), t, "-33,8688", "1,5", texts[-1 - i]) for i, t in enumerate(texts)], "id string, city string, lat string, lng string, timezone string")
    social.deliver_cities(rows.repartition(3), scratch + "/cities")
    back = sorted(social.load_cities(spark, scratch + "/cities").collect())
    assert [tuple(r) for r in back] == [(i, t, -33.8688, 1.5, texts[-1 - i]) for i, t in enumerate(texts)]
    assert "city_id" in spark.read.text(scratch + "/cities").first()[0]
