"""Each job against SQL stating its expected result, run by DuckDB over the same tables."""

import os

import pytest
from pyspark.sql import functions as F

from compare import diff, duckdb_connection
from martworks.functions import week_start
from martworks.plans import ( payments,
                             social)

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_dir):
    return {s: duckdb_connection(os.path.join(data_dir, s)) for s in SCALES}


def test_approximate_distinct_counts_within_bound(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    approx = social.zone_weekly_users_approx_job(spark, root)
    labelled = social.event_nearest_city_job(spark, root).where(F.col("actor").isNotNull())
    exact = labelled.groupBy(F.col("city_id").alias("zone_id"), week_start("date").alias("week")).agg(
        F.count_distinct("actor").alias("exact"), F.count(F.lit(1)).alias("n"))
    bad = approx.join(exact, ["zone_id", "week"], "full").where(
        F.col("exact").isNull() | F.col("users").isNull() | (F.col("events") != F.col("n"))
        | (F.abs(F.col("users") - F.col("exact")) > 0.05 * F.col("exact") + 1))
    assert bad.count() == 0
    monthly = social.zone_monthly_users_approx_job(spark, root)
    exact = labelled.groupBy(F.col("city_id").alias("zone_id"), F.trunc("date", "month").alias("month")).agg(
        F.count_distinct("actor").alias("exact"), F.count(F.lit(1)).alias("n"))
    bad = monthly.join(exact, ["zone_id", "month"], "full").where(
        F.col("exact").isNull() | F.col("users").isNull() | (F.col("events") != F.col("n"))
        | (F.abs(F.col("users") - F.col("exact")) > 0.05 * F.col("exact") + 1))
    assert bad.count() == 0
    senders = payments.daily_senders_approx_job(spark, root)
    done = payments.clean_transactions_job(spark, root).where(F.col("status") == "done")
    exact = done.groupBy(F.to_date("transaction_dt").alias("day"), "currency_code").agg(
        F.count_distinct("account_number_from").alias("exact"))
    bad = senders.join(exact, ["day", "currency_code"], "full").where(
        F.col("exact").isNull() | (F.abs(F.col("senders") - F.col("exact")) > 0.05 * F.col("exact") + 1))
    assert bad.count() == 0
