import os

import pytest
from pyspark.sql import functions as F

from martworks.plans import payments
from martworks.sources.sinks import replace_days, write_clustered
from martworks.sources.tables import read_if_exists

#: Made-up texts that are easily damaged on their way through a delimited file.
AWKWARD = ["a;b", 'say "no"', "two\nlines", " outer ", "done ", "", "back\\slash"]


def _operations(spark):
    rows = [(f"op{i}", i + 1, i + 2, 430, text, "done", text, 100 + i) for i, text in enumerate(AWKWARD)]
    return spark.createDataFrame(rows, "operation_id string, account_number_from long, account_number_to long, currency_code short, "
                                 "country string, status string, transaction_type string, amount long") \
        .withColumn("transaction_dt", F.expr("timestamp '2024-04-15 10:00:00.000001'"))


def test_extracts_read_back_unchanged(spark, scratch):
    raw = _operations(spark)
    payments.extract_day(raw, "2024-04-15", scratch + "/out")
    good, rejected = payments.stage_extract(spark, scratch + "/out")
    assert rejected.count() == 0 and sorted(good.collect()) == sorted(raw.select(*good.columns).collect())


def test_daily_load_equals_the_metrics_and_an_unreadable_mart_fails_it(spark, scratch):
    raw = _operations(spark)
    rates = spark.sql("select timestamp '2024-04-15 00:00:00' date_update, 430S currency_code, 420S currency_code_with, 1.5BD currency_with_div")
    want = payments.global_metrics(payments.clean_transactions(raw), payments.clean_rates(rates)).collect()
    load = lambda: payments.payments_daily_load(spark, raw, rates, scratch, "2024-04-15").collect()
    assert load() == want and want and load() == want
    mart = os.path.join(scratch, "cdm", "global_metrics")
    for folder, _, files in os.walk(mart):
        for name in files:
            if name.endswith(".parquet"):
                open(os.path.join(folder, name), "w").write("damaged for the test")
    before = sorted(os.walk(mart))
    with pytest.raises(Exception):
        load()
    assert sorted(os.walk(mart)) == before


def test_missing_table_is_none(spark, scratch):
    assert read_if_exists(spark, scratch + "/none") is None


def test_files_follow_days_and_buckets_not_tasks(spark, scratch):
    rows = spark.range(0, 600, 1, 12).selectExpr("id", "date_add(date '2024-04-01', int(id % 3)) day")
    files = lambda folder: sum(name.endswith(".parquet") for _, _, names in os.walk(folder) for name in names)
    replace_days(rows, scratch + "/days", "day")
    assert files(scratch + "/days") == 3
    write_clustered(rows, "clustered_rows", scratch + "/clustered", "day", ["id"], ["id"], buckets=4)
    assert files(scratch + "/clustered") == 3 * 4
    assert sorted(spark.table("clustered_rows").select("id", "day").collect()) == sorted(rows.collect())
    spark.sql("DROP TABLE clustered_rows")
