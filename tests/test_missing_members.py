"""Rows with missing members, and texts that only look like numbers.  All rows are made up for the tests."""

import json

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from martworks.functions import uuid3
from martworks.plans import payments
from martworks.sources.files import parse_delimited


def test_missing_text_has_no_key(spark):
    row = spark.sql("select cast(null as string) a, '' b").select(uuid3("a"), uuid3("b")).first()
    assert row[0] is None and len(row[1]) == 36


def test_day_extract_returns_rows_without_a_key(spark, scratch):
    rows = spark.createDataFrame([(None, 1, 2, 430, "NO", "done", "sale", 100), ("op", None, None, None, None, None, None, None)],
                                 "operation_id string, account_number_from long, account_number_to long, currency_code short, country string, "
                                 "status string, transaction_type string, amount long").withColumn("transaction_dt", F.expr("timestamp '2024-04-15 10:00:00'"))
    rows.write.parquet(f"{scratch}/transactions.parquet")
    back = payments.transactions_day_extract_job(spark, scratch).collect()
    assert sorted(back, key=str) == sorted(rows.collect(), key=str)


def test_a_line_end_is_no_part_of_a_number(spark):
    lines = spark.createDataFrame([("7",), ("7\r",), ("7\n",), ("-7",), ("7 ",)], "line string")
    parsed = parse_delimited(lines, "line", StructType([StructField("id", LongType())])).collect()
    assert [r.rejected for r in parsed] == [False, True, True, False, True]
