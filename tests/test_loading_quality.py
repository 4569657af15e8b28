from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from martworks.operators.loading import build_dimension, insert_missing, upsert, upsert_add
from martworks.operators.quality import check_rows, find_duplicates, find_orphans
from martworks.sources.files import parse_delimited


def test_upsert_replaces_matches_and_keeps_ids(spark):
    target = spark.createDataFrame([(1, "a", 100), (2, "b", 200)], "k int, v string, sid int")
    source = spark.createDataFrame([(2, "B", None), (3, "c", None)], "k int, v string, sid int")
    rows = sorted(tuple(r) for r in upsert(target, source, ["k"], keep=["sid"]).collect())
    assert rows == [(1, "a", 100), (2, "B", 200), (3, "c", None)]


def test_upsert_add_adds_counters(spark):
    target = spark.createDataFrame([("u", 2, "old")], "k string, n long, label string")
    delta = spark.createDataFrame([("u", 1, "new"), ("v", 5, "x")], "k string, n long, label string")
    rows = sorted(tuple(r) for r in upsert_add(target, delta, ["k"], ["n"], ["label"]).collect())
    assert rows == [("u", 3, "new"), ("v", 5, "x")]


def test_insert_missing_is_idempotent(spark):
    rows = spark.createDataFrame([(1, None), (2, "x")], "a int, b string")
    assert insert_missing(rows, rows).count() == 0
    assert insert_missing(rows.limit(0), rows).count() == 2


def test_build_dimension_keeps_issued_ids(spark):
    first = build_dimension(spark.createDataFrame([("b",), ("a",)], "k string"), ["k"])
    grown = build_dimension(spark.createDataFrame([("a",), ("c",), ("0",), (None,)], "k string"), ["k"], existing=first)
    got = {r.k: r.id for r in grown.collect()}
    assert got["a"] == 1 and got["b"] == 2 and got[None] == 3 and got["0"] == 4 and got["c"] == 5


def test_check_rows_null_test_passes(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 9)], "id int, rate int")
    valid, bad = check_rows(df, {"rate_range": F.col("rate").between(1, 5), "rate_not_null": F.col("rate").isNotNull()})
    assert sorted(r.id for r in valid.collect()) == [1]
    assert {r.id: r.failed for r in bad.collect()} == {2: ["rate_not_null"], 3: ["rate_range"]}


def test_find_duplicates_counts_variants(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", None), ("b", 2)], "k string, v int")
    rows = {r.k: (r.copies, r.variants) for r in find_duplicates(df, ["k"]).collect()}
    assert rows == {"a": (3, 2)}


def test_orphans_ignore_null_keys(spark):
    child = spark.createDataFrame([(1, "x"), (2, None), (3, "z")], "id int, parent string")
    parent = spark.createDataFrame([("x",)], "parent string")
    assert [r.id for r in find_orphans(child, parent, ["parent"]).collect()] == [3]


def test_bulk_load_rejects(spark):
    schema = StructType([StructField("g", LongType()), StructField("u", LongType()), StructField("e", StringType()),
                         StructField("t", TimestampType())])
    lines = spark.createDataFrame([(1, "5,7,add,2024-03-01 10:00:00"), (2, "5,x,add,2024-03-01 10:00:00"),
                                   (3, "5,7,add,2024-03-01 10:00:00,9"), (4, "5,7,add"), (5, "")],
                                  "line_no long, line string")
    parsed = parse_delimited(lines, "line", schema, not_null=("g",))
    got = {r.line_no: r.rejected for r in parsed.collect()}
    assert got == {1: False, 2: True, 3: True, 4: True, 5: True}
