import uuid

from pyspark.sql import functions as F

from martworks.functions import full_days_between, haversine_km, hash_key, split_part, uuid3


def test_uuid3_matches_python(spark):
    names = ["1", "", "Зуми Каше", "abc/def", "x" * 300, "000001000000000000000072"]
    rows = spark.createDataFrame([(n,) for n in names], "n string").select("n", uuid3("n").alias("u")).collect()
    for r in rows:
        assert r.u == str(uuid.uuid3(uuid.NAMESPACE_X500, r.n))
    assert dict((r.n, r.u) for r in rows)["1"] == "67a9e1b0-9b20-378d-aa72-f35bfcefcda9"


def test_haversine_one_degree(spark):
    d = spark.range(1).select(haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("d")).first().d
    assert abs(d - 111.194927) < 1e-6


def test_haversine_null_and_antipode(spark):
    r = spark.range(1).select(
        haversine_km(F.lit(None).cast("double"), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("n"),
        haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(180.0)).alias("a")).first()
    assert r.n is None and abs(r.a - 6371.0 * 3.141592653589793) < 1e-6


def test_hash_key_is_null_aware(spark):
    df = spark.createDataFrame([(1, None), (None, 1), (1, 1), (1, 1)], "a long, b long")
    keys = [r.k for r in df.select(hash_key("a", "b").alias("k")).collect()]
    assert len(set(keys)) == 3 and keys[2] == keys[3]


def test_split_part_missing_and_bad_values(spark):
    df = spark.createDataFrame([("1::v-1:0.05:0.02",), ("7:v-2:0.1",), ("x:y:z:w",)], "s string")
    rows = df.select(split_part("s", ":+", 1, "bigint").alias("a"), split_part("s", ":+", 4, "decimal(2,2)").alias("d")).collect()
    assert [r.a for r in rows] == [1, 7, None]
    assert [str(r.d) if r.d is not None else None for r in rows] == ["0.02", None, None]


def test_full_days_ignores_calendar_days(spark):
    df = spark.createDataFrame([("2024-03-01 23:00:00", "2024-03-02 01:00:00"), ("2024-03-01 00:00:00", "2024-03-03 00:00:00")],
                               "a string, b string")
    rows = df.select(full_days_between(F.to_timestamp("a"), F.to_timestamp("b")).alias("d")).collect()
    assert [r.d for r in rows] == [0, 2]
