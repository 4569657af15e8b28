import os

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from martworks.sources.files import load_with_rejects, read_csv


def test_read_semicolon_file_with_decimal_commas(spark, scratch):
    path = os.path.join(scratch, "cities.csv")
    with open(path, "w", encoding="utf-8") as f:
        # made-up city list for the test
        f.write("id;city;lat;lng\n1;Alpha;-33,8688;151,2093\n2;Beta ;-37,8136;144,9631\n")
    schema = StructType([StructField("id", StringType()), StructField("city", StringType()),
                         StructField("lat", DoubleType()), StructField("lng", DoubleType())])
    rows = read_csv(spark, path, schema, sep=";", header=True, decimal_comma=("lat", "lng")).orderBy("id").collect()
    assert [(r.city, r.lat, r.lng) for r in rows] == [("Alpha", -33.8688, 151.2093), ("Beta ", -37.8136, 144.9631)]


def test_bulk_load_diverts_bad_lines(spark, scratch):
    path = os.path.join(scratch, "log.csv")
    lines = ["10,1,,create,2024-03-01 00:00:00", "10,x,1,add,2024-03-01 00:00:00",
             "10,1,2,add,2024-03-01 00:00:00,extra", "10,1,2", "11,3,,leave,"]
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    schema = StructType([StructField("group_id", LongType()), StructField("user_id", LongType()),
                         StructField("user_id_from", LongType()), StructField("event", StringType()),
                         StructField("datetime", TimestampType())])
    good, rejects = load_with_rejects(spark, path, schema, not_null=("group_id",))
    assert sorted((r.group_id, r.event) for r in good.collect()) == [(10, "create"), (11, "leave")]
    assert sorted(r.line for r in rejects.collect()) == sorted(lines[1:4])
    assert good.count() + rejects.count() == len(lines)
