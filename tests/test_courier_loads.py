"""Series of loads of the courier warehouse."""

import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import diff, duck_rows, duckdb_connection, spark_rows
from martworks.plans import courier_loads, couriers


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_star_holds_the_fact_with_one_key_for_each_id(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    fact = courier_loads.courier_star_load_job(spark, root).cache()
    columns = [c for c in courier_loads.STAR_COLUMNS if not c.endswith("_key")]
    assert not diff(spark_rows(fact, columns), duck_rows(duckdb_connection(root), couriers.COURIER_DELIVERIES_SQL, columns))
    for what in ("courier", "order"):
        pairs = fact.select(f"{what}_id", f"{what}_key").distinct().collect()
        assert len({p[0] for p in pairs}) == len({p[1] for p in pairs}) == len(pairs)
        assert all((p[0] is None) == (p[1] is None) and (p[1] is None or p[1] > 0) for p in pairs)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_equals_the_ledger_of_each_load(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    got = courier_loads.courier_ledger_history_job(spark, root).cache()
    measures = ["courier_id", "courier_name", "settlement_year", "settlement_month", *couriers.LEDGER_MEASURES]
    table = f"read_parquet('{root}/api_snapshots.parquet')"
    times = [t for t, in duckdb.sql(f"SELECT DISTINCT CAST(epoch_us(update_ts) AS BIGINT) FROM {table} ORDER BY 1").fetchall()]
    before = {}
    for time in times:
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        con.execute(f"CREATE VIEW api_snapshots AS SELECT * FROM {table} WHERE epoch_us(update_ts) <= {time}")
        rows = got.where(F.unix_micros("load_ts") == time)
        assert not diff(spark_rows(rows, measures), duck_rows(con, couriers.COURIER_LEDGER_SQL, measures))
        now = {(r.courier_id, r.settlement_year, r.settlement_month): (r.change, *[r[m] for m in couriers.LEDGER_MEASURES]) for r in rows.collect()}
        for key, (change, *values) in now.items():
            assert change == ("new" if key not in before else "same" if before[key][1:] == tuple(values) else "changed")
        before = now
    assert got.count() and len(times) > 1


def _fetch(spark, day, names, deliveries):
    """Pages of one made-up fetch: couriers by id, and deliveries (id, order, courier, month, rating)."""
    listed = [{"_id": i, "name": n} for i, n in names.items()]
    found = [{"order_id": o, "order_ts": f"2024-0{m}-01 10:00:00", "delivery_id": d, "courier_id": c, "address": "a",
              "delivery_ts": f"2024-0{m}-01 11:00:00", "rate": rate, "sum": 100, "tip_sum": 5} for d, o, c, m, rate in deliveries]
    rows = [(day * 2, "couriers", json.dumps(listed)), (day * 2 + 1, "deliveries", json.dumps(found))]
    return spark.createDataFrame(rows, "id long, entity string, object_value string").withColumn(
        "update_ts", F.expr(f"timestamp '2024-04-0{day} 00:00:00.000001'"))


def test_keys_last_and_only_touched_months_change(spark, scratch):
    fetches = [_fetch(spark, 1, {"c1": "Kim"}, [("d1", "o1", "c1", 1, 5), ("d2", "o2", "c1", 2, 5), ("d3", None, "c2", 1, 4)]),
               _fetch(spark, 2, {"c0": "Ada", "c1": "Kim B"}, [("d2", "o2", "c1", 3, 4), ("d4", "o0", "c0", 3, 9)]),
               _fetch(spark, 3, {"c2": "Lee"}, [])]

    def load(fetch):
        rows = courier_loads.load_fetches(spark, fetch, scratch)
        return {r.delivery_id: (r.courier_key, r.order_key, r.delivery_ts.month, r.rate) for r in rows.collect()}

    def files(month):
        return sorted(os.listdir(f"{scratch}/fct_deliveries/month=2024-0{month}-01"))

    assert load(fetches[0]) == {"d1": (1, 1, 1, 5), "d2": (1, 2, 2, 5)}
    january = files(1)
    assert load(fetches[1]) == {"d1": (1, 1, 1, 5), "d2": (1, 2, 3, 4)}
    assert files(1) == january
    last = load(fetches[2])  # d3 waited for its courier
    assert last == {"d1": (1, 1, 1, 5), "d2": (1, 2, 3, 4), "d3": (3, None, 1, 4)}
    for fetch in fetches:
        assert load(fetch) == last
    assert {r.courier_id: r.courier_name for r in spark.read.parquet(f"{scratch}/dm_couriers").collect()} == {"c0": "Ada", "c1": "Kim B", "c2": "Lee"}
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/report_dropped").collect()] == [("d4", "c0", "rating")]
    journal = {(r.entity, r.update_ts): r.pages for r in spark.read.parquet(f"{scratch}/stg_journal").collect()}
    pages = spark.read.parquet(f"{scratch}/stg_pages").groupBy("entity", "update_ts").count().collect()
    assert journal == {(r.entity, r.update_ts): r["count"] for r in pages} and len(journal) == 6
