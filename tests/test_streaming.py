"""Streams over small made-up message files: several micro-batches, a late
message, a replay, a copy inside one batch and a restart from the checkpoint."""

import datetime as dt
import json
import os

UTC = dt.timezone.utc


def _campaign(rest, camp, created, start=100, end=10**10):
    # made-up campaign message for the test
    return json.dumps({"restaurant_id": rest, "adv_campaign_id": camp, "adv_campaign_content": "sale",
                       "adv_campaign_owner": "owner", "adv_campaign_owner_contact": None,
                       "adv_campaign_datetime_start": start, "adv_campaign_datetime_end": end,
                       "datetime_created": created})


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _order(oid, status, products, user="u1"):
    # made-up order payload for the test
    return json.dumps({"id": oid, "date": "2024-04-01 10:00:00", "cost": 10, "payment": 10, "status": status,
                       "restaurant": {"id": "r", "name": "R"}, "user": {"id": user, "name": "N"},
                       "products": [{"_id": p, "name": p.upper(), "price": 5, "category": c} for p, c in products]})


def test_state_table_reads_its_buckets_and_survives_a_cut_off_fold(spark, scratch):
    from martworks.streaming.state_tables import StateTable

    table = StateTable(os.path.join(scratch, "state"), ["k"], buckets=4, fold_every=3)
    rows = lambda *pairs: spark.createDataFrame(pairs, "k string, v long")
    state = lambda **at: sorted(map(tuple, table.read(spark, **at).collect()), key=str)
    assert table.read(spark) is None
    table.store(rows(("a", 1), ("b", 1), (None, 1)), 0)
    table.store(rows(("a", 2)), 1)
    table.store(rows((None, 3), ("c", 3)), 2)          # folds
    assert table.snapshots(spark) == [2] and state() == [("a", 2), ("b", 1), ("c", 3), (None, 3)]
    table.store(rows(("b", 9)), 3)
    table.store(rows(("b", 4)), 3)                     # retried
    assert state() == [("a", 2), ("b", 4), ("c", 3), (None, 3)] and state(before=2) == [("a", 2), ("b", 1), (None, 1)]

    # Batches in the snapshot are no longer read, nor are buckets without keys of the batch.
    used = {part for f in table.read(spark).inputFiles() for part in f.split("/") if part.startswith(("upto", "batch_id"))}
    assert "upto=2" in used
    plan = table.read(spark, 4, [1])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PartitionFilters: [") == 2 and "bucket" in plan
    assert table.read_matching(rows(("b", 0)), 4).where("k = 'b'").first().v == 4

    # A fold that was cut off before it was complete does not count.
    os.rename(f"{table.path}/snapshots/upto=2/_SUCCESS", f"{scratch}/mark")
    assert table.snapshots(spark) == [] and state() == [("a", 2), ("b", 4), ("c", 3), (None, 3)]
    table.store(rows((None, 3), ("c", 3)), 2)          # the batch is retried and folds again
    assert table.snapshots(spark) == [2] and state() == [("a", 2), ("b", 4), ("c", 3), (None, 3)]
