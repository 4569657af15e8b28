import datetime as dt
import math
import random

from pyspark.sql import functions as F

from martworks.operators import geo
from martworks.operators.geo import nearest_place, radius_join


def _hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(x)))


def _points(n, seed):
    rnd = random.Random(seed)
    pts = []
    for i in range(n):
        kind = i % 4
        if kind == 0:
            pts.append((i, rnd.uniform(-89.99, -89.9), rnd.uniform(-180, 180)))
        elif kind == 1:
            pts.append((i, rnd.uniform(-1, 1), rnd.choice([179.999, -179.999]) + rnd.uniform(-0.003, 0.003)))
        else:
            pts.append((i, rnd.uniform(10, 10.02), rnd.uniform(20, 20.02)))
    return pts


def test_radius_examples(spark):
    left = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 179.999)], "a long, la double, lo double")
    right = spark.createDataFrame([(10, 0.0, 0.008), (11, 0.0, 0.009), (12, 0.0, -179.999), (13, None, None)],
                                  "b long, ra double, ro double")
    pairs = {(r.a, r.b) for r in radius_join(left, right, 1.0, "la", "lo", "ra", "ro").collect()}
    assert pairs == {(1, 10), (2, 12)}


def test_radius_join_equals_brute_force(spark):
    pts = _points(240, 7)
    df = spark.createDataFrame(pts, "id long, lat double, lon double")
    left = df.select(F.col("id").alias("a"), F.col("lat").alias("la"), F.col("lon").alias("lo"))
    right = df.select(F.col("id").alias("b"), F.col("lat").alias("ra"), F.col("lon").alias("ro"))
    got = {(r.a, r.b) for r in radius_join(left, right, 1.0, "la", "lo", "ra", "ro").collect()}
    want = {(p[0], q[0]) for p in pts for q in pts if _hav(p[1], p[2], q[1], q[2]) <= 1.0}
    assert got == want


def test_radius_join_copies_points_only_where_a_match_can_lie(spark):
    rnd = random.Random(5)
    pts = [(i, math.degrees(math.asin(rnd.uniform(-1, 1))), rnd.uniform(-180, 180)) for i in range(2000)]
    # A neighbour just inside the radius in every direction, and just outside it.
    near = [(i, la + math.degrees(d / 6371.0) * math.cos(i), lo + math.degrees(d / 6371.0) * math.sin(i) / math.cos(math.radians(la)))
            for i, la, lo in pts for d in (0.9999, 1.0001)]
    left = spark.createDataFrame(near, "a long, la double, lo double")
    right = spark.createDataFrame(pts + [(-1, float("nan"), 0.0)], "b long, ra double, ro double")
    joined = radius_join(left, right, 1.0, "la", "lo", "ra", "ro")
    at = {p[0]: p for p in pts}
    assert sorted((r.a, r.b, r.la) for r in joined.collect()) == sorted((i, i, la) for i, la, lo in near if _hav(la, lo, *at[i][1:]) <= 1.0)
    x, y, z = geo.sphere_xyz("ra", "ro")
    cells = right.where("b >= 0").withColumns({"x": x, "y": y, "z": z, "cell": F.explode(geo._neighbour_cells(F.col("ra"), F.col("ro"), 1.0))})
    assert cells.where(geo._within_reach(F.col("x"), F.col("y"), F.col("z"), F.col("cell"), 1.0)).count() < 16 * len(pts)


def test_nearest_place_literal_and_grid_agree(spark):
    rnd = random.Random(3)
    places = [(i, rnd.uniform(-60, 60), rnd.uniform(-180, 180)) for i in range(1, 60)] + [(99, 89.95, 10.0)]
    pts = _points(120, 11) + [(1000, None, 5.0)]
    p = spark.createDataFrame(places, "id int, lat double, lng double")
    e = spark.createDataFrame(pts, "pid long, lat double, lon double")
    literal = {(r.pid, r.place_id) for r in nearest_place(e, p).collect()}
    grid = {(r.pid, r.place_id) for r in nearest_place(e, p, max_literal=0).collect()}
    want = set()
    for pid, la, lo in pts:
        if la is None:
            continue
        want.add((pid, min(places, key=lambda c: (_hav(la, lo, c[1], c[2]), c[0]))[0]))
    assert literal == want and grid == want


def test_both_orders_of_friends_come_from_one_reading(spark):
    from martworks.plans import social

    # made-up events for the test: 1, 2 and 3 stand together and follow channel 7 (1 and 2 also 8); 1 has written to 3
    event = "struct<message_id:long,message_from:long,message_to:long,user:long,subscription_channel:long,datetime:string>"
    said = lambda i, a, b: ("message", (i, a, b, None, None, "2024-04-01 10:00:00"), 10.0, 20.0, dt.date(2024, 4, 1))
    follows = lambda user, channel: ("subscription", (None, None, None, user, channel, None), None, None, dt.date(2024, 4, 1))
    events = spark.createDataFrame([said(1, 1, 3), said(2, 2, 9), said(3, 3, 9), said(4, 2, 2), said(5, None, 3), said(6, 4, None),
                                    *[follows(u, 7) for u in (1, 2, 3, 3, None)], follows(1, 8), follows(2, 8), follows(4, None)],
                                   f"event_type string, event {event}, lat double, lon double, date date")
    cities = spark.createDataFrame([("1", "Here", "10,0", "20,0", "Australia/Sydney")], "id string, city string, lat string, lng string, timezone string")
    found = lambda n: sorted((r.user_left, r.user_right, r.zone_id) for r in social.friend_suggestions(events, cities, min_shared=n).collect())
    assert found(1) == [(1, 2, 1), (2, 1, 1), (2, 3, 1), (3, 2, 1)]
    assert found(2) == [(1, 2, 1), (2, 1, 1)]
    edges = social.user_contact_edges(events)
    assert sorted(edges.collect()) == [(1, 3), (2, 2), (2, 9), (3, 1), (3, 9), (9, 2), (9, 3)]
    assert "Union" not in edges._jdf.queryExecution().optimizedPlan().toString()
