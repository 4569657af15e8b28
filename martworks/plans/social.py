"""Social location marts over geo-tagged events: nearest city of events,
users' current and home cities and travels, zone activity, and friend
suggestions for nearby users who share a channel.

Events are labelled with their nearest city in a projection (the city list
is small and checked, see :func:`martworks.operators.geo.nearest_place`);
pairs of nearby users come from a grid equi-join, never a Cartesian product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from martworks.functions.columns import (decimal_comma, local_time, month_start, parse_timestamp, timestamp_literal,
                                         week_start)
from martworks.operators.geo import nearest_place, radius_join
from martworks.operators.relational import consecutive_runs, latest_per_key, symmetric_edges
from martworks.session import checkpointed
from martworks.sources.files import read_csv
from martworks.sources.sinks import EXACT_CSV, write_parquet


def _ev(field: str) -> Column:
    return F.col(f"event.{field}")


def cities_parse(cities: DataFrame) -> DataFrame:
    """City list with decimal-comma coordinates as doubles."""
    return cities.select(
        F.col("id").try_cast("int").alias("city_id"), "city",
        decimal_comma("lat").alias("lat"), decimal_comma("lng").alias("lng"), "timezone")


def label_city(points: DataFrame, cities: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Add ``city_id`` and ``distance_km`` of the nearest city; drop points
    without coordinates."""
    return nearest_place(points, cities, lat, lon, place_id="city_id", place_lat="lat", place_lon="lng",
                         out_id="city_id", out_distance="distance_km")


def event_nearest_city(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Every located event with its actor, parsed time and nearest city."""
    flat = events.select(
        "event_type", _ev("message_id").alias("message_id"),
        F.coalesce(_ev("message_from"), _ev("user")).alias("actor"),
        parse_timestamp(_ev("datetime")).alias("event_ts"), "date", "lat", "lon")
    return label_city(flat, cities)


def _messages(events: DataFrame) -> DataFrame:
    return events.where((F.col("event_type") == "message") & _ev("message_from").isNotNull())


def user_current_city(events: DataFrame, cities: DataFrame) -> DataFrame:
    """City and position of each sender's latest located message, latest by
    (date, time with NULL lowest, message id).  The latest message is picked
    first, so only one point per user is labelled."""
    located = _messages(events).where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        _ev("message_from").alias("user_id"), "date", parse_timestamp(_ev("datetime")).alias("event_ts"),
        _ev("message_id").alias("message_id"), F.col("lat").alias("last_lat"), F.col("lon").alias("last_lon"))
    last = latest_per_key(located, ["user_id"], ["date", "event_ts", "message_id"], ["last_lat", "last_lon"])  # ties: the greater position
    return label_city(last, cities, "last_lat", "last_lon").select(
        "user_id", F.col("city_id").alias("act_city"), "last_lat", "last_lon")


def user_city_days(events: DataFrame, cities: DataFrame) -> DataFrame:
    """(user, city, day) for every day a user sent a located message from
    that city."""
    located = _messages(events).select(_ev("message_from").alias("user_id"), "date", "lat", "lon")
    return label_city(located, cities).select("user_id", "city_id", "date").distinct()


def user_stays(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Runs of consecutive days a user messaged from one city."""
    return consecutive_runs(user_city_days(events, cities), ["user_id", "city_id"], "date")


def user_home_city(stays: DataFrame, min_days: int = 28) -> DataFrame:
    """City of the latest stay of at least ``min_days`` days (ties: later
    start, then greater city id)."""
    long = stays.where(F.col("days") >= min_days)
    best = latest_per_key(long, ["user_id"], ["end_date", "start_date", "city_id"], ["city_id", "days"])
    return best.select("user_id", F.col("city_id").alias("home_city"), F.col("days").cast("int").alias("stay_days"))


def user_city_history(events: DataFrame, cities: DataFrame, min_days: int = 28) -> DataFrame:
    """Current and home city of each sender as known on any past day: one row
    per period in which neither changes.

    A day's last message sets the current city.  While stays are at least
    ``min_days`` old, the one that began last sets the home city; afterwards it
    remains.  So each day with messages needs its own rows only, and a window per
    user holds one entry a day."""
    visits = label_city(_messages(events).select(
        _ev("message_from").alias("user_id"), "date", parse_timestamp(_ev("datetime")).alias("event_ts"),
        _ev("message_id").alias("message_id"), "lat", "lon"), cities)
    days = checkpointed(visits.groupBy("user_id", "date", "city_id").agg(F.max(F.struct("event_ts", "message_id", "lat", "lon")).alias("last")))
    none = F.lit(None).cast("int")
    current = latest_per_key(days, ["user_id", "date"], ["last", "city_id"], ["city_id"]).select("user_id", "date", F.col("city_id").alias("act_city"), none.alias("home_city"))
    stays = consecutive_runs(days, ["user_id", "city_id"], "date").where(F.col("days") >= min_days)
    long = stays.select("user_id", "city_id", "start_date", F.explode(F.sequence(F.date_add("start_date", min_days - 1), "end_date")).alias("date"))
    home = latest_per_key(long, ["user_id", "date"], ["start_date", "city_id"], ["city_id"]).select("user_id", "date", none.alias("act_city"), F.col("city_id").alias("home_city"))
    begin = _messages(events).groupBy(_ev("message_from").alias("user_id")).agg(F.min("date").alias("date")).select("*", none.alias("act_city"), none.alias("home_city"))

    known = Window.partitionBy("user_id").orderBy("date")
    places = ["act_city", "home_city"]
    steps = current.unionByName(home).unionByName(begin).groupBy("user_id", "date").agg(*[F.max(c).alias(c) for c in places]) \
        .withColumns({c: F.last(c, ignorenulls=True).over(known) for c in places})
    same = F.lag("date").over(known).isNotNull()
    for c in places:
        same &= F.col(c).eqNullSafe(F.lag(c).over(known))
    return steps.withColumn("same", same).where(~F.col("same")).select(
        "user_id", F.col("date").alias("valid_from"), F.date_sub(F.lead("date").over(known), 1).alias("valid_to"), *places)


def user_travel_summary(stays: DataFrame) -> DataFrame:
    """Number of stays and the cities in visiting order per user."""
    agg = stays.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("travel_count"),
        F.sort_array(F.collect_list(F.struct("start_date", "city_id"))).alias("_s"))
    return agg.select("user_id", F.col("travel_count").cast("long"),
                      F.transform("_s", lambda s: s["city_id"]).alias("travel_array"))


def city_travel_flows(stays: DataFrame) -> DataFrame:
    """Moves between each pair of cities and the users who made them.  A move
    is a stay and the same user's next one in another city.  A user has at most
    one stay for each day and city, so a window per user stays small."""
    visits = Window.partitionBy("user_id").orderBy("start_date", "city_id")
    moves = stays.select("user_id", F.lag("city_id").over(visits).alias("from_city"), F.col("city_id").alias("to_city"))
    # Moves of a user are counted first, which leaves one row per user for the distinct count.
    per_user = moves.where(F.col("from_city") != F.col("to_city")).groupBy("from_city", "to_city", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("from_city", "to_city").agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("travellers"))


#: How the city file is written: text in quotes, so that line breaks and
#: separators are kept, and ``\\N`` for NULL.
CITY_FILE = EXACT_CSV | {"quoteAll": "true", "multiLine": "true", "lineSep": "\n"}
CITY_FILE_SCHEMA = StructType([StructField("city_id", IntegerType()), StructField("city", StringType()), StructField("lat", DoubleType()),
                               StructField("lng", DoubleType()), StructField("timezone", StringType())])


def deliver_cities(cities: DataFrame, path: str) -> None:
    """Write the city list as ``;``-separated text with a header and decimal
    commas.  A text that starts with a backslash gets a second one, so that
    none is taken for NULL."""
    def text(name: str):
        return F.when(F.startswith(F.col(name), F.lit("\\")), F.concat(F.lit("\\"), F.col(name))).otherwise(F.col(name)).alias(name)

    rows = cities.select(F.col("id").alias("city_id"), text("city"), "lat", "lng", text("timezone"))
    rows.write.mode("overwrite").options(**CITY_FILE | {"header": "true"}).csv(path)


def load_cities(spark, path: str) -> DataFrame:
    """Read a file of :func:`deliver_cities` into typed coordinates."""
    rows = read_csv(spark, path, CITY_FILE_SCHEMA, sep=";", header=True, decimal_comma=("lat", "lng"), options=CITY_FILE)
    return rows.withColumns({c: F.when(F.startswith(F.col(c), F.lit("\\")), F.substring(c, 2, 1 << 30)).otherwise(F.col(c)) for c in ("city", "timezone")})


def user_geo_mart(events: DataFrame, cities: DataFrame, min_days: int = 28) -> DataFrame:
    """Per sender: current city, home city, latest message time and its
    local time in the current city's zone."""
    city = cities_parse(cities)
    senders = _messages(events).groupBy(_ev("message_from").alias("user_id")).agg(
        F.max(parse_timestamp(_ev("datetime"))).alias("time"))
    current = user_current_city(events, city).select("user_id", "act_city")
    home = user_home_city(user_stays(events, city), min_days).select("user_id", "home_city")
    zones = city.select(F.col("city_id").alias("act_city"), "timezone")
    out = senders.join(current, "user_id", "left").join(home, "user_id", "left").join(zones, "act_city", "left")
    return out.select("user_id", "act_city", "home_city", "time", "timezone",
                      local_time("time", "timezone").alias("local_time"))


def zone_registrations(labelled: DataFrame) -> DataFrame:
    """City and day of each actor's first located event, first by (date,
    time with NULL highest, city id)."""
    rows = labelled.where(F.col("actor").isNotNull())
    first = rows.groupBy(F.col("actor").alias("user_id")).agg(
        F.min(F.struct("date", F.col("event_ts").isNull().alias("_nt"), "event_ts", "city_id")).alias("_f"))
    return first.select("user_id", F.col("_f.city_id").alias("zone_id"), F.col("_f.date").alias("registered_date"))


def zone_activity(labelled: DataFrame, registrations: DataFrame | None = None) -> DataFrame:
    """Weekly and monthly counts per zone of messages, reactions,
    subscriptions and newly registered users.

    The events are aggregated once by (month, week, zone); week and month
    totals are then windows over that small result, so a week spanning two
    months shows its full count under both.
    """
    registrations = registrations if registrations is not None else zone_registrations(labelled)
    kinds = ["message", "reaction", "subscription"]
    ev = labelled.select(F.col("city_id").alias("zone_id"), week_start("date").alias("week"),
                         month_start("date").alias("month"), "event_type")
    base = ev.groupBy("month", "week", "zone_id").agg(
        *[F.count(F.when(F.col("event_type") == k, F.lit(1))).alias(f"_{k}") for k in kinds])
    regs = registrations.select("zone_id", week_start("registered_date").alias("week"),
                                month_start("registered_date").alias("month")) \
        .groupBy("month", "week", "zone_id").agg(F.count(F.lit(1)).alias("_user"))
    joined = base.join(regs, ["month", "week", "zone_id"], "left").fillna(0, ["_user"])
    wk = Window.partitionBy("zone_id", "week")
    mo = Window.partitionBy("zone_id", "month")
    cols = [F.col("month"), F.col("week"), F.col("zone_id")]
    for k in kinds + ["user"]:
        cols.append(F.sum(f"_{k}").over(wk).cast("long").alias(f"week_{k}"))
    for k in kinds + ["user"]:
        cols.append(F.sum(f"_{k}").over(mo).cast("long").alias(f"month_{k}"))
    return joined.select(*cols).select("month", "week", "zone_id", "week_message", "week_reaction",
                                       "week_subscription", "week_user", "month_message", "month_reaction",
                                       "month_subscription", "month_user")


def zone_weekly_users_approx(labelled: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Events and an HLL++ estimate of distinct actors per (zone, week)."""
    rows = labelled.where(F.col("actor").isNotNull())
    return rows.groupBy(F.col("city_id").alias("zone_id"), week_start("date").alias("week")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("actor", rsd).cast("long").alias("users"))


def zone_monthly_users_approx(labelled: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Events and an HLL++ estimate of distinct actors per (zone, month)."""
    rows = labelled.where(F.col("actor").isNotNull())
    return rows.groupBy(F.col("city_id").alias("zone_id"), month_start("date").alias("month")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("actor", rsd).cast("long").alias("users"))


def user_channels(events: DataFrame) -> DataFrame:
    """Ascending distinct channels each user subscribed to."""
    subs = events.where((F.col("event_type") == "subscription") & _ev("user").isNotNull()
                        & _ev("subscription_channel").isNotNull())
    return subs.groupBy(_ev("user").alias("user_id")).agg(
        F.sort_array(F.collect_set(_ev("subscription_channel"))).alias("channels"))


def user_contact_edges(events: DataFrame) -> DataFrame:
    """Who has messaged whom, in both directions."""
    msgs = _messages(events).select(_ev("message_from").alias("a"), _ev("message_to").alias("b"))
    return symmetric_edges(msgs, "a", "b", "user_id", "contact_id")


def nearby_user_pairs(positions: DataFrame, km: float = 1.0) -> DataFrame:
    """Ordered pairs of different users whose positions (``user_id``,
    ``last_lat``, ``last_lon``) are at most ``km`` apart."""
    left = positions.select(F.col("user_id").alias("user_left"), F.col("last_lat").alias("l_lat"), F.col("last_lon").alias("l_lon"))
    right = positions.select(F.col("user_id").alias("user_right"), F.col("last_lat").alias("r_lat"), F.col("last_lon").alias("r_lon"))
    pairs = radius_join(left, right, km, "l_lat", "l_lon", "r_lat", "r_lon")
    return pairs.where(F.col("user_left") != F.col("user_right")).select("user_left", "user_right", "distance_km")


def friend_suggestions(events: DataFrame, cities: DataFrame, km: float = 1.0, min_shared: int = 1,
                       now=None) -> DataFrame:
    """Pairs of different users at most ``km`` apart who share at least
    ``min_shared`` channels and have never messaged each other, with the
    zone nearest their midpoint.

    The grid join also matches on the channel, so only users in neighbouring
    cells who share a channel are ever paired; pairs are then counted by
    shared channels, known contacts are removed with an anti-join, and the
    survivors are labelled.  Both orders of a pair agree in all of this, so
    only the one with the smaller user first is carried until the end.
    """
    city = cities_parse(cities)
    positions = user_current_city(events, city).select("user_id", "last_lat", "last_lon")
    channels = user_channels(events).select("user_id", F.explode("channels").alias("channel"))
    located = checkpointed(positions.join(channels, "user_id"))
    left = located.select(F.col("user_id").alias("user_left"), F.col("last_lat").alias("l_lat"),
                          F.col("last_lon").alias("l_lon"), F.col("channel").alias("l_channel"))
    right = located.select(F.col("user_id").alias("user_right"), F.col("last_lat").alias("r_lat"),
                           F.col("last_lon").alias("r_lon"), F.col("channel").alias("r_channel"))
    close = radius_join(left, right, km, "l_lat", "l_lon", "r_lat", "r_lon", extra_keys=[("l_channel", "r_channel")])
    pairs = close.where(F.col("user_left") < F.col("user_right")).select(
        "user_left", "user_right", ((F.col("l_lat") + F.col("r_lat")) / 2).alias("mid_lat"),
        ((F.col("l_lon") + F.col("r_lon")) / 2).alias("mid_lon"))
    # A user has each channel once, so a pair has one row per shared channel.
    shared = pairs.groupBy("user_left", "user_right").agg(
        F.count(F.lit(1)).alias("_shared"), F.first("mid_lat").alias("mid_lat"), F.first("mid_lon").alias("mid_lon"))
    candidates = shared.where(F.col("_shared") >= min_shared)
    contacts = user_contact_edges(events).where(F.col("user_id") < F.col("contact_id"))
    strangers = candidates.join(contacts, (candidates["user_left"] == contacts["user_id"])
                                & (candidates["user_right"] == contacts["contact_id"]), "left_anti")
    zoned = label_city(strangers.drop("_shared"), city, "mid_lat", "mid_lon")
    zones = city.select(F.col("city_id").alias("zone_id"), "timezone")
    stamp = timestamp_literal(now) if now is not None else F.current_timestamp()
    orders = F.array(*[F.struct(F.col(a).alias("user_left"), F.col(b).alias("user_right"))
                       for a, b in (("user_left", "user_right"), ("user_right", "user_left"))])
    return zoned.select("user_left", "user_right", F.col("city_id").alias("zone_id")).join(zones, "zone_id", "left") \
        .select(F.inline(orders), "zone_id", "timezone", stamp.alias("processed_dttm"))


def geo_events_quality(events: DataFrame) -> DataFrame:
    """Per filing day: rows, repeated rows (beyond the first of identical
    rows), rows without coordinates, without a parseable time, and filed
    after the day of their time."""
    ts = parse_timestamp(_ev("datetime"))
    # Identical rows share a SHA-256 digest of their JSON form, so only the
    # digest and the row's flags are shuffled, not long message texts.
    digest = F.sha2(F.to_json(F.struct("event", "event_type", "lat", "lon", "date"), {"ignoreNullFields": "false"}), 256)
    rows = events.select("date", digest.alias("_h"), (F.col("lat").isNull() | F.col("lon").isNull()).alias("_nc"),
                         ts.isNull().alias("_nt"), F.coalesce(F.to_date(ts) < F.col("date"), F.lit(False)).alias("_late"))
    flags = rows.groupBy("date", "_h").agg(F.count(F.lit(1)).alias("_n"), F.max("_nc").alias("_nc"),
                                           F.max("_nt").alias("_nt"), F.max("_late").alias("_late"))
    return flags.groupBy("date").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.sum(F.col("_n") - 1).cast("long").alias("repeated_rows"),
        F.sum(F.when(F.col("_nc"), F.col("_n")).otherwise(0)).cast("long").alias("no_coordinates"),
        F.sum(F.when(F.col("_nt"), F.col("_n")).otherwise(0)).cast("long").alias("no_time"),
        F.sum(F.when(F.col("_late"), F.col("_n")).otherwise(0)).cast("long").alias("late_rows"))


def write_mart(df: DataFrame, path: str) -> DataFrame:
    """Replace the mart folder at ``path`` and return the written mart."""
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


# Jobs over a folder of raw tables ------------------------------------------------

def _geo(spark, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    from martworks.sources.tables import read_table
    return read_table(spark, tables_dir, "geo_events"), cities_parse(read_table(spark, tables_dir, "cities"))


def cities_parse_job(spark, tables_dir: str) -> DataFrame:
    from martworks.sources.tables import read_table
    return cities_parse(read_table(spark, tables_dir, "cities"))


def event_nearest_city_job(spark, tables_dir: str) -> DataFrame:
    return event_nearest_city(*_geo(spark, tables_dir))


def user_current_city_job(spark, tables_dir: str) -> DataFrame:
    return user_current_city(*_geo(spark, tables_dir))


def user_stays_job(spark, tables_dir: str) -> DataFrame:
    return user_stays(*_geo(spark, tables_dir))


def user_home_city_job(spark, tables_dir: str, min_days: int = 28) -> DataFrame:
    return user_home_city(user_stays(*_geo(spark, tables_dir)), min_days)


def user_city_history_job(spark, tables_dir: str, min_days: int = 28) -> DataFrame:
    return user_city_history(*_geo(spark, tables_dir), min_days)


def user_travel_summary_job(spark, tables_dir: str) -> DataFrame:
    return user_travel_summary(user_stays(*_geo(spark, tables_dir)))


def city_travel_flows_job(spark, tables_dir: str) -> DataFrame:
    return city_travel_flows(user_stays(*_geo(spark, tables_dir)))


def city_file_load_job(spark, tables_dir: str) -> DataFrame:
    """Deliver the city list as a file and load that file."""
    from martworks.session import new_run_dir
    from martworks.sources.tables import read_table
    path = new_run_dir(spark, "city_file")
    deliver_cities(read_table(spark, tables_dir, "cities"), path)
    return load_cities(spark, path)


def user_geo_mart_job(spark, tables_dir: str, min_days: int = 28, out_path: str | None = None) -> DataFrame:
    from martworks.session import table_path
    from martworks.sources.tables import read_table
    events = read_table(spark, tables_dir, "geo_events")
    mart = user_geo_mart(events, read_table(spark, tables_dir, "cities"), min_days)
    return write_mart(mart, out_path or table_path(spark, "marts", "user_geo_mart"))


def zone_registrations_job(spark, tables_dir: str) -> DataFrame:
    return zone_registrations(event_nearest_city(*_geo(spark, tables_dir)))


def zone_activity_job(spark, tables_dir: str, out_path: str | None = None) -> DataFrame:
    from martworks.session import table_path
    labelled = checkpointed(event_nearest_city(*_geo(spark, tables_dir)))
    return write_mart(zone_activity(labelled), out_path or table_path(spark, "marts", "zone_activity"))


def zone_weekly_users_approx_job(spark, tables_dir: str) -> DataFrame:
    return zone_weekly_users_approx(event_nearest_city(*_geo(spark, tables_dir)))


def zone_monthly_users_approx_job(spark, tables_dir: str) -> DataFrame:
    return zone_monthly_users_approx(event_nearest_city(*_geo(spark, tables_dir)))


def user_channels_job(spark, tables_dir: str) -> DataFrame:
    from martworks.sources.tables import read_table
    return user_channels(read_table(spark, tables_dir, "geo_events"))


def user_contact_edges_job(spark, tables_dir: str) -> DataFrame:
    from martworks.sources.tables import read_table
    return user_contact_edges(read_table(spark, tables_dir, "geo_events"))


def nearby_user_pairs_job(spark, tables_dir: str, km: float = 1.0) -> DataFrame:
    events, cities = _geo(spark, tables_dir)
    return nearby_user_pairs(checkpointed(user_current_city(events, cities)), km)


def friend_suggestions_job(spark, tables_dir: str, km: float = 1.0, min_shared: int = 1,
                           now: str = "2024-06-04 00:00:00", out_path: str | None = None) -> DataFrame:
    from martworks.session import table_path
    from martworks.sources.tables import read_table
    mart = friend_suggestions(read_table(spark, tables_dir, "geo_events"), read_table(spark, tables_dir, "cities"),
                              km, min_shared, now)
    return write_mart(mart, out_path or table_path(spark, "marts", "friend_suggestions"))


def geo_events_quality_job(spark, tables_dir: str) -> DataFrame:
    from martworks.sources.tables import read_table
    return geo_events_quality(read_table(spark, tables_dir, "geo_events"))


# Expected results as SQL (DuckDB dialect, over the raw tables as views) ------------------------
# Written the naive way - every event against every city, every user against
# every user - to check the grid rewrites independently.

def _haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (f"2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
            f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))")


_TS_SQL = ("coalesce(try_strptime(event.datetime, '%Y-%m-%d %H:%M:%S.%f'), "
           "try_strptime(event.datetime, '%Y-%m-%d %H:%M:%S'))")

_GEO_BASE = f"""
WITH cities_p AS (
  SELECT TRY_CAST(id AS INTEGER) AS city_id, city, TRY_CAST(replace(lat, ',', '.') AS DOUBLE) AS lat,
         TRY_CAST(replace(lng, ',', '.') AS DOUBLE) AS lng, timezone FROM cities),
ev AS (
  SELECT row_number() OVER () AS rid, event_type, event.message_id AS message_id, event.message_from AS message_from,
         coalesce(event.message_from, event."user") AS actor, {_TS_SQL} AS event_ts, date, lat, lon
  FROM geo_events WHERE lat IS NOT NULL AND lon IS NOT NULL),
lab AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT ev.*, c.city_id, {_haversine_sql('ev.lat', 'ev.lon', 'c.lat', 'c.lng')} AS distance_km,
           row_number() OVER (PARTITION BY rid ORDER BY {_haversine_sql('ev.lat', 'ev.lon', 'c.lat', 'c.lng')}, c.city_id) AS rn
    FROM ev CROSS JOIN cities_p c) WHERE rn = 1),
msgs AS (SELECT * FROM lab WHERE event_type = 'message' AND message_from IS NOT NULL),
last_msg AS (
  SELECT message_from AS user_id, city_id AS act_city, lat AS last_lat, lon AS last_lon FROM (
    SELECT *, row_number() OVER (PARTITION BY message_from ORDER BY date DESC, event_ts DESC NULLS LAST,
      message_id DESC NULLS LAST, lat DESC, lon DESC) AS rn FROM msgs) WHERE rn = 1),
days AS (SELECT DISTINCT message_from AS user_id, city_id, date FROM msgs),
stays AS (
  SELECT user_id, city_id, min(date) AS start_date, max(date) AS end_date,
         CAST(max(date) - min(date) + 1 AS INTEGER) AS days
  FROM (SELECT *, date - CAST(row_number() OVER (PARTITION BY user_id, city_id ORDER BY date) AS INTEGER) AS grp FROM days)
  GROUP BY user_id, city_id, grp),
home AS (
  SELECT user_id, city_id AS home_city, days AS stay_days FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY end_date DESC, start_date DESC, city_id DESC) AS rn
    FROM stays WHERE days >= 28) WHERE rn = 1),
regs AS (
  SELECT actor AS user_id, city_id AS zone_id, date AS registered_date FROM (
    SELECT *, row_number() OVER (PARTITION BY actor ORDER BY date, event_ts ASC NULLS LAST, city_id) AS rn
    FROM lab WHERE actor IS NOT NULL) WHERE rn = 1),
channels AS (
  SELECT DISTINCT event."user" AS user_id, event.subscription_channel AS channel FROM geo_events
  WHERE event_type = 'subscription' AND event."user" IS NOT NULL AND event.subscription_channel IS NOT NULL),
contacts AS (
  SELECT event.message_from AS user_id, event.message_to AS contact_id FROM geo_events
  WHERE event_type = 'message' AND event.message_from IS NOT NULL AND event.message_to IS NOT NULL
  UNION
  SELECT event.message_to, event.message_from FROM geo_events
  WHERE event_type = 'message' AND event.message_from IS NOT NULL AND event.message_to IS NOT NULL),
pairs AS (
  SELECT a.user_id AS user_left, b.user_id AS user_right, a.last_lat AS l_lat, a.last_lon AS l_lon,
         b.last_lat AS r_lat, b.last_lon AS r_lon,
         {_haversine_sql('a.last_lat', 'a.last_lon', 'b.last_lat', 'b.last_lon')} AS distance_km
  FROM last_msg a CROSS JOIN last_msg b
  WHERE a.user_id <> b.user_id
    AND {_haversine_sql('a.last_lat', 'a.last_lon', 'b.last_lat', 'b.last_lon')} <= 1.0)
"""

CITIES_PARSE_SQL = _GEO_BASE + "SELECT * FROM cities_p"

EVENT_NEAREST_CITY_SQL = _GEO_BASE + """
SELECT event_type, message_id, actor, event_ts, date, lat, lon, city_id, distance_km FROM lab
"""

USER_CURRENT_CITY_SQL = _GEO_BASE + "SELECT * FROM last_msg"

USER_STAYS_SQL = _GEO_BASE + "SELECT * FROM stays"

USER_HOME_CITY_SQL = _GEO_BASE + "SELECT * FROM home"

USER_CITY_HISTORY_SQL = _GEO_BASE + """,
days_known AS (
  SELECT user_id, CAST(unnest(generate_series(CAST(d0 AS TIMESTAMP), (SELECT CAST(max(date) AS TIMESTAMP) FROM geo_events), INTERVAL 1 DAY)) AS DATE) AS d
  FROM (SELECT event.message_from AS user_id, min(date) AS d0 FROM geo_events
        WHERE event_type = 'message' AND event.message_from IS NOT NULL GROUP BY 1)),
day_city AS (
  SELECT message_from AS user_id, date AS d, city_id FROM (
    SELECT *, row_number() OVER (PARTITION BY message_from, date ORDER BY event_ts DESC NULLS LAST, message_id DESC NULLS LAST, lat DESC, lon DESC) AS rn
    FROM msgs) WHERE rn = 1),
day_home AS (
  SELECT user_id, d, city_id AS home_city FROM (
    SELECT k.user_id, k.d, s.city_id,
      row_number() OVER (PARTITION BY k.user_id, k.d ORDER BY least(s.end_date, k.d) DESC, s.start_date DESC, s.city_id DESC) AS rn
    FROM days_known k JOIN stays s ON s.user_id = k.user_id AND s.days >= 28 AND s.start_date + 27 <= k.d) WHERE rn = 1),
known AS (
  SELECT k.user_id, k.d, last_value(c.city_id IGNORE NULLS) OVER (PARTITION BY k.user_id ORDER BY k.d) AS act_city, h.home_city
  FROM days_known k LEFT JOIN day_city c ON c.user_id = k.user_id AND c.d = k.d LEFT JOIN day_home h ON h.user_id = k.user_id AND h.d = k.d),
changes AS (
  SELECT *, row_number() OVER w = 1 OR act_city IS DISTINCT FROM lag(act_city) OVER w OR home_city IS DISTINCT FROM lag(home_city) OVER w AS changed
  FROM known WINDOW w AS (PARTITION BY user_id ORDER BY d))
SELECT user_id, d AS valid_from, lead(d) OVER (PARTITION BY user_id ORDER BY d) - 1 AS valid_to, act_city, home_city FROM changes WHERE changed
"""

USER_TRAVEL_SUMMARY_SQL = _GEO_BASE + """
SELECT user_id, count(*) AS travel_count, list(city_id ORDER BY start_date, city_id) AS travel_array
FROM stays GROUP BY user_id
"""

CITY_TRAVEL_FLOWS_SQL = _GEO_BASE + """
SELECT from_city, to_city, count(*) AS moves, count(DISTINCT user_id) AS travellers FROM (
  SELECT user_id, city_id AS to_city, lag(city_id) OVER (PARTITION BY user_id ORDER BY start_date, city_id) AS from_city FROM stays)
WHERE from_city <> to_city GROUP BY from_city, to_city
"""

CITY_FILE_LOAD_SQL = """
SELECT CAST(id AS INTEGER) AS city_id, city, CAST(replace(lat, ',', '.') AS DOUBLE) AS lat, CAST(replace(lng, ',', '.') AS DOUBLE) AS lng, timezone
FROM cities
"""

USER_GEO_MART_SQL = _GEO_BASE + f""",
senders AS (
  SELECT event.message_from AS user_id, max({_TS_SQL}) AS time FROM geo_events
  WHERE event_type = 'message' AND event.message_from IS NOT NULL GROUP BY 1)
SELECT s.user_id, l.act_city, h.home_city, s.time, c.timezone,
  CASE WHEN c.timezone IS NOT NULL AND s.time IS NOT NULL THEN timezone(c.timezone, CAST(s.time AS TIMESTAMPTZ)) END
    AS local_time
FROM senders s LEFT JOIN last_msg l USING (user_id) LEFT JOIN home h USING (user_id)
LEFT JOIN cities_p c ON c.city_id = l.act_city
"""

ZONE_REGISTRATIONS_SQL = _GEO_BASE + "SELECT * FROM regs"

ZONE_ACTIVITY_SQL = _GEO_BASE + """,
e AS (SELECT city_id AS zone_id, date_trunc('week', date) AS week, date_trunc('month', date) AS month, event_type FROM lab),
r AS (SELECT zone_id, date_trunc('week', registered_date) AS week, date_trunc('month', registered_date) AS month FROM regs),
keys AS (SELECT DISTINCT month, week, zone_id FROM e),
w AS (SELECT zone_id, week, count(*) FILTER (WHERE event_type = 'message') AS wm,
             count(*) FILTER (WHERE event_type = 'reaction') AS wr,
             count(*) FILTER (WHERE event_type = 'subscription') AS ws FROM e GROUP BY ALL),
m AS (SELECT zone_id, month, count(*) FILTER (WHERE event_type = 'message') AS mm,
             count(*) FILTER (WHERE event_type = 'reaction') AS mr,
             count(*) FILTER (WHERE event_type = 'subscription') AS ms FROM e GROUP BY ALL),
wu AS (SELECT zone_id, week, count(*) AS n FROM r GROUP BY ALL),
mu AS (SELECT zone_id, month, count(*) AS n FROM r GROUP BY ALL)
SELECT CAST(k.month AS DATE) AS month, CAST(k.week AS DATE) AS week, k.zone_id,
  w.wm AS week_message, w.wr AS week_reaction, w.ws AS week_subscription, coalesce(wu.n, 0) AS week_user,
  m.mm AS month_message, m.mr AS month_reaction, m.ms AS month_subscription, coalesce(mu.n, 0) AS month_user
FROM keys k JOIN w USING (zone_id, week) JOIN m USING (zone_id, month)
LEFT JOIN wu USING (zone_id, week) LEFT JOIN mu USING (zone_id, month)
"""

USER_CHANNELS_SQL = _GEO_BASE + """
SELECT user_id, list(channel ORDER BY channel) AS channels FROM channels GROUP BY user_id
"""

USER_CONTACT_EDGES_SQL = _GEO_BASE + "SELECT * FROM contacts"

NEARBY_USER_PAIRS_SQL = _GEO_BASE + "SELECT user_left, user_right, distance_km FROM pairs"

FRIEND_SUGGESTIONS_SQL = _GEO_BASE + f""",
shared AS (
  SELECT p.user_left, p.user_right, any_value((p.l_lat + p.r_lat) / 2) AS mlat, any_value((p.l_lon + p.r_lon) / 2) AS mlon
  FROM pairs p JOIN channels a ON a.user_id = p.user_left JOIN channels b ON b.user_id = p.user_right AND a.channel = b.channel
  GROUP BY 1, 2),
strangers AS (
  SELECT * FROM shared s WHERE NOT EXISTS (
    SELECT 1 FROM contacts c WHERE c.user_id = s.user_left AND c.contact_id = s.user_right)),
zoned AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT s.user_left, s.user_right, c.city_id AS zone_id, c.timezone,
      row_number() OVER (PARTITION BY s.user_left, s.user_right
                         ORDER BY {_haversine_sql('s.mlat', 's.mlon', 'c.lat', 'c.lng')}, c.city_id) AS rn
    FROM strangers s CROSS JOIN cities_p c) WHERE rn = 1)
SELECT user_left, user_right, zone_id, timezone, TIMESTAMP '2024-06-04 00:00:00' AS processed_dttm FROM zoned
"""

GEO_EVENTS_QUALITY_SQL = f"""
WITH g AS (SELECT date, event, event_type, lat, lon, count(*) AS n FROM geo_events GROUP BY ALL)
SELECT date, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - 1) AS BIGINT) AS repeated_rows,
  CAST(sum(CASE WHEN lat IS NULL OR lon IS NULL THEN n ELSE 0 END) AS BIGINT) AS no_coordinates,
  CAST(sum(CASE WHEN {_TS_SQL} IS NULL THEN n ELSE 0 END) AS BIGINT) AS no_time,
  CAST(sum(CASE WHEN CAST({_TS_SQL} AS DATE) < date THEN n ELSE 0 END) AS BIGINT) AS late_rows
FROM g GROUP BY date
"""
