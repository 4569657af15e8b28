"""Groups: bulk-load a comma-separated group log with a reject table, build
a Data Vault (user and group hubs, a user-group link, a membership history
satellite) that only ever inserts unseen keys, and report conversion of the
oldest groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from martworks.functions.columns import timestamp_literal
from martworks.functions.keys import hash_key
from martworks.operators.vault import hub, link, load_new
from martworks.session import checkpointed
from martworks.sources.files import parse_delimited
from martworks.sources.sinks import append_parquet
from martworks.sources.tables import read_if_exists

GROUP_LOG_SCHEMA = StructType([
    StructField("group_id", LongType()), StructField("user_id", LongType()), StructField("user_id_from", LongType()),
    StructField("event", StringType()), StructField("datetime", TimestampType()),
])
LOG_COLUMNS = [f.name for f in GROUP_LOG_SCHEMA.fields]
LOAD_SRC = "group_log"
SATELLITE_KEY = ["group_id", "user_id", "user_id_from", "event", "event_dt"]


def _parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    return parse_delimited(lines, line_col, GROUP_LOG_SCHEMA, sep=",", not_null=("group_id",),
                           timestamp_format="yyyy-MM-dd HH:mm:ss")


def group_log_load(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse every line: five comma-separated fields, integer ids (group id
    required), empty or ``yyyy-MM-dd HH:mm:ss`` time.  Good lines are typed
    with empty fields as NULL; bad lines have ``rejected`` and NULL fields."""
    return _parse_lines(lines, line_col).select("line_no", *LOG_COLUMNS, "rejected")


def split_group_log(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good typed lines, rejected raw lines) in one parsing pass."""
    parsed = _parse_lines(lines)
    good = parsed.where(~F.col("rejected")).select("line_no", *LOG_COLUMNS)
    rejected = parsed.where(F.col("rejected")).select("line_no", "line")
    return good, rejected


def store_group_log(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Write good lines to the staging table and the others to the reject table
    under ``root``, and return both as :func:`group_log_load` does."""
    paths = [f"{root.rstrip('/')}/{name}" for name in ("stg_group_log", "stg_group_log_rejected")]
    for rows, path in zip(split_group_log(lines), paths):
        rows.write.mode("overwrite").parquet(path)
    good, rejected = (spark.read.parquet(path) for path in paths)
    return good.withColumn("rejected", F.lit(False)).unionByName(
        rejected.select("line_no", F.lit(True).alias("rejected")), allowMissingColumns=True)


def registered_groups(good: DataFrame) -> DataFrame:
    """Groups with a ``create`` line and their earliest create time."""
    return good.where(F.col("event") == "create").groupBy("group_id").agg(F.min("datetime").alias("registration_dt"))


def unregistered_lines(good: DataFrame) -> DataFrame:
    """Good lines of groups that were never created."""
    return good.join(registered_groups(good).select("group_id"), "group_id", "left_anti").select("line_no", *LOG_COLUMNS)


def vault_rows(good: DataFrame, load_dt: Column | None = None) -> dict[str, DataFrame]:
    """Rows of the four vault tables for a set of good lines (exact repeats
    counted once; lines of unregistered groups left out)."""
    load_dt = load_dt if load_dt is not None else F.current_timestamp()
    lines = good.select(*LOG_COLUMNS).distinct()
    groups = registered_groups(lines)
    placed = lines.join(groups.select("group_id"), "group_id", "left_semi")
    stamp = [load_dt.alias("load_dt"), F.lit(LOAD_SRC).alias("load_src")]
    users = lines.select(F.explode(F.array("user_id", "user_id_from")).alias("user_id"))
    h_users = hub(users, ["user_id"], "hk_user_id", hash_key).select("*", *stamp)
    h_groups = hub(lines.where(F.col("event") == "create"), ["group_id"], "hk_group_id", hash_key,
                   {"registration_dt": F.min("datetime")}).select("*", *stamp)
    pairs = link(placed, ["user_id", "group_id"], "hk_l_user_group_activity", hash_key)
    link_rows = pairs.select("hk_l_user_group_activity", hash_key("user_id").alias("hk_user_id"),
                             hash_key("group_id").alias("hk_group_id"), "user_id", "group_id", *stamp)
    events = placed.where(F.col("event").isin("add", "leave")).select(
        "group_id", "user_id", "user_id_from", "event", F.col("datetime").alias("event_dt")).distinct()
    satellite = events.select(hash_key("user_id", "group_id").alias("hk_l_user_group_activity"),
                              *SATELLITE_KEY, F.lit(LOAD_SRC).alias("load_src"), load_dt.alias("load_dt"))
    return {"h_users": h_users, "h_groups": h_groups, "l_user_group_activity": link_rows, "s_auth_history": satellite}


VAULT_KEYS = {
    "h_users": ["user_id"],
    "h_groups": ["group_id"],
    "l_user_group_activity": ["user_id", "group_id"],
    "s_auth_history": SATELLITE_KEY,
}


def load_group_vault(spark: SparkSession, good: DataFrame, root: str) -> dict[str, DataFrame]:
    """Insert the unseen rows of each vault table under ``root`` and return
    the inserted rows per table (materialised before they are appended)."""
    inserted = {}
    for name, rows in vault_rows(good).items():
        path = f"{root.rstrip('/')}/{name}"
        new = checkpointed(load_new(read_if_exists(spark, path), rows, VAULT_KEYS[name]))
        append_parquet(new, path)
        inserted[name] = new
    return inserted


def group_vault_load(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Whole group job: parse, divert rejects, load the vault under ``root``
    and return the satellite."""
    good, rejected = split_group_log(lines)
    good = checkpointed(good)
    rejected.write.mode("overwrite").parquet(f"{root.rstrip('/')}/stg_group_log_rejected")
    good.write.mode("overwrite").parquet(f"{root.rstrip('/')}/stg_group_log")
    unregistered_lines(good).write.mode("overwrite").parquet(f"{root.rstrip('/')}/report_unregistered_lines")
    load_group_vault(spark, good, root)
    return spark.read.parquet(f"{root.rstrip('/')}/s_auth_history")


def group_vault_increment(spark: SparkSession, lines: DataFrame, root: str, cut) -> DataFrame:
    """Load the lines before ``cut``, then all lines, then all lines again.
    Returns the satellite rows the second load inserted; raises if the
    third load inserts anything."""
    good = checkpointed(split_group_log(lines)[0])
    load_group_vault(spark, good.where(F.col("datetime") < timestamp_literal(cut)), root)
    second = load_group_vault(spark, good, root)
    third = load_group_vault(spark, good, root)
    leaked = {name: df.count() for name, df in third.items()}
    if any(leaked.values()):
        raise RuntimeError(f"reloading inserted rows: {leaked}")
    return second["s_auth_history"].select(*SATELLITE_KEY)


def group_conversion(h_groups: DataFrame, link: DataFrame, satellite: DataFrame, k: int = 10) -> DataFrame:
    """For the ``k`` oldest groups (by registration time, then id): users
    added, users linked, and linked / added (NULL when none were added)."""
    oldest = h_groups.orderBy(F.col("registration_dt").asc_nulls_last(), "group_id").limit(k) \
        .select("group_id", "registration_dt")
    added = satellite.where(F.col("event") == "add").join(oldest.select("group_id"), "group_id", "left_semi") \
        .groupBy("group_id").agg(F.count_distinct("user_id").alias("cnt_added_users"))
    linked = link.join(oldest.select("group_id"), "group_id", "left_semi") \
        .groupBy("group_id").agg(F.count_distinct("user_id").alias("cnt_users_in_group_with_messages"))
    out = oldest.join(added, "group_id", "left").join(linked, "group_id", "left")
    a = F.coalesce(F.col("cnt_added_users"), F.lit(0)).cast("long")
    m = F.coalesce(F.col("cnt_users_in_group_with_messages"), F.lit(0)).cast("long")
    return out.select("group_id", "registration_dt", a.alias("cnt_added_users"),
                      m.alias("cnt_users_in_group_with_messages"),
                      F.when(a > 0, m.cast("double") / a.cast("double")).alias("group_conversion"))


def group_members_at(satellite: DataFrame, at) -> DataFrame:
    """Who belongs to each group at the moment ``at``: users with an ``add``
    after their last ``leave`` from the group, where a ``leave`` counts as the
    later of two events at one time.  ``member_since`` is the first such ``add``.

    Only the greatest and the least time of a pair are needed, so events are
    combined before they are shuffled, and their order doesn't matter.
    """
    events = satellite.where((F.col("event_dt") <= timestamp_literal(at)) & F.col("user_id").isNotNull())
    key = ["group_id", "user_id"]
    left = events.where(F.col("event") == "leave").groupBy(*key).agg(F.max("event_dt").alias("left_at"))
    added = events.where(F.col("event") == "add").join(left, key, "left")
    return (added.where(F.col("left_at").isNull() | (F.col("event_dt") > F.col("left_at")))
            .groupBy(*key).agg(F.min("event_dt").alias("member_since")))


# Jobs over a folder of raw tables ------------------------------------------------

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    from martworks.sources.tables import read_table
    return read_table(spark, tables_dir, "group_log_lines")


def group_log_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from martworks.session import new_run_dir
    return store_group_log(spark, _lines(spark, tables_dir), new_run_dir(spark, "group_log"))


def group_vault_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from martworks.session import new_run_dir
    return group_vault_load(spark, _lines(spark, tables_dir), new_run_dir(spark, "groups"))


def group_members_at_job(spark: SparkSession, tables_dir: str, at="2024-05-01 00:00:00") -> DataFrame:
    """Load the vault and read the members at ``at`` (UTC) from its satellite."""
    return group_members_at(group_vault_load_job(spark, tables_dir), at)


def group_hubs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    good, _ = split_group_log(_lines(spark, tables_dir))
    return vault_rows(good)["h_groups"]


def group_unregistered_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    good, _ = split_group_log(_lines(spark, tables_dir))
    return unregistered_lines(good)


def group_vault_increment_job(spark: SparkSession, tables_dir: str, cut: str = "2024-04-15 00:00:00") -> DataFrame:
    from martworks.session import new_run_dir
    return group_vault_increment(spark, _lines(spark, tables_dir), new_run_dir(spark, "groups"), cut)


def group_conversion_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    good, _ = split_group_log(_lines(spark, tables_dir))
    v = vault_rows(good)
    return group_conversion(v["h_groups"], v["l_user_group_activity"], v["s_auth_history"], k)


# Expected results as SQL (DuckDB dialect, over the raw table as a view) -----------------------

def _hash_key_sql(*exprs: str) -> str:
    """DuckDB form of :func:`martworks.functions.hash_key`."""
    parts = ", ".join(f"coalesce(CAST({e} AS VARCHAR), chr(0))" for e in exprs)
    return f"CAST('0x' || substr(md5(concat_ws('|', {parts})), 1, 15) AS BIGINT)"


_INT = "(regexp_full_match({0}, '-?[0-9]+') AND TRY_CAST({0} AS BIGINT) IS NOT NULL)"

_PARSED_LINES = f"""
WITH p AS (SELECT line_no, string_split(line, ',') AS f FROM group_log_lines),
t AS (SELECT line_no, len(f) = 5 AS n5, f[1] AS g, f[2] AS u, f[3] AS uf, f[4] AS ev, f[5] AS dtt FROM p),
c AS (SELECT *, coalesce(n5 AND g <> '' AND {_INT.format('g')}
                         AND (u = '' OR {_INT.format('u')}) AND (uf = '' OR {_INT.format('uf')})
                         AND (dtt = '' OR try_strptime(dtt, '%Y-%m-%d %H:%M:%S') IS NOT NULL), false) AS good FROM t),
parsed AS (
  SELECT line_no,
    CASE WHEN good THEN TRY_CAST(g AS BIGINT) END AS group_id,
    CASE WHEN good AND u <> '' THEN TRY_CAST(u AS BIGINT) END AS user_id,
    CASE WHEN good AND uf <> '' THEN TRY_CAST(uf AS BIGINT) END AS user_id_from,
    CASE WHEN good AND ev <> '' THEN ev END AS event,
    CASE WHEN good AND dtt <> '' THEN try_strptime(dtt, '%Y-%m-%d %H:%M:%S') END AS datetime,
    NOT good AS rejected
  FROM c),
good AS (SELECT * FROM parsed WHERE NOT rejected),
lines AS (SELECT DISTINCT group_id, user_id, user_id_from, event, datetime FROM good),
groups AS (SELECT group_id, min(datetime) AS registration_dt FROM lines WHERE event = 'create' GROUP BY group_id),
placed AS (SELECT * FROM lines WHERE group_id IN (SELECT group_id FROM groups)),
satellite AS (
  SELECT DISTINCT {_hash_key_sql('user_id', 'group_id')} AS hk_l_user_group_activity, group_id, user_id, user_id_from,
         event, datetime AS event_dt, 'group_log' AS load_src
  FROM placed WHERE event IN ('add', 'leave'))
"""

GROUP_LOG_LOAD_SQL = _PARSED_LINES + "SELECT * FROM parsed"

GROUP_HUBS_SQL = _PARSED_LINES + f"""
SELECT {_hash_key_sql('group_id')} AS hk_group_id, group_id, registration_dt, 'group_log' AS load_src FROM groups
"""

GROUP_UNREGISTERED_LINES_SQL = _PARSED_LINES + """
SELECT line_no, group_id, user_id, user_id_from, event, datetime FROM good
WHERE group_id NOT IN (SELECT group_id FROM groups)
"""

GROUP_VAULT_LOAD_SQL = _PARSED_LINES + "SELECT * FROM satellite"

GROUP_VAULT_INCREMENT_SQL = _PARSED_LINES + """,
early_lines AS (SELECT * FROM lines WHERE datetime < TIMESTAMP '2024-04-15 00:00:00'),
early_sat AS (
  SELECT DISTINCT group_id, user_id, user_id_from, event, datetime AS event_dt FROM early_lines
  WHERE event IN ('add', 'leave') AND group_id IN (SELECT group_id FROM early_lines WHERE event = 'create'))
SELECT group_id, user_id, user_id_from, event, event_dt FROM satellite
EXCEPT SELECT * FROM early_sat
"""

GROUP_MEMBERS_AT_SQL = _PARSED_LINES + """,
known AS (SELECT * FROM satellite WHERE event_dt <= TIMESTAMP '2024-05-01 00:00:00' AND user_id IS NOT NULL)
SELECT group_id, user_id, min(event_dt) AS member_since FROM known a
WHERE event = 'add' AND NOT EXISTS (
  SELECT 1 FROM known l WHERE l.event = 'leave' AND l.group_id = a.group_id AND l.user_id = a.user_id AND l.event_dt >= a.event_dt)
GROUP BY group_id, user_id
"""

GROUP_CONVERSION_SQL = _PARSED_LINES + """,
oldest AS (SELECT * FROM groups ORDER BY registration_dt ASC NULLS LAST, group_id LIMIT 10),
added AS (SELECT group_id, count(DISTINCT user_id) AS a FROM satellite WHERE event = 'add' GROUP BY 1),
linked AS (SELECT group_id, count(DISTINCT user_id) AS m FROM placed WHERE user_id IS NOT NULL GROUP BY 1)
SELECT o.group_id, o.registration_dt, coalesce(a, 0) AS cnt_added_users, coalesce(m, 0) AS cnt_users_in_group_with_messages,
       CASE WHEN coalesce(a, 0) > 0 THEN CAST(coalesce(m, 0) AS DOUBLE) / a END AS group_conversion
FROM oldest o LEFT JOIN added USING (group_id) LEFT JOIN linked USING (group_id)
"""
