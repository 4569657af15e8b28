"""Daily files of the payments source: typed staging tables, a reject table
that says what is wrong with each line, and a report per file.

There is one ``;``-separated file per feed and day.  Lines are split as
written, without quotes.  An empty field is a missing value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.session import checkpointed, new_run_dir
from martworks.sources.files import INTEGER_TEXT, Field, parse_fields
from martworks.sources.sinks import read_days, replace_days
from martworks.sources.tables import read_table

_TIME_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

OPERATION_FIELDS = [
    Field("operation_id", "string", r"\A[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}\z", required=True),
    Field("account_number_from", "bigint", INTEGER_TEXT), Field("account_number_to", "bigint", INTEGER_TEXT),
    Field("currency_code", "smallint", INTEGER_TEXT), Field("country"), Field("status"), Field("transaction_type"),
    Field("amount", "bigint", INTEGER_TEXT), Field("transaction_dt", "timestamp", _TIME_TEXT),
]
RATE_FIELDS = [
    Field("date_update", "timestamp", _TIME_TEXT), Field("currency_code", "smallint", INTEGER_TEXT),
    Field("currency_code_with", "smallint", INTEGER_TEXT), Field("currency_with_div", "decimal(5,3)", r"\A[0-9]{1,2}(\.[0-9]{1,3})?\z"),
]
#: Of each feed: its fields, and the one whose sum the report gives.
FEEDS = {"transactions": (OPERATION_FIELDS, "amount"), "currencies": (RATE_FIELDS, "currency_with_div")}


def parse_feed(lines: DataFrame, feed: str) -> DataFrame:
    """Lines of one feed with their typed fields and ``reason``."""
    return parse_fields(lines.where(F.col("feed") == feed).select("line_no", "file_date", "line"), "line", FEEDS[feed][0])


def file_report(parsed: DataFrame, feed: str) -> DataFrame:
    """Lines per file, how many were loaded and rejected, and the exact sum over the loaded ones."""
    loaded = F.count(F.when(F.col("reason").isNull(), 1))
    total = F.sum(F.when(F.col("reason").isNull(), F.col(FEEDS[feed][1]).cast("decimal(28,3)")))
    return parsed.groupBy("file_date").agg(F.count(F.lit(1)).alias("lines"), loaded.alias("loaded"), total.alias("control_sum")).select(
        F.lit(feed).alias("feed"), "file_date", "lines", "loaded", (F.col("lines") - F.col("loaded")).alias("rejected"),
        F.coalesce("control_sum", F.lit(0)).cast("decimal(38,3)").alias("control_sum"))


def load_payment_files(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Load files into ``stg_<feed>`` and ``stg_<feed>_rejected`` under
    ``root`` (read them with :func:`martworks.sources.sinks.read_days`) and
    return the report.  A file that is loaded again replaces its own day, also
    where it no longer has a good or a bad line."""
    reports = None
    for feed, (fields, _) in FEEDS.items():
        parsed = checkpointed(parse_feed(lines, feed))
        report = file_report(parsed, feed)
        # A row without values for each day, so that a day without rows is replaced too.
        days = parsed.select("file_date").distinct()
        good = parsed.where("reason is null").select("file_date", "line_no", *[f.name for f in fields])
        bad = parsed.where("reason is not null").select("file_date", "line_no", "line", "reason")
        for rows, name in ((good, f"stg_{feed}"), (bad, f"stg_{feed}_rejected")):
            replace_days(rows.unionByName(days, allowMissingColumns=True), f"{root.rstrip('/')}/{name}", "file_date")
        reports = report if reports is None else reports.unionByName(report)
    return reports


def rejected_operations(lines: DataFrame) -> DataFrame:
    """Operation lines that do not parse, why, and how many their day has."""
    bad = parse_feed(lines, "transactions").where("reason is not null").select("line_no", "file_date", "line", "reason")
    per_day = bad.groupBy("file_date").agg(F.count(F.lit(1)).alias("day_rejected"))
    return bad.join(per_day, "file_date").select("line_no", "file_date", "line", "reason", "day_rejected")


# Jobs over a folder of raw tables ------------------------------------------------

def payment_files_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all files into a new staging layer and return the report."""
    return load_payment_files(spark, read_table(spark, tables_dir, "payment_file_lines"), new_run_dir(spark, "payment_files"))


def payments_rejected_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejected_operations(read_table(spark, tables_dir, "payment_file_lines"))


# Expected results as SQL (DuckDB dialect, over the raw table as a view) -----------------------

_PARSED_LINES = r"""
WITH parts AS (SELECT *, string_split(line, ';') AS f FROM payment_file_lines),
op AS (
  SELECT line_no, file_date, line, CASE
    WHEN len(f) <> 9 THEN 'field_count'
    WHEN NOT regexp_full_match(f[1], '[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}') THEN 'operation_id'
    WHEN f[2] <> '' AND (NOT regexp_full_match(f[2], '-?[0-9]+') OR TRY_CAST(f[2] AS BIGINT) IS NULL) THEN 'account_number_from'
    WHEN f[3] <> '' AND (NOT regexp_full_match(f[3], '-?[0-9]+') OR TRY_CAST(f[3] AS BIGINT) IS NULL) THEN 'account_number_to'
    WHEN f[4] <> '' AND (NOT regexp_full_match(f[4], '-?[0-9]+') OR TRY_CAST(f[4] AS SMALLINT) IS NULL) THEN 'currency_code'
    WHEN f[8] <> '' AND (NOT regexp_full_match(f[8], '-?[0-9]+') OR TRY_CAST(f[8] AS BIGINT) IS NULL) THEN 'amount'
    WHEN f[9] <> '' AND (NOT regexp_full_match(f[9], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?') OR TRY_CAST(f[9] AS TIMESTAMP) IS NULL)
      THEN 'transaction_dt' END AS reason,
    TRY_CAST(f[8] AS DECIMAL(28,3)) AS number
  FROM parts WHERE feed = 'transactions'),
rate AS (
  SELECT file_date, CASE
    WHEN len(f) <> 4 THEN 'field_count'
    WHEN f[1] <> '' AND (NOT regexp_full_match(f[1], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?') OR TRY_CAST(f[1] AS TIMESTAMP) IS NULL) THEN 'date_update'
    WHEN f[2] <> '' AND (NOT regexp_full_match(f[2], '-?[0-9]+') OR TRY_CAST(f[2] AS SMALLINT) IS NULL) THEN 'currency_code'
    WHEN f[3] <> '' AND (NOT regexp_full_match(f[3], '-?[0-9]+') OR TRY_CAST(f[3] AS SMALLINT) IS NULL) THEN 'currency_code_with'
    WHEN f[4] <> '' AND NOT regexp_full_match(f[4], '\d{1,2}(\.\d{1,3})?') THEN 'currency_with_div' END AS reason,
    TRY_CAST(f[4] AS DECIMAL(28,3)) AS number
  FROM parts WHERE feed = 'currencies')
"""

PAYMENT_FILES_LOAD_SQL = _PARSED_LINES + """
SELECT feed, file_date, count(*) AS lines, count(*) FILTER (reason IS NULL) AS loaded, count(reason) AS rejected,
  CAST(coalesce(sum(number) FILTER (reason IS NULL), 0) AS DECIMAL(38,3)) AS control_sum
FROM (SELECT 'transactions' AS feed, file_date, reason, number FROM op UNION ALL SELECT 'currencies', file_date, reason, number FROM rate)
GROUP BY feed, file_date
"""

PAYMENTS_REJECTED_LINES_SQL = _PARSED_LINES + """
SELECT line_no, file_date, line, reason, count(*) OVER (PARTITION BY file_date) AS day_rejected FROM op WHERE reason IS NOT NULL
"""
