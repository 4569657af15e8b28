"""Writing layers and marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.sources.tables import read_if_exists


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path`` with ``df``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append ``df`` to the table at ``path``."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


#: Options under which text written as CSV reads back unchanged, with its
#: separators, quotes, line breaks, outer spaces and empty values; ``\\N`` is NULL.
EXACT_CSV = {"sep": ";", "header": "false", "encoding": "UTF-8", "quote": '"', "escape": '"', "nullValue": "\\N",
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def write_csv(df: DataFrame, path: str, sep: str = ";") -> None:
    """Headerless delimited extract that reads back unchanged (:data:`EXACT_CSV`)."""
    df.write.mode("overwrite").options(**EXACT_CSV | {"sep": sep}).csv(path)


def replace_days(df: DataFrame, path: str, day_col: str, first=None, last=None) -> None:
    """Replace only the ``day_col`` partitions present in ``df`` (dynamic
    partition overwrite): rerunning a day, or a backfill of many days, is
    idempotent and leaves other days untouched.

    With ``first`` and ``last`` the rows are all there is for these days.  A
    day among them that the table holds and ``df`` lacks is overwritten by
    one row without values, which :func:`read_days` leaves out.

    Rows are arranged by day before they are written: a day is one file, or
    several if it is large, however many tasks made its rows."""
    old = read_if_exists(df.sparkSession, path) if first is not None else None
    if old is not None:
        kind = df.schema[day_col].dataType
        held = old.select(F.col(day_col).cast(kind).alias(day_col)).where(F.col(day_col).between(first, last)).distinct()
        emptied = held.join(df.select(day_col).distinct(), day_col, "left_anti").collect()  # days at most
        df = df.unionByName(df.sparkSession.createDataFrame(emptied, held.schema), allowMissingColumns=True)
    (df.hint("rebalance", day_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(day_col).parquet(path))


def read_days(spark: SparkSession, path: str, day_col: str) -> DataFrame:
    """A table written by :func:`replace_days`."""
    table = spark.read.parquet(path)
    return table.dropna(how="all", subset=[c for c in table.columns if c != day_col])


def write_clustered(df: DataFrame, table: str, path: str, day_col: str, hash_cols: Sequence[str],
                    sort_cols: Sequence[str], buckets: int = 16) -> None:
    """Table partitioned by day for pruning, hashed into ``buckets`` by
    ``hash_cols`` for lookups and joins without a shuffle, and sorted within
    files by ``sort_cols`` so Parquet statistics skip row groups.  Each
    bucket of a day is one file.  A rerun replaces the table."""
    arranged = df.repartition(day_col, F.pmod(F.hash(*hash_cols), F.lit(buckets)))
    (arranged.write.mode("overwrite").option("path", path).partitionBy(day_col)
       .bucketBy(buckets, *hash_cols).sortBy(*sort_cols).saveAsTable(table))


def publish_views(frames: dict[str, DataFrame]) -> None:
    """Expose DataFrames by name to ``spark.sql``."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def reset_tables(spark: SparkSession, database: str, schemas: dict, mode: str = "create",
                 location: str | None = None) -> list[str]:
    """Create, empty or drop the tables of one warehouse layer.

    The layer is a catalog database (at ``location`` when given) whose
    tables are managed Parquet tables: ``create`` adds missing tables with
    the given schemas, ``truncate`` empties them and ``drop`` removes them.
    Returns the qualified table names.
    """
    if mode not in ("create", "truncate", "drop"):
        raise ValueError(f"unknown mode {mode!r}")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    names = []
    for name, schema in schemas.items():
        qualified = f"`{database}`.`{name}`"
        if mode == "create":
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({columns}) USING parquet")
        elif mode == "truncate":
            spark.sql(f"TRUNCATE TABLE {qualified}")
        else:
            spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        names.append(f"{database}.{name}")
    return names


def with_day(df: DataFrame, ts_col: str, day_col: str = "day") -> DataFrame:
    """Add the calendar day of ``ts_col`` as a partition column."""
    return df.withColumn(day_col, F.to_date(ts_col))


def write_many(tables: dict[str, DataFrame], root: str, max_parallel: int = 4) -> dict[str, str]:
    """Replace several independent tables under ``root`` at once: each write
    is its own Spark job, submitted from its own driver thread, so small
    tables share the cluster instead of waiting in line.  Returns name ->
    path; the first failure is raised after all writes finish."""
    from concurrent.futures import ThreadPoolExecutor

    paths = {name: f"{root.rstrip('/')}/{name}" for name in tables}
    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        futures = [pool.submit(write_parquet, df, paths[name]) for name, df in tables.items()]
        errors = [f.exception() for f in futures]
    for err in errors:
        if err is not None:
            raise err
    return paths
