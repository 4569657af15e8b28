"""Reading the raw tables: one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.session import ensure_utc


def table_location(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table.  Column pruning and filters reach the scan.
    Jobs work in UTC calendar days, so the session time zone is set to UTC."""
    ensure_utc(spark)
    return spark.read.parquet(table_location(root, name))


def read_events(spark: SparkSession, root: str, name: str = "geo_events", event_type: str | None = None) -> DataFrame:
    """Nested geo events, optionally of one ``event_type``."""
    df = read_table(spark, root, name)
    if event_type is not None:
        df = df.where(F.col("event_type") == F.lit(event_type))
    return df


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written
    there yet.  Any other failure to read it is raised: a table that can't be
    read must not be taken for a new one."""
    return spark.read.parquet(path) if any(not n.startswith(("_", ".")) for n in file_names(spark, path)) else None
