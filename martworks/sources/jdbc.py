"""Database tables through Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martworks.operators.relational import day_slice


def read_jdbc(spark: SparkSession, url: str, table: str, options: dict | None = None, ts_col: str | None = None,
              day=None, last_day=None, partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None) -> DataFrame:
    """Read a whole table, or the days ``day``..``last_day`` of it.

    The day range is a plain filter, which the JDBC source sends to the
    database as a ``WHERE`` clause, so only those rows leave it.  With
    ``partition_column`` and bounds the read is split into
    ``num_partitions`` parallel range queries.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (options or {}).items():
        reader = reader.option(k, str(v))
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions or 8)))
    df = reader.load()
    if ts_col and day is not None:
        df = day_slice(df, ts_col, day, last_day)
    return df


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", options: dict | None = None) -> None:
    """Append to (``mode="append"``) or replace (``"overwrite"``) a table."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for k, v in (options or {}).items():
        writer = writer.option(k, str(v))
    writer.save()
