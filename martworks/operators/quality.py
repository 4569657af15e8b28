"""Data-quality checks: duplicates, NULL rows, rules, orphans and profiles.

Every check is one distributed pass that returns a DataFrame of findings;
nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.functions.columns import any_null, null_columns


def find_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur in more than one row, with ``copies`` (row count) and
    ``variants`` (distinct whole rows, NULL equal to NULL)."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy(*keys)
            .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("variants"))
            .where(F.col("copies") > 1))


def find_null_rows(df: DataFrame, cols: Sequence[str] | None = None, names_col: str = "null_columns") -> DataFrame:
    """Rows with at least one NULL among ``cols`` (all columns by default),
    with the names of their NULL columns in table order."""
    cols = list(cols or df.columns)
    return df.where(any_null(cols)).withColumn(names_col, null_columns(cols))


def check_rows(df: DataFrame, rules: dict[str, Column], failed_col: str = "failed") -> tuple[DataFrame, DataFrame]:
    """Split rows by named rules, as table checks do: a rule whose test is
    NULL passes.  Returns (valid rows, violating rows with the ascending list
    of failed rule names)."""
    names = sorted(rules)
    failed = F.array_compact(F.array(*[F.when(F.coalesce(~rules[n], F.lit(False)), F.lit(n)) for n in names]))
    tagged = df.withColumn(failed_col, failed)
    valid = tagged.where(F.size(failed_col) == 0).drop(failed_col)
    bad = tagged.where(F.size(failed_col) > 0)
    return valid, bad


def find_orphans(child: DataFrame, parent: DataFrame, on: Sequence[str] | dict) -> DataFrame:
    """Child rows whose non-NULL key has no parent: the foreign-key
    violations.  A NULL key is not an orphan."""
    mapping = dict(on) if isinstance(on, dict) else {c: c for c in on}
    p = parent.select(*[F.col(v).alias(k) for k, v in mapping.items()]).distinct()
    located = child
    for k in mapping:
        located = located.where(F.col(k).isNotNull())
    return located.join(p, list(mapping), "left_anti")


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: type name, row count, non-NULL and distinct counts,
    and min and max as text in the column's own order.  One aggregation pass
    followed by an unpivot of a single row."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        comparable = f.dataType.typeName() not in ("map",)
        aggs += [
            F.count(c).alias(f"nn{i}"),
            F.count_distinct(c).alias(f"dv{i}"),
            (F.min(c).cast("string") if comparable else F.lit(None).cast("string")).alias(f"mn{i}"),
            (F.max(c).cast("string") if comparable else F.lit(None).cast("string")).alias(f"mx{i}"),
        ]
    one = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.typeName().lower()).alias("data_type"),
                 F.lit(i).alias("position"), F.col(f"nn{i}").alias("non_null"), F.col(f"dv{i}").alias("distinct_values"),
                 F.col(f"mn{i}").alias("min_value"), F.col(f"mx{i}").alias("max_value"))
        for i, f in enumerate(df.schema.fields)
    ])
    return one.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("rows"), F.inline(entries))


def count_null_rows(df: DataFrame) -> Column:
    """Aggregate expression: rows with at least one NULL column."""
    return F.count(F.when(any_null(df.columns), F.lit(1)))


def row_counts(frames: dict[str, DataFrame], name_col: str = "table_name", count_col: str = "row_count") -> DataFrame:
    """Row count of each named DataFrame, as one small union of counts."""
    parts = [df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(name).alias(name_col), count_col)
             for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bucket_balance(df: DataFrame, cols: Sequence[str], tiles: int = 5) -> DataFrame:
    """Users per (dimension, score) for score columns ``cols``, and whether the
    counts of each dimension over scores 1..tiles (absent = 0) differ by at
    most one."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).cast("int").alias("score"))
                                           for c in cols])).alias("_s")).select("_s.*")
    counts = long.groupBy("dimension", "score").agg(F.count(F.lit(1)).alias("users"))
    per_dim = counts.groupBy("dimension").agg(
        F.max("users").alias("_max"),
        F.min("users").alias("_min"),
        F.count_distinct(F.when(F.col("score").between(1, tiles), F.col("score"))).alias("_present"),
    )
    smallest = F.when(F.col("_present") < tiles, F.lit(0)).otherwise(F.col("_min"))
    flags = per_dim.select("dimension", ((F.col("_max") - smallest) <= 1).alias("balanced"))
    return counts.join(F.broadcast(flags), "dimension").select("dimension", "score", "users", "balanced")
