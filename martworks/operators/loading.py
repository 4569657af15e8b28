"""Warehouse loading patterns as pure DataFrame functions.

Each returns the new contents of a table; writing them is left to
:mod:`martworks.sources.sinks`.  None of them overwrites a path it reads.
Only :func:`issue_keys` writes: its table of issued keys is what makes them last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.operators.ranking import dense_ids, global_rank
from martworks.sources.sinks import append_parquet
from martworks.sources.tables import read_if_exists


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``MERGE`` / ``ON CONFLICT DO UPDATE``: source rows replace target rows
    with the same key and the other source rows are inserted.  Columns in
    ``keep`` (e.g. surrogate ids) keep the target's value on a match.  The
    source must be unique on ``keys``; a NULL in the source overwrites."""
    cols = target.columns
    untouched = target.join(source.select(*keys), list(keys), "left_anti")
    if keep:
        kept = target.select(*keys, *keep)
        src = source.drop(*[c for c in keep if c in source.columns]).join(kept, list(keys), "left")
    else:
        src = source
    return untouched.unionByName(src.select(*cols))


def upsert_add(target: DataFrame, delta: DataFrame, keys: Sequence[str], counters: Sequence[str],
               labels: Sequence[str] = ()) -> DataFrame:
    """Add ``delta`` counters to the target's (a missing side counts 0) and let
    the delta's labels overwrite; keys new to the target are inserted."""
    t = target.alias("t")
    d = delta.alias("d")
    joined = t.join(d, list(keys), "full")
    out = [F.col(k) for k in keys]
    for c in counters:
        out.append((F.coalesce(F.col(f"t.{c}"), F.lit(0)) + F.coalesce(F.col(f"d.{c}"), F.lit(0))).alias(c))
    for c in labels:
        out.append(F.when(F.col(f"d.{keys[0]}").isNotNull() | F.col(f"d.{c}").isNotNull(), F.col(f"d.{c}"))
                   .otherwise(F.col(f"t.{c}")).alias(c))
    return joined.select(*out).select(*target.columns)


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``source`` whose key (NULL-safe; whole row by default) is not
    in ``target``: what an insert-if-absent load adds."""
    keys = list(keys or source.columns)
    t = target.select(*keys)
    return source.join(t, _null_safe_on(source, t, keys), "left_anti")


def build_dimension(df: DataFrame, natural_key: Sequence[str], order_by: Sequence | None = None,
                    id_col: str = "id", existing: DataFrame | None = None) -> DataFrame:
    """Distinct members of ``natural_key`` with stable serial ids.

    Without ``existing`` the members are numbered 1..n in ``order_by`` order
    (the natural key by default).  With ``existing`` (a dimension with
    ``id_col``) its members keep their ids and new members get
    max(id) + 1, + 2, ... in the same order.  NULLs are members like any
    value.
    """
    members = df.select(*natural_key).distinct()
    order = list(order_by) if order_by is not None else list(natural_key)
    if existing is None:
        return dense_ids(members, order, id_col).select(id_col, *natural_key)
    old = existing.select(id_col, *natural_key)
    new = members.join(old, _null_safe_on(members, old, natural_key), "left_anti")
    start = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_m")).scalar()
    numbered = dense_ids(new, order, id_col, start=start)
    return old.unionByName(numbered.select(id_col, *natural_key))


def issue_keys(spark: SparkSession, path: str, ids: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """Surrogate keys (1, 2, 3 ...) for a series of loads: every value of
    ``id_col`` that the key table at ``path`` lacks gets the next free number.

    The table is only ever appended to, so no load changes or reuses a key,
    and a load that was cut off continues where it stopped.  Returns the whole
    table.  NULL gets no key.  One load at a time may issue keys.
    """
    known, start = read_if_exists(spark, path), 0
    new = ids.select(id_col).dropna().distinct()
    if known is not None:
        new = new.join(known, id_col, "left_anti")
        start = known.agg(F.max(key_col)).first()[0] or 0
    numbered = global_rank(new, [id_col], rank_col=key_col).select((F.col(key_col) + F.lit(start)).alias(key_col), id_col)
    append_parquet(numbered, path)
    return spark.read.schema(numbered.schema).parquet(path)


def resolve_keys(fact: DataFrame, dim: DataFrame, on: Sequence[str] | dict, id_col: str, how: str = "left",
                 null_safe: bool = True) -> DataFrame:
    """Swap natural keys for the dimension's surrogate id: join on ``on``
    (names, or a mapping fact column -> dimension column) and drop the
    natural-key columns that came from the dimension."""
    mapping = dict(on) if isinstance(on, dict) else {c: c for c in on}
    d = dim.select(id_col, *[F.col(v).alias(f"_dim_{k}") for k, v in mapping.items()])
    cond = F.lit(True)
    for k in mapping:
        cond = cond & (fact[k].eqNullSafe(d[f"_dim_{k}"]) if null_safe else fact[k] == d[f"_dim_{k}"])
    return fact.join(d, cond, how).drop(*[f"_dim_{k}" for k in mapping])


def conform(df: DataFrame, schema, defaults: dict | None = None) -> DataFrame:
    """Shape ``df`` to ``schema`` (a StructType): cast existing columns, add
    missing ones, fill NULLs from ``defaults``, and drop retired columns."""
    defaults = defaults or {}
    out = []
    for field in schema.fields:
        if field.name in df.columns:
            c = F.col(field.name).cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        if field.name in defaults:
            c = F.coalesce(c, F.lit(defaults[field.name]).cast(field.dataType))
        out.append(c.alias(field.name))
    return df.select(*out)


def stage_snapshot(pages: DataFrame, entity: str, loaded_at: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Raw pages of one fetch stamped with their load time, and the journal
    entry describing the fetch.  Append the raw rows before the journal row,
    so a reader that trusts the journal never sees a half-landed fetch."""
    ts = loaded_at if loaded_at is not None else F.current_timestamp()
    raw = pages.withColumn("entity", F.lit(entity)).withColumn("update_ts", ts)
    journal = raw.groupBy("entity", "update_ts").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.coalesce(F.json_array_length("object_value"), F.lit(0))).alias("objects"),
    )
    return raw, journal


def latest_snapshot(raw: DataFrame, entity: str, entity_col: str = "entity", ts_col: str = "update_ts") -> DataFrame:
    """Rows of the newest journalled fetch of ``entity``."""
    rows = raw.where(F.col(entity_col) == F.lit(entity))
    newest = rows.agg(F.max(ts_col).alias("_m")).scalar()
    return rows.where(F.col(ts_col) == newest)
