"""Data Vault building blocks: hubs, links and satellites.

Keys come from :func:`martworks.functions.hash_key` (64-bit) or
:func:`martworks.functions.uuid3` (name-based UUID); every row carries its
load time and source.  ``load`` functions return only the rows a table does
not yet hold, so loading the same input twice adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.functions.columns import all_present
from martworks.operators.loading import insert_missing


def audit_columns(df: DataFrame, load_src: str, load_dt: Column | None = None) -> DataFrame:
    """Stamp ``load_dt`` (now by default) and ``load_src``."""
    return df.withColumn("load_dt", load_dt if load_dt is not None else F.current_timestamp()) \
             .withColumn("load_src", F.lit(load_src))


def hub(df: DataFrame, business_key: Sequence[str], key_col: str, key_fn: Callable[..., Column],
        extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per business key with its hashed key; ``extra`` maps further
    columns to aggregate expressions (e.g. earliest registration time)."""
    rows = df.where(all_present(list(business_key)))
    if extra:
        out = rows.groupBy(*business_key).agg(*[e.alias(n) for n, e in extra.items()])
    else:
        out = rows.select(*business_key).distinct()
    return out.select(key_fn(*business_key).alias(key_col), *business_key, *(extra or {}).keys())


def link(df: DataFrame, hub_keys: Sequence[str], key_col: str, key_fn: Callable[..., Column]) -> DataFrame:
    """One row per distinct combination of hub keys, keyed by their hash."""
    rows = df.select(*hub_keys).where(all_present(list(hub_keys))).distinct()
    return rows.select(key_fn(*hub_keys).alias(key_col), *hub_keys)


def load_new(target: DataFrame | None, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key the target table lacks (all rows for an empty table)."""
    if target is None:
        return rows
    return insert_missing(target, rows, keys)
