"""Session settings and the shared work folder.

Jobs that cut lineage (``checkpoint``) or write intermediate tables use the
folder named by ``spark.checkpoint.dir``.  On a cluster that folder must be
shared storage and must be configured by the caller; only a local-mode
session without one gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Settings every job expects: UTC wall clock and adaptive execution.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Stream state (keys kept once ever, newest version per order) lives off
    # the JVM heap and is checkpointed incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "martworks", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, as a path or URI.

    Reads ``spark.checkpoint.dir`` (or a folder set with ``setCheckpointDir``).
    When neither is set, a local-mode session gets a fresh temporary folder;
    a cluster session raises, because executors cannot share a machine-local
    folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="martworks-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for layers and marts: ``martworks.warehouse.dir`` or a
    ``warehouse`` folder beside the checkpoints."""
    configured = spark.conf.get("martworks.warehouse.dir", None)
    if configured:
        return configured
    return _join(os.path.dirname(shared_dir(spark).rstrip("/")) or shared_dir(spark), "martworks-warehouse")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run has used, for jobs that must start empty."""
    return _join(warehouse_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def table_path(spark: SparkSession, layer: str, name: str) -> str:
    """Stable location of a warehouse table, ``<warehouse>/<layer>/<name>``."""
    return _join(warehouse_dir(spark), layer, name)


def checkpointed(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its
    lineage, so later stages and retries reuse the same rows."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def short_batches(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Actions inside hand at most ``rows`` rows at once to Python.  With long
    texts in them, Spark's usual batches take much memory on both sides."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def ensure_utc(spark: SparkSession) -> None:
    """Days, weeks and months in every job are UTC calendar days: set the
    session time zone to UTC if it is anything else."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
