"""Session settings and shared storage locations.

Jobs never invent machine-local scratch space: tables live under the
session's warehouse directory and streaming/lineage checkpoints under the
directory the cluster names in ``spark.checkpoint.dir``.  Only when that
setting is missing (a laptop or a test run) is a folder below the
warehouse used instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a warehouse job wants: adaptive execution re-plans joins and
# coalesces partitions from runtime sizes, and splits skewed join
# partitions; ANSI mode makes impossible dates and overflows raise.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Let Spark remove the checkpoint files of a job once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "strata", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """The shared folder that holds the warehouse's tables."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; registers it with the SparkContext.

    Uses ``spark.checkpoint.dir`` when the cluster names one, else a
    ``_checkpoints`` folder in the warehouse.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    named = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    root = (named or f"{warehouse_root(spark)}/_checkpoints").rstrip("/")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_run_id() -> str:
    """A unique, sortable-enough id for one job run's output folders."""
    return uuid.uuid4().hex[:16]
