"""Session helpers: a configured SparkSession and shared folders for state.

Jobs never invent machine-local folders. Lineage cuts use the checkpoint
directory the cluster configures (``spark.checkpoint.dir``); only when it is
unset, as in a local test, does the session get one under its warehouse.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "devpulse", conf: dict | None = None) -> SparkSession:
    """Create or return a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """The shared folder published tables live in (the session's warehouse)."""
    return spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_base(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir``; on a local master, else one in the warehouse."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured and not re.match(r"local($|\[)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return (configured or os.path.join(_strip_scheme(warehouse_root(spark)), "_checkpoints")).rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The context's checkpoint folder for ``DataFrame.checkpoint``, set up when absent."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(checkpoint_base(spark))
    return sc.getCheckpointDir()


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path
