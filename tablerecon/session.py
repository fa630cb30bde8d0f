"""Session settings and shared storage locations.

Jobs read where to keep checkpoints and written tables from the session, so
that on a cluster they land in the shared folders the cluster names.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: times carry no zone, adaptive execution
# re-plans joins and splits skewed partitions at run time. Comparison methods
# make the stage after a reconciliation join CPU-bound rather than
# shuffle-bound, so coalesced partitions are kept small enough (by shuffle
# bytes) for that stage to use every core.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128KB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}

OUTPUT_DIR_KEY = "tablerecon.output.dir"


def build_session(master: str = "local[*]", app_name: str = "tablerecon", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _strip_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") else path


def output_root(spark: SparkSession) -> str:
    """Folder under which result and work tables are written.

    ``tablerecon.output.dir`` when set, else the session's warehouse folder.
    """
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return _strip_slash(configured)
    return _strip_slash(spark.conf.get("spark.sql.warehouse.dir"))


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints: ``spark.checkpoint.dir`` of the session.

    A session whose driver and executors are one process may leave it unset
    and gets a new temporary folder. On a cluster the setting is required,
    since executors can't read each other's local folders.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return _strip_slash(configured)
    master = spark.conf.get("spark.master", "")
    if master != "local" and not master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    own = tempfile.mkdtemp(prefix="tablerecon-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", own)
    return own


def unique_suffix() -> str:
    return uuid.uuid4().hex[:12]
