"""Session settings the extract is designed for, and its shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Runtime re-planning: picks broadcast joins from measured sizes, splits
    # skewed shuffle partitions (one patient can hold a large share of the
    # facts) and coalesces small ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Shuffle partitions of about this size after coalescing; together with a
    # high initial partition count this keeps each reduce task within memory
    # from small test folders up to very large fact tables.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Timestamps are wall-clock times without a zone.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "cohortflow", **conf) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written work tables.

    It is the session's checkpoint folder (``spark.checkpoint.dir``).  When the
    session names none, a folder under the warehouse is used and registered as
    the checkpoint folder, so reliable ``checkpoint()`` calls work.  On a cluster
    that warehouse must not be a local path, which each machine would take for its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not sc.master.startswith("local") and warehouse.startswith(("file:", "/")):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        configured = warehouse.rstrip("/") + "/_cohortflow_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run's written tables."""
    return os.path.join(shared_dir(spark), "cohortflow", purpose, uuid.uuid4().hex)
