"""Session helpers: building a session and finding shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "lavoura") -> SparkSession:
    """A session with the settings the library's plans assume.

    Adaptive execution re-plans joins and coalesces or splits skewed
    partitions at run time; the session zone is UTC because the stored
    timestamps are UTC instants.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The folder jobs use for checkpoints, saved models and streaming state.

    This is the cluster's checkpoint folder (``spark.checkpoint.dir``, or the
    context's checkpoint directory); when none is configured, the session's
    warehouse folder. Either must be shared storage on a cluster so that the
    files outlive any executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under :func:`shared_root` for one run."""
    return f"{shared_root(spark)}/lavoura-{purpose}-{uuid.uuid4().hex}"
