"""Session helpers: settings the jobs rely on, and where scratch data may live."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes.  ANSI mode stays on (the default): revenue per
# unit is computed with try_divide, so a zero divisor gives NULL, not an error.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def local_session(cores: int = 8, checkpoint_dir: str | None = None,
                  shuffle_partitions: int | None = None, app: str = "starsmith") -> SparkSession:
    """A local session for tests, timings and one-machine runs.

    On a cluster, build the session the cluster's way and apply
    ``RECOMMENDED_CONF``; ``spark.checkpoint.dir`` then names the shared folder.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Taken from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  Jobs that need scratch tables or a reliable
    checkpoint put them below it.  Only a local-mode session with no setting
    gets a fresh local folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        # One machine: a fresh local folder is the shared folder.
        local = tempfile.mkdtemp(prefix="starsmith-checkpoints-")
        sc.setCheckpointDir(local)
        return (sc.getCheckpointDir() or local).rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; name a shared folder for checkpoints "
        "and scratch tables before running this job on a cluster")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when none is set."""
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        if not fallback:
            raise
        spark.sparkContext.setCheckpointDir(fallback)
        return checkpoint_root(spark)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name below the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/starsmith-scratch/{label}-{uuid.uuid4().hex[:12]}"
