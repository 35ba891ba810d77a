"""Spark session helpers: a configured session, the checkpoint folder and output roots."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings that suit the jobs here at any size: AQE re-plans joins and partition
# counts from runtime sizes and splits skewed join partitions; UTC keeps dates
# independent of the machine's zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def make_session(master: str | None = None, app_name: str = "tillstar",
                 conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the default settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session.

    Uses the folder the cluster names (``spark.checkpoint.dir`` or one set on the
    context). Only a local-mode session without one gets a fresh private folder;
    on a cluster a missing setting is an error, since a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstar-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage (HDFS, S3, ...)"
    )


def default_output_root(spark: SparkSession) -> str:
    """Where jobs publish tables when no output folder is given: the warehouse dir."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tillstar"
