"""Session helpers shared by every job."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """All times in this library are UTC; pin the session time zone to it.

    Hour, day and ISO-text functions read the session zone, so every job
    calls this before it builds expressions over timestamps.  JSON objects
    that repeat a key are read with the key's last value.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staging.

    Read from ``spark.checkpoint.dir``, or else from the SparkContext's
    checkpoint directory.  Jobs that need a durable place for stream
    checkpoints, staging tables or lineage cuts build their paths under it,
    never under a machine-local temporary folder. Only where Spark runs in
    one process, a session without the setting gets a fresh local folder.
    """
    context = spark.sparkContext
    root = context.getConf().get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[[^\]]*\])?", context.master):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="encore-"))
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder "
            "(for example an object-store prefix) before running this job"
        )
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{name}/{uuid.uuid4().hex}"


def table_path(base: str, name: str) -> str:
    """Location of a Parquet table ``name`` under the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"
