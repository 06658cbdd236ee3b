"""Idempotent table writes on plain Parquet.

Stream micro-batches are retried after failures and batch loads are rerun,
so every table write here is keyed: a row whose key is already stored is
not written again.  The check reads only the key columns inside the ranges
that the batch spans, such as its days and offsets, so its cost follows the
batch, not the table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stored_near(df: DataFrame, path: str, columns: list[str]) -> DataFrame:
    """Rows stored at ``path`` that lie within the range of ``df`` in each of ``columns``."""
    return within(df.sparkSession.read.schema(df.schema).parquet(path), df, columns)


def within(existing: DataFrame, df: DataFrame, columns: list[str]) -> DataFrame:
    """The ``existing`` rows that lie within the range of ``df`` in each of ``columns``.

    The ranges are constants, so they prune partitions and skip row groups by
    their statistics; the condition has the same size for any batch.
    """
    if not columns:
        return existing
    bounds = df.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.min, F.max)]).first()
    for c in columns:
        existing = existing.where(F.col(c).between(F.lit(bounds[f"min_{c}"]), F.lit(bounds[f"max_{c}"]))
                                  | F.col(c).isNull())
    return existing


def append_absent(df: DataFrame, path: str, key: list[str],
                  partition_by: str | None = None, range_column: str | None = None) -> DataFrame:
    """Append the rows of ``df`` whose ``key`` is not yet stored at ``path``.

    Returns the rows that were new.  Rows of ``df`` must be unique on
    ``key``.  With ``partition_by``, the table is partitioned by that column.
    The key check reads only stored rows between the least and greatest
    ``partition_by`` and ``range_column`` of the batch; the latter is a key
    column that grows with arrival, such as a message offset.
    """
    fresh = df
    if path_exists(df.sparkSession, path):
        near = stored_near(df, path, [c for c in (partition_by, range_column) if c])
        fresh = df.join(near.select(*key), key, "left_anti")
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return fresh


def replace_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str],
                  fmt: str = "parquet", order_by: str | None = None) -> None:
    """Write one micro-batch's rows so that a retry of the batch replaces them.

    Rows land in ``<path>/batch_id=<n>``, overwritten as a whole, so a
    retried batch replaces exactly what its first attempt wrote and readers
    of ``path`` see ``batch_id`` as a partition column.  Only that batch's
    own folder is ever replaced, and only by a later attempt of the same
    batch.  With
    ``order_by``, rows are range-partitioned and sorted by that column, which
    is not written itself, so equal values lie together in one file.
    """
    out = df
    if order_by:
        out = out.repartitionByRange(order_by).sortWithinPartitions(order_by).drop(order_by)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    target = f"{path.rstrip('/')}/batch_id={int(batch_id)}"
    if fmt == "text":
        writer.text(target)
    else:
        writer.format(fmt).save(target)


def latest_per_key(changelog: DataFrame, key: list[str], value: str) -> DataFrame:
    """Current rows of a changelog table: the value of the newest batch per key, with that batch."""
    return changelog.groupBy(*key).agg(
        F.max_by(F.col(value), F.col("batch_id")).alias(value), F.max("batch_id").alias("batch_id"))


def publish_messages(messages: DataFrame, target: str, fmt: str = "parquet",
                     options: dict | None = None) -> None:
    """Publish (key, value) messages to a topic or a folder.

    With ``fmt="kafka"`` (the Kafka connector on the classpath), ``target``
    is the topic and ``options`` carry ``kafka.bootstrap.servers``;
    otherwise the messages are appended to a Parquet folder with the same
    two columns, from which a file stream can read them.
    """
    writer = messages.select("key", "value").write.options(**(options or {}))
    if fmt == "kafka":
        writer.format("kafka").option("topic", target).save()
    else:
        writer.mode("append").format(fmt).save(target)
