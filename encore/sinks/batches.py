"""Parquet tables that are written batch by batch and read through snapshots.

Every batch has a folder of its own, ``batch_id=<n>``. Its rows count once the
batch is finished, so a write that was cut short leaves nothing behind that a
reader sees. Compaction writes what the finished batches amount to as a snapshot
beside the table; from then on readers take the newest snapshot and the batches
since. Nothing is replaced or removed: readers that began earlier go on with the
files they know, and folders below the newest snapshot can be cleared at any
time when no reader needs them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"
OFFSET_KEY = ["topic", "partition", "bucket"]
LEDGER_SCHEMA = "topic string, partition int, bucket bigint, seen binary, batch_id bigint"


def numbered(spark: SparkSession, path: str, name: str, finished: bool = True) -> dict[int, str]:
    """Folders ``<name>=<n>...`` under ``path`` by number; only those whose write ended, unless told otherwise."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/{name}=*{'/_SUCCESS' if finished else ''}")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    # One text for all folders: asking the JVM for each would take long where there are many.
    names = jvm.org.apache.commons.lang3.ArrayUtils.toString(jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(found)) if found else ""
    return {int(n): folder for folder, n in re.findall(rf"/({name}=(\d+)[^/,}}]*)", names)}


class BatchTable:
    """The table at ``path``; with ``ledger``, a batch counts once it is finished there too."""

    def __init__(self, spark: SparkSession, path: str, ledger: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.ledger = ledger
        self.snapshots = f"{self.path}_snapshots"

    def batches(self) -> list[int]:
        return sorted(numbered(self.spark, self.ledger or self.path, BATCH))

    def next_batch(self) -> int:
        return max(numbered(self.spark, self.path, BATCH, finished=False), default=-1) + 1

    def write(self, rows: DataFrame, batch: int, partition_by: str | None = None) -> DataFrame:
        """Write a new batch and return its rows as stored."""
        folder = f"{self.path}/{BATCH}={batch}"
        (rows.write.partitionBy(partition_by) if partition_by else rows.write).parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def read(self, schema: str | None = None) -> DataFrame | None:
        """All rows with their ``batch_id``; None before the first batch.

        ``schema`` (with ``batch_id``) is needed where all batches may be empty.
        """
        known = numbered(self.spark, self.snapshots, "upto")
        last = max(known, default=-1)
        parts = []
        if known:
            parts.append(self._load(schema, f"{self.snapshots}/{known[last]}"))
        tail = [f"{self.path}/{BATCH}={n}" for n in self.batches() if n > last]
        if tail:
            parts.append(self._load(schema, *tail, base=self.path))
        return parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0] if parts else None

    def _load(self, schema: str | None, *paths: str, base: str | None = None) -> DataFrame:
        reader = self.spark.read.option("basePath", base) if base else self.spark.read
        return (reader.schema(schema) if schema else reader).parquet(*paths).withColumn(BATCH, F.col(BATCH).cast("bigint"))

    def files(self, schema: str | None = None) -> int:
        """Data files that a reader needs."""
        rows = self.read(schema)
        return len(rows.inputFiles()) if rows is not None else 0

    def compact(self, merge: Callable[[DataFrame], DataFrame], partition_by: str | None = None, schema: str | None = None) -> None:
        """Write a snapshot of all finished batches, unless there is one already.

        ``merge`` turns the rows so far into the rows that count, with the same
        columns. Small files become few, and days that are too large for one
        task are spread over several.
        """
        done = self.batches()
        if not done or done[-1] in numbered(self.spark, self.snapshots, "upto"):
            return
        merged = merge(self.read(schema))
        merged = merged.hint("rebalance", partition_by) if partition_by else merged.hint("rebalance")
        writer = merged.write.partitionBy(partition_by) if partition_by else merged.write
        writer.parquet(f"{self.snapshots}/upto={done[-1]}-{uuid.uuid4().hex}")


def offset_bitmaps(rows: DataFrame) -> DataFrame:
    """One bit per message of ``rows``, in stretches of 32,768 offsets of a topic partition."""
    return rows.groupBy("topic", "partition", F.bitmap_bucket_number("offset").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("seen"))


def merged_bitmaps(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy(*OFFSET_KEY).agg(F.bitmap_or_agg("seen").alias("seen"), F.max(BATCH).alias(BATCH))


def append_once(rows: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Append the messages that were never appended to ``path`` and return them as stored.

    ``rows`` are unique by topic, partition and offset, none of them null. A
    ledger beside the table holds one bit per message, so that the check reads
    no data, however old a message is. The ledger's entry comes after the data
    and makes the batch count: if the job stops in between, readers ignore the
    batch, and its messages are loaded by the next attempt. One job at a time
    may write.
    """
    spark = rows.sparkSession
    ledger = BatchTable(spark, f"{path.rstrip('/')}_ledger")
    table = BatchTable(spark, path, ledger.path)
    known = ledger.read(LEDGER_SCHEMA)
    fresh = rows
    if known is not None:
        keyed = rows.withColumn("bucket", F.bitmap_bucket_number("offset"))
        touched = keyed.select(*OFFSET_KEY).distinct()
        seen = merged_bitmaps(known.join(touched, OFFSET_KEY, "left_semi")).drop(BATCH)
        place = F.bitmap_bit_position("offset")
        byte = F.conv(F.hex(F.substring("seen", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        unset = F.expr("_byte & shiftleft(1, cast(_place % 8 as int)) = 0")
        fresh = keyed.join(seen, OFFSET_KEY, "left").withColumn("_byte", byte).withColumn("_place", place).where(
            F.col("seen").isNull() | unset).select(*rows.columns)
    batch = table.next_batch()
    stored = table.write(fresh, batch, partition_by)
    ledger.write(offset_bitmaps(stored), batch)
    return stored


def appended(spark: SparkSession, path: str) -> BatchTable:
    """The table that ``append_once`` writes at ``path``."""
    return BatchTable(spark, path, f"{path.rstrip('/')}_ledger")


def compact_appended(spark: SparkSession, path: str, partition_by: str, schema: str | None = None) -> None:
    """Merge the files of a table written by ``append_once``, and those of its ledger."""
    appended(spark, path).compact(lambda rows: rows, partition_by, schema)
    BatchTable(spark, f"{path.rstrip('/')}_ledger").compact(merged_bitmaps, schema=LEDGER_SCHEMA)
