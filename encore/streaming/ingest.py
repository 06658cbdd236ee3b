"""Live ingest: one parse per micro-batch fanned out to four sinks.

Each micro-batch is parsed once and kept in memory while it feeds the
document store, the warehouse table (partitioned by ingestion day), the
raw JSON archive (a folder per day, lines sorted by minute) and the reject
quarantine.  Every write is
keyed or batch-replacing, so a micro-batch retried after a failure, or a
restart from the checkpoint, neither loses nor doubles a row.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.time import epoch_to_instant, minute_of
from encore.operators import ingest
from encore.sinks.documents import DocumentStore, with_day
from encore.sinks.batches import BATCH, BatchTable, append_once, appended
from encore.sinks.tables import latest_per_key, replace_batch

log = logging.getLogger(__name__)

DEFAULT_TRIGGER = "60 seconds"
WAREHOUSE_DAY = "ingestion_date"
WAREHOUSE_TABLE = ("topic string, partition int, offset bigint, track_id string, track_name string, artist string, "
                   "album string, popularity bigint, event_type string, country string, timestamp double, "
                   "ingestion_timestamp string, ingestion_date date, batch_id bigint")


@dataclass
class IngestOutputs:
    """Where live ingest writes."""

    warehouse: str
    documents: str
    archive: str
    rejects: str
    document_format: str = "parquet"
    document_options: dict | None = None
    archive_clock: str = "ingestion"

    @classmethod
    def under(cls, folder: str) -> "IngestOutputs":
        return cls(f"{folder}/warehouse", f"{folder}/documents", f"{folder}/archive",
                   f"{folder}/rejects")


def write_ingest_batch(batch: DataFrame, batch_id: int, outputs: IngestOutputs) -> None:
    """Parse one batch of messages once and write all four sinks."""
    parsed = ingest.compact_outcomes(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = parsed.where(F.col("parse_reason").isNull())
        store = DocumentStore(outputs.documents, outputs.document_format, outputs.document_options)
        docs = with_day(accepted.select(*ingest.MESSAGE_KEY, "message_time", "doc")).drop(
            "message_time")
        store.write(docs, batch_id)

        rows = parsed.where(F.col("stage").isNull()).select(
            *ingest.MESSAGE_KEY, *ingest.WAREHOUSE_COLUMNS,
            F.to_date("message_time").alias(WAREHOUSE_DAY))
        append_once(rows, outputs.warehouse, WAREHOUSE_DAY)

        clock = "_event_time" if outputs.archive_clock == "event" else "message_time"
        lines = accepted.select(
            F.window(clock, ingest.ARCHIVE_WINDOW).start.alias("window_start"),
            F.col("doc").alias("value"),
        ).withColumn("window_day", F.to_date("window_start"))
        replace_batch(lines, outputs.archive, batch_id, ["window_day"], "text", "window_start")

        rejects = parsed.where(F.col("stage").isNotNull()).select(
            *ingest.MESSAGE_KEY, "stage", "reason", F.to_date("message_time").alias(WAREHOUSE_DAY))
        append_once(rejects, outputs.rejects, WAREHOUSE_DAY)
    finally:
        parsed.unpersist()


def start_realtime_ingest(messages: DataFrame, outputs: IngestOutputs, checkpoint: str,
                          trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False):
    """Start the ingest stream over a message stream; returns the running query."""
    writer = (messages.writeStream
              .foreachBatch(lambda df, batch_id: write_ingest_batch(df, batch_id, outputs))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def read_warehouse(spark: SparkSession, outputs: IngestOutputs) -> DataFrame:
    return appended(spark, outputs.warehouse).read(WAREHOUSE_TABLE).select(*ingest.MESSAGE_KEY, *ingest.WAREHOUSE_COLUMNS)


def minute_counts(messages: DataFrame) -> DataFrame:
    """Running per-minute counts of warehouse rows by event time (stateful)."""
    rows = ingest.warehouse_rows(messages)
    minute = minute_of(epoch_to_instant(F.col("timestamp")))
    return (rows.where(minute.isNotNull()).groupBy(minute.alias("minute"))
            .agg(F.count(F.lit(1)).alias("event_count")))


def start_events_per_minute(messages: DataFrame, changelog: str, checkpoint: str,
                            trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False):
    """Keep per-minute counts current; late rows update their own minute.

    No watermark: a late row counts in its minute however late it comes,
    so the state holds one count per minute of history (a small, bounded
    table).  Each micro-batch's updated counts are written as a changelog
    partition replaced on retry; the current table is the newest count
    per minute.
    """
    counts = minute_counts(messages)
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: replace_batch(df, changelog, bid, []))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def read_minute_counts(spark: SparkSession, changelog: str) -> DataFrame:
    return latest_per_key(BatchTable(spark, changelog).read(), ["minute"], "event_count").drop(BATCH)


def compact_minute_counts(spark: SparkSession, changelog: str) -> None:
    """Leave only the newest count per minute for readers of the changelog."""
    BatchTable(spark, changelog).compact(lambda changes: latest_per_key(changes, ["minute"], "event_count"))
