"""Batch loads and replays of the topic's history into durable stores.

Every load is keyed on (topic, partition, offset), so it can be rerun, or
run over overlapping ranges, without adding a row twice.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from encore.functions.time import minute_of, parse_utc_text
from encore.operators import ingest
from encore.operators.cleaning import clean_events as cleaned
from encore.sinks.documents import DocumentStore, with_day
from encore.sinks.batches import append_once, appended
from encore.sinks.tables import path_exists
from encore.session import run_dir
from encore.sources.tables import TOPIC_MESSAGES, WAREHOUSE_EVENTS, read_table
from encore.streaming.ingest import WAREHOUSE_DAY, WAREHOUSE_TABLE

log = logging.getLogger(__name__)


def load_warehouse(messages: DataFrame, warehouse_path: str, rejects_path: str) -> DataFrame:
    """Merge the typed rows of ``messages`` into the warehouse table; returns the new rows.

    The parsed messages are staged as a table, so losing an executor doesn't
    parse the history again.
    """
    spark = messages.sparkSession
    parsed = ingest.ingest_outcomes(messages).select(
        *ingest.MESSAGE_KEY, *ingest.WAREHOUSE_COLUMNS, "stage", "reason", F.to_date("message_time").alias(WAREHOUSE_DAY))
    staging = run_dir(spark, "load_warehouse")
    parsed.write.parquet(staging)
    outcomes = spark.read.schema(parsed.schema).parquet(staging)
    append_once(outcomes.where("stage is not null").select(*ingest.MESSAGE_KEY, "stage", "reason", WAREHOUSE_DAY),
                rejects_path, WAREHOUSE_DAY)
    return append_once(outcomes.where("stage is null").drop("stage", "reason"), warehouse_path, WAREHOUSE_DAY)


def warehouse_batch_load(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Load the topic's history into the warehouse table under ``folder``; returns the table.

    Without ``folder`` a fresh one is used.  Loading again into the same
    folder adds only messages not loaded before.
    """
    folder = folder or run_dir(spark, "warehouse_batch_load")
    load_warehouse(read_table(spark, base, TOPIC_MESSAGES), f"{folder}/warehouse",
                   f"{folder}/rejects")
    return appended(spark, f"{folder}/warehouse").read(WAREHOUSE_TABLE).select(*ingest.MESSAGE_KEY, *ingest.WAREHOUSE_COLUMNS)


def upsert_documents(messages: DataFrame, store: DocumentStore) -> None:
    """Store one document per accepted message, keyed by its position."""
    parsed = ingest.compact_outcomes(messages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        docs = parsed.where(F.col("parse_reason").isNull())
        store.write(with_day(docs.select(*ingest.MESSAGE_KEY, "message_time", "doc")).drop("message_time"))
    finally:
        parsed.unpersist()


def document_store_upsert(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Upsert the topic's documents into the store under ``folder``; returns its content."""
    store = DocumentStore(f"{folder or run_dir(spark, 'document_store_upsert')}/documents")
    upsert_documents(read_table(spark, base, TOPIC_MESSAGES), store)
    return store.read()


def write_trace(documents: DataFrame, folder: str) -> int:
    """Write one trace record per replayed document to ``folder``, and their number, counted while they are written."""
    written = Observation("replay trace")
    ingest.replay_trace(documents).observe(written, F.count(F.lit(1)).alias("events")).write.mode(
        "errorifexists").parquet(f"{folder}/trace")
    events = written.get["events"]
    documents.sparkSession.createDataFrame([(events,)], "events bigint").write.parquet(f"{folder}/trace_count")
    log.info("replay traced %d events", events)
    return events


def replay_history(messages: DataFrame, folder: str, start_time=None,
                   max_records: int | None = None) -> tuple[DataFrame, int]:
    """Replay history once: documents, one JSON file set, a trace and a count.

    Reads the selected messages as one bounded batch, parses them with the
    replay rules, stores the documents, writes them as JSON lines, writes
    the trace and records rejects.  Returns the stored documents and the
    number of events processed.  ``folder`` is the replay's own, new
    folder; existing data there is never replaced.
    """
    selected = messages
    if start_time is not None or max_records is not None:
        selected = ingest.bounded_replay_read(messages, start_time, max_records)
    parsed = ingest.replay_parse(selected).drop("obj").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        docs = parsed.where(F.col("reason").isNull())
        store = DocumentStore(f"{folder}/documents")
        store.write(with_day(docs.select(*ingest.MESSAGE_KEY, "message_time", "doc"))
                    .drop("message_time"))
        docs.select(F.col("doc").alias("value")).write.mode("errorifexists").text(f"{folder}/json")
        processed = write_trace(docs.select(*ingest.MESSAGE_KEY, "doc"), folder)
        parsed.where(F.col("reason").isNotNull()).select(*ingest.MESSAGE_KEY, "reason").write.mode(
            "errorifexists").parquet(f"{folder}/rejects")
        return store.read(), processed
    finally:
        parsed.unpersist()


def historical_replay(spark: SparkSession, base: str) -> DataFrame:
    """Replay the whole topic history into a fresh folder; returns the documents."""
    docs, _ = replay_history(read_table(spark, base, TOPIC_MESSAGES),
                             run_dir(spark, "historical_replay"))
    return docs


def archive_history(messages: DataFrame, path: str) -> None:
    """Write every accepted document as a JSON line, one folder per day of 60-second windows.

    Lines are range-partitioned and sorted by window, so a window's lines lie
    together in one file.  ``path`` must not exist yet; an existing archive is
    never replaced.
    """
    lines = ingest.raw_archive(messages).select(
        "window_start", F.to_date("window_start").alias("window_day"), F.col("line").alias("value"))
    (lines.repartitionByRange("window_start").sortWithinPartitions("window_start").drop("window_start")
     .write.mode("errorifexists").partitionBy("window_day").text(path))


def restored_outcomes(lines: DataFrame, window_from=None, window_to=None) -> DataFrame:
    """Archived lines (``value``, ``window_day``) under the rules of ingest, each with its ``_line``.

    The windows kept start at or after ``window_from`` and before
    ``window_to``.  A line's own ingestion stamp gives its window; the day
    folders outside the bounds are not read.
    """
    stored = F.get_json_object("value", "$.ingestion_timestamp")
    lines = lines.withColumn("_stored", stored).withColumn("timestamp", parse_utc_text(F.col("_stored")))
    start = minute_of(F.col("timestamp"))
    if window_from is not None:
        first = F.lit(window_from).cast("timestamp")
        lines = lines.where((F.col("window_day") >= F.to_date(first)) & (start >= first))
    if window_to is not None:
        end = F.lit(window_to).cast("timestamp")
        lines = lines.where((F.col("window_day") <= F.to_date(end)) & (start < end))
    messages = lines.select(
        F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"), "timestamp", F.col("value").cast("binary").alias("value"),
        "_stored", F.col("value").alias("_line"))
    return ingest.ingest_outcomes(messages).withColumn("ingestion_timestamp", F.col("_stored")).select(
        *ingest.WAREHOUSE_COLUMNS, "stage", "reason", "_line")


def archive_restore(spark: SparkSession, base: str, archive: str | None = None, folder: str | None = None,
                    window_from=None, window_to=None) -> DataFrame:
    """Rebuild the warehouse table from the JSON ``archive`` and return it.

    Where there is no archive yet, it is written from the topic first; after
    that only the archive is read.  The restored table and the lines that the
    warehouse rejects go into ``folder`` (a fresh one by default).
    """
    folder = folder or run_dir(spark, "archive_restore")
    archive = archive or f"{folder}/archive"
    if not path_exists(spark, archive):
        archive_history(read_table(spark, base, TOPIC_MESSAGES), archive)
    lines = spark.read.schema("value string, window_day date").text(archive)
    outcomes = restored_outcomes(lines, window_from, window_to)
    outcomes.write.parquet(f"{folder}/outcomes")
    outcomes = spark.read.schema(outcomes.schema).parquet(f"{folder}/outcomes")
    outcomes.where("stage is not null").select(F.col("_line").alias("line"), "stage", "reason").write.parquet(
        f"{folder}/rejects")
    rows = outcomes.where("stage is null").select(*ingest.WAREHOUSE_COLUMNS)
    rows.write.parquet(f"{folder}/warehouse")
    return spark.read.schema(rows.schema).parquet(f"{folder}/warehouse")


def clean_events(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write the warehouse events without repeated ingests under ``folder`` (a fresh one by default) and return them."""
    events = cleaned(read_table(spark, base, WAREHOUSE_EVENTS))
    path = f"{folder or run_dir(spark, 'clean_events')}/events"
    events.write.parquet(path)
    return spark.read.schema(events.schema).parquet(path)
