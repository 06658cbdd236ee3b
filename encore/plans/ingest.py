"""Jobs over the event topic's messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import ingest, views
from encore.operators.dashboards import events_per_minute
from encore.plans.loads import archive_history, write_trace
from encore.session import run_dir
from encore.sources.tables import TOPIC_MESSAGES, read_table


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, TOPIC_MESSAGES)


def events_per_minute_from_messages(spark: SparkSession, base: str) -> DataFrame:
    """The events-per-minute panel answered straight from raw topic messages.

    Messages are parsed and projected to warehouse rows, viewed in the flat
    shape and counted per minute over the hour before the latest event time.
    The panel reads the times twice, for the latest one and to count, so they
    are staged as a narrow table and each message is parsed once.
    """
    rows = ingest.warehouse_rows(_messages(spark, base), columns=["timestamp"])
    flat = rows.select(views.event_time(F.col("timestamp")).alias("event_timestamp"))
    staging = run_dir(spark, "event_times")
    flat.write.parquet(staging)
    return events_per_minute(spark.read.schema(flat.schema).parquet(staging))


def message_documents(spark: SparkSession, base: str) -> DataFrame:
    return ingest.message_documents(_messages(spark, base))


def message_rejects(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write every rejected message to a quarantine table under ``folder`` (a fresh one by default) and return it."""
    path = f"{folder or run_dir(spark, 'message_rejects')}/rejects"
    rejects = ingest.message_rejects(_messages(spark, base))
    rejects.write.parquet(path)
    return spark.read.schema(rejects.schema).parquet(path)


def warehouse_rows(spark: SparkSession, base: str) -> DataFrame:
    return ingest.warehouse_rows(_messages(spark, base))


def ingest_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return ingest.ingest_reconciliation(_messages(spark, base))


def duplicate_deliveries(spark: SparkSession, base: str) -> DataFrame:
    return ingest.duplicate_deliveries(_messages(spark, base))


def raw_archive(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Archive every document as a JSON line under ``folder`` (a fresh one by default); returns lines and windows."""
    archive_history(_messages(spark, base), f"{folder or run_dir(spark, 'raw_archive')}/archive")
    return ingest.raw_archive(_messages(spark, base))


def replay_documents(spark: SparkSession, base: str) -> DataFrame:
    return ingest.replay_documents(_messages(spark, base))


def replay_trace(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write the trace and its number of events under ``folder`` (a fresh one by default) and return the trace."""
    folder = folder or run_dir(spark, "replay_trace")
    write_trace(ingest.replay_documents(_messages(spark, base)), folder)
    return spark.read.parquet(f"{folder}/trace")


def bounded_replay_read(spark: SparkSession, base: str) -> DataFrame:
    return ingest.bounded_replay_read(_messages(spark, base))


def search_term_stats(spark: SparkSession, base: str) -> DataFrame:
    return ingest.search_term_stats(_messages(spark, base))


def event_lag_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return ingest.event_lag_quantiles(_messages(spark, base))


def rejects_by_day(spark: SparkSession, base: str) -> DataFrame:
    return ingest.rejects_by_day(_messages(spark, base))


def archive_window_counts(spark: SparkSession, base: str) -> DataFrame:
    return ingest.archive_window_counts(_messages(spark, base))
