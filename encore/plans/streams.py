"""Streaming jobs run over landed tables until all available data is processed.

Each job streams a table of the given folder with ``availableNow``, so it
processes everything present and stops; run again with the same
checkpoint, it picks up only what arrived since.  Outputs and checkpoints
live under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators.analytics import read_track_state
from encore.session import run_dir, table_path
from encore.sources.tables import PREDICTION_LOG, TOPIC_MESSAGES, WAREHOUSE_EVENTS
from encore.streaming import ingest as live
from encore.streaming import predictions as panels
from encore.streaming.sources import table_stream
from encore.streaming.tracks import start_track_state

# Files of landed messages that one micro-batch takes at most.
FILES_PER_BATCH = 200


def realtime_ingest(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Ingest the landed topic as a stream; returns the warehouse table.

    With ``folder`` the outputs and checkpoint live there, so a later run
    resumes from the checkpoint and adds only messages that arrived since.
    """
    folder = folder or run_dir(spark, "realtime_ingest")
    outputs = live.IngestOutputs.under(folder)
    messages = table_stream(spark, table_path(base, TOPIC_MESSAGES), max_files_per_trigger=FILES_PER_BATCH)
    live.start_realtime_ingest(messages, outputs, f"{folder}/checkpoint",
                               available_now=True).awaitTermination()
    return live.read_warehouse(spark, outputs)


def events_per_minute_stream(spark: SparkSession, base: str,
                             folder: str | None = None) -> DataFrame:
    """Per-minute event counts maintained over the landed topic as a stream."""
    folder = folder or run_dir(spark, "events_per_minute_stream")
    messages = table_stream(spark, table_path(base, TOPIC_MESSAGES))
    live.start_events_per_minute(messages, f"{folder}/counts", f"{folder}/checkpoint",
                                 available_now=True).awaitTermination()
    return live.read_minute_counts(spark, f"{folder}/counts")


def popularity_by_country_stream(spark: SparkSession, base: str,
                                 folder: str | None = None) -> DataFrame:
    """The popularity-by-country panel maintained over the prediction log as a stream."""
    folder = folder or run_dir(spark, "popularity_by_country_stream")
    predictions = table_stream(spark, table_path(base, PREDICTION_LOG))
    panels.start_popularity_by_country(predictions, f"{folder}/counts", f"{folder}/checkpoint",
                                       available_now=True).awaitTermination()
    return panels.read_popularity_by_country(spark, f"{folder}/counts")


def track_latest_state(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """One row per track, merged into the track table as warehouse events arrive."""
    folder = folder or run_dir(spark, "track_latest_state")
    events = table_stream(spark, table_path(base, WAREHOUSE_EVENTS))
    start_track_state(events, f"{folder}/tracks", f"{folder}/checkpoint", available_now=True).awaitTermination()
    return read_track_state(spark, f"{folder}/tracks")
