"""Batch readers for the tables this library works on.

Each table is a Parquet dataset named ``<name>.parquet`` under one folder.
Reads go through ``spark.read.parquet`` so Catalyst prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.session import ensure_utc, table_path

FEED_RESPONSES = "feed_responses"
TOPIC_MESSAGES = "topic_messages"
WAREHOUSE_EVENTS = "warehouse_events"
PREDICTION_LOG = "prediction_log"
SCORE_REQUESTS = "score_requests"
SERVED_REQUESTS = "served_requests"
MODEL_METRICS = "model_metrics"
MODEL_VERSIONS = "model_versions"
TRIGGER_CALLS = "trigger_calls"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base``."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(base, name))
