"""Dashboard panels and validation views over the warehouse, predictions and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import dashboards, views
from encore.sources.tables import (
    MODEL_METRICS, PREDICTION_LOG, WAREHOUSE_EVENTS, read_table,
)


def events_flat_view(spark: SparkSession, base: str) -> DataFrame:
    return views.events_flat_view(read_table(spark, base, WAREHOUSE_EVENTS))


def predictions_flat_view(spark: SparkSession, base: str) -> DataFrame:
    return views.predictions_flat_view(read_table(spark, base, PREDICTION_LOG))


def events_per_minute(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return dashboards.events_per_minute_for_table(read_table(spark, base, WAREHOUSE_EVENTS), as_of)


def popularity_distribution(spark: SparkSession, base: str) -> DataFrame:
    return dashboards.popularity_distribution(read_table(spark, base, PREDICTION_LOG))


def popularity_by_country(spark: SparkSession, base: str) -> DataFrame:
    return dashboards.popularity_by_country(read_table(spark, base, PREDICTION_LOG))


def latest_events(spark: SparkSession, base: str) -> DataFrame:
    return dashboards.latest_events(read_table(spark, base, WAREHOUSE_EVENTS))


def latest_predictions(spark: SparkSession, base: str) -> DataFrame:
    return dashboards.latest_predictions(read_table(spark, base, PREDICTION_LOG))


def metrics_history(spark: SparkSession, base: str) -> DataFrame:
    return dashboards.metrics_history(read_table(spark, base, MODEL_METRICS))
