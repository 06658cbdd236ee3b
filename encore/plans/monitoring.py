"""Monitoring jobs over warehouse events, predictions and the model registry."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from encore.operators import analytics, registry, served
from encore.plans.training import METRICS_SCHEMA
from encore.sources.tables import (
    MODEL_METRICS, MODEL_VERSIONS, PREDICTION_LOG, SERVED_REQUESTS, TRIGGER_CALLS, WAREHOUSE_EVENTS,
    read_table,
)


def approx_popularity_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return analytics.approx_popularity_quantiles(read_table(spark, base, WAREHOUSE_EVENTS))


def approx_distinct_tracks_daily(spark: SparkSession, base: str) -> DataFrame:
    return analytics.approx_distinct_tracks_daily(read_table(spark, base, WAREHOUSE_EVENTS))


def heavy_hitter_tracks(spark: SparkSession, base: str) -> DataFrame:
    return analytics.heavy_hitter_tracks(read_table(spark, base, WAREHOUSE_EVENTS))


def top_tracks_daily(spark: SparkSession, base: str) -> DataFrame:
    return analytics.top_tracks_daily(read_table(spark, base, WAREHOUSE_EVENTS))


def daily_event_mix(spark: SparkSession, base: str) -> DataFrame:
    return analytics.daily_event_mix(read_table(spark, base, WAREHOUSE_EVENTS))


def daily_prediction_mix(spark: SparkSession, base: str) -> DataFrame:
    return analytics.daily_prediction_mix(read_table(spark, base, PREDICTION_LOG))


def quality_gate(spark: SparkSession, base: str) -> DataFrame:
    return registry.quality_gate(read_table(spark, base, MODEL_METRICS))


def read_metrics_or_none(spark: SparkSession, base: str) -> DataFrame | None:
    """The metrics table, or None when it does not exist (other errors raise)."""
    try:
        return read_table(spark, base, MODEL_METRICS)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def latest_accuracy(spark: SparkSession, base: str) -> DataFrame:
    return registry.latest_accuracy(read_metrics_or_none(spark, base))


def read_metrics(spark: SparkSession, base: str) -> DataFrame:
    """The metrics table, without rows where it does not exist."""
    metrics = read_metrics_or_none(spark, base)
    return spark.createDataFrame([], METRICS_SCHEMA) if metrics is None else metrics


def retrain_decision(spark: SparkSession, base: str) -> DataFrame:
    """The decisions alone; ``training.retrain_when_due`` also trains."""
    return registry.retrain_decision(read_table(spark, base, TRIGGER_CALLS), read_metrics(spark, base))


def live_model(spark: SparkSession, base: str) -> DataFrame:
    return registry.live_model(read_table(spark, base, MODEL_VERSIONS))


def live_model_timeline(spark: SparkSession, base: str) -> DataFrame:
    return registry.live_model_timeline(read_table(spark, base, MODEL_VERSIONS))


def prediction_volume_by_version(spark: SparkSession, base: str) -> DataFrame:
    return registry.prediction_volume_by_version(
        read_table(spark, base, PREDICTION_LOG), read_table(spark, base, MODEL_VERSIONS)
    )


def class_mix_by_hour(spark: SparkSession, base: str) -> DataFrame:
    return analytics.class_mix_by_hour(read_table(spark, base, PREDICTION_LOG),
                                       read_table(spark, base, WAREHOUSE_EVENTS))


def served_accuracy_daily(spark: SparkSession, base: str) -> DataFrame:
    return served.served_accuracy_daily(read_table(spark, base, SERVED_REQUESTS),
                                        read_table(spark, base, WAREHOUSE_EVENTS))


def served_vs_observed_by_country(spark: SparkSession, base: str) -> DataFrame:
    return served.served_vs_observed_by_country(read_table(spark, base, SERVED_REQUESTS),
                                                read_table(spark, base, WAREHOUSE_EVENTS))
