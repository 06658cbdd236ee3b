"""Scoring jobs: request validation, batch scoring with the live model, online evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import labels as L
from encore.operators import registry, requests as RQ
from encore.operators.asof import latest_at_or_before
from encore.operators.evaluation import classification_report
from encore.operators.forest import PopularityModel, serving_encoding
from encore.sinks.documents import DocumentStore
from encore.sinks.tables import append_absent, stored_near
from encore.sources.tables import PREDICTION_LOG, SCORE_REQUESTS, WAREHOUSE_EVENTS, read_table


def request_features(spark: SparkSession, base: str) -> DataFrame:
    return RQ.request_features(read_table(spark, base, SCORE_REQUESTS)).drop("received_at")


def request_rejects(spark: SparkSession, base: str) -> DataFrame:
    return RQ.request_rejects(read_table(spark, base, SCORE_REQUESTS))


def live_model_row(versions: DataFrame):
    """The live registration (model_version, path), or None when nothing is promoted."""
    rows = registry.live_model(versions).collect()
    return rows[0] if rows else None


def score_requests(requests: DataFrame, model: PopularityModel, model_version: str) -> DataFrame:
    """Valid requests scored with ``model`` as prediction-log rows."""
    decoded = RQ.request_features(requests).withColumn("_features", RQ.features_struct())
    keep = ["request_id", "track_id", "received_at", "_features"]
    scored = model.predict(serving_encoding(decoded, model.features, keep))
    return RQ.prediction_records(scored, model_version)


def batch_request_scoring(spark: SparkSession, requests: DataFrame, versions: DataFrame,
                          log_path: str | None = None, rejects_path: str | None = None,
                          documents_path: str | None = None) -> DataFrame:
    """Score all valid requests with the live model.

    With ``log_path``, predictions for requests not yet logged are appended
    (a rerun adds nothing) and the log is returned; invalid requests go to
    ``rejects_path`` with their reason, and new predictions are also stored
    as documents under ``documents_path``.
    """
    live = live_model_row(versions)
    if live is None:
        raise ValueError("no promoted model version; nothing can score")
    model = PopularityModel.load(spark, live["path"])
    scored = score_requests(requests, model, live["model_version"])
    if rejects_path:
        append_absent(RQ.request_rejects(requests), rejects_path, ["request_id"],
                      range_column="request_id")
    if log_path is None:
        return scored
    log_predictions(scored, log_path, documents_path)
    return spark.read.parquet(log_path)


def log_predictions(scored: DataFrame, log_path: str, documents_path: str | None = None,
                    batch_id: int | None = None) -> None:
    """Log predictions once per request, and store the logged ones as documents.

    Documents come from the log and not from what is new to it, so a retry
    after a stop between the two writes stores those that are missing.
    """
    append_absent(scored, log_path, ["request_id"], range_column="request_id")
    if documents_path:
        logged = stored_near(scored, log_path, ["request_id"]).join(scored.select("request_id"), "request_id", "left_semi")
        DocumentStore(documents_path).write(prediction_documents(logged), batch_id)


def prediction_documents(predictions: DataFrame) -> DataFrame:
    """Prediction-log rows as documents keyed by request id."""
    return predictions.select(
        F.lit("predictions").alias("topic"), F.lit(0).alias("partition"),
        F.col("request_id").alias("offset"), F.to_json(F.struct("*")).alias("doc"),
        F.to_date(F.timestamp_seconds(F.col("timestamp"))).alias("ingestion_date"))


def online_classification_report(predictions: DataFrame, events: DataFrame) -> DataFrame:
    """Served predictions scored against the popularity later observed, per version.

    Each prediction with a track and a named class is matched, by an as-of
    lookup keyed on track, to the latest recommendation or search event of
    that track at or before the prediction time (ties: larger popularity).
    """
    named = list(L.CLASS_NAMES.values())
    probes = predictions.where(
        F.col("track_id").isNotNull() & F.col("prediction").isin(*named)
    ).select("track_id", "timestamp", "prediction", "model_version")
    observed = events.where(
        F.col("track_id").isNotNull() & F.col("event_type").isin(*L.POPULARITY_EVENT_TYPES)
        & F.col("timestamp").isNotNull()
    ).select("track_id", "timestamp", "popularity")
    matched = latest_at_or_before(probes, observed, "track_id", "timestamp", "timestamp",
                                  "popularity")
    actual = L.class_name(L.popularity_label(F.col("asof.v")))
    observed = matched.where(F.col("asof").isNotNull()).withColumn("actual", actual)
    return classification_report(observed, "actual", "prediction", ["model_version"])


def online_classification_report_job(spark: SparkSession, base: str) -> DataFrame:
    return online_classification_report(read_table(spark, base, PREDICTION_LOG),
                                        read_table(spark, base, WAREHOUSE_EVENTS))
