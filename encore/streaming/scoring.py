"""Continuous scoring: each micro-batch of requests is scored by the model live then.

The live model is looked up in the versions table at the start of every
micro-batch, so a promotion takes effect from the next batch.  Predictions
are appended keyed on request_id, so a retried batch or a restart never
scores a request twice; invalid requests go to a quarantine table.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from encore.operators import requests as RQ
from encore.operators.forest import PopularityModel
from encore.plans.scoring import live_model_row, log_predictions, score_requests
from encore.sinks.tables import append_absent

log = logging.getLogger(__name__)


class ModelCache:
    """Loads a model once per version and reuses it while that version stays live."""

    def __init__(self):
        self._version = None
        self._model = None

    def get(self, spark: SparkSession, version: str, path: str) -> PopularityModel:
        if version != self._version:
            self._model = PopularityModel.load(spark, path)
            self._version = version
        return self._model


def write_scoring_batch(batch: DataFrame, batch_id: int, versions_path: str, log_path: str,
                        rejects_path: str, documents_path: str | None, cache: ModelCache) -> None:
    spark = batch.sparkSession
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append_absent(RQ.request_rejects(batch), rejects_path, ["request_id"],
                      range_column="request_id")
        live = live_model_row(spark.read.parquet(versions_path))
        if live is None:
            raise RuntimeError("no promoted model version; requests cannot be scored")
        model = cache.get(spark, live["model_version"], live["path"])
        log_predictions(score_requests(batch, model, live["model_version"]), log_path, documents_path, batch_id)
    finally:
        batch.unpersist()


def start_stream_scoring(requests: DataFrame, versions_path: str, log_path: str,
                         rejects_path: str, checkpoint: str, documents_path: str | None = None,
                         trigger: str | None = "5 seconds", available_now: bool = False):
    cache = ModelCache()
    writer = (requests.writeStream
              .foreachBatch(lambda df, bid: write_scoring_batch(
                  df, bid, versions_path, log_path, rejects_path, documents_path, cache))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()
