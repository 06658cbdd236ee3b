"""Running dashboard panels over the prediction log as it grows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators.dashboards import popularity_by_country_counts
from encore.operators.views import predictions_flat_view
from encore.sinks.batches import BatchTable
from encore.sinks.tables import latest_per_key, replace_batch

PANEL_KEY = ["country", "popularity_level"]


def start_popularity_by_country(predictions: DataFrame, changelog: str, checkpoint: str,
                                trigger: str | None = "60 seconds", available_now: bool = False):
    """Keep predictions per country and level current as predictions stream in."""
    counts = popularity_by_country_counts(predictions_flat_view(predictions))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: replace_batch(df, changelog, bid, []))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def read_popularity_by_country(spark: SparkSession, changelog: str) -> DataFrame:
    """The panel's current counts from its changelog (NULL levels kept as a group)."""
    changes = BatchTable(spark, changelog).read()
    return latest_per_key(changes, PANEL_KEY, "total").select("country", "popularity_level",
                                                             "total")


def compact_popularity_by_country(spark: SparkSession, changelog: str) -> None:
    """Leave only the newest count per country and level for readers of the changelog."""
    BatchTable(spark, changelog).compact(lambda changes: latest_per_key(changes, PANEL_KEY, "total"))
