"""Flat views of the warehouse and prediction tables, as the dashboards read them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import labels as L
from encore.functions.time import epoch_to_instant, parse_utc_text, utc_hour
from encore.session import ensure_utc

EVENTS_FLAT_COLUMNS = [
    "event_timestamp", "hour_of_day", "event_type_search_result",
    "country_CO", "country_ES", "country_MX", "country_US",
    "track_id", "user_id", "ingestion_timestamp",
]

PREDICTIONS_FLAT_COLUMNS = [
    "prediction_timestamp", "hour_of_day", "event_type_search_result",
    "country_CO", "country_ES", "country_MX", "country_US",
    "track_id", "popularity_level", "model_version",
]


def event_time(seconds):
    """The flat view's event time: epoch seconds as a UTC instant, truncated to the microsecond."""
    return epoch_to_instant(seconds)


def events_flat_view(events: DataFrame) -> DataFrame:
    """Warehouse events in the documented flat shape.

    Real event time (truncated to the microsecond), its UTC hour, a 0/1
    search flag (NULL when the event type is NULL), four exact-match country
    flags and the ingestion text read as a UTC timestamp.
    """
    ensure_utc(events.sparkSession)
    event_ts = event_time(F.col("timestamp"))
    country = F.col("country")
    return events.select(
        event_ts.alias("event_timestamp"),
        utc_hour(event_ts).alias("hour_of_day"),
        F.when(F.col("event_type").isNotNull(),
               (F.col("event_type") == L.SEARCH_RESULT).cast("int"))
        .alias("event_type_search_result"),
        *[(country == c).alias(f"country_{c}") for c in L.FLAGGED_COUNTRIES],
        F.col("track_id"),
        F.lit(None).cast("string").alias("user_id"),
        parse_utc_text(F.col("ingestion_timestamp")).alias("ingestion_timestamp"),
    )


def predictions_flat_view(predictions: DataFrame) -> DataFrame:
    """The nested prediction log in the documented flat shape.

    Country flags compare ``features.country`` with the flag names; the
    logged class becomes the Spanish popularity level (NULL for unknown).
    """
    ensure_utc(predictions.sparkSession)
    country = F.col("features.country")
    return predictions.select(
        epoch_to_instant(F.col("timestamp")).alias("prediction_timestamp"),
        F.col("features.hour_of_day").cast("bigint").alias("hour_of_day"),
        F.col("features.event_type_search_result").cast("int").alias("event_type_search_result"),
        *[(country == f"country_{c}").alias(f"country_{c}") for c in L.FLAGGED_COUNTRIES],
        F.col("track_id"),
        L.popularity_level(F.col("prediction")).alias("popularity_level"),
        F.col("model_version"),
    )


# DuckDB SQL stating the flat event view over the warehouse_events table.
EVENTS_FLAT_VIEW_SQL = """
SELECT
  CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799
       THEN make_timestamp(CAST(floor("timestamp" * 1000000) AS BIGINT)) END AS event_timestamp,
  CAST(hour(CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799
       THEN make_timestamp(CAST(floor("timestamp" * 1000000) AS BIGINT)) END) AS BIGINT) AS hour_of_day,
  CAST(CASE WHEN event_type IS NULL THEN NULL WHEN event_type = 'search_result' THEN 1 ELSE 0 END
       AS INTEGER) AS event_type_search_result,
  country = 'CO' AS country_CO,
  country = 'ES' AS country_ES,
  country = 'MX' AS country_MX,
  country = 'US' AS country_US,
  track_id,
  CAST(NULL AS VARCHAR) AS user_id,
  TRY_CAST(ingestion_timestamp AS TIMESTAMP) AS ingestion_timestamp
FROM warehouse_events
"""

# DuckDB SQL stating the flat prediction view over the prediction_log table.
PREDICTIONS_FLAT_VIEW_SQL = """
SELECT
  CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799
       THEN make_timestamp(CAST(floor("timestamp" * 1000000) AS BIGINT)) END AS prediction_timestamp,
  CAST(features.hour_of_day AS BIGINT) AS hour_of_day,
  CAST(features.event_type_search_result AS INTEGER) AS event_type_search_result,
  features.country = 'country_CO' AS country_CO,
  features.country = 'country_ES' AS country_ES,
  features.country = 'country_MX' AS country_MX,
  features.country = 'country_US' AS country_US,
  track_id,
  CASE prediction WHEN 'low' THEN 'Baja' WHEN 'medium' THEN 'Media' WHEN 'high' THEN 'Alta' END
    AS popularity_level,
  model_version
FROM prediction_log
"""
