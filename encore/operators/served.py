"""Served predictions beside the popularity that the warehouse observed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions import labels as L
from encore.functions.time import epoch_to_instant
from encore.operators.asof import latest_at_or_before
from encore.operators.registry import RETRAIN_BELOW
from encore.session import ensure_utc

CLASSES = list(L.CLASS_NAMES.values())
MICROS_PER_HOUR = 3_600_000_000.0


def _with_popularity(events: DataFrame) -> DataFrame:
    """Events whose type carries a popularity."""
    return events.where(F.col("event_type").isin(L.POPULARITY_EVENT_TYPES))


def served_accuracy_daily(served: DataFrame, events: DataFrame, retrain_below: float = RETRAIN_BELOW) -> DataFrame:
    """Per UTC day and model version, how often predictions match what their tracks show next.

    A prediction's outcome is the popularity of the first event of its track
    after the request.  That is an as-of lookup with time running backwards:
    both times are negated, and a request looks from one microsecond later.
    """
    ensure_utc(served.sparkSession)
    asked = served.where(F.col("track_id").isNotNull() & F.col("prediction").isin(CLASSES)).select(
        "track_id", F.to_date("received_at").alias("day"), "model_version", "prediction",
        (-(F.unix_micros("received_at") + 1)).cast("double").alias("back"))
    happened = F.unix_micros(epoch_to_instant(F.col("timestamp")))
    shown = _with_popularity(events).select(
        "track_id", "popularity", (-happened).cast("double").alias("back")
    ).where("track_id is not null and popularity is not null and back is not null")
    matched = latest_at_or_before(asked, shown, "track_id", "back", "back", "popularity", MICROS_PER_HOUR)
    outcome = L.popularity_label(F.col("asof.v"))
    right = F.col("asof").isNotNull() & (L.class_name(outcome) == F.col("prediction"))
    daily = matched.groupBy("day", "model_version").agg(
        F.count(F.lit(1)).alias("served"), F.count("asof").alias("observed"), F.count_if(right).alias("correct"))
    return daily.withColumn(
        "accuracy", F.when(F.col("observed") > 0, F.col("correct") / F.col("observed"))
    ).withColumn("retrain", F.coalesce(F.col("accuracy") < retrain_below, F.lit(False)))


def country_of_code(code: Column) -> Column:
    """The dashboard name of a country code."""
    return L.country_name({flag: code == flag.removeprefix("country_") for flag, _ in L.COUNTRY_FLAG_NAMES})


def _class_shares(rows: DataFrame, groups: list[str], side: str) -> DataFrame:
    """Rows per group and the share of each class in column ``class``."""
    total = F.count(F.lit(1))
    return rows.groupBy(*groups).agg(
        total.alias(side), *[(F.count_if(F.col("class") == c) / total).alias(f"{side}_{c}") for c in CLASSES])


def served_vs_observed_by_country(served: DataFrame, events: DataFrame) -> DataFrame:
    """Served class shares per country and model version beside those observed there."""
    country = country_of_code(F.col("country")).alias("country")
    answers = served.where(F.col("prediction").isin(CLASSES)).select(
        country, "model_version", F.col("prediction").alias("class"))
    shown = _with_popularity(events).select(
        country, L.class_name(L.popularity_label(F.col("popularity"))).alias("class"))
    joined = _class_shares(answers, ["country", "model_version"], "served").join(
        _class_shares(shown, ["country"], "observed"), "country", "left")
    return joined.withColumn("observed", F.coalesce("observed", F.lit(0).cast("bigint")))


# DuckDB SQL: daily accuracy of served predictions against the track's next popularity.
SERVED_ACCURACY_DAILY_SQL = """
WITH asked AS (
  SELECT *, epoch_us(received_at) AS t FROM served_requests
  WHERE track_id IS NOT NULL AND prediction IN ('low', 'medium', 'high')),
shown AS (
  SELECT track_id, CAST(floor("timestamp" * 1000000) AS BIGINT) AS t, max(popularity) AS popularity
  FROM warehouse_events
  WHERE event_type IN ('recommendation', 'search_result') AND track_id IS NOT NULL GROUP BY 1, 2),
matched AS (
  SELECT a.*, s.popularity, CASE WHEN s.popularity < 40 THEN 'low' WHEN s.popularity < 70 THEN 'medium'
         WHEN s.popularity IS NOT NULL THEN 'high' END AS outcome
  FROM asked a ASOF LEFT JOIN shown s ON a.track_id = s.track_id AND a.t < s.t)
SELECT CAST(make_timestamp(t) AS DATE) AS day, model_version, count(*) AS served,
       count(outcome) AS observed, count(*) FILTER (outcome = prediction) AS correct,
       CASE WHEN count(outcome) > 0
            THEN count(*) FILTER (outcome = prediction) / CAST(count(outcome) AS DOUBLE) END AS accuracy,
       coalesce(count(*) FILTER (outcome = prediction) / CAST(nullif(count(outcome), 0) AS DOUBLE) < 0.75,
                false) AS retrain
FROM matched GROUP BY 1, 2
"""

_COUNTRY_SQL = """CASE country WHEN 'CO' THEN 'Colombia' WHEN 'ES' THEN 'España' WHEN 'MX' THEN 'México'
  WHEN 'US' THEN 'Estados Unidos' ELSE 'Otros' END"""

# DuckDB SQL: class shares served and observed per country.
SERVED_VS_OBSERVED_BY_COUNTRY_SQL = f"""
WITH s AS (
  SELECT {_COUNTRY_SQL} AS country, model_version, count(*) AS served,
         avg(CAST(prediction = 'low' AS INT)) AS served_low,
         avg(CAST(prediction = 'medium' AS INT)) AS served_medium,
         avg(CAST(prediction = 'high' AS INT)) AS served_high
  FROM served_requests WHERE prediction IN ('low', 'medium', 'high') GROUP BY 1, 2),
o AS (
  SELECT {_COUNTRY_SQL} AS country, count(*) AS observed,
         avg(CAST(popularity < 40 AS INT)) AS observed_low,
         avg(CAST(popularity >= 40 AND popularity < 70 AS INT)) AS observed_medium,
         avg(CAST(popularity >= 70 AS INT)) AS observed_high
  FROM warehouse_events WHERE event_type IN ('recommendation', 'search_result') GROUP BY 1)
SELECT s.*, coalesce(observed, 0) AS observed, observed_low, observed_medium, observed_high
FROM s LEFT JOIN o ON s.country = o.country
"""
