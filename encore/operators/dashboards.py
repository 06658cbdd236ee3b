"""Dashboard panels and validation views over the flat views and metrics.

Panels aggregate into a handful of rows, so their final sort is cheap; the
"latest N" views are top-k limits that Spark plans as
``TakeOrderedAndProject`` (each task keeps only its best N rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import labels as L
from encore.functions.time import epoch_to_instant, minute_of, parse_utc_text
from encore.operators.views import (
    EVENTS_FLAT_VIEW_SQL, PREDICTIONS_FLAT_VIEW_SQL, events_flat_view, predictions_flat_view,
)

PANEL_WINDOW = "INTERVAL 1 HOUR"


def events_per_minute(flat_events: DataFrame, as_of=None) -> DataFrame:
    """Events per minute over the hour before ``as_of``, newest minute first.

    Rows with ``event_timestamp >= as_of - 1 hour`` count, with no upper
    bound.  When ``as_of`` is not given it is the latest event time in the
    input, found in a pass of its own over that one column, so a task sends
    one row per minute of the last hour to the shuffle, and nothing else.
    """
    ts = F.col("event_timestamp")
    latest = flat_events.agg(F.max(ts)).scalar() if as_of is None else F.lit(as_of).cast("timestamp")
    return (
        flat_events.where(ts >= latest - F.expr(PANEL_WINDOW))
        .groupBy(minute_of(ts).alias("minute"))
        .agg(F.count(F.lit(1)).alias("event_count"))
        .orderBy(F.col("minute").desc())
    )


def latest_event_time(events: DataFrame):
    """The latest representable event time of a warehouse table (one column read)."""
    return events.agg(F.max(epoch_to_instant(F.col("timestamp")))).first()[0]


def events_per_minute_for_table(events: DataFrame, as_of=None) -> DataFrame:
    """The per-minute panel over a warehouse table, reading only recent row groups.

    ``as_of`` defaults to the latest event time (one column, one scalar).
    A coarse predicate on the stored ``timestamp`` column, a second wider
    than the exact cut, is pushed into the Parquet scan so row groups
    wholly before the window are skipped; the exact cut is applied on the
    flat view.
    """
    if as_of is None:
        as_of = latest_event_time(events)
        if as_of is None:
            return events_per_minute(events_flat_view(events.limit(0)), "1970-01-01")
    start = events.sparkSession.range(1).select(
        F.unix_micros(F.lit(as_of).cast("timestamp") - F.expr(PANEL_WINDOW))).first()[0]
    recent = events.where(F.col("timestamp") >= F.lit(start / 1_000_000.0 - 1.0))
    return events_per_minute(events_flat_view(recent), as_of)


def popularity_distribution(predictions: DataFrame) -> DataFrame:
    """Predictions per popularity level (NULL its own group), largest first."""
    flat = predictions_flat_view(predictions)
    return (
        flat.groupBy("popularity_level")
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.col("total").desc(), F.col("popularity_level").asc_nulls_last())
    )


def with_country_name(flat_predictions: DataFrame) -> DataFrame:
    flags = {flag: F.col(flag) for flag, _ in L.COUNTRY_FLAG_NAMES}
    return flat_predictions.withColumn("country", L.country_name(flags))


def popularity_by_country_counts(flat_predictions: DataFrame) -> DataFrame:
    """Unordered counts per decoded country and popularity level."""
    return (
        with_country_name(flat_predictions)
        .groupBy("country", "popularity_level")
        .agg(F.count(F.lit(1)).alias("total"))
    )


def popularity_by_country(predictions: DataFrame) -> DataFrame:
    """Predictions per decoded country name and level, largest first."""
    return popularity_by_country_counts(predictions_flat_view(predictions)).orderBy(
        F.col("total").desc(), "country", F.col("popularity_level").asc_nulls_last()
    )


def latest_events(events: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most recently ingested warehouse events, as stored.

    Order: ingestion time latest first (unparsable last), then event time
    descending, then track id ascending with NULLs last.
    """
    return events.orderBy(
        parse_utc_text(F.col("ingestion_timestamp")).desc_nulls_last(),
        F.col("timestamp").desc(),
        F.col("track_id").asc_nulls_last(),
    ).limit(n)


def latest_predictions(predictions: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most recent predictions in the flat shape."""
    return predictions_flat_view(predictions).orderBy(
        F.col("prediction_timestamp").desc_nulls_last(), F.col("track_id").asc_nulls_last()
    ).limit(n)


def metrics_history(metrics: DataFrame, n: int = 20) -> DataFrame:
    """The last ``n`` evaluation runs: run time, accuracy, macro F1, version."""
    return (
        metrics.orderBy(F.col("run_time").desc_nulls_last(), F.col("run_id").desc())
        .limit(n)
        .select("run_time", "accuracy", "f1_score", "model_version")
    )


# DuckDB SQL: events per minute over the hour before the latest event time.
EVENTS_PER_MINUTE_SQL = f"""
WITH flat AS ({EVENTS_FLAT_VIEW_SQL}),
bound AS (SELECT max(event_timestamp) - INTERVAL 1 HOUR AS cutoff FROM flat)
SELECT date_trunc('minute', event_timestamp) AS minute, count(*) AS event_count
FROM flat, bound
WHERE event_timestamp >= cutoff
GROUP BY 1
ORDER BY 1 DESC
"""

# DuckDB SQL: predictions per popularity level, largest first.
POPULARITY_DISTRIBUTION_SQL = f"""
SELECT popularity_level, count(*) AS total
FROM ({PREDICTIONS_FLAT_VIEW_SQL})
GROUP BY 1
ORDER BY total DESC
"""

# DuckDB SQL: predictions per decoded country and popularity level, largest first.
POPULARITY_BY_COUNTRY_SQL = f"""
SELECT
  CASE WHEN country_CO THEN 'Colombia' WHEN country_ES THEN 'España'
       WHEN country_MX THEN 'México' WHEN country_US THEN 'Estados Unidos'
       ELSE 'Otros' END AS country,
  popularity_level,
  count(*) AS total
FROM ({PREDICTIONS_FLAT_VIEW_SQL})
GROUP BY 1, 2
ORDER BY total DESC
"""

# DuckDB SQL: the last 20 evaluation runs.
METRICS_HISTORY_SQL = """
SELECT CAST(run_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS run_time, accuracy, f1_score,
       model_version
FROM model_metrics
ORDER BY run_time DESC NULLS LAST, run_id DESC
LIMIT 20
"""
