"""Collapse events that were ingested more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.time import parse_utc_text
from encore.session import ensure_utc

EVENT_COLUMNS = ["track_id", "track_name", "artist", "album", "popularity", "event_type", "country", "timestamp"]


def clean_events(events: DataFrame) -> DataFrame:
    """One row per event with its earliest ingestion time and the number of ``copies``.

    Rows that agree in all event columns are one event, however far apart they
    were ingested.  Rows without an event time (0.0) must also agree in their
    ingestion time, since nothing else tells such events apart.  Ingestion
    texts that are no time count as later than all others.
    """
    ensure_utc(events.sparkSession)
    stored = F.col("ingestion_timestamp")
    ingested = parse_utc_text(stored)
    untimed = F.when(F.col("timestamp") == 0, stored).alias("_untimed")
    first = F.min(F.struct(ingested.isNull().alias("unreadable"), ingested.alias("at"), stored.alias("text")))
    return events.groupBy(*EVENT_COLUMNS, untimed).agg(
        first.alias("_first"), F.count(F.lit(1)).alias("copies")
    ).select(*EVENT_COLUMNS, F.col("_first.text").alias("ingestion_timestamp"), "copies")


# DuckDB SQL: events with their earliest ingestion time and number of copies.
CLEAN_EVENTS_SQL = """
SELECT track_id, track_name, artist, album, popularity, event_type, country, "timestamp",
       first(ingestion_timestamp ORDER BY TRY_CAST(ingestion_timestamp AS TIMESTAMP) NULLS LAST,
             ingestion_timestamp) AS ingestion_timestamp,
       count(*) AS copies
FROM warehouse_events
GROUP BY track_id, track_name, artist, album, popularity, event_type, country, "timestamp",
         CASE WHEN "timestamp" = 0 THEN ingestion_timestamp END
"""
