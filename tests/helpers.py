"""Builders for small made-up inputs used across the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from encore.streaming.sources import TOPIC_SCHEMA

BASE_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)

# A made-up recommendation event; tests change one field at a time.
EVENT = {
    "track_id": "t2", "track_name": "Mar", "artist": "Sol", "album": "Dos",
    "popularity": 40, "event_type": "recommendation", "country": "MX",
    "timestamp": 1704067259.5,
}


def event_bytes(**changes) -> bytes:
    doc = dict(EVENT)
    for key, value in changes.items():
        if value is ...:
            doc.pop(key, None)
        else:
            doc[key] = value
    return json.dumps(doc).encode("utf-8")


def messages(spark: SparkSession, values: list, start: datetime = BASE_TIME) -> DataFrame:
    """Topic messages with the given values at offsets 0.. one second apart."""
    rows = [
        (None, v, "events", 0, i, (start + timedelta(seconds=i)).replace(tzinfo=None), 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def warehouse(spark: SparkSession, rows: list[dict]) -> DataFrame:
    schema = ("track_id string, track_name string, artist string, album string, "
              "popularity bigint, event_type string, country string, timestamp double, "
              "ingestion_timestamp string")
    cols = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)
