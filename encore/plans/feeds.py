"""Jobs over landed catalog API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.time import utc_day
from encore.operators import catalog, feeds, ingest
from encore.session import run_dir
from encore.sinks.tables import append_absent, publish_messages
from encore.sources.tables import FEED_RESPONSES, read_table


def _responses(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, FEED_RESPONSES)


def successful_responses(spark: SparkSession, base: str) -> DataFrame:
    return feeds.successful_responses(_responses(spark, base))


def flatten_new_releases(spark: SparkSession, base: str) -> DataFrame:
    return feeds.flatten_new_releases(_responses(spark, base))


def flatten_recommendations(spark: SparkSession, base: str) -> DataFrame:
    return feeds.flatten_recommendations(_responses(spark, base))


def flatten_search(spark: SparkSession, base: str) -> DataFrame:
    return feeds.flatten_search(_responses(spark, base))


def catalog_feed_flatten(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Flat events of all feeds, stored and published as messages under ``folder``.

    Without ``folder`` a fresh one is used.  Returns the stored events.
    """
    folder = folder or run_dir(spark, "catalog_feed_flatten")
    events = feeds.catalog_feed_flatten(_responses(spark, base))
    events.write.parquet(f"{folder}/events")
    events = spark.read.schema(events.schema).parquet(f"{folder}/events")
    publish_messages(feeds.event_messages(events), f"{folder}/messages")
    return events


def feed_health(spark: SparkSession, base: str) -> DataFrame:
    return feeds.feed_health(_responses(spark, base))


def feed_event_messages(spark: SparkSession, base: str) -> DataFrame:
    """The flattened feed events as keyless JSON messages, ready to publish."""
    return feeds.event_messages(feeds.catalog_feed_flatten(_responses(spark, base)))


def publish_feed_events(spark: SparkSession, base: str, target: str, fmt: str = "parquet",
                        options: dict | None = None) -> int:
    """Flatten the landed responses and publish one message per event; returns the count."""
    messages = feed_event_messages(spark, base).cache()
    try:
        publish_messages(messages, target, fmt, options)
        return messages.count()
    finally:
        messages.unpersist()


def track_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Name, artists and popularity of every track that a response mentioned."""
    return catalog.track_catalog(_responses(spark, base))


EVENT_KEY = ["response_id", "position"]
EVENT_DAY = "event_day"


def feed_to_warehouse(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Load landed responses straight into the warehouse table under ``folder``; returns the table.

    Each event is published as a message, and that message passes the rules
    of live ingest.  Rejected events are recorded with stage and reason.
    Without ``folder`` a fresh one is used; loading again into the same folder
    adds nothing.  The table is partitioned by the day of the event, which a
    later load of the same response shares.
    """
    folder = folder or run_dir(spark, "feed_to_warehouse")
    batch = run_dir(spark, "feed_messages")
    keyed = feeds.event_messages(feeds.catalog_feed_flatten(_responses(spark, base)), (*EVENT_KEY, "timestamp"))
    keyed = keyed.select(
        F.lit("catalog_feed").alias("topic"), F.col("position").alias("partition"),
        F.col("response_id").alias("offset"), utc_day(F.col("timestamp")).alias(f"_{EVENT_DAY}"),
        F.current_timestamp().alias("timestamp"), "key", "value")
    keyed.write.parquet(f"{batch}/messages")
    keyed = spark.read.schema(keyed.schema).parquet(f"{batch}/messages")
    outcomes = ingest.ingest_outcomes(keyed).select(
        F.col("offset").alias("response_id"), F.col("partition").alias("position"),
        *ingest.WAREHOUSE_COLUMNS, "stage", "reason", F.col(f"_{EVENT_DAY}").alias(EVENT_DAY))
    outcomes.write.parquet(f"{batch}/outcomes")
    outcomes = spark.read.schema(outcomes.schema).parquet(f"{batch}/outcomes")

    sent = keyed.select(F.col("offset").alias("response_id"), F.col("partition").alias("position"),
                           F.col(f"_{EVENT_DAY}").alias(EVENT_DAY), "key", "value")
    append_absent(sent, f"{folder}/messages", EVENT_KEY, EVENT_DAY, "response_id")
    rejected = outcomes.where("stage is not null").select(*EVENT_KEY, "stage", "reason", EVENT_DAY)
    append_absent(rejected, f"{folder}/rejects", EVENT_KEY, EVENT_DAY, "response_id")
    rows = outcomes.where("stage is null").drop("stage", "reason")
    append_absent(rows, f"{folder}/warehouse", EVENT_KEY, EVENT_DAY, "response_id")
    return spark.read.schema(rows.schema).parquet(f"{folder}/warehouse").drop(EVENT_DAY)
