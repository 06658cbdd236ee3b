"""Streaming sources: the event topic and append-only tables.

``topic_stream`` reads the live topic through Spark's Kafka source.
``table_stream`` reads an append-only Parquet table as a stream of new
files with the table's fixed schema; it stands in for a broker when the
topic has been landed as files, and is how the prediction log and the
request table are followed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.session import ensure_utc
from encore.sinks.tables import is_directory

TOPIC_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int")


def topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None,
                 options: dict | None = None) -> DataFrame:
    """The event topic as a stream (needs the Kafka connector on the classpath)."""
    ensure_utc(spark)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def topic_history(spark: SparkSession, bootstrap_servers: str, topic: str,
                  options: dict | None = None) -> DataFrame:
    """The topic's whole history as one bounded batch, committing no position."""
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("endingOffsets", "latest"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An append-only Parquet table (a folder, or one file) as a stream of new files."""
    ensure_utc(spark)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.load(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).load(parent)
