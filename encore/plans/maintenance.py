"""Upkeep of the tables that live ingest writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import analytics
from encore.session import run_dir
from encore.sinks.batches import BatchTable, appended, compact_appended
from encore.sinks.documents import STORED, DocumentStore
from encore.sinks.tables import path_exists
from encore.sources.tables import TOPIC_MESSAGES, WAREHOUSE_EVENTS, read_table
from encore.streaming.ingest import WAREHOUSE_DAY, WAREHOUSE_TABLE, IngestOutputs, write_ingest_batch

# Batches in which a store that does not exist yet is filled.
FIRST_BATCHES = 3


def _in_batches(rows: DataFrame, key: str, write) -> None:
    for batch in range(FIRST_BATCHES):
        write(rows.where(F.pmod(F.xxhash64(key), F.lit(FIRST_BATCHES)) == batch), batch)


def compact_storage(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Compact the warehouse table, the document store and the track table under ``folder``.

    The first two lie where live ingest into ``folder`` puts them.  Stores that
    don't exist are filled from the tables in ``base`` first.  Small files are
    merged and replaced versions left behind; each store can be read and written
    meanwhile.  One row per store: its current rows, and the data files a reader
    needs before and after.
    """
    folder = folder or run_dir(spark, "compact_storage")
    outputs, tracks = IngestOutputs.under(folder), f"{folder}/tracks"
    if not path_exists(spark, outputs.warehouse):
        _in_batches(read_table(spark, base, TOPIC_MESSAGES), "offset", lambda df, n: write_ingest_batch(df, n, outputs))
    if not path_exists(spark, tracks):
        _in_batches(read_table(spark, base, WAREHOUSE_EVENTS), "ingestion_timestamp",
                    lambda df, n: analytics.append_track_state(df, tracks, n))

    warehouse, documents = appended(spark, outputs.warehouse), DocumentStore(outputs.documents)
    stores = [
        ("warehouse", lambda: warehouse.files(WAREHOUSE_TABLE), lambda: warehouse.read(WAREHOUSE_TABLE),
         lambda: compact_appended(spark, outputs.warehouse, WAREHOUSE_DAY, WAREHOUSE_TABLE)),
        ("documents", lambda: documents.table().files(STORED), documents.read, documents.compact),
        ("tracks", BatchTable(spark, tracks).files, lambda: analytics.read_track_state(spark, tracks),
         lambda: analytics.compact_track_state(spark, tracks)),
    ]
    report = []
    for name, files, read, compact in stores:
        before = files()
        compact()
        report.append((name, read().count(), before, files()))
    return spark.createDataFrame(report, "store string, rows bigint, files_before bigint, files_after bigint")
