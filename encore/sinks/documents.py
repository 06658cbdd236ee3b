"""The document store: one JSON document per message, keyed by topic, partition, offset.

The default store is a Parquet table of document versions, partitioned by
ingestion day.  Writing a batch again adds a version only where a document's
content differs; readers see the newest version of each key, and compaction
leaves only that.  With the
MongoDB Spark connector on the classpath, ``fmt="mongodb"`` writes through it
as keyed replace-upserts instead.  When a write fails, the batch's documents
are parked beside the store, and the next successful write stores them too.
If parking fails as well, the batch fails, so that its caller retries it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.sinks.batches import BATCH, BatchTable
from encore.sinks.tables import path_exists, within

log = logging.getLogger(__name__)

DOCUMENT_KEY = ["topic", "partition", "offset"]
DAY_COLUMN = "ingestion_date"
STORED = ("topic string, partition int, offset bigint, doc string, version bigint, "
          "ingestion_date date, batch_id bigint")


class DocumentStore:
    """Keyed document writes with a retry folder for failed batches."""

    def __init__(self, path: str, fmt: str = "parquet", options: dict | None = None,
                 retry_path: str | None = None):
        self.path = path
        self.fmt = fmt
        self.options = dict(options or {})
        self.retry_path = retry_path or f"{path.rstrip('/')}_retry"

    def _write(self, docs: DataFrame) -> None:
        if self.fmt != "parquet":
            (docs.drop("version").write.format(self.fmt).mode("append").options(**self.options)
             .option("operationType", "replace").option("upsertDocument", "true")
             .option("idFieldList", ",".join(DOCUMENT_KEY)).save(self.path))
            return
        table = self.table()
        known = table.read(STORED)
        if known is not None:
            stored = newest(within(known.drop(BATCH), docs, [DAY_COLUMN, "offset"])).select(
                *DOCUMENT_KEY, F.col("doc").alias("_stored"), F.col("version").alias("_since"))
            docs = docs.join(stored, DOCUMENT_KEY, "left").where(
                "_since is null or (_since < version and not _stored <=> doc)").drop("_stored", "_since")
        table.write(docs, self.next_version(), DAY_COLUMN)

    def table(self) -> BatchTable:
        return BatchTable(_spark(), self.path)

    def parked(self) -> BatchTable:
        return BatchTable(_spark(), f"{self.retry_path}/parked")

    def next_version(self) -> int:
        """A number above those of all writes so far, stored or parked."""
        return max(self.table().next_batch(), self.parked().next_batch())

    def write(self, docs: DataFrame, batch_id: int | None = None) -> bool:
        """Store documents (columns: key, ``doc``, ``ingestion_date``); False when they were parked."""
        version = self.next_version()
        docs = docs.withColumn("version", F.lit(version).cast("bigint"))
        try:
            self._write(docs)
        except Exception as err:  # a store outage must not stop ingest
            log.error("document write failed for batch %s, parking it: %s", batch_id, err)
            self.parked().write(docs, self.next_version())
            return False
        self.retry_pending()
        return True

    def pending(self) -> DataFrame | None:
        """Parked documents that have not been stored since; None when nothing was ever parked."""
        parked = self.parked().read(STORED)
        if parked is not None and path_exists(_spark(), f"{self.retry_path}/stored"):
            parked = parked.join(_spark().read.parquet(f"{self.retry_path}/stored"), BATCH, "left_anti")
        return parked

    def retry_pending(self) -> None:
        """Store parked documents, unless a newer version is there, and note their batches as done."""
        parked = self.pending()
        if parked is None or parked.isEmpty():
            return
        try:
            self._write(newest(parked).drop(BATCH))
        except Exception as err:
            log.error("retry of parked documents failed: %s", err)
            return
        parked.select(BATCH).distinct().write.mode("append").parquet(f"{self.retry_path}/stored")

    def compact(self) -> None:
        """Merge small files and leave replaced versions behind; readers and writers may go on meanwhile."""
        self.table().compact(newest, DAY_COLUMN, STORED)

    def read(self) -> DataFrame:
        return newest(self.table().read(STORED)).select(*DOCUMENT_KEY, "doc")


def newest(versions: DataFrame) -> DataFrame:
    """The latest version of each document."""
    rest = [c for c in versions.columns if c not in DOCUMENT_KEY]
    return versions.groupBy(*DOCUMENT_KEY).agg(F.max_by(F.struct(*rest), "version").alias("_")).select(*DOCUMENT_KEY, "_.*")


def _spark():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()


def with_day(docs: DataFrame, message_time: str = "message_time") -> DataFrame:
    """Add the ingestion day used to partition the store."""
    return docs.withColumn(DAY_COLUMN, F.to_date(F.col(message_time)))
