"""Batch tables, the offset ledger and compaction; all rows are made up for the test."""

import pathlib

import pytest
from pyspark.sql import functions as F

from encore.operators import analytics, ingest
from encore.plans.maintenance import compact_storage
from encore.sinks import batches
from encore.sinks.batches import BatchTable, append_once, appended, compact_appended
from encore.sinks.documents import DocumentStore
from encore.streaming.ingest import IngestOutputs, read_warehouse, write_ingest_batch
from tests.helpers import event_bytes, messages


def _rows(spark, offsets, day="2025-06-01"):
    return spark.createDataFrame([("t", o % 3, o, day) for o in offsets], "topic string, partition int, offset bigint, day string").withColumn(
        "day", F.to_date("day"))


def _offsets(table):
    return sorted(r["offset"] for r in table.read().collect())


def test_messages_are_appended_once_in_any_batching(spark, scratch):
    path = f"{scratch}/t"
    for batch in ([0, 5, 7, 32767, 32768], [5, 6, 7], range(8), [65536, 9, 32768]):
        append_once(_rows(spark, batch), path, "day")
    compact_appended(spark, path, "day")
    append_once(_rows(spark, [3, 10, 65536]), path, "day")
    assert _offsets(appended(spark, path)) == [*range(8), 9, 10, 32767, 32768, 65536]


def test_an_old_message_reads_no_stored_data(spark, scratch):
    """Files of the days in between are overwritten with junk, so reading any of them would fail."""
    path = f"{scratch}/t"
    for offset, day in enumerate(("2024-06-01", "2025-01-01", "2025-06-01")):
        append_once(_rows(spark, [offset], day), path, "day")
    for file in pathlib.Path(path).rglob("*.parquet"):
        file.write_bytes(b"junk")
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    added = append_once(_rows(spark, [2, 7], "2024-06-01"), path, "day")
    assert [r["offset"] for r in added.collect()] == [7]


def test_a_stop_before_the_ledger_doubles_nothing(spark, scratch, monkeypatch):
    path = f"{scratch}/t"
    append_once(_rows(spark, [1, 2]), path, "day")
    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        def stop(rows):
            raise RuntimeError("stopped")
        patched.setattr(batches, "offset_bitmaps", stop)
        append_once(_rows(spark, [2, 3, 4]), path, "day")
    assert _offsets(appended(spark, path)) == [1, 2]
    append_once(_rows(spark, [2, 3, 4]), path, "day")
    assert _offsets(appended(spark, path)) == [1, 2, 3, 4]


def test_compaction_keeps_the_content_for_readers_and_writers(spark, scratch):
    outputs = IngestOutputs.under(scratch)
    store = DocumentStore(outputs.documents)
    every = messages(spark, [event_bytes(track_id=f"t{i}") for i in range(12)] + [b"[1]"])
    for n in range(3):
        write_ingest_batch(every.where(F.col("offset") % 4 == n), n, outputs)
    store.write(store.read().where("offset = 0").withColumn("doc", F.lit("{}")).withColumn("ingestion_date", F.to_date(F.lit("2024-01-01"))))
    began = read_warehouse(spark, outputs)
    documents = {(r["offset"], r["doc"]) for r in store.read().collect()}
    for _ in range(2):
        compact_appended(spark, outputs.warehouse, "ingestion_date")
        store.compact()
    assert began.count() == read_warehouse(spark, outputs).count() == 9
    assert {(r["offset"], r["doc"]) for r in store.read().collect()} == documents and (0, "{}") in documents
    assert store.table().read().count() == len(documents) == 9
    for _ in range(2):
        write_ingest_batch(every, 3, outputs)
    assert read_warehouse(spark, outputs).exceptAll(ingest.warehouse_rows(every)).count() == 0
    assert read_warehouse(spark, outputs).count() == 12 and store.read().count() == 12


def test_changelogs_keep_their_newest_values(spark, scratch):
    from encore.sinks.tables import latest_per_key, replace_batch

    table = BatchTable(spark, f"{scratch}/c")
    for n in range(3):
        replace_batch(spark.createDataFrame([("a", n), (None, 10 * n)][: 1 + n % 2], "k string, v long"), table.path, n, [])
        table.compact(lambda rows: latest_per_key(rows, ["k"], "v"))
    assert {(r["k"], r["v"]) for r in latest_per_key(table.read(), ["k"], "v").collect()} == {("a", 2), (None, 10)}
    assert table.read().count() == 2


def test_stores_are_compacted_whole(spark, small_dir, scratch):
    first = {r["store"]: r for r in compact_storage(spark, small_dir, scratch).collect()}
    again = {r["store"]: r for r in compact_storage(spark, small_dir, scratch).collect()}
    topic = spark.read.parquet(f"{small_dir}/topic_messages.parquet")
    events = spark.read.parquet(f"{small_dir}/warehouse_events.parquet")
    want = {"warehouse": ingest.warehouse_rows(topic), "documents": ingest.message_documents(topic), "tracks": analytics.track_state(events)}
    for name, rows in want.items():
        assert first[name]["rows"] == again[name]["rows"] == rows.count()
        assert again[name]["files_after"] <= first[name]["files_after"] <= first[name]["files_before"]
    assert analytics.read_track_state(spark, f"{scratch}/tracks").exceptAll(want["tracks"]).count() == 0
