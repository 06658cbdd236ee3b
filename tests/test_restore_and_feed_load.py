"""Restoring the warehouse from its archive, and loading it straight from responses."""

from encore.plans import feeds, ingest, loads


def same_rows(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_restore_gives_the_warehouse_rows(spark, small_dir, scratch):
    rows = ingest.warehouse_rows(spark, small_dir)
    restored = loads.archive_restore(spark, small_dir, f"{scratch}/archive", f"{scratch}/all")
    assert same_rows(restored, rows)
    rejects = spark.read.parquet(f"{scratch}/all/rejects")
    expected = ingest.message_rejects(spark, small_dir, f"{scratch}/expected").where("stage = 'warehouse'")
    assert same_rows(rejects.select("stage", "reason"), expected.select("stage", "reason"))

    # The archive is there now, so the second restore reads nothing else.
    bounds = {"window_from": "2025-06-20 12:30:00", "window_to": "2025-07-10 06:01:00"}
    part = loads.archive_restore(spark, f"{scratch}/nowhere", f"{scratch}/archive", f"{scratch}/part", **bounds)
    inside = rows.where("ingestion_timestamp >= '2025-06-20T12:30:00' and ingestion_timestamp < '2025-07-10T06:01:00'")
    assert 0 < part.count() < rows.count()
    assert same_rows(part, inside)


def test_feed_load_keeps_the_ingest_rules_and_adds_nothing_twice(spark, small_dir, scratch):
    flat = feeds.catalog_feed_flatten(spark, small_dir, f"{scratch}/flat")
    for _ in range(2):
        table = feeds.feed_to_warehouse(spark, small_dir, f"{scratch}/load")
        kept = flat.where("event_type = 'new_release' or popularity is not null").fillna({"popularity": 0})
        assert same_rows(table.drop("ingestion_timestamp"), kept)
        rejects = spark.read.schema("response_id bigint, stage string").parquet(f"{scratch}/load/rejects")
        assert rejects.count() + table.count() == flat.count()
        assert spark.read.parquet(f"{scratch}/load/messages").count() == flat.count()
