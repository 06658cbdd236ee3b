"""Ingest jobs leave their outputs behind; selections and lags match plain Python."""

import json
from datetime import timedelta

from encore.operators import ingest
from encore.plans import feeds, ingest as jobs
from encore.session import table_path
from tests.helpers import BASE_TIME, event_bytes, messages


def test_lag_quantiles_leave_out_times_that_are_no_instant(spark):
    start = BASE_TIME.timestamp()
    values = [event_bytes(timestamp=start + i - lag) for i, lag in enumerate(range(1, 101))]
    values += [event_bytes(timestamp="nan"), event_bytes(timestamp="inf"), event_bytes(timestamp=...)]
    row, = ingest.event_lag_quantiles(messages(spark, values)).collect()
    assert row["messages"] == 100
    assert abs(row["p50"] - 50) <= 1 and abs(row["p95"] - 95) <= 1 and abs(row["p99"] - 99) <= 1


def test_bounded_read_takes_the_first_messages_over_hours(spark):
    early = messages(spark, [b"e"] * 6)
    late = messages(spark, [b"l"] * 6, BASE_TIME + timedelta(hours=5))
    both = late.unionByName(early)
    first = [(bytes(r["value"]), r["offset"]) for r in ingest.bounded_replay_read(both, max_records=8).collect()]
    assert first == [(b"e", i) for i in range(6)] + [(b"l", 0), (b"l", 1)]
    since = ingest.bounded_replay_read(both, "2024-01-01 00:00:04", 3).collect()
    assert [(bytes(r["value"]), r["offset"]) for r in since] == [(b"e", 4), (b"e", 5), (b"l", 0)]
    assert ingest.bounded_replay_read(both, max_records=50).count() == 12
    assert ingest.bounded_replay_read(both.limit(0), max_records=5).count() == 0


def test_rejects_and_archive_are_written(spark, scratch):
    values = [event_bytes(), b"{", None, event_bytes(popularity="x"), event_bytes(track_id="t9")]
    messages(spark, values).write.parquet(table_path(scratch, "topic_messages"))
    rejects = jobs.message_rejects(spark, scratch, f"{scratch}/out")
    assert {r["offset"] for r in rejects.collect()} == {1, 2, 3}
    assert spark.read.parquet(f"{scratch}/out/rejects").count() == 3
    lines = jobs.raw_archive(spark, scratch, f"{scratch}/out")
    written = spark.read.text(f"{scratch}/out/archive")
    key = lambda rows: sorted(json.loads(r[0])["track_id"] for r in rows)
    assert key(lines.select("line").collect()) == key(written.select("value").collect()) == ["t2", "t2", "t9"]


def test_flattened_feeds_are_published(spark, small_dir, scratch):
    events = feeds.catalog_feed_flatten(spark, small_dir, f"{scratch}/feeds")
    sent = [json.loads(r["value"]) for r in spark.read.parquet(f"{scratch}/feeds/messages").collect()]
    assert len(sent) == events.count() > 0
    assert sorted(str(e["track_id"]) for e in sent) == sorted(str(r["track_id"]) for r in events.collect())
