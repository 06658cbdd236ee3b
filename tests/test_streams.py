import json

from pyspark.sql import functions as F

from encore.operators import dashboards, ingest
from encore.plans.loads import load_warehouse, replay_history, upsert_documents
from encore.plans.scoring import log_predictions
from encore.sinks.documents import DocumentStore
from encore.sinks.tables import append_absent
from encore.streaming import ingest as live
from encore.streaming import predictions as panels
from encore.streaming.sources import table_stream
from tests.helpers import event_bytes, messages


def _landed(spark, folder, values, first_offset=0, name="part"):
    df = messages(spark, values).withColumn("offset", F.col("offset") + first_offset)
    df.coalesce(1).write.mode("append").parquet(f"{folder}/{name}")
    return df


def test_realtime_ingest_survives_restart(spark, scratch):
    land = f"{scratch}/topic"
    first = [event_bytes(), event_bytes(popularity="abc"), b"[1]", event_bytes(track_id="x")]
    second = [event_bytes(timestamp=None), event_bytes(), None]
    a = _landed(spark, land, first)
    outputs = live.IngestOutputs.under(f"{scratch}/out")
    ckpt = f"{scratch}/ckpt"
    live.start_realtime_ingest(table_stream(spark, f"{land}/part"), outputs, ckpt,
                               available_now=True).awaitTermination()
    b = _landed(spark, land, second, first_offset=100)
    for _ in range(2):
        live.start_realtime_ingest(table_stream(spark, f"{land}/part"), outputs, ckpt,
                                   available_now=True).awaitTermination()
    every = a.unionByName(b)
    got = live.read_warehouse(spark, outputs)
    expect = ingest.warehouse_rows(every)
    assert got.count() == expect.count() == 3
    assert got.exceptAll(expect).count() == 0
    docs = spark.read.parquet(outputs.documents)
    assert docs.count() == 5
    lines = spark.read.text(outputs.archive)
    assert lines.count() == 5 and "window_day" in lines.columns
    rejects = {(r["offset"], r["stage"], r["reason"]) for r in spark.read.parquet(outputs.rejects).collect()}
    assert rejects == {(1, "warehouse", "popularity"), (2, "parse", "shape"),
                       (100, "warehouse", "timestamp"), (102, "parse", "null")}


def test_batch_load_rerun_adds_nothing(spark, scratch):
    df = messages(spark, [event_bytes(), event_bytes(), event_bytes(country=...)])
    for _ in range(2):
        load_warehouse(df, f"{scratch}/wh", f"{scratch}/rj")
    load_warehouse(df.where("offset >= 1"), f"{scratch}/wh", f"{scratch}/rj")
    assert spark.read.parquet(f"{scratch}/wh").count() == 3


def test_document_store_upsert_and_retry(spark, scratch):
    df = messages(spark, [event_bytes(), b"oops", event_bytes(user_id="u")])
    store = DocumentStore(f"{scratch}/docs")
    upsert_documents(df, store)
    upsert_documents(df, store)
    assert store.read().count() == 2
    bad = DocumentStore(f"{scratch}/docs2", fmt="no-such-format", retry_path=f"{scratch}/park")
    upsert_documents(df, bad)
    assert bad.pending().count() == 2
    recovered = DocumentStore(f"{scratch}/docs2", retry_path=f"{scratch}/park")
    recovered.retry_pending()
    recovered.retry_pending()
    assert recovered.read().count() == 2 and recovered.pending().isEmpty()


def test_documents_are_replaced_by_later_writes(spark, scratch):
    store = DocumentStore(f"{scratch}/docs")
    upsert_documents(messages(spark, [event_bytes(user_id="a"), event_bytes(user_id="b")]), store)
    upsert_documents(messages(spark, [event_bytes(user_id="a"), event_bytes(user_id="new")]), store)
    users = {r["offset"]: json.loads(r["doc"])["user_id"] for r in store.read().collect()}
    assert users == {0: "a", 1: "new"}
    assert spark.read.parquet(store.path).count() == 3


def test_keyed_appends_span_thousands_of_topic_partitions(spark, scratch):
    rows = spark.range(15_000).selectExpr("'t' as topic", "int(id % 5000) as partition", "id div 5000 as offset", "date'2025-06-01' as day")
    for _ in range(2):
        append_absent(rows, f"{scratch}/wide", ["topic", "partition", "offset"], "day", "offset")
    assert spark.read.parquet(f"{scratch}/wide").count() == 15_000


def test_predictions_missing_from_the_document_store_come_with_the_retry(spark, scratch):
    scored = spark.createDataFrame([(1, 60.0, "low"), (2, 61.0, "high")], "request_id long, timestamp double, prediction string")
    log_predictions(scored, f"{scratch}/log")  # stopped before the documents
    log_predictions(scored, f"{scratch}/log", f"{scratch}/documents")
    assert spark.read.parquet(f"{scratch}/log").count() == 2
    assert DocumentStore(f"{scratch}/documents").read().count() == 2


def test_events_per_minute_stream_equals_batch_after_restart(spark, scratch):
    land = f"{scratch}/topic"
    a = _landed(spark, land, [event_bytes(timestamp=60.5), event_bytes(timestamp=...)])
    args = (f"{scratch}/counts", f"{scratch}/ck")
    live.start_events_per_minute(table_stream(spark, f"{land}/part"), *args,
                                 available_now=True).awaitTermination()
    b = _landed(spark, land, [event_bytes(timestamp=61.0), event_bytes(timestamp=0)], 10)
    live.start_events_per_minute(table_stream(spark, f"{land}/part"), *args,
                                 available_now=True).awaitTermination()
    got = {(r["minute"].year, r["minute"].minute): r["event_count"]
           for r in live.read_minute_counts(spark, args[0]).collect()}
    assert got == {(1970, 1): 2, (1970, 0): 2}
    del a, b


def test_popularity_panel_stream_equals_batch(spark, scratch):
    schema = ("timestamp double, features struct<hour_of_day: bigint, "
              "event_type_search_result: int, country: string>, prediction string, "
              "track_id string, model_version string")
    rows = [(1.0, (1, 0, "country_CO"), "low", None, None), (2.0, None, "unknown", None, None)]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/p")
    panels.start_popularity_by_country(table_stream(spark, f"{scratch}/p"), f"{scratch}/c",
                                       f"{scratch}/k", available_now=True).awaitTermination()
    spark.createDataFrame(rows[:1], schema).write.mode("append").parquet(f"{scratch}/p")
    panels.start_popularity_by_country(table_stream(spark, f"{scratch}/p"), f"{scratch}/c",
                                       f"{scratch}/k", available_now=True).awaitTermination()
    got = panels.read_popularity_by_country(spark, f"{scratch}/c")
    expect = dashboards.popularity_by_country(spark.read.parquet(f"{scratch}/p"))
    assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0


def test_replay_history_outputs(spark, scratch):
    df = messages(spark, [event_bytes(), event_bytes(timestamp="1"), event_bytes(user_id="u")])
    docs, processed = replay_history(df, f"{scratch}/replay")
    assert processed == 2 and docs.count() == 2
    lines = [json.loads(r[0]) for r in spark.read.text(f"{scratch}/replay/json").collect()]
    assert {d["timestamp"] for d in lines} == {"2024-01-01T00:00:59.500000"}
    trace = spark.read.parquet(f"{scratch}/replay/trace")
    assert sorted(r["user_id"] for r in trace.collect()) == ["N/A", "u"]
    capped, n = replay_history(df, f"{scratch}/replay2", max_records=1)
    assert n == 1


def test_archive_history_groups_by_window(spark, scratch):
    from datetime import datetime, timezone

    from encore.plans.loads import archive_history
    df = messages(spark, [event_bytes(), b"[]", event_bytes()],
                  start=datetime(2024, 1, 1, 0, 0, 58, tzinfo=timezone.utc))
    archive_history(df, f"{scratch}/arch")
    back = spark.read.text(f"{scratch}/arch")
    minute = F.minute(F.get_json_object("value", "$.ingestion_timestamp").cast("timestamp")).alias("m")
    per_window = {r["m"]: r["count"] for r in back.groupBy(minute).count().collect()}
    assert per_window == {0: 1, 1: 1}
    counts = {r["window_start"].minute: r["lines"] for r in ingest.archive_window_counts(df).collect()}
    assert counts == per_window


def test_plan_jobs_rerun_into_the_same_folder(spark, small_dir, scratch):
    from encore.plans import loads, streams
    first = streams.realtime_ingest(spark, small_dir, folder=f"{scratch}/rt").count()
    assert streams.realtime_ingest(spark, small_dir, folder=f"{scratch}/rt").count() == first
    loaded = loads.warehouse_batch_load(spark, small_dir, folder=f"{scratch}/wb").count()
    assert loads.warehouse_batch_load(spark, small_dir, folder=f"{scratch}/wb").count() == loaded
    assert loaded == first
    docs = loads.document_store_upsert(spark, small_dir, folder=f"{scratch}/ds").count()
    assert loads.document_store_upsert(spark, small_dir, folder=f"{scratch}/ds").count() == docs
