"""Physical-plan checks: pruning, pushdown, top-k and no Python in the hot path."""

from encore.operators import analytics, dashboards, ingest, views
from encore.session import table_path


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_scan_prunes_columns(spark, small_dir):
    events = spark.read.parquet(table_path(small_dir, "warehouse_events"))
    plan = _plan(dashboards.events_per_minute(views.events_flat_view(events), "2025-09-01"))
    assert "ReadSchema: struct<timestamp:double>" in plan


def test_parse_has_no_python(spark, small_dir):
    msgs = spark.read.parquet(table_path(small_dir, "topic_messages"))
    for df in [ingest.warehouse_rows(msgs), ingest.message_rejects(msgs), ingest.raw_archive(msgs)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_latest_events_is_top_k(spark, small_dir):
    events = spark.read.parquet(table_path(small_dir, "warehouse_events"))
    assert "TakeOrderedAndProject" in _plan(dashboards.latest_events(events))


def test_bounded_replay_pushes_start_time(spark, small_dir):
    msgs = spark.read.parquet(table_path(small_dir, "topic_messages"))
    plan = _plan(ingest.bounded_replay_read(msgs, "2025-08-01 00:00:00", 10))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan


def test_aggregates_are_partial(spark, small_dir):
    events = spark.read.parquet(table_path(small_dir, "warehouse_events"))
    plan = _plan(analytics.heavy_hitter_tracks(events))
    assert "partial_count" in plan


def test_table_panel_pushes_window_into_scan(spark, small_dir):
    events = spark.read.parquet(table_path(small_dir, "warehouse_events"))
    plan = _plan(dashboards.events_per_minute_for_table(events))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp," in plan


def test_retrain_decision_forms_no_pairs(spark, small_dir):
    from encore.operators import registry
    calls = spark.read.parquet(table_path(small_dir, "trigger_calls"))
    metrics = spark.read.parquet(table_path(small_dir, "model_metrics"))
    plan = _plan(registry.retrain_decision(calls, metrics))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_keyed_append_prunes_by_offset_range(spark, scratch):
    from pyspark.sql import functions as F

    from encore.sinks.tables import append_absent, stored_near
    first = spark.range(0, 100).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                                       F.col("id").alias("offset"))
    append_absent(first, f"{scratch}/k", ["topic", "partition", "offset"],
                  range_column="offset")
    batch = first.where("offset >= 90").unionByName(
        spark.range(100, 110).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                                     F.col("id").alias("offset")))
    stored = stored_near(batch, f"{scratch}/k", ["offset"])
    assert "GreaterThanOrEqual(offset,90)" in _plan(stored)
    added = append_absent(batch, f"{scratch}/k", ["topic", "partition", "offset"],
                          range_column="offset")
    assert added.count() == 10 and spark.read.parquet(f"{scratch}/k").count() == 110


def test_each_message_is_parsed_once(spark, small_dir):
    msgs = spark.read.parquet(table_path(small_dir, "topic_messages"))
    for df in [ingest.warehouse_rows(msgs), ingest.message_rejects(msgs),
               ingest.message_documents(msgs)]:
        assert _plan(df).count("parseJson(") == 1


def test_top_tracks_limit_runs_before_the_shuffle(spark, small_dir):
    events = spark.read.parquet(table_path(small_dir, "warehouse_events"))
    plan = _plan(analytics.top_tracks_daily(events))
    assert "WindowGroupLimit" in plan


def test_online_report_and_heavy_hitters_form_no_pairs(spark, small_dir):
    from encore.plans.scoring import online_classification_report
    events = spark.read.parquet(table_path(small_dir, "warehouse_events"))
    preds = spark.read.parquet(table_path(small_dir, "prediction_log"))
    for df in [online_classification_report(preds, events), analytics.heavy_hitter_tracks(events)]:
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_training_reads_only_recent_days_of_a_partitioned_table(spark, small_dir, scratch):
    from datetime import datetime

    from pyspark.sql import functions as F

    from encore.operators import features
    events = spark.read.parquet(table_path(small_dir, "warehouse_events"))
    stamp = F.when(F.hash("track_id") % 50 == 0, "no time").otherwise(F.col("ingestion_timestamp"))
    day = F.to_date(F.substring("ingestion_timestamp", 1, 10))
    events.withColumn(features.INGESTION_DAY, day).withColumn("ingestion_timestamp", stamp).repartition(1).write.partitionBy(
        features.INGESTION_DAY).parquet(f"{scratch}/e")
    stored = spark.read.parquet(f"{scratch}/e")
    recent = features.training_rows(stored, datetime(2025, 10, 1))
    scan = next(line for line in recent._jdf.queryExecution().toString().splitlines() if "PartitionFilters: [isnotnull(ingestion_date" in line)
    assert ">= 2025-07-03" in scan
    assert recent.count() == features.training_rows(stored.drop(features.INGESTION_DAY), datetime(2025, 10, 1)).count() > 0


def test_panel_sends_only_minute_counts_through_the_shuffle(spark, small_dir):
    events = spark.read.parquet(table_path(small_dir, "warehouse_events"))
    plan = _plan(dashboards.events_per_minute(views.events_flat_view(events)))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and all("minute" in line or "_groupingexpression" in line for line in exchanges)
    assert "partial_count" in plan


def test_grouping_repeated_landings_shuffles_no_body(spark, small_dir):
    from encore.operators import feeds
    responses = spark.read.parquet(table_path(small_dir, "feed_responses"))
    plan = feeds.distinct_landings(responses)._jdf.queryExecution().optimizedPlan().toString()
    groups = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert groups and all("sha2(" in line or "_groupingexpression" in line for line in groups)
    assert not any(", body#" in line.split("], [")[0] for line in groups)
