from encore.__main__ import jobs, main


def test_jobs_cover_the_plan_modules():
    found = jobs()
    for name in ["events_per_minute_from_messages", "warehouse_rows", "popularity_by_country",
                 "catalog_feed_flatten", "top_tracks_daily", "request_features",
                 "realtime_ingest", "historical_replay", "training_rows"]:
        assert name in found


def test_run_writes_result(spark, small_dir, scratch):
    main(["feed_health", small_dir, "--out", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").count() > 0
