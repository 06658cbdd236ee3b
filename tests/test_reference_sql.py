"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

import datetime
import math
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from encore.operators import (
    analytics, catalog, cleaning, dashboards, feeds, ingest, registry, requests, served, views,
)
from encore.plans import dashboards as dash_jobs
from encore.plans import feeds as feed_jobs
from encore.plans import ingest as ingest_jobs
from encore.plans import loads, monitoring, scoring, streams

TABLES = ["served_requests", "feed_responses", "topic_messages", "warehouse_events", "prediction_log",
          "score_requests", "model_metrics", "model_versions", "trigger_calls"]

CASES = {
    "events_flat_view": (dash_jobs.events_flat_view, views.EVENTS_FLAT_VIEW_SQL),
    "predictions_flat_view": (dash_jobs.predictions_flat_view, views.PREDICTIONS_FLAT_VIEW_SQL),
    "events_per_minute": (dash_jobs.events_per_minute, dashboards.EVENTS_PER_MINUTE_SQL),
    "popularity_distribution": (dash_jobs.popularity_distribution,
                                dashboards.POPULARITY_DISTRIBUTION_SQL),
    "popularity_by_country": (dash_jobs.popularity_by_country, dashboards.POPULARITY_BY_COUNTRY_SQL),
    "metrics_history": (dash_jobs.metrics_history, dashboards.METRICS_HISTORY_SQL),
    "quality_gate": (monitoring.quality_gate, registry.QUALITY_GATE_SQL),
    "latest_accuracy": (monitoring.latest_accuracy, registry.LATEST_ACCURACY_SQL),
    "retrain_decision": (monitoring.retrain_decision, registry.RETRAIN_DECISION_SQL),
    "live_model": (monitoring.live_model, registry.LIVE_MODEL_SQL),
    "live_model_timeline": (monitoring.live_model_timeline, registry.LIVE_MODEL_TIMELINE_SQL),
    "prediction_volume_by_version": (monitoring.prediction_volume_by_version,
                                     registry.PREDICTION_VOLUME_BY_VERSION_SQL),
    "daily_event_mix": (monitoring.daily_event_mix, analytics.DAILY_EVENT_MIX_SQL),
    "daily_prediction_mix": (monitoring.daily_prediction_mix, analytics.DAILY_PREDICTION_MIX_SQL),
    "top_tracks_daily": (monitoring.top_tracks_daily, analytics.TOP_TRACKS_DAILY_SQL),
    "heavy_hitter_tracks": (monitoring.heavy_hitter_tracks, analytics.HEAVY_HITTER_TRACKS_SQL),
    "track_latest_state": (streams.track_latest_state, analytics.TRACK_LATEST_STATE_SQL),
    "successful_responses": (feed_jobs.successful_responses, feeds.SUCCESSFUL_RESPONSES_SQL),
    "feed_health": (feed_jobs.feed_health, feeds.FEED_HEALTH_SQL),
    "flatten_recommendations": (feed_jobs.flatten_recommendations,
                                feeds.FLATTEN_RECOMMENDATIONS_SQL),
    "flatten_search": (feed_jobs.flatten_search, feeds.FLATTEN_SEARCH_SQL),
    "flatten_new_releases": (feed_jobs.flatten_new_releases, feeds.FLATTEN_NEW_RELEASES_SQL),
    "request_features": (scoring.request_features, requests.REQUEST_FEATURES_SQL),
    "request_rejects": (scoring.request_rejects, requests.REQUEST_REJECTS_SQL),
    "bounded_replay_read": (ingest_jobs.bounded_replay_read, ingest.BOUNDED_REPLAY_READ_SQL),
    "duplicate_deliveries": (ingest_jobs.duplicate_deliveries, ingest.DUPLICATE_DELIVERIES_SQL),
    "warehouse_rows": (ingest_jobs.warehouse_rows, ingest.WAREHOUSE_ROWS_SQL),
    "message_rejects": (ingest_jobs.message_rejects, ingest.MESSAGE_REJECTS_SQL),
    "ingest_reconciliation": (ingest_jobs.ingest_reconciliation, ingest.INGEST_RECONCILIATION_SQL),
    "events_per_minute_from_messages": (ingest_jobs.events_per_minute_from_messages,
                                        ingest.EVENTS_PER_MINUTE_FROM_MESSAGES_SQL),
    "rejects_by_day": (ingest_jobs.rejects_by_day, ingest.REJECTS_BY_DAY_SQL),
    "search_term_stats": (ingest_jobs.search_term_stats, ingest.SEARCH_TERM_STATS_SQL),
    "replay_trace": (ingest_jobs.replay_trace, ingest.REPLAY_TRACE_SQL),
    "catalog_feed_flatten": (feed_jobs.catalog_feed_flatten, feeds.CATALOG_FEED_FLATTEN_SQL),
    "track_catalog": (feed_jobs.track_catalog, catalog.TRACK_CATALOG_SQL),
    "clean_events": (loads.clean_events, cleaning.CLEAN_EVENTS_SQL),
    "served_accuracy_daily": (monitoring.served_accuracy_daily, served.SERVED_ACCURACY_DAILY_SQL),
    "served_vs_observed_by_country": (monitoring.served_vs_observed_by_country,
                                      served.SERVED_VS_OBSERVED_BY_COUNTRY_SQL),
}


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    got_df = job(spark, folder)
    got = Counter(tuple(_norm(v) for v in row) for row in got_df.collect())
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    assert [c.lower() for c in cols] == [c.lower() for c in got_df.columns]
    want = Counter(tuple(_norm(v) for v in row) for row in cur.fetchall())
    assert got == want
