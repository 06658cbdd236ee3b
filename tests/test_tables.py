"""Laws over the provided tables, including the copy with odd rows."""

import pytest
from pyspark.sql import functions as F

from encore.plans import dashboards, feeds, ingest, monitoring, scoring


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_ingest_outcomes_add_up(spark, folder):
    rec = {r["outcome"]: r["messages"] for r in ingest.ingest_reconciliation(spark, folder).collect()}
    assert rec["accepted"] + rec["rejected_parse"] + rec["rejected_warehouse"] == rec["total"]
    assert ingest.warehouse_rows(spark, folder).count() == rec["accepted"]
    assert ingest.message_rejects(spark, folder).count() == rec["total"] - rec["accepted"]
    docs = ingest.message_documents(spark, folder).count()
    assert docs == rec["total"] - rec["rejected_parse"]


def test_flagship_has_rows(spark, folder):
    rows = ingest.events_per_minute_from_messages(spark, folder).collect()
    assert rows and all(r["event_count"] > 0 for r in rows)
    assert [r["minute"] for r in rows] == sorted((r["minute"] for r in rows), reverse=True)


def test_panels_total_the_log(spark, folder):
    total = spark.read.parquet(f"{folder}/prediction_log.parquet").count()
    dist = dashboards.popularity_distribution(spark, folder)
    assert dist.agg(F.sum("total")).first()[0] == total
    assert dashboards.popularity_by_country(spark, folder).agg(F.sum("total")).first()[0] == total


def test_requests_split_into_valid_and_rejected(spark, folder):
    total = spark.read.parquet(f"{folder}/score_requests.parquet").count()
    valid = scoring.request_features(spark, folder).count()
    assert valid + scoring.request_rejects(spark, folder).count() == total


def test_feeds_and_registry_run(spark, folder):
    assert feeds.catalog_feed_flatten(spark, folder).count() > 0
    assert monitoring.live_model(spark, folder).count() <= 1
    assert monitoring.retrain_decision(spark, folder).count() == \
        spark.read.parquet(f"{folder}/trigger_calls.parquet").count()
