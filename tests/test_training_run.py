import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from encore.operators import registry
from encore.plans.training import METRICS_SCHEMA, model_training_run, retrain_when_due
from encore.streaming.scoring import start_stream_scoring
from encore.streaming.sources import table_stream
from tests.helpers import warehouse

VERSIONS = ("model_version string, run_id string, path string, train_accuracy double, "
            "promoted boolean, created_at timestamp")
COUNTRIES = ["AR", "BR", "CO", "ES", "MX", "US"]


def _events(spark, learnable: bool, n=1200):
    rng = random.Random(11)
    rows = []
    for i in range(n):
        hour, c = rng.randrange(24), rng.randrange(6)
        pop = 3 * hour + 6 * c if learnable else rng.choice([5, 10, 15, 20, 25, 45, 80])
        rows.append({"track_id": f"t{i}", "popularity": pop,
                     "event_type": rng.choice(["recommendation", "search_result"]),
                     "country": COUNTRIES[c], "timestamp": 1748736000.0 + 3600 * hour + i,
                     "ingestion_timestamp": "2025-08-01T00:00:00"})
    return warehouse(spark, rows)


def _registry(spark, folder):
    spark.createDataFrame([("old", None, "nowhere", None, True, datetime(2025, 1, 1))],
                          VERSIONS).write.parquet(f"{folder}/versions")
    return f"{folder}/versions", f"{folder}/metrics"


def _run(spark, scratch, learnable, run_id, **gates):
    versions, metrics = _registry(spark, f"{scratch}/{run_id}")
    out = model_training_run(spark, _events(spark, learnable), versions, metrics,
                             f"{scratch}/{run_id}/run", run_id=run_id,
                             as_of="2025-09-01 00:00:00", trees=10, max_depth=8, **gates).first()
    return out, versions, metrics


def test_learnable_run_is_promoted(spark, scratch):
    out, versions, metrics = _run(spark, scratch, True, "20250901_000001")
    assert out["decision"] == "yes" and out["accuracy"] > 0.9
    live = registry.live_model(spark.read.parquet(versions)).first()
    assert live["model_version"] == out["model_version"]
    assert spark.read.parquet(metrics).count() == 1
    stored = spark.read.parquet(f"{scratch}/20250901_000001/run/datasets")
    assert {r["split"] for r in stored.select("split").distinct().collect()} == {"train", "test"}
    meta = spark.read.json(f"{scratch}/20250901_000001/run/metadata").first()
    assert meta["n_samples"] == 1200 - 240


def test_noise_run_is_not_promoted(spark, scratch):
    out, versions, metrics = _run(spark, scratch, False, "20250901_000002")
    assert out["decision"] == "no"
    assert registry.live_model(spark.read.parquet(versions)).first()["model_version"] == "old"
    row = spark.read.parquet(versions).where(F.col("model_version") == out["model_version"]).first()
    assert row["promoted"] is False
    assert spark.read.parquet(metrics).count() == 1


@pytest.mark.parametrize("learnable, gate, decision", [(True, 1.1, "no"), (False, 0.1, "yes")])
def test_the_gate_of_a_run_governs_promotion(spark, scratch, learnable, gate, decision):
    out, versions, _ = _run(spark, scratch, learnable, "20250901_000004", acc_gate=gate, f1_gate=gate)
    row = spark.read.parquet(versions).where(F.col("model_version") == out["model_version"]).first()
    assert out["decision"] == decision and row["promoted"] is (decision == "yes")


def test_due_calls_train_once(spark, scratch):
    versions, metrics = _registry(spark, scratch)
    calls = spark.createDataFrame([(7, datetime(2025, 8, 1), "true"), (8, datetime(2025, 8, 1), None)],
                                  "call_id bigint, received_at timestamp, force string")
    known = spark.createDataFrame([], METRICS_SCHEMA)
    for _ in range(2):
        decisions = retrain_when_due(calls, known, _events(spark, True), versions, metrics, f"{scratch}/retrain",
                                     as_of="2025-09-01 00:00:00", trees=3, max_depth=4)
    assert {r["call_id"]: r["retrain"] for r in decisions.collect()} == {7: True, 8: False}
    assert [r["run_id"] for r in spark.read.parquet(metrics).collect()] == ["call-7"]
    assert spark.read.parquet(versions).count() == 2


def test_empty_selection_fails(spark, scratch):
    versions, metrics = _registry(spark, f"{scratch}/empty")
    with pytest.raises(ValueError):
        model_training_run(spark, _events(spark, True).limit(0), versions, metrics,
                           f"{scratch}/empty/run", as_of="2025-09-01 00:00:00", trees=2)


def test_stream_scoring_restart_scores_each_request_once(spark, scratch):
    out, versions, _ = _run(spark, scratch, True, "20250901_000003")
    schema = "request_id bigint, received_at timestamp, track_id string, instance array<double>"
    # Made-up scoring requests; request 3 is invalid.
    first = [(1, datetime(2025, 9, 1), "a", [3.0, 0.0, 1.0, 0.0, 0.0, 0.0]),
             (2, datetime(2025, 9, 1), None, [20.0, 1.0, 0.0, 0.0, 0.0, 1.0]),
             (3, datetime(2025, 9, 1), None, [25.0, 1.0, 0.0, 0.0, 0.0, 1.0])]
    second = [(4, datetime(2025, 9, 2), "b", [7.0, 0.0, 0.0, 1.0, 0.0, 0.0])]
    land = f"{scratch}/requests"
    spark.createDataFrame(first, schema).write.mode("append").parquet(land)
    args = (versions, f"{scratch}/log", f"{scratch}/rej", f"{scratch}/ck")
    start_stream_scoring(table_stream(spark, land), *args, available_now=True).awaitTermination()
    spark.createDataFrame(second, schema).write.mode("append").parquet(land)
    for _ in range(2):
        start_stream_scoring(table_stream(spark, land), *args, available_now=True).awaitTermination()
    log = spark.read.parquet(f"{scratch}/log")
    assert sorted(r["request_id"] for r in log.collect()) == [1, 2, 4]
    assert {r["model_version"] for r in log.collect()} == {out["model_version"]}
    assert [r["request_id"] for r in spark.read.parquet(f"{scratch}/rej").collect()] == [3]
