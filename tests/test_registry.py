from datetime import datetime

import pytest

from encore.operators import registry

METRICS = "run_id string, run_time timestamp, accuracy double, f1_score double, model_version string"
VERSIONS = ("model_version string, run_id string, path string, train_accuracy double, "
            "promoted boolean, created_at timestamp")
D = datetime


def test_quality_gate_inclusive(spark):
    df = spark.createDataFrame([("a", None, 0.65, 0.6, None), ("b", None, 0.649, 0.9, None),
                                ("c", None, 0.9, 0.599, None)], METRICS)
    assert [r["decision"] for r in registry.quality_gate(df).collect()] == ["yes", "no", "no"]


def test_latest_accuracy_ties_and_default(spark):
    df = spark.createDataFrame([
        ("r1", D(2024, 1, 2), 0.5, 0.5, "v1"), ("r2", D(2024, 1, 2), 0.4, 0.5, "v2"),
        ("r9", None, 0.1, 0.1, None)], METRICS)
    row = registry.latest_accuracy(df).first()
    assert (row["accuracy"], row["run_id"]) == (0.4, "r2")
    empty = spark.createDataFrame([("r9", None, 0.1, 0.1, None)], METRICS)
    assert registry.latest_accuracy(empty).first()["accuracy"] == 1.0
    assert registry.latest_accuracy(None).first()["accuracy"] == 1.0


def test_retrain_decision_boundaries(spark):
    metrics = spark.createDataFrame([
        ("r1", D(2024, 1, 1), 0.749, 0.7, "v1"), ("r2", D(2024, 1, 3), 0.75, 0.7, "v2"),
        ("r3", D(2024, 1, 5), 0.9, 0.7, "v3")], METRICS)
    calls = spark.createDataFrame([
        (1, D(2024, 1, 2), None), (2, D(2024, 1, 3), "yes"), (3, D(2023, 1, 1), " true"),
        (4, D(2024, 1, 6), "TRUE"), (5, D(2024, 1, 6), "1")],
        "call_id bigint, received_at timestamp, force string")
    got = {r["call_id"]: (r["force"], r["accuracy"], r["retrain"])
           for r in registry.retrain_decision(calls, metrics).collect()}
    assert got == {1: (False, 0.749, True), 2: (False, 0.75, False), 3: (False, 1.0, False),
                   4: (True, 0.9, True), 5: (False, 0.9, False)}
    by_hour = {r["call_id"]: r["accuracy"] for r in
               registry.retrain_decision(calls, metrics, bucket_seconds=3600.0).collect()}
    assert by_hour == {k: v[1] for k, v in got.items()}


def _versions(spark):
    return spark.createDataFrame([
        ("v1", "r1", "p1", 0.8, True, D(2024, 1, 1)), ("v2", None, "p2", None, True, D(2024, 1, 3)),
        ("v3", "r3", "p3", 0.7, False, D(2024, 1, 4)), ("v0", "r0", "p0", 0.7, True, D(2024, 1, 3))],
        VERSIONS)


def test_live_model_and_timeline(spark):
    v = _versions(spark)
    assert registry.live_model(v).first()["model_version"] == "v2"
    timeline = {r["model_version"]: (r["valid_from"], r["valid_to"])
                for r in registry.live_model_timeline(v).collect()}
    assert timeline == {"v1": (D(2024, 1, 1), D(2024, 1, 3)), "v0": (D(2024, 1, 3), D(2024, 1, 3)),
                        "v2": (D(2024, 1, 3), None)}
    assert registry.live_model(v.where("NOT promoted")).count() == 0


def test_timeline_orders_within_and_across_days(spark):
    times = [None, None, D(2024, 1, 1, 5), D(2024, 1, 1, 9), D(2024, 1, 1, 9), D(2024, 3, 1), D(2024, 3, 1, 1)]
    v = spark.createDataFrame([(f"v{i}", None, "p", None, True, t) for i, t in enumerate(times)], VERSIONS)
    got = {r["model_version"]: r["valid_to"] for r in registry.live_model_timeline(v).collect()}
    assert got == {f"v{i}": t for i, t in enumerate([*times[1:], None])}


def test_promotion_row(spark):
    v = _versions(spark)
    metrics = spark.createDataFrame([("r5", D(2024, 2, 1), 0.7, 0.6, "v5"),
                                     ("r6", D(2024, 2, 1), 0.7, 0.5, "v6")], METRICS)
    new = registry.promotion_row(v, metrics, "v5", "r5", "p5", 0.9, D(2024, 2, 1)).first()
    assert new["promoted"] is True
    assert registry.promotion_row(v, metrics, "v6", "r6", "p6", 0.9, D(2024, 2, 1)).first()[
        "promoted"] is False
    assert registry.promotion_row(v, metrics, "v6", None, "p6", None, D(2024, 2, 1),
                                  force=True).first()["promoted"] is True
    kept = registry.promotion_row(v, metrics, "v3", "x", "x", 0.1, D(2025, 1, 1)).collect()
    assert len(kept) == 1 and kept[0]["path"] == "p3"


def test_prediction_volume_by_version(spark):
    preds = spark.createDataFrame([(10.0, "v1"), (20.5, "v1"), (5.0, None), (7.0, "vx")],
                                  "timestamp double, model_version string")
    got = {r["model_version"]: (r["predictions"], r["known"], r["promoted"])
           for r in registry.prediction_volume_by_version(preds, _versions(spark)).collect()}
    assert got == {"v1": (2, True, True), None: (1, False, None), "vx": (1, False, None)}


def _hook(spark):
    metrics = spark.createDataFrame([("r1", D(2024, 1, 1), 0.7, 0.7, "v1")], METRICS)
    calls = spark.createDataFrame([(1, D(2024, 1, 2), None), (2, D(2023, 1, 2), "true"),
                                   (3, D(2023, 1, 2), None), (4, D(2024, 1, 2), None)],
                                  "call_id bigint, received_at timestamp, force string")
    return calls, metrics


def test_retrain_hook_starts_each_due_run_once(spark, scratch):
    from encore.plans.training import retrain_hook
    calls, metrics = _hook(spark)
    started = []
    for given in (calls.where("call_id < 3"), calls, calls):
        decisions = retrain_hook(given, metrics, f"{scratch}/hook", started.append)
    assert started[:2] in (["call-1", "call-2"], ["call-2", "call-1"]) and started[2:] == ["call-4"]
    assert decisions.where("retrain").count() == 3


def test_retrain_hook_repeats_only_a_run_that_was_cut_short(spark, scratch):
    from encore.plans.training import retrain_hook
    calls, metrics = _hook(spark)
    started = []

    def fail_second(run_id):
        started.append(run_id)
        if len(started) == 2:
            raise RuntimeError("cut short")

    with pytest.raises(RuntimeError):
        retrain_hook(calls, metrics, f"{scratch}/hook", fail_second)
    retrain_hook(calls, metrics, f"{scratch}/hook", started.append)
    assert len(started) == 4 and started[2] == started[1] and len(set(started)) == 3


def test_waiting_calls_can_share_a_run(spark, scratch):
    from encore.plans.training import retrain_hook
    calls, metrics = _hook(spark)
    started = []
    for given in (calls.where("call_id < 3"), calls, calls):
        retrain_hook(given, metrics, f"{scratch}/hook", started.append, share_run=True)
    assert started == ["call-2", "call-4"]
    claims = {r["call_id"]: r["run_id"] for r in spark.read.parquet(f"{scratch}/hook/claims").collect()}
    assert claims == {1: "call-2", 2: "call-2", 4: "call-4"}


def test_promotion_appends_once(spark, scratch):
    from encore.plans.training import promote_newest_evaluated
    _versions(spark).write.parquet(f"{scratch}/versions")
    metrics = spark.createDataFrame([("r5", D(2024, 2, 1), 0.7, 0.6, "v5")], METRICS)
    for _ in range(2):
        row = promote_newest_evaluated(spark, f"{scratch}/versions", metrics).first()
    assert row["promoted"] is True
    versions = spark.read.parquet(f"{scratch}/versions")
    assert versions.where("model_version = 'v5'").count() == 1
    assert registry.live_model(versions).first()["model_version"] == "v5"
