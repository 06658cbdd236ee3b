import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from encore.operators import analytics
from encore.operators.asof import latest_at_or_before
from tests.helpers import warehouse


def test_asof_matches_brute_force_with_hot_key(spark):
    rng = random.Random(7)
    obs = [(rng.choice(["hot"] * 6 + ["a", "b"]), float(rng.randrange(0, 40000)), rng.randrange(100))
           for _ in range(400)]
    obs += [("hot", 7200.0, 5), ("hot", 7200.0, 9)]
    probes = [(rng.choice(["hot", "a", "b", "c"]), float(rng.randrange(0, 40000)), i)
              for i in range(300)]
    probes += [("hot", 7200.0, 1000), ("hot", 7199.999, 1001)]
    o = spark.createDataFrame(obs, "k string, t double, v bigint")
    p = spark.createDataFrame(probes, "k string, t double, id int")
    got = {r["id"]: (r["asof"]["t"], r["asof"]["v"]) if r["asof"] else None
           for r in latest_at_or_before(p, o, "k", "t", "t", "v", bucket_seconds=3600).collect()}
    for k, t, pid in probes:
        cands = [(ot, ov) for ok, ot, ov in obs if ok == k and ot <= t]
        assert got[pid] == (max(cands) if cands else None), pid


def _events(spark, rng, n=600):
    rows = []
    for _ in range(n):
        track = "hot" if rng.random() < 0.3 else f"t{rng.randrange(40)}"
        rows.append({"track_id": track, "popularity": rng.randrange(101),
                     "event_type": rng.choice(["new_release", "recommendation", "search_result"]),
                     "country": rng.choice(["CO", "MX", None]),
                     "timestamp": float(1704067200 + rng.randrange(5 * 86400)),
                     "ingestion_timestamp": "2024-01-0%dT00:00:00" % rng.randrange(1, 9)})
    rows.append(dict(rows[0]))
    rows.append({**rows[1], "track_id": None})
    return rows


def test_heavy_hitters_and_top_tracks_match_brute_force(spark):
    rows = _events(spark, random.Random(1))
    df = warehouse(spark, rows)
    counts = Counter(r["track_id"] for r in rows)
    expect = {t: c for t, c in counts.items() if t is not None and c / len(rows) >= 0.01}
    got = {r["track_id"]: r["events"] for r in analytics.heavy_hitter_tracks(df).collect()}
    assert got == expect
    per_day = defaultdict(Counter)
    for r in rows:
        if r["track_id"] is not None and r["timestamp"] > 0:
            per_day[int(r["timestamp"] // 86400)][r["track_id"]] += 1
    got_top = defaultdict(list)
    for r in analytics.top_tracks_daily(df).orderBy("day", "rank").collect():
        got_top[r["day"]].append((r["track_id"], r["events"]))
    for day, c in per_day.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        from datetime import date, timedelta
        assert got_top[date(1970, 1, 1) + timedelta(days=day)] == ranked


def test_track_state_merge_is_batch_and_order_free(spark):
    rows = _events(spark, random.Random(2))
    df = warehouse(spark, rows)
    whole = analytics.track_state(df)
    parts = [warehouse(spark, rows[i::3]) for i in range(3)]
    merged = analytics.track_state(parts[2])
    for part in (parts[0], parts[1]):
        merged = analytics.merge_track_state(analytics.track_state(part), merged)
    assert whole.exceptAll(merged).count() == 0 and merged.exceptAll(whole).count() == 0


def test_track_state_changelog_in_batches(spark, scratch):
    rows = _events(spark, random.Random(3))
    for i in range(3):
        analytics.append_track_state(warehouse(spark, rows[i::3]), f"{scratch}/t", i)
    analytics.append_track_state(warehouse(spark, rows[1::3]), f"{scratch}/t", 1)
    got = analytics.read_track_state(spark, f"{scratch}/t")
    whole = analytics.track_state(warehouse(spark, rows))
    assert got.exceptAll(whole).count() == 0 and whole.exceptAll(got).count() == 0


def test_quantiles_within_rank_error(spark):
    rng = random.Random(4)
    rows = [{"event_type": rng.choice(["a", "b", None]), "popularity": rng.randrange(101),
             "timestamp": 1.0, "ingestion_timestamp": "x"} for _ in range(3000)]
    got = {r["event_type"]: r for r in
           analytics.approx_popularity_quantiles(warehouse(spark, rows)).collect()}
    for et in ["a", "b", None]:
        values = sorted(r["popularity"] for r in rows if r["event_type"] == et)
        n = len(values)
        assert got[et]["rows"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[et][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_distinct_tracks_within_five_percent(spark):
    rng = random.Random(5)
    rows = [{"track_id": f"t{rng.randrange(3000)}", "country": "CO", "popularity": 1,
             "timestamp": 1704067200.0 + rng.randrange(3600), "ingestion_timestamp": "x"}
            for _ in range(6000)]
    row = analytics.approx_distinct_tracks_daily(warehouse(spark, rows)).first()
    exact = len({r["track_id"] for r in rows})
    assert row["events"] == 6000 and abs(row["tracks"] - exact) <= 0.05 * exact


def test_daily_mixes(spark):
    rows = _events(spark, random.Random(6), 200)
    mix = analytics.daily_event_mix(warehouse(spark, rows))
    assert mix.agg(F.sum("events")).first()[0] == len(rows)
    preds = spark.createDataFrame([(1704067200.0, "v", "low"), (1704067201.0, "v", "odd"),
                                   (1704067202.0, "v", None), (1704067203.0, None, "high")],
                                  "timestamp double, model_version string, prediction string")
    got = {r["model_version"]: (r["low"], r["medium"], r["high"], r["unknown"], r["total"])
           for r in analytics.daily_prediction_mix(preds).collect()}
    assert got == {"v": (1, 0, 0, 2, 3), None: (0, 0, 1, 0, 1)}


@pytest.mark.parametrize("share", [0.01])
def test_heavy_hitter_share_column(spark, share):
    df = warehouse(spark, [{"track_id": "x", "timestamp": 1.0, "ingestion_timestamp": "x"}] * 3)
    assert analytics.heavy_hitter_tracks(df, share).first()["share"] == 1.0


def test_class_mix_by_hour(spark):
    schema = ("timestamp double, features struct<hour_of_day: bigint, "
              "event_type_search_result: int, country: string>, prediction string, "
              "track_id string, model_version string")
    preds = spark.createDataFrame([(1.0, (3, 0, None), "low", None, "v"),
                                   (2.0, (3, 0, None), "high", None, "v"),
                                   (3.0, (3, 0, None), "unknown", None, "v")], schema)
    events = warehouse(spark, [
        {"event_type": "search_result", "popularity": 10, "timestamp": 3 * 3600.0 + 5,
         "ingestion_timestamp": "x"},
        {"event_type": "new_release", "popularity": 0, "timestamp": 3 * 3600.0,
         "ingestion_timestamp": "x"}])
    row = analytics.class_mix_by_hour(preds, events).first()
    assert (row["served"], row["served_low"], row["served_high"]) == (2, 0.5, 0.5)
    assert (row["observed"], row["observed_low"]) == (1, 1.0)
