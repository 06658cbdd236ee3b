"""Backtests, the outlook table and rescoring with a candidate model."""

from datetime import date

from encore.operators.forest import PopularityModel
from encore.plans import candidates, training
from tests.helpers import warehouse

AS_OF = "2025-09-01 00:00:00"
SMALL = {"trees": 5, "max_depth": 5}


def test_outlook_covers_every_combination(spark, small_dir, scratch):
    outlook = candidates.popularity_outlook(spark, small_dir, AS_OF, f"{scratch}/outlook", **SMALL).collect()
    rows = training.training_rows(spark, small_dir, AS_OF)
    types, countries = (rows.select(c).distinct().count() for c in ("event_type", "country"))
    assert len(outlook) == types * countries * 24
    assert sum(r["events"] for r in outlook) == rows.count()
    assert all((r["observed"] is None) == (r["events"] == 0) for r in outlook)
    counts = {}
    for r in rows.groupBy("event_type", "country", "hour_of_day", "label").count().collect():
        counts.setdefault(tuple(r)[:3], {})[r["label"]] = r["count"]
    names = ["low", "medium", "high"]
    for r in outlook:
        seen = counts.get((r["event_type"], r["country"], r["hour_of_day"]))
        assert r["observed"] == (names[min(seen, key=lambda c: (-seen[c], c))] if seen else None)


def test_shadow_report_accounts_for_every_logged_row(spark, small_dir, scratch):
    report = candidates.candidate_shadow_report(spark, small_dir, AS_OF, f"{scratch}/run", **SMALL).collect()
    log = spark.read.parquet(f"{small_dir}/prediction_log.parquet")
    logged = {(r["model_version"], r["prediction"]): r["count"]
              for r in log.groupBy("model_version", "prediction").count().collect()}
    assert {(r["model_version"], r["prediction"]): r["logged"] for r in report} == logged
    for r in report:
        assert r["skipped"] + r["low"] + r["medium"] + r["high"] == r["logged"]
        same = r[r["prediction"]] if r["prediction"] in ("low", "medium", "high") else 0
        assert r["changed"] == r["logged"] - r["skipped"] - same
    assert PopularityModel.load(spark, f"{scratch}/run/model").features


def test_backtest_trains_only_on_the_90_days_before(spark, scratch):
    # Made-up events: search results are popular, recommendations are not.
    def event(day, kind, **changes):
        return {"track_id": "t", "event_type": kind, "country": "MX", "timestamp": 1.7e9,
                "popularity": 90 if kind == "search_result" else 10, "ingestion_timestamp": f"{day}T00:00:00"} | changes

    kinds = ["search_result", "search_result", "recommendation"]
    rows = [event(day, k) for day in ("2025-01-31", "2025-03-02", "2025-05-31") for k in kinds]
    rows += [event("2025-06-01", k) for k in kinds] + [event("soon", "recommendation"), event("2025-06-02", None)]
    warehouse(spark, rows).write.parquet(f"{scratch}/warehouse_events.parquet")
    got = {r["month"]: r for r in candidates.monthly_backtest(spark, scratch, f"{scratch}/run", **SMALL).collect()}
    # The 90 days before 1 May begin with the first instant of 31 January; those before 1 June, on 3 March.
    assert {m: (r["train_rows"], r["test_rows"]) for m, r in got.items()} == {
        date(2025, 3, 1): (3, 3), date(2025, 5, 1): (6, 3), date(2025, 6, 1): (3, 3)}
    assert all(r["baseline"] == 2 / 3 and r["accuracy"] == r["f1_score"] == 1 for r in got.values())
    assert {r["decision"] for r in got.values()} == {"yes"}
