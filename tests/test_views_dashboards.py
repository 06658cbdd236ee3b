from datetime import datetime

from pyspark.sql import functions as F

from encore.functions import labels as L
from encore.operators import dashboards, views
from tests.helpers import warehouse

T0 = 1704067200.0  # 2024-01-01 00:00:00 UTC


def _events(spark, times):
    return warehouse(spark, [
        {"track_id": f"t{i}", "popularity": 1, "event_type": "search_result", "country": "CO",
         "timestamp": t, "ingestion_timestamp": "2024-01-01T00:00:00"}
        for i, t in enumerate(times)
    ])


def test_flat_view_flags_and_nulls(spark):
    df = warehouse(spark, [
        {"event_type": "search_result", "country": "CO", "timestamp": T0 + 3600.5,
         "popularity": 1, "ingestion_timestamp": "bad"},
        {"event_type": None, "country": None, "timestamp": T0, "popularity": 1,
         "ingestion_timestamp": "2024-01-01T00:00:01.5"},
        {"event_type": "new_release", "country": "co", "timestamp": T0, "popularity": 0,
         "ingestion_timestamp": "2024-01-01T00:00:01"},
    ])
    rows = views.events_flat_view(df).collect()
    assert rows[0]["hour_of_day"] == 1 and rows[0]["event_type_search_result"] == 1
    assert rows[0]["country_CO"] is True and rows[0]["ingestion_timestamp"] is None
    assert rows[1]["event_type_search_result"] is None and rows[1]["country_CO"] is None
    assert rows[1]["ingestion_timestamp"] == datetime(2024, 1, 1, 0, 0, 1, 500000)
    assert rows[2]["country_CO"] is False and rows[2]["event_type_search_result"] == 0


def test_events_per_minute_cutoff_inclusive(spark):
    as_of = T0 + 7200
    cutoff = as_of - 3600
    df = _events(spark, [cutoff, cutoff - 1e-6, as_of + 600, as_of])
    got = dashboards.events_per_minute(views.events_flat_view(df),
                                       as_of="2024-01-01 02:00:00").collect()
    assert [(r["minute"].hour, r["minute"].minute, r["event_count"]) for r in got] == [
        (2, 10, 1), (2, 0, 1), (1, 0, 1)]


def test_events_per_minute_default_as_of_is_latest(spark):
    df = _events(spark, [T0, T0 + 30, T0 + 3600 * 3, T0 + 3600 * 3 - 3600])
    got = dashboards.events_per_minute(views.events_flat_view(df)).collect()
    assert sum(r["event_count"] for r in got) == 2


def test_label_boundaries(spark):
    df = spark.createDataFrame([(p,) for p in [0, 39, 40, 69, 70, 100]], "p bigint")
    assert [r[0] for r in df.select(L.popularity_label(F.col("p"))).collect()] == [0, 0, 1, 1, 2, 2]
    ids = spark.createDataFrame([(i,) for i in [0, 1, 2, 3]], "c int")
    assert [r[0] for r in ids.select(L.class_name(F.col("c"))).collect()] == [
        "low", "medium", "high", "unknown"]


def test_country_name_first_flag_wins(spark):
    schema = "country_CO boolean, country_ES boolean, country_MX boolean, country_US boolean"
    df = spark.createDataFrame([(True, False, False, True), (None, None, None, None),
                                (False, False, True, None)], schema)
    got = [r["country"] for r in dashboards.with_country_name(df).collect()]
    assert got == ["Colombia", "Otros", "México"]


def _predictions(spark, rows):
    schema = ("timestamp double, features struct<hour_of_day: bigint, "
              "event_type_search_result: int, country: string>, prediction string, "
              "track_id string, model_version string")
    return spark.createDataFrame(rows, schema)


def test_predictions_flat_view_and_panels(spark):
    df = _predictions(spark, [
        (T0, (5, 1, "country_CO"), "low", "a", "v1"),
        (T0 + 1, None, "unknown", None, None),
        (T0 + 2, (3, 0, "country_US"), "high", "b", "v1"),
        (T0 + 2, (3, 0, "country_US"), "high", "b", "v1"),
    ])
    flat = views.predictions_flat_view(df).collect()
    assert flat[0]["popularity_level"] == "Baja" and flat[0]["country_CO"] is True
    assert flat[1]["popularity_level"] is None and flat[1]["country_US"] is None
    dist = {r["popularity_level"]: r["total"] for r in dashboards.popularity_distribution(df).collect()}
    assert dist == {"Baja": 1, None: 1, "Alta": 2}
    by_country = {(r["country"], r["popularity_level"]): r["total"]
                  for r in dashboards.popularity_by_country(df).collect()}
    assert by_country == {("Colombia", "Baja"): 1, ("Otros", None): 1, ("Estados Unidos", "Alta"): 2}
    latest = dashboards.latest_predictions(df, 2).collect()
    assert [r["track_id"] for r in latest] == ["b", "b"]


def test_latest_events_order(spark):
    df = warehouse(spark, [
        {"track_id": "b", "timestamp": 5.0, "ingestion_timestamp": "2024-01-02T00:00:00"},
        {"track_id": "a", "timestamp": 5.0, "ingestion_timestamp": "2024-01-02T00:00:00"},
        {"track_id": None, "timestamp": 9.0, "ingestion_timestamp": "junk"},
        {"track_id": "c", "timestamp": 9.0, "ingestion_timestamp": "2024-01-01T00:00:00"},
    ])
    got = [r["track_id"] for r in dashboards.latest_events(df, 3).collect()]
    assert got == ["a", "b", "c"]


def test_table_panel_ignores_unrepresentable_times(spark):
    df = _events(spark, [T0, T0 + 30, 1e300])
    got = dashboards.events_per_minute_for_table(df).collect()
    assert sum(r["event_count"] for r in got) == 2
