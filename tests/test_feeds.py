import json

from encore.operators import feeds

SCHEMA = ("response_id bigint, poll_id bigint, feed string, status int, country string, "
          "query string, album_id string, fetched_at double, body string")


def _track(tid, artists=("A",), album="Alb", popularity=50):
    t = {"id": tid, "name": f"n{tid}", "popularity": popularity, "extra": 1}
    if artists is not None:
        t["artists"] = [{"id": f"x{a}", "name": a} for a in artists]
    if album is not None:
        t["album"] = {"id": "al", "name": album}
    return t


def _responses(spark):
    # Made-up catalog responses covering failures, empty bodies and odd tracks.
    rel = {"albums": {"items": [{"id": "A1", "name": "One"}, {"id": "A2", "name": "Two"},
                                {"id": "A3", "name": "Three"}]}}
    six = {"items": [{"id": f"s{i}", "name": f"S{i}", "artists": [{"name": "P"}, {"name": "Q"}]}
                     for i in range(6)]}
    none = {"items": [{"id": "z0", "name": "Z", "artists": []}, {"id": "z1", "name": "Z1"},
                      {"id": "z2", "name": "Z2", "artists": [{"name": "R"}]}]}
    rows = [
        (1, 10, "new_releases", 200, "CO", None, None, 100.0, json.dumps(rel)),
        (2, 10, "album_tracks", 200, None, None, "A1", 101.0, json.dumps(six)),
        (3, 10, "album_tracks", 404, None, None, "A2", 102.0, '{"error": {"status": 404}}'),
        (4, 10, "album_tracks", 200, None, None, "A3", 103.0, json.dumps(none)),
        (5, 11, "recommendations", 200, "MX", None, None, 200.0, json.dumps(
            {"tracks": [_track("r0"), _track("r1", artists=None), _track("r2", album=None),
                        _track("r3", popularity=None), _track("r4", artists=("B", "C"))]})),
        (6, 11, "recommendations", 200, "MX", None, None, 200.0, json.dumps(
            {"tracks": [_track("r0"), _track("r1", artists=None), _track("r2", album=None),
                        _track("r3", popularity=None), _track("r4", artists=("B", "C"))]})),
        (7, 12, "search", 200, "US", " Lo Fi", None, 300.0, json.dumps(
            {"tracks": {"items": [_track("q0"), _track("q1", artists=[])]}})),
        (8, 13, "search", 200, "US", "x", None, 301.0, "{}"),
        (9, 14, "recommendations", 500, "ES", None, None, 400.0, '{"error": {}}'),
        (10, 15, "search", 429, "ES", "y", None, 401.0, " {} "),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_successful_responses(spark):
    ids = sorted(r["response_id"] for r in feeds.successful_responses(_responses(spark)).collect())
    assert ids == [1, 2, 4, 5, 6, 7, 8]


def test_new_releases_first_five_and_dropped_tracks(spark):
    rows = feeds.flatten_new_releases(_responses(spark)).orderBy("response_id", "position").collect()
    got = [(r["response_id"], r["position"], r["track_id"], r["artist"], r["album"]) for r in rows]
    assert got == [(2, i, f"s{i}", "P", "One") for i in range(5)] + [(4, 2, "z2", "R", "Three")]
    assert {r["country"] for r in rows} == {"CO"}
    assert rows[0]["timestamp"] == 101.0


def test_recommendations_drop_alone_and_collapse_landings(spark):
    rows = feeds.flatten_recommendations(_responses(spark)).orderBy("position").collect()
    assert [(r["response_id"], r["track_id"]) for r in rows] == [(5, "r0"), (5, "r3"), (5, "r4")]
    assert rows[1]["popularity"] is None and rows[2]["artist"] == "B"


def test_search_keeps_query_as_typed(spark):
    rows = feeds.flatten_search(_responses(spark)).collect()
    assert [(r["track_id"], r["query"], r["event_type"]) for r in rows] == [
        ("q0", " Lo Fi", "search_result")]


def test_union_and_messages_omit_missing_fields(spark):
    flat = feeds.catalog_feed_flatten(_responses(spark))
    assert flat.count() == 6 + 3 + 1
    msgs = {json.loads(r["value"])["track_id"]: json.loads(r["value"])
            for r in feeds.event_messages(flat).collect()}
    assert "popularity" not in msgs["s0"] and "query" not in msgs["s0"]
    assert msgs["r3"]["popularity"] is None and "query" not in msgs["r3"]
    assert msgs["q0"]["query"] == " Lo Fi"


def test_feed_health(spark):
    got = {(r["feed"], r["status"]): (r["responses"], r["polls"], r["empty_bodies"])
           for r in feeds.feed_health(_responses(spark)).collect()}
    assert got[("search", 200)] == (2, 2, 1)
    assert got[("search", 429)] == (1, 1, 1)
    assert got[("album_tracks", 200)] == (2, 1, 0)


def test_publish_to_folder_round_trips(spark, scratch):
    from encore.sinks.tables import publish_messages
    msgs = feeds.event_messages(feeds.catalog_feed_flatten(_responses(spark)))
    publish_messages(msgs, f"{scratch}/topic")
    back = spark.read.parquet(f"{scratch}/topic")
    assert back.columns == ["key", "value"] and back.count() == msgs.count()
    assert back.where("key IS NOT NULL").count() == 0
