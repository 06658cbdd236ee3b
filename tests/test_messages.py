import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from encore.operators import ingest
from tests.helpers import event_bytes, messages


def _doc(row):
    return json.loads(row["doc"])


def test_documents_keep_every_key_and_stamp(spark):
    df = messages(spark, [event_bytes(user_id="u1", ingestion_timestamp="old")])
    docs = ingest.message_documents(df).collect()
    assert len(docs) == 1
    doc = _doc(docs[0])
    assert doc["user_id"] == "u1"
    assert doc["ingestion_timestamp"] == "2024-01-01T00:00:00"
    assert doc["popularity"] == 40


def test_stamp_keeps_fraction(spark):
    from datetime import datetime, timezone
    df = messages(spark, [event_bytes()], start=datetime(2024, 1, 1, 0, 0, 7, 120000,
                                                          tzinfo=timezone.utc))
    assert _doc(ingest.message_documents(df).first())["ingestion_timestamp"] == \
        "2024-01-01T00:00:07.120000"


# Made-up broken payloads, one per parse failure.
BROKEN = [
    (None, "null"),
    (b"", "syntax"),
    (b'{"track_id": "t1", "trac', "syntax"),
    (b"\xff{\"a\": 1}", "encoding"),
    (b'["t1", "Alba"]', "shape"),
    (b"41", "shape"),
    (b'{"a": 1} trailing', "syntax"),
    (b'{"a": 1}{"b": 2}', "syntax"),
    (b'{"a": 1} junk}', "syntax"),
    (b'{"a": 1}, {"b": 2}', "syntax"),
    (b"[1, 2] x", "syntax"),
    (b'  "text"  ', "shape"),
    (b"true", "shape"),
]


def test_parse_rejects_with_reasons(spark):
    df = messages(spark, [v for v, _ in BROKEN])
    got = {r["offset"]: (r["stage"], r["reason"]) for r in ingest.message_rejects(df).collect()}
    assert got == {i: ("parse", reason) for i, (_, reason) in enumerate(BROKEN)}
    assert ingest.message_documents(df).count() == 0


def test_the_last_value_of_a_repeated_key_counts(spark):
    df = messages(spark, [b'{"a": 1, "a": 2}'])
    assert '"a":2' in ingest.message_documents(df).first()["doc"]


# Field changes and the warehouse outcome: a value, or None for a rejected row.
POPULARITY_CASES = [
    (..., 0), (None, None), ("abc", None), ("55.9", None), ("55", 55), (" 55 ", 55),
    (55.9, 55), (True, 1), (False, 0), (-3.7, -3), (70, 70),
]
TIMESTAMP_CASES = [
    (..., 0.0), (None, None), ("1704067200", 1704067200.0), (" 1.5 ", 1.5),
    (1704067207.0, 1704067207.0), (True, 1.0), ("x", None), ([1], None),
]


@pytest.mark.parametrize("value,expected", POPULARITY_CASES)
def test_popularity_coercion(spark, value, expected):
    df = messages(spark, [event_bytes(popularity=value)])
    rows = ingest.warehouse_rows(df).collect()
    if expected is None:
        assert rows == []
        assert ingest.message_rejects(df).first()["reason"] == "popularity"
    else:
        assert rows[0]["popularity"] == expected


@pytest.mark.parametrize("value,expected", TIMESTAMP_CASES)
def test_timestamp_coercion(spark, value, expected):
    df = messages(spark, [event_bytes(timestamp=value)])
    rows = ingest.warehouse_rows(df).collect()
    if expected is None:
        assert rows == []
        assert ingest.message_rejects(df).first()["reason"] == "timestamp"
    else:
        assert rows[0]["timestamp"] == expected


def test_popularity_judged_before_timestamp(spark):
    df = messages(spark, [event_bytes(popularity=None, timestamp=None)])
    assert ingest.message_rejects(df).first()["reason"] == "popularity"


def test_missing_strings_are_null_and_extra_keys_dropped(spark):
    df = messages(spark, [event_bytes(country=..., query="pop", user_id="u")])
    row = ingest.warehouse_rows(df).first()
    assert row["country"] is None
    assert "query" not in row.asDict()


def test_repeated_deliveries_stay_separate(spark):
    df = messages(spark, [event_bytes(), event_bytes()])
    assert ingest.warehouse_rows(df).count() == 2
    dup = ingest.duplicate_deliveries(df).first()
    assert (dup["first_offset"], dup["copies"], dup["span_seconds"]) == (0, 2, 1.0)


def test_reconciliation_law(spark):
    values = [event_bytes(), event_bytes(popularity="abc"), None, b"[]", event_bytes(timestamp=None)]
    got = {r["outcome"]: r["messages"] for r in
           ingest.ingest_reconciliation(messages(spark, values)).collect()}
    assert got == {"total": 5, "accepted": 1, "rejected_parse": 2, "rejected_warehouse": 2}


REPLAY_CASES = [
    (..., None), (None, None), ("1704067200", None), (True, None),
    (1704067207.0, "2024-01-01T00:00:07"),
    (1704067207.1234567, "2024-01-01T00:00:07.123457"),
    (1704067200, "2024-01-01T00:00:00"),
]


@pytest.mark.parametrize("value,expected", REPLAY_CASES)
def test_replay_documents(spark, value, expected):
    df = messages(spark, [event_bytes(timestamp=value, ingestion_timestamp="kept")])
    rows = ingest.replay_documents(df).collect()
    if expected is None:
        assert rows == []
    else:
        doc = _doc(rows[0])
        assert doc["timestamp"] == expected
        assert doc["ingestion_timestamp"] == "kept"


def test_replay_trace_defaults(spark):
    df = messages(spark, [event_bytes(user_id="u9"), event_bytes(track_id=None)])
    trace = {r["offset"]: (r["track_id"], r["user_id"]) for r in
             ingest.replay_trace(ingest.replay_documents(df)).collect()}
    assert trace == {0: ("t2", "u9"), 1: ("N/A", "N/A")}


def test_archive_windows_split_at_minute(spark):
    from datetime import datetime, timezone
    df = messages(spark, [event_bytes()], start=datetime(2024, 1, 1, 0, 0, 59, 999999,
                                                          tzinfo=timezone.utc))
    df2 = messages(spark, [event_bytes()], start=datetime(2024, 1, 1, 0, 1, tzinfo=timezone.utc))
    a = ingest.raw_archive(df).first()["window_start"]
    b = ingest.raw_archive(df2).first()["window_start"]
    assert (a.minute, b.minute) == (0, 1)


def _python_int(value):
    """Reference coercion: Python's int() on the decoded value, None when it raises."""
    if isinstance(value, str):
        try:
            return int(value.strip())
        except ValueError:
            return None
    if value is None:
        return None
    try:
        return int(value)
    except (TypeError, ValueError, OverflowError):
        return None


_POPULARITY_VALUES = st.one_of(
    st.integers(-10**6, 10**6), st.floats(-1e6, 1e6, allow_nan=False),
    st.booleans(), st.from_regex(r"[ \t]?[+-]?[0-9]{1,5}[ \t]?", fullmatch=True),
    st.text(alphabet="ab1.", max_size=4),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(_POPULARITY_VALUES, min_size=1, max_size=40))
def test_popularity_matches_python_int(spark, values):
    df = messages(spark, [event_bytes(popularity=v) for v in values])
    got = {r["offset"]: r["popularity"] for r in ingest.warehouse_rows(df).collect()}
    for offset, value in enumerate(values):
        assert got.get(offset) == _python_int(value), value


def test_archive_can_follow_event_time(spark):
    df = messages(spark, [event_bytes(timestamp=1704067320.5), event_bytes(timestamp=...)])
    got = {r["offset"]: r["window_start"] for r in ingest.raw_archive(df, clock="event").collect()}
    assert (got[0].hour, got[0].minute) == (0, 2)
    assert (got[1].hour, got[1].minute) == (0, 0)
    with pytest.raises(ValueError):
        ingest.raw_archive(df, clock="wall")
