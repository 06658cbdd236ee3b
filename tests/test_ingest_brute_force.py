"""The ingest rules against a plain-Python reading of every message in the tables."""

import datetime
import json
import math

import pytest

from encore.plans import ingest


def _parse(value):
    if value is None:
        return None, "null"
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None, "encoding"
    try:
        doc = json.loads(text)
    except ValueError:
        return None, "syntax"
    if not isinstance(doc, dict):
        return None, "shape"
    return doc, None


def _int_value(doc):
    if "popularity" not in doc:
        return 0
    v = doc["popularity"]
    if v is None or isinstance(v, (list, dict)):
        return None
    if isinstance(v, str):
        try:
            return int(v.strip())
        except ValueError:
            return None
    if isinstance(v, float) and not math.isfinite(v):
        return None
    return int(v)


def _float_value(doc):
    if "timestamp" not in doc:
        return 0.0
    v = doc["timestamp"]
    if v is None or isinstance(v, (list, dict)):
        return None
    if isinstance(v, str):
        try:
            return float(v.strip())
        except ValueError:
            return None
    return float(v)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_warehouse_rows_and_rejects_match_python(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    msgs = spark.read.parquet(f"{folder}/topic_messages.parquet").collect()
    expect_rows, expect_rejects = {}, {}
    for m in msgs:
        key = (m["topic"], m["partition"], m["offset"])
        doc, reason = _parse(m["value"])
        if doc is None:
            expect_rejects[key] = ("parse", reason)
            continue
        pop, ts = _int_value(doc), _float_value(doc)
        if pop is None:
            expect_rejects[key] = ("warehouse", "popularity")
        elif ts is None:
            expect_rejects[key] = ("warehouse", "timestamp")
        else:
            expect_rows[key] = (doc.get("track_id"), doc.get("event_type"), doc.get("country"),
                                pop, ts)
    got_rows = {(r["topic"], r["partition"], r["offset"]):
                (r["track_id"], r["event_type"], r["country"], r["popularity"], r["timestamp"])
                for r in ingest.warehouse_rows(spark, folder).collect()}
    got_rejects = {(r["topic"], r["partition"], r["offset"]): (r["stage"], r["reason"])
                   for r in ingest.message_rejects(spark, folder).collect()}
    assert got_rejects == expect_rejects
    assert got_rows == expect_rows


def _iso(seconds):
    stamp = datetime.datetime.fromtimestamp(seconds, tz=datetime.timezone.utc)
    return stamp.replace(tzinfo=None).isoformat()


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_replay_documents_match_python(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    expect = {}
    for m in spark.read.parquet(f"{folder}/topic_messages.parquet").collect():
        doc, _ = _parse(m["value"])
        if doc is None:
            continue
        ts = doc.get("timestamp")
        if isinstance(ts, bool) or not isinstance(ts, (int, float)):
            continue
        try:
            iso = _iso(ts)
        except (OverflowError, ValueError, OSError):
            continue
        expect[(m["topic"], m["partition"], m["offset"])] = {**doc, "timestamp": iso}
    got = {(r["topic"], r["partition"], r["offset"]): json.loads(r["doc"])
           for r in ingest.replay_documents(spark, folder).collect()}
    assert got.keys() == expect.keys()
    assert got == expect


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_message_documents_match_python(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    expect = {}
    for m in spark.read.parquet(f"{folder}/topic_messages.parquet").collect():
        doc, _ = _parse(m["value"])
        if doc is None:
            continue
        stamp = m["timestamp"].astimezone(datetime.timezone.utc).replace(tzinfo=None)
        expect[(m["topic"], m["partition"], m["offset"])] = {
            **doc, "ingestion_timestamp": stamp.isoformat()}
    got = {(r["topic"], r["partition"], r["offset"]): json.loads(r["doc"])
           for r in ingest.message_documents(spark, folder).collect()}
    assert got == expect
