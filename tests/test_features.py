import math

import pytest
from pyspark.sql import functions as F

from encore.operators import features as FE
from encore.operators.forest import hour_scaling
from tests.helpers import warehouse


def _rows(spark, n, label_of):
    return spark.createDataFrame(
        [(f"t{i}", "search_result" if i % 3 else "new_release", ["CO", "ES", "AR"][i % 3],
          50, 1704067200.0 + i, i % 24, label_of(i)) for i in range(n)],
        "track_id string, event_type string, country string, popularity bigint, "
        "timestamp double, hour_of_day bigint, label int")


def test_quotas_example():
    quotas = FE.train_quotas({0: 6419, 1: 1631, 2: 1950})
    assert {c: n - quotas[c] for c, n in {0: 6419, 1: 1631, 2: 1950}.items()} == {
        0: 1284, 1: 326, 2: 390}


def test_single_row_label_is_an_error():
    with pytest.raises(ValueError):
        FE.train_quotas({0: 10, 1: 1})


def test_exact_split_sizes_and_partition_independence(spark):
    rows = _rows(spark, 997, lambda i: [0, 0, 1, 2, 0, 1][i % 6])
    vocab = FE.fit_vocabulary(rows)
    matrix = FE.keyed_feature_matrix(rows, vocab)
    split = FE.stratified_split(matrix)
    counts = {(r["split"], r["label"]): r["rows"] for r in FE.split_counts(split).collect()}
    n = 997
    assert sum(v for (s, _), v in counts.items() if s == "test") == math.ceil(0.2 * n)
    quotas = FE.train_quotas({c: sum(v for (_, l), v in counts.items() if l == c) for c in (0, 1, 2)})
    assert all(counts[("train", c)] == q for c, q in quotas.items())
    again = FE.stratified_split(FE.keyed_feature_matrix(rows.repartition(7), vocab))
    key = ["hour_of_day", "label", FE.ROW_KEY, "split"]
    assert split.select(*key).exceptAll(again.select(*key)).count() == 0
    assert split.count() == n


def test_approx_split_bounds(spark):
    rows = _rows(spark, 3000, lambda i: i % 3)
    matrix = FE.keyed_feature_matrix(rows, FE.fit_vocabulary(rows))
    counts = {(r["split"], r["label"]): r["rows"]
              for r in FE.split_counts(FE.approx_stratified_split(matrix)).collect()}
    for c in range(3):
        assert counts[("train", c)] + counts[("test", c)] == 1000
        assert abs(counts[("train", c)] - 800) <= max(10, 3 * math.sqrt(0.16 * 1000))


def test_vocabulary_drops_first_and_orders_by_code_point(spark):
    rows = _rows(spark, 6, lambda i: 0).withColumn(
        "country", F.when(F.col("country") == "ES", F.lit("co")).otherwise(F.col("country")))
    vocab = FE.fit_vocabulary(rows)
    assert vocab.values["country"] == ["AR", "CO", "co"]
    assert vocab.features == ["hour_of_day", "event_type_search_result", "country_CO", "country_co"]
    frame = {(r["source_column"], r["value"]): (r["feature"], r["position"])
             for r in FE.vocabulary_frame(spark, vocab).collect()}
    assert frame[("country", "AR")] == (None, None)
    assert frame[("country", "co")] == ("country_co", 4)


def test_vocabulary_refuses_too_many_categories(spark, monkeypatch):
    monkeypatch.setattr(FE, "MAX_CATEGORIES", 2)
    with pytest.raises(ValueError, match="country"):
        FE.fit_vocabulary(_rows(spark, 30, lambda i: 0))


def test_training_rows_window_and_labels(spark):
    df = warehouse(spark, [
        {"track_id": "a", "popularity": 39, "event_type": "x", "country": "CO",
         "timestamp": 1704067200.0, "ingestion_timestamp": "2024-01-01T00:00:00"},
        {"track_id": "b", "popularity": 70, "event_type": "x", "country": "CO",
         "timestamp": 1704067200.0, "ingestion_timestamp": "2023-12-31T23:59:59.999999"},
        {"track_id": "c", "popularity": 70, "event_type": "x", "country": None,
         "timestamp": 1704067200.0, "ingestion_timestamp": "2024-01-02T00:00:00"},
        {"track_id": "d", "popularity": 40, "event_type": "x", "country": "CO",
         "timestamp": 1704067200.0, "ingestion_timestamp": "nope"},
        {"track_id": "e", "popularity": 70, "event_type": "x", "country": "CO",
         "timestamp": 1704070800.0, "ingestion_timestamp": "2030-01-01T00:00:00"},
    ])
    got = {r["track_id"]: (r["label"], r["hour_of_day"])
           for r in FE.training_rows(df, "2024-03-31 00:00:00").collect()}
    assert got == {"a": (0, 0), "e": (2, 1)}


def test_cap_sample_is_exact_and_order_free(spark):
    rows = _rows(spark, 200, lambda i: i % 3)
    a = FE.training_cap_sample(rows, 50)
    b = FE.training_cap_sample(rows.repartition(5).orderBy(F.rand(3)), 50)
    assert a.count() == 50 and a.exceptAll(b).count() == 0
    assert FE.training_cap_sample(rows, 500).count() == 200


def test_hour_scaling_population_deviation(spark):
    train = spark.createDataFrame([(0,), (2,)], "hour_of_day bigint")
    assert hour_scaling(train) == (1.0, 1.0)
    flat = spark.createDataFrame([(5,), (5,)], "hour_of_day bigint")
    assert hour_scaling(flat) == (5.0, 1.0)


def test_label_balance_shares_sum_to_one(spark):
    rows = _rows(spark, 90, lambda i: i % 2)
    sums = FE.label_balance(rows).groupBy("event_type", "country").agg(F.sum("share")).collect()
    assert all(abs(r[2] - 1.0) < 1e-12 for r in sums)


def test_training_rows_can_leave_out_new_releases(spark):
    df = warehouse(spark, [
        {"track_id": "a", "popularity": 0, "event_type": "new_release", "country": "CO",
         "timestamp": 1704067200.0, "ingestion_timestamp": "2024-01-01T00:00:00"},
        {"track_id": "b", "popularity": 50, "event_type": "search_result", "country": "CO",
         "timestamp": 1704067200.0, "ingestion_timestamp": "2024-01-01T00:00:00"}])
    kept = FE.training_rows(df, "2024-01-02 00:00:00", ["new_release"]).collect()
    assert [r["track_id"] for r in kept] == ["b"]


def test_split_buckets_grow_with_rows():
    assert FE.split_buckets(10) == 1024
    assert FE.split_buckets(3_000_000_000) == 4096
    assert FE.split_buckets(10**12) == 65536
