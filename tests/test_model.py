import random

from pyspark.sql import functions as F

from encore.functions.labels import popularity_label
from encore.operators import features as FE
from encore.operators.forest import PopularityModel, fit_forest, serving_encoding
from encore.operators.requests import request_features, request_rejects
from encore.plans.scoring import score_requests


def _learnable(spark, n=1500):
    rng = random.Random(0)
    countries = ["AR", "BR", "CO", "ES", "MX", "US"]
    rows = []
    for i in range(n):
        hour, c = rng.randrange(24), rng.randrange(6)
        et = rng.choice(["new_release", "recommendation", "search_result"])
        pop = 3 * hour + 6 * c
        rows.append((f"t{i}", et, countries[c], pop, 1704067200.0 + 3600 * hour + i, hour))
    df = spark.createDataFrame(rows, "track_id string, event_type string, country string, "
                                     "popularity bigint, timestamp double, hour_of_day bigint")
    return df.withColumn("label", popularity_label(F.col("popularity")))


def test_forest_learns_and_reloads_equal(spark, scratch):
    rows = _learnable(spark)
    vocab = FE.fit_vocabulary(rows)
    split = FE.stratified_split(FE.keyed_feature_matrix(rows, vocab))
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    model = fit_forest(train, vocab, trees=10, max_depth=8)
    acc = model.predict(test).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.9
    model.save(f"{scratch}/m")
    again = PopularityModel.load(spark, f"{scratch}/m")
    a = model.predict(test).select(FE.ROW_KEY, "prediction")
    b = again.predict(test).select(FE.ROW_KEY, "prediction")
    assert a.exceptAll(b).count() == 0
    assert (again.hour_mean, again.hour_std) == (model.hour_mean, model.hour_std)


def _requests(spark):
    # Made-up scoring requests, one per validation outcome.
    rows = [
        (1, [15.0, 1.0, 1.0, 0.0, 0.0, 0.0], "a"), (2, [22.0, 0.0, 0.0, 0.0, 1.0, 0.0], None),
        (3, None, None), (4, [1.0, 0.0, 0.0, 0.0, 0.0], None),
        (5, [1.0, None, 0.0, 0.0, 0.0, 0.0], None), (6, [24.0, 0.0, 0.0, 0.0, 0.0, 0.0], None),
        (7, [1.5, 0.0, 0.0, 0.0, 0.0, 0.0], None), (8, [1.0, 2.0, 0.0, 0.0, 0.0, 0.0], None),
        (9, [1.0, 0.0, 1.0, 1.0, 0.0, 0.0], None), (10, [0.0, 0.0, 0.0, 0.0, 0.0, 0.0], "b"),
        (11, [-1.0, 0.0, 0.0, 0.0, 0.0, 0.0], None),
    ]
    return spark.createDataFrame(
        [(i, __import__("datetime").datetime(2024, 1, 1), t, inst) for i, inst, t in rows],
        "request_id bigint, received_at timestamp, track_id string, instance array<double>")


def test_request_validation(spark):
    df = _requests(spark)
    reasons = {r["request_id"]: r["reason"] for r in request_rejects(df).collect()}
    assert reasons == {3: "missing", 4: "length", 5: "null_element", 6: "hour", 7: "hour",
                       8: "flag", 9: "countries", 11: "hour"}
    valid = {r["request_id"]: (r["hour_of_day"], r["event_type_search_result"], r["country"])
             for r in request_features(df).collect()}
    assert valid == {1: (15, 1, "country_CO"), 2: (22, 0, "country_MX"), 10: (0, 0, None)}


def test_scoring_uses_saved_vocabulary(spark):
    rows = _learnable(spark, 600)
    vocab = FE.fit_vocabulary(rows)
    model = fit_forest(FE.feature_matrix(rows, vocab), vocab, trees=5, max_depth=5)
    encoded = serving_encoding(request_features(_requests(spark)), model.features, ["request_id"])
    first = {r["request_id"]: r for r in encoded.collect()}[1]
    assert first["country_CO"] == 1 and first["country_BR"] == 0
    assert first["event_type_search_result"] == 1 and first["event_type_recommendation"] == 0
    scored = score_requests(_requests(spark), model, "v9").collect()
    assert {r["request_id"] for r in scored} == {1, 2, 10}
    assert {r["prediction"] for r in scored} <= {"low", "medium", "high"}
    assert all(r["model_version"] == "v9" and r["timestamp"] == 1704067200.0 for r in scored)
    assert {r["request_id"]: r["features"]["country"] for r in scored}[10] is None
