import pytest

from encore.functions.labels import CLASS_NAMES
from encore.operators.evaluation import classification_report


def test_report_matches_worked_example(spark):
    pairs = [(0, 0)] * 6 + [(1, 0), (1, 1), (2, 0), (2, 1)]
    df = spark.createDataFrame(pairs, "label int, prediction int")
    got = {r["row"]: r for r in classification_report(df, class_names=CLASS_NAMES).collect()}
    assert got["accuracy"]["f1"] == pytest.approx(0.7)
    assert got["accuracy"]["precision"] is None and got["accuracy"]["support"] == 10
    assert got["low"]["f1"] == pytest.approx(0.857143, abs=1e-6)
    assert got["medium"]["f1"] == pytest.approx(0.5)
    assert got["high"]["f1"] == 0.0 and got["high"]["precision"] == 0.0
    assert got["macro avg"]["f1"] == pytest.approx(0.452381, abs=1e-6)
    assert got["weighted avg"]["f1"] == pytest.approx(0.614286, abs=1e-6)
    assert got["weighted avg"]["support"] == 10


def test_report_per_group_and_predicted_only_class(spark):
    df = spark.createDataFrame([("v1", "low", "high"), ("v1", "low", "low"), (None, "medium", "medium")],
                               "mv string, actual string, predicted string")
    rows = classification_report(df, "actual", "predicted", ["mv"]).collect()
    v1 = {r["row"]: r for r in rows if r["mv"] == "v1"}
    assert set(v1) == {"low", "high", "accuracy", "macro avg", "weighted avg"}
    assert v1["high"]["support"] == 0 and v1["high"]["recall"] == 0.0
    assert {r["row"] for r in rows if r["mv"] is None} == {"medium", "accuracy", "macro avg",
                                                          "weighted avg"}
