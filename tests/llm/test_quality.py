"""Quality scores on held-out texts; the texts are made up for the test."""

import random

import numpy as np

from encore.llm.quality import evaluate, fit, score_quality


def test_interactions_are_learned():
    draw = np.random.default_rng(0)
    x = draw.normal(size=(6000, 3)).astype(np.float32)
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0)).astype(float)
    assert ((evaluate(fit(x[:4000], y[:4000]), x[4000:]) > 0.5) == y[4000:]).mean() > 0.9


def test_held_out_texts_are_told_apart(spark):
    draw = random.Random(1)
    rows, labels = [], []
    for i in range(900):
        words = ["".join(draw.choices("abcdefghiklmnorstu", k=draw.randint(2, 9))) for _ in range(draw.randint(5, 80))]
        good = i % 3 > 0
        if not good:
            words = [w.upper() + "!!" for w in words] if i % 2 else [words[0]] * len(words)
        rows.append((i, i % 4 == 0, " ".join(words)))
        labels.append((i, int(good)))
    odd = [(1000, True, None), (1001, False, ""), (None, False, "x" * 200_000)]
    found = score_quality(
        spark.createDataFrame(rows + odd, "doc_id long, held_out boolean, text string"),
        spark.createDataFrame(labels + [(1000, None), (None, 1), (7777, 0)], "doc_id long, quality int")).collect()
    assert len(found) == 903 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    out = [r.predicted == labels[r.doc_id][1] for r in found if r.held_out and r.doc_id < 900]
    assert sum(out) > 0.95 * len(out)


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, False, "a")], "doc_id long, held_out boolean, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert score_quality(docs, labels).first().score == 0.5
    assert score_quality(docs.limit(0), labels).count() == 0
