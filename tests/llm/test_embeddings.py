"""Near vectors against all cosines, on vectors made up for the test."""

import numpy as np
import pytest

from encore.llm.embeddings import near_vectors


@pytest.mark.parametrize("block", [16, 2048])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr("encore.llm.embeddings.BLOCK", block)
    draw = np.random.default_rng(3)
    rows = []
    for i in range(300):
        base = rows[draw.integers(len(rows))][1] if i % 3 and rows else draw.normal(size=24).tolist()
        noise = draw.choice([0, 0.03, 0.075, 0.08, 0.1]) * draw.normal(size=24) * np.linalg.norm(base)
        rows.append((1000 - i, (np.array(base) + noise).astype(np.float32).tolist(), int(i % 2)))
    odd = [(2001, None, 1), (2002, [0.0] * 24, 1), (2003, [float("nan")] * 24, 1), (2004, [None] * 24, 1), (2005, rows[0][1], None), (2006, [], 0),
           (2007, [1.0, 0.0], 0), (2008, [2.0, 0.0], 0)]
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    links = (x @ x.T >= 0.93) & (label[:, None] == label) & ~np.eye(len(x), dtype=bool)
    least = np.array([r[0] for r in rows])
    for _ in rows:
        least = np.minimum(least, np.where(links, least, 10**6).min(1))
    right = {r[0]: (int(n), int(c), c == r[0]) for r, n, c in zip(rows, links.sum(1), least)}
    right |= {i: (0, i, True) for i, *_ in odd} | {2007: (1, 2007, True), 2008: (1, 2007, False)}
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").repartition(3)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(table).collect()} == right


def test_an_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
