"""The bigram model against dictionaries of counts, on texts made up for the test."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from encore.llm import ngram_model


def words_of(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "").split()


def reference(texts, stored_from):
    pairs, before = Counter(), defaultdict(set)
    for text in texts:
        tokens = ["<s>", *words_of(text), "</s>"]
        for v, w in zip(tokens, tokens[1:]):
            pairs[v, w] += 1
            before[w].add(v)
    lower = {w: len(v) for w, v in before.items()}
    seen = lambda counts: np.array([sum(c == k for c in counts) for k in (1, 2, 3, 4)])
    high, low = ngram_model.discounts(seen(pairs.values())), ngram_model.discounts(seen(lower.values()))
    cut = lambda c, d: max(c - d[min(c, 3) - 1], 0) if c else 0
    total = sum(lower.values())
    rest = total - sum(cut(c, low) for c in lower.values())
    unigram = lambda w: (cut(lower.get(w, 0), low) + rest / (len(lower) + 1)) / total
    context = Counter()
    kept = Counter()
    for (v, w), c in pairs.items():
        context[v] += c
        kept[v] += cut(c, high) if c >= stored_from else 0

    def probability(v, w):
        if v not in context:
            return unigram(w)
        c = pairs[v, w]
        return (cut(c, high) if c >= stored_from else 0) / context[v] + (1 - kept[v] / context[v]) * unigram(w)

    return probability, context, len(lower)


@pytest.mark.parametrize("stored_from", [1, 2])
def test_scores_equal_those_of_dictionaries(spark, stored_from):
    draw = random.Random(1)
    words = [f"w{int(draw.paretovariate(0.7))}" for _ in range(3000)] + ["Été", "été"]
    texts = [None, "", *[" ".join(draw.choices(words, k=draw.choice([1, 3, 30, 200]))) for _ in range(150)]]
    model = ngram_model.train(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3), stored_from)
    probability, context, types = reference(texts, stored_from)
    assert (model.tokens, model.types) == (sum(context.values()), types)
    for v in ("w1", "<s>", "never"):
        assert math.isclose(sum(probability(v, w) for w in [*[w for w in context if w != "<s>"], "</s>", "unseen"]), 1)
    rows = [(i, i % 2 == 0, t) for i, t in enumerate([*texts[:40], "never seen w1 w2", "W1 w1"])]
    for r in ngram_model.score(spark.createDataFrame(rows, "doc_id long, held_out boolean, text string"), model).collect():
        tokens = ["<s>", *words_of(rows[r.doc_id][2]), "</s>"]
        counts = [context["<s>" if w == "</s>" else w] for w in tokens[1:]]
        assert (r.n_tokens, r.n_known) == (len(counts), sum(c > 0 for c in counts))
        assert math.isclose(r.base_score, sum(math.log10((c + 1) / (model.tokens + types + 1)) for c in counts), rel_tol=1e-9)
        assert math.isclose(r.score, sum(math.log10(probability(v, w)) for v, w in zip(tokens, tokens[1:])), rel_tol=1e-6)


def test_a_model_of_nothing_scores_anything(spark):
    model = ngram_model.train(spark.createDataFrame([], "text string"))
    found = ngram_model.score(spark.createDataFrame([(1, True, "a b"), (2, True, None)], "doc_id long, held_out boolean, text string"), model).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in found] == [(3, 0, 0), (1, 0, 0)]
    assert all(np.isfinite(r.score) for r in found)
