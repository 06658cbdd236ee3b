"""Language identification on made-up languages: each joins syllables of its own, as the texts to reject do."""

import random

import numpy as np
import pytest

from encore.llm.language import SLOTS, counts, identify, keep_known_languages, learn

SYLLABLES = {
    "aa": "the ing and ion ent for her tha nth int ere tio ter est ers ati hat ate all".split(),
    "bb": "sch ein ich der und cht den ung lich ver gen ü ße keit zu auf mit ä".split(),
    "cc": "que ció ado los est nte con las res ñ par era dor ía por ente mos".split(),
}
UNKNOWN = {
    "new": "kää yyt ssa lla ään tta uus isi mme sta htä öön".split(),
    "greek": "και του της ους στη ειν αρα πολ".split(),
    "noise": list("qwertzuiopasdfghjklyxcvbnm"),
}


def text(draw, syllables, words):
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def examples(spark):
    draw = random.Random(2)
    rows = [(text(draw, s, draw.choice([5, 20, 60, 300])), lang) for lang, s in SYLLABLES.items() for _ in range(400)]
    rows += [(text(draw, SYLLABLES["aa"], 50), "bb") for _ in range(3)] + [(None, "aa"), ("123", "bb"), ("some text", None)]
    return spark.createDataFrame(rows, "text string, lang string").repartition(4)


def test_counts_do_not_depend_on_how_texts_are_cut(monkeypatch):
    import pyarrow as pa

    from encore.llm import language
    texts = pa.array(["Eine längere Zeile,  mit Zeichen!", None, "", "x", "ÄB 12 cd"])
    whole = counts(texts)
    assert whole.shape == (5, SLOTS) and whole.sum(1).tolist() == [2 * len("eine längere zeile mit zeichen ".encode()) - 3, 0, 0, 0, 2 * len("äb cd".encode()) - 3]
    monkeypatch.setattr(language, "COUNTED", 3)
    assert (counts(texts) == whole).all()


def test_held_out_texts_and_rejection(spark, examples):
    model = learn(examples)
    assert all(model.languages.count(lang) > 1 for lang in SYLLABLES)
    draw = random.Random(3)
    known = [(text(draw, s, draw.choice([5, 20, 60, 300])), lang) for lang, s in SYLLABLES.items() for _ in range(200)]
    unknown = [(text(draw, s, draw.choice([30, 60, 200])), None) for s in UNKNOWN.values() for _ in range(50)]
    found = identify(spark.createDataFrame(known + unknown, "text string, lang string"), model).collect()
    clean, strange = [r for r in found if r.lang], [r for r in found if not r.lang]
    assert np.mean([r.lang == r.lang_pred for r in clean]) >= 0.98
    assert np.mean([r.rejected for r in clean]) <= 0.02
    assert np.mean([r.rejected for r in strange]) >= 0.98


def test_filter_keeps_rows_whole(spark, examples):
    rows = [(1, None, "a"), (2, "", "b"), (3, "12 34!", "c"), (4, None, None)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, rejected string")
    named = examples.selectExpr("5L as doc_id", "text", "'kept' as rejected", "lang")
    kept = keep_known_languages(named.unionByName(odd, allowMissingColumns=True))
    assert kept.columns == ["doc_id", "text", "rejected", "lang"]
    left = kept.collect()
    assert {r.rejected for r in left} == {"kept"} and len(left) >= 1180


def test_without_labels_nothing_is_known(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert keep_known_languages(docs).count() == 0 and keep_known_languages(docs.limit(0)).count() == 0
    assert identify(docs, None).first().lang_pred == "und"
