"""Benchmark passages against a search of every window in every text, on texts made up for the test."""

import hashlib
import random
import re

import pytest

from encore.llm.decontaminate import contamination, remove_passages

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, window=10):
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            size = min(window, len(p))
            if item is None or not p:
                continue
            for j in range(len(p) - size + 1):
                for i in range(len(w) - size + 1):
                    if w[i : i + size] == p[j : j + size]:
                        hit.update(range(i, i + size))
                        found.add(str(item))
        out.append((doc, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


def made_up(short):
    draw = random.Random(4)
    lexicon = [f"w{i}" for i in range(12)] + ["été", "It's", "3.5"]
    items = [(i, " ".join(draw.choices(lexicon, k=draw.choice([12, 20, 31, *short])))) for i in range(25)]
    items += [(7, items[3][1]), (100, items[4][1] + " tail"), (None, "no id here at all"), (55, None), (56, "?!")]
    docs = [(1, None), (2, ""), (3, "..."), (None, items[0][1])]
    for i in range(60):
        text = draw.choices(lexicon, k=draw.choice([0, 5, 40, 150]))
        if i % 2:
            passage = draw.choice([t for _, t in items if t]).split(" ")
            text += passage[draw.choice([0, 0, 2]) :] + draw.choices(lexicon, k=3)
        docs.append((i + 10, draw.choice([" ", ", ", "\n"]).join(text).upper() if i % 5 == 0 else " ".join(text)))
    return docs, items


@pytest.mark.parametrize(("short", "part"), [([], 10**6), ([1, 2, 9], 10**6), ([4], 60)])
def test_hits_equal_those_of_every_window(spark, monkeypatch, short, part):
    monkeypatch.setattr("encore.llm.decontaminate.AUTOMATON_WORDS", part)
    docs, items = made_up(short)
    found = contamination(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == expected(docs, items)


def test_passages_are_cut_and_the_rest_stays(spark):
    passage = " ".join(f"q{i}" for i in range(12))
    rows = [(1, f"Before — {passage.upper()}. After it came nine other words, all quite new and clean, you see!", 5, "h"),
            (2, "clean text", 10, "i"), (3, passage + " x", 9, "j"), (4, None, None, "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, hits string")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    left = {r.doc_id: tuple(r) for r in remove_passages(docs, items).collect()}
    text = "Before — . After it came nine other words, all quite new and clean, you see!"
    assert left == {1: (1, text, len(text), "h"), 2: rows[1], 4: rows[3]}
    assert remove_passages(docs, items.limit(0)).count() == 4
    assert contamination(docs.limit(0), items).count() == 0
