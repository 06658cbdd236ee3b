"""Near copies against all pairs compared one by one, on texts made up for the test."""

import random

import pytest

from encore.llm.jaccard_join import drop_near_copies, near_copies

WHITE = " \t\n\v\f\r"


def words(text):
    for c in WHITE[1:]:
        text = text.replace(c, " ")
    return [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text).split(" ") if w]


def shingles(text, size):
    w = words(text or "")
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def expected(rows, size, percent):
    sets = [(i, shingles(t, size)) for i, t in rows]
    least = {i: i for i, _ in sets if i is not None}
    changed = True
    links = [(i, j) for i, a in sets for j, b in sets
             if a and b and i is not None and j is not None and i < j and 100 * len(a & b) >= percent * len(a | b)]
    while changed:
        changed = False
        for i, j in links:
            low = min(least[i], least[j])
            changed |= least[i] != low or least[j] != low
            least[i] = least[j] = low
    return sorted(((i, len(s), least.get(i)) for i, s in sets), key=str)


def made_up_texts(seed, families=12, copies=12):
    draw = random.Random(seed)
    lexicon = [f"w{i}" for i in range(400)] + ["été", "Straße", "日本"]
    texts = [None, "", " \n\t ", "one", "One", "two words", "TWO  words", "a b c", "x " * 4000, "Ünïcode ÜNÏCODE a b"]
    shared = draw.choices(lexicon, k=30)
    for _ in range(families):
        base = draw.choices(lexicon, k=draw.choice([4, 11, 25, 60, 200, 900]))
        if draw.random() < 0.5:
            base += shared
        for _ in range(copies):
            edited = list(base)
            for _ in range(draw.choice([0, 0, 1, 2, len(base) // 40, len(base) // 25])):
                edited[draw.randrange(len(edited))] = draw.choice(lexicon)
            texts.append((" " if draw.random() < 0.8 else "\n").join(edited[: draw.choice([len(edited), len(edited) - 2])]))
    draw.shuffle(texts)
    return list(enumerate(texts, 5))


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_components_equal_those_of_all_pairs(spark, size, percent):
    rows = made_up_texts(size) + [(None, "a b c"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = sorted(map(tuple, near_copies(docs, size, percent).collect()), key=str)
    assert found == expected(rows, size, percent)


def test_an_empty_table_gives_an_empty_result(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_document_of_each_group_stays_with_all_columns(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(3, text, "x", 1), (1, text + " end", "y", 2), (2, "other words", None, 3), (None, text, "z", 4), (4, None, "n", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string, component_id int")
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.component_id for r in kept.collect())) == [2, 3, 4, 5]
