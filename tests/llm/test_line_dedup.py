"""Line dedup against a comparison of all lines, on texts made up for the test."""

import os
import random

from encore.llm.line_dedup import (
    ALONE, SHINGLE, SHORTEST, band_members, dedup_lines, drop_repeated_lines, lines_of, signatures, similar_lines,
)
from encore.llm.staging import Stage


def shingles(line):
    b = line.encode()
    return {b[i : i + SHINGLE] for i in range(len(b) - SHINGLE + 1)}


def expected(rows, similarity=0.8):
    lines = [(doc, pos, line, line.strip(" \t\r").lower()) for doc, text in sorted(rows) for pos, line in enumerate((text or "").split("\n"))]
    long = [(doc, pos, shingles(norm) if len(norm.encode()) >= SHORTEST else {norm}) for doc, pos, _, norm in lines
            if len(norm.encode()) >= SHORTEST or (len(norm.encode()) >= ALONE and any(c.isalpha() for c in norm))]
    root = list(range(len(long)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, (_, _, a) in enumerate(long):
        for j, (_, _, b) in enumerate(long[:i]):
            if len(a & b) >= similarity * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    gone = {(doc, pos) for i, (doc, pos, _) in enumerate(long) if find(i) != i}
    return {doc: None if text is None else "\n".join(l for p, l in enumerate(text.split("\n")) if (doc, p) not in gone) for doc, text in rows}


def test_one_line_of_each_group_stays(spark):
    draw = random.Random(2)
    word = lambda: "".join(draw.choices("abcdeéß", k=draw.randint(2, 9)))
    lines = [" ".join(word() for _ in range(draw.choice([2, 8, 30, 60]))) for _ in range(40)]
    rows = [(1, None), (2, ""), (3, "\n\n"), (4, "}"), (5, "}")]
    for i in range(6, 60):
        own = [" ".join(word() for _ in range(20)) for _ in range(2)]
        text = own + draw.choices(lines, k=draw.randint(0, 4))
        if i % 3 == 0:
            text.append(draw.choice(lines[20:]) + " " + word())
        if i % 4 == 0:
            text.append("  " + draw.choice(lines).upper().replace("SS", "ß") + "\r")
        rows.append((i, "\n".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.text for r in dedup_lines(docs).collect()}
    right = expected(rows)
    assert found.keys() == right.keys()
    assert sum(found[d] != right[d] for d in right) == 0


def test_near_copies_are_found_among_unlike_lines_of_their_band(spark):
    draw = random.Random(5)
    text = lambda n: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=n)).replace("  ", "a ").strip() + "."
    form = text(700)
    rows = []
    for i in range(0, 240, 2):
        own = f"{form} {text(100)}"  # two such lines are alike in about 0.77 of their shingles
        rows += [(i, own), (i + 1, own[:-1] + "!")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.text for r in dedup_lines(docs).collect()}
    assert found == expected(rows)


def test_lines_that_differ_in_one_character_are_near_copies(spark):
    draw = random.Random(9)
    rows = []
    for i, n in enumerate(range(52, 101, 4)):
        line = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=n))
        rows += [(2 * i, line), (2 * i + 1, line[: n // 2] + "7" + line[n // 2 + 1 :])]
    found = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("n_dropped = 1").collect()
    assert sorted(r.doc_id for r in found) == [d for d, _ in rows if d % 2]


def test_recall_on_short_lines(spark):
    """Of lines just similar enough, nearly all are found."""
    draw = random.Random(4)
    rows = []
    while len(rows) < 800:
        line = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(24, 60)))
        other = line[: -draw.randint(1, 8)] + "".join(draw.choices("0123456789", k=draw.randint(0, 3)))
        a, b = shingles(line), shingles(other)
        if len(other) >= SHORTEST and 0.8 <= len(a & b) / len(a | b) <= 0.85:
            rows += [(len(rows), line), (len(rows) + 1, other)]
    assert dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("n_dropped = 1").count() >= 0.95 * 400


def test_short_lines_lose_exact_repeats_only(spark):
    rows = [(1, "Share this page\n}\nYes."), (2, "share this page \n}\nYes.\n--------------"), (3, "Share that page\n--------------")]
    found = {r.doc_id: r.text for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "}\nYes.\n--------------", 3: rows[2][1]}


def test_odd_rows_and_columns(spark):
    line = "the very same line of text"
    rows = [(1, line, 9, "a"), (1, line, 9, "b"), (2, line, 9, "c"), (3, line + "\nnew", 9, "d"), (None, None, 9, "e"), (5, "", 9, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, line_id string")
    kept = drop_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[3]) == [rows[0], rows[1], (3, "new", 3, "d"), rows[4], rows[5]]
    assert dedup_lines(docs.limit(0)).count() == 0


def test_unlike_lines_seldom_share_a_band(spark):
    """What is written for ties must follow the similar lines, not all lines of the corpus."""
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(3, 9))) for _ in range(300)]
    rows = [(i, "\n".join(" ".join(draw.choices(words, k=40)) for _ in range(10))) for i in range(400)]
    lines = lines_of(spark.createDataFrame(rows, "doc_id long, text string"))
    assert band_members(signatures(lines)).select("line_id").distinct().count() < 0.05 * 4000


def test_unlike_lines_of_one_form_are_not_written_as_pairs(spark):
    """No table of the search may grow with the square of the lines that share a form."""
    draw = random.Random(3)
    text = lambda n: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    form = text(700)
    rows = [(i, form + text(160)) for i in range(300)]  # two such lines are alike in about 0.68 of their shingles
    stage = Stage(spark, "forms")
    found = similar_lines(lines_of(spark.createDataFrame(rows, "doc_id long, text string")), stage)
    assert found.count() == 0
    sizes = {name: spark.read.parquet(f"{stage.folder}/{name}").count() for name in os.listdir(stage.folder.removeprefix("file:"))}
    assert max(sizes.values()) < 20 * len(rows), sizes


def test_documents_are_split_into_lines_once(spark):
    """Documents are read for their lines and for the result, not again for every step between."""
    rows = [(i, f"a line that many documents have, with number {i % 7} in it\nand one that is the same in all") for i in range(40)]
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    docs = spark.createDataFrame(rows, "doc_id long, text string").mapInArrow(counted, "doc_id long, text string")
    assert len(dedup_lines(docs).collect()) == len(rows)
    assert seen.value == 2 * len(rows)


def test_long_lines_that_repeat_themselves_are_compared(spark):
    """They have few different windows, of which none may have a low hash."""
    draw = random.Random(6)
    rows = []
    for i in range(0, 60, 2):
        cell = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=15))
        rows += [(i, cell * 60), (i + 1, cell * 64)]
    found = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("n_dropped = 1").collect()
    assert sorted(r.doc_id for r in found) == [d for d, _ in rows if d % 2]
