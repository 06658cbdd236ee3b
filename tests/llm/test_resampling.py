"""Importance resampling against a plain version; all texts are made up for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from encore.llm.resampling import resample

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest, buckets):
    words = WORD.findall((text or "").encode().lower())
    return len(words), [zlib.crc32(b" ".join(words[i : i + n])) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plainly(docs, target, percent, least, longest, buckets, seed):
    source, wanted = Counter(), Counter()
    for counts, texts in ((source, [t for _, t in docs]), (wanted, target)):
        for text in texts:
            counts.update(features(text, longest, buckets)[1])
    s_all, t_all = source.total(), wanted.total()
    rows = []
    for i, text in docs:
        n_words, found = features(text, longest, buckets)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((source[b] + 1) * (t_all + buckets)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: n for n, r in enumerate(able[: len(able) * percent // 100], 1)}
    return {(*r, ranks.get(r[0])) for r in rows}


@pytest.mark.parametrize("longest, percent", [(1, 10), (1, 100), (3, 35), (2, 0)])
def test_equals_the_plain_version(spark, longest, percent):
    draw = random.Random(longest)
    words = ["The", "straße", "x1", "Don't", "日本", "a" * 90, "...", "É", "\n", "fast", "engine"]
    docs = [(i, " ".join(draw.choices(words, k=draw.choice([0, 3, 30, 60])))) for i in range(300)] + [(300, None), (301, "fast " * 4000)]
    target = [None, "", *[" ".join(draw.choices(words[-2:] + words[:3], k=20)) for _ in range(20)]]
    got = resample(spark.createDataFrame([(*d, "s") for d in docs], "doc_id long, text string, score string").repartition(4),
                   spark.createDataFrame([(t,) for t in target], "text string"), percent, 5, longest, 500, 7)
    assert {tuple(r) for r in got.collect()} == plainly(docs, target, percent, 5, longest, 500, 7)


def test_repeated_and_missing_ids_are_drawn_to_the_row(spark):
    docs = spark.createDataFrame([(1, "one two three")] * 9 + [(None, "one two three")] * 2, "doc_id long, text string")
    got = resample(docs, docs.limit(0), percent=50, least_words=1).collect()
    assert len(got) == 11 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4, 5]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resample(docs, docs).collect() == []
