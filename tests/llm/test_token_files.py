"""Token files against encodings of whole texts; all texts are made up for the test."""

import glob
import os
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from encore.llm import token_files
from encore.llm.token_files import id_checksums, read_token_files, write_token_files
from encore.llm.tokens import tokenizer


def texts():
    draw = random.Random(5)
    words = ["the", "Straße", "naïve", "don't", "日本語の", "12345", "<|endoftext|>", "a<|endoftext|>b", "\n\n", "   ", "\t", "\x1c", " ", "é", " ́x", "🙂👍🏽", "The", "THE,", "End.", "what?!", "é...", "<|ENDOFTEXT|>", "A<|EndOfText|>.", "it's.", "IT'S", "1.", "İ.", "x" * 40, "!?.."]
    return ["", None, " ", "a" * 5000, " " * 3000, *[draw.choice(["", " "]).join(draw.choices(words, k=k)) for k in [5, 30, 300] * 40]]


@pytest.mark.parametrize("name, by_word, dictionary", [("word_bpe_49k.json", True, True), ("word_bpe_49k.json", True, False), ("byte_bpe_50k.json", False, True)])
def test_round_trip(spark, scratch, monkeypatch, name, by_word, dictionary):
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 10)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    docs = [(7 * i - 50, t) for i, t in enumerate(texts())]
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, part int").repartition(5)
    write_token_files(frame, scratch, path, by_word=by_word, dictionary=dictionary)

    want, start = [], 0
    for i, text in sorted(docs):
        ids = [*tokenizer(path).encode(text or "", add_special_tokens=False).ids, 1]
        want.append((i, start, len(ids), ids))
        start += len(ids)
    tokens = read_token_files(spark, scratch)
    assert sorted(tuple(r) for r in tokens.collect()) == want
    assert sorted(tuple(r) for r in id_checksums(tokens).collect()) == [(i, s, n, zlib.crc32(np.array(ids, "<u4").tobytes())) for i, s, n, ids in want]
    for first, end in ((0, 1), (start // 3, start // 2), (start - 1, None), (start, None), (None, 40)):
        part = [r for r in want if r[1] < (start if end is None else end) and r[1] + r[2] > (first or 0)]
        assert sorted(tuple(r) for r in read_token_files(spark, scratch, first, end).collect()) == part

    column = pq.ParquetFile(glob.glob(f"{scratch}/tokens/*.parquet")[0]).metadata.row_group(0).column(4)
    assert ("DELTA_BINARY_PACKED" in column.encodings) != dictionary and column.has_dictionary_page == dictionary
    assert column.has_offset_index


def test_repeated_and_missing_ids(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c"), (1, "d")], "doc_id long, text string")
    write_token_files(docs, scratch, path)
    found = sorted((r.start, r.doc_id, r.n_tokens) for r in read_token_files(spark, scratch).collect())
    assert [r[1] for r in found] == [None, 1, 1, 1] and [a[0] + a[2] for a in found] == [r[0] for r in found[1:]] + [2 + 3 + 3 + 2]


def test_no_documents(spark, scratch):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), scratch, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert read_token_files(spark, scratch).count() == 0
