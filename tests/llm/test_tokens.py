"""Token counts against encodings of whole texts; all texts are made up for the test."""

import os
import random

import pytest

from encore.llm.tokens import count_long, count_tokens, tokenizer


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def texts():
    draw = random.Random(5)
    words = ["the", "Straße", "naïve", "don't", "日本語のテキスト", "1234567", "<|endoftext|>", "\n\n", "   ", "é", "🙂👍🏽", "x" * 40, "!?.."]
    return ["", "a", "a" * 5000, " " * 3000, *[" ".join(draw.choices(words, k=k)) for k in (5, 300, 3000)], "".join(draw.choices(words, k=2000))]


def test_chunks_give_the_count_of_the_whole(path):
    encoder = tokenizer(path)
    for text in texts():
        for chunk, overlap in ((600, 50), (1500, 200)):
            assert count_long(encoder, text, chunk, overlap) == len(encoder.encode(text, add_special_tokens=False)), text[:40]


def test_documents(spark, path):
    rows = [*enumerate(texts()), (None, None)]
    found = count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), path, limit=100, chunk=1000, overlap=100)
    right = {i: len(tokenizer(path).encode(t or "", add_special_tokens=False)) for i, t in rows}
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in found.collect()} == {
        i: (len((t or "").encode()), right[i], right[i] > 100) for i, t in rows}
