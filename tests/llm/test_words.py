import numpy as np
import pyarrow as pa

from encore.llm import words as w


def test_words_are_found_within_rows_and_blocks(monkeypatch):
    texts = ["Ab cd", None, "ab", "", "x", "y\tz\n", "é" * 9, "long" * 30 + " Q", "cd"]
    monkeypatch.setattr(w, "BLOCK_BYTES", 64)
    found = w.find_words(pa.array(texts))
    assert found.counts.tolist() == [2, 0, 1, 0, 1, 2, 1, 2, 1]
    assert found.hashes[0] == found.hashes[2] and found.hashes[1] == found.hashes[-1]
    assert len(set(found.hashes.tolist())) == 8


def test_a_slice_of_a_column_has_the_same_words():
    column = pa.array(["a b", "c d e", None, "f"])
    assert np.array_equal(w.find_words(column.slice(1)).hashes, w.find_words(column).hashes[2:])


def test_alphanumeric_words():
    assert w.find_words(pa.array(["it's a-b 3.5 naïve"]), w.ALPHANUMERIC).counts.tolist() == [7]
