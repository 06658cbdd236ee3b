"""Token counts of whole texts with a Hugging Face tokenizer file.

Texts are encoded as they are. A huge text is encoded in overlapping chunks
with offsets: where both encodings of an overlap have a run of tokens at equal
places, far enough from the cut edges, all further tokens are the same in
either, and the counts are joined there. If no such place is found, the chunks
are encoded again with a wider overlap.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.staging import pieces, read

VOCABULARY = "word_bpe_49k.json"
#: Characters of a chunk; longer texts are cut.
CHUNK = 1 << 16
OVERLAP = 1 << 10
#: Tokens in a row that must agree in both encodings, besides an equal margin to each cut edge.
AGREEING = 16


@cache
def tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(path)
    found.no_truncation()
    found.no_padding()
    return found


def splice(left: list[tuple], right: list[tuple]) -> tuple[int, int] | None:
    """Indexes into two encodings of an overlap from which both are the same, or None.

    Tokens are (start, end, id) with places in the whole text. The run must lie
    between the right chunk's start and the left chunk's end with a margin, so
    that neither cut has a part in it.
    """
    places = {token: i for i, token in enumerate(right)}
    run = 0
    for i, token in enumerate(left[: len(left) - AGREEING]):
        at = places.get(token)
        run = run + 1 if at is not None and at >= AGREEING and (not run or right[at - 1] == left[i - 1]) else int(at is not None and at >= AGREEING)
        if run == AGREEING:
            return i - AGREEING // 2, at - AGREEING // 2
    return None


def count_long(encoder, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of a text that is encoded in overlapping chunks."""

    def tokens(start: int, end: int) -> list[tuple]:
        found = encoder.encode(text[start:end], add_special_tokens=False)
        return [(a + start, b + start, id) for (a, b), id in zip(found.offsets, found.ids)]

    total, start, end = 0, 0, chunk
    held = tokens(0, end)
    skipped = 0  # tokens of ``held`` that are counted already
    while end < len(text):
        width = overlap
        while True:
            start_next = max(start, end - width)
            following = tokens(start_next, end + chunk)
            tail = next((i for i, t in enumerate(held) if t[0] >= start_next), len(held))
            join = splice(held[tail:], following)
            if join and tail + join[0] >= skipped:
                break
            if start_next == start:  # nothing is stable in the whole chunk: take both as one
                join = None
                break
            width *= 4
        if join:
            total += tail + join[0] - skipped
            start, skipped = start_next, join[1]
        else:
            following = tokens(start, end + chunk)
        held, end = following, end + chunk
    return total + len(held) - skipped


def count_tokens(docs: DataFrame, path: str, limit: int = 2048, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for each document.

    ``path`` names the tokenizer file on every worker. No special tokens are
    added; such strings inside a text are what the tokenizer makes of them. A
    null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(path)
        for batch in pieces(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            n = np.zeros(len(texts), np.int64)
            short = [i for i, t in enumerate(texts) if len(t) <= chunk]
            for i, found in zip(short, encoder.encode_batch_fast([texts[i] for i in short], add_special_tokens=False)):
                n[i] = len(found)
            for i in set(range(len(texts))) - set(short):
                n[i] = count_long(encoder, texts[i], chunk, overlap)
            size = [len(t.encode()) for t in texts]
            yield pa.record_batch([batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(n), pa.array(n > limit)],
                                  ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document by the vocabulary file in the folder that TOKENIZER_DIR names."""
    return count_tokens(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
