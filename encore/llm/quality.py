"""Text quality by a generalised additive model with pairwise interactions.

A text becomes a few shares and rates of its characters and words. Boosted
shallow trees, one feature at a time in turns, add up to a lookup table for
each feature; further ones add tables for the pairs of features that explain
most of what is left. A score is the sum of the looked-up values.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.language import held_out
from encore.llm.staging import Stage, pieces, read
from encore.llm.words import find_words, shingle_sets, text_bytes

FEATURES = (
    "log_bytes", "upper", "lower", "digits", "marks", "symbols", "spaces", "line_ends", "beyond_ascii",
    "word_bytes", "distinct_words", "repeated_words", "odd_word_ends", "long_words",
)
_KINDS = np.full(256, 4, np.int64)
for _kind, _characters in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", ".,;:'\"()?-", None, " \t", "\r\n")):
    if _characters:
        _KINDS[[ord(c) for c in _characters]] = _kind
_KINDS[128:] = 7
BINS, PAIR_BINS = 32, 8


class Additive(NamedTuple):
    """Bin edges and tables of each feature; tables of pairs over coarser bins."""

    bias: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]


def features(column: pa.Array) -> np.ndarray:
    data, rows = text_bytes(column)
    n = len(column)
    kinds = _KINDS[data]
    counts = np.bincount(np.repeat(np.arange(n) * 8, np.diff(rows)) + kinds, minlength=n * 8).reshape(n, 8)
    size = np.diff(rows)
    words = find_words(column)
    row = np.repeat(np.arange(n), words.counts)
    many = np.maximum(words.counts, 1)
    again = np.zeros(len(row), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1])
    by_row = lambda flags: np.bincount(row, flags, n) / many
    length = words.ends - words.starts
    return np.column_stack([
        np.log1p(size), counts / np.maximum(size, 1)[:, None], by_row(length), shingle_sets(column, 1).sizes / many,
        by_row(again), by_row(np.isin(kinds[words.ends - 1], (4,)) | (data[words.ends - 1] == 33)), by_row(length > 25),
    ]).astype(np.float32)


def _leaves(gain: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Values of a tree with up to four leaves over ordered bins, from their gradients and curvatures."""

    def best(a: int, b: int) -> int:
        g, h = np.cumsum(gain[a:b]), np.cumsum(weight[a:b]) + 1
        left = g[:-1] ** 2 / h[:-1] + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1)
        return a + 1 + int(left.argmax()) if b - a > 1 else b

    middle = best(0, len(gain))
    cuts = sorted({0, best(0, middle), middle, best(middle, len(gain)), len(gain)})
    out = np.empty(len(gain))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = gain[a:b].sum() / (weight[a:b].sum() + 1)
    return out


def _quarters(gain: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts both features of a pair once: what it explains, and its values."""
    g, h = gain.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    parts = []
    for x in (g, h):
        a, b, c = x[:-1, :-1], x[:-1, -1:] - x[:-1, :-1], x[-1:, :-1] - x[:-1, :-1]
        parts.append((a, b, c, x[-1, -1] - a - b - c))
    explained = sum(x**2 / (y + 1) for x, y in zip(*parts))
    i, j = np.unravel_index(explained.argmax(), explained.shape)
    out = np.empty_like(gain)
    for rows, columns, k in ((slice(None, i + 1), slice(None, j + 1), 0), (slice(None, i + 1), slice(j + 1, None), 1),
                             (slice(i + 1, None), slice(None, j + 1), 2), (slice(i + 1, None), slice(j + 1, None), 3)):
        out[rows, columns] = parts[0][k][i, j] / (parts[1][k][i, j] + 1)
    return float(explained[i, j]), out


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.1, pairs: int = 6) -> Additive:
    """Fit to features and labels 0 or 1; without examples of both, the score is constant."""
    bias = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if len(y) else np.zeros(0) for c in x.T]
    tables, found = [np.zeros(len(e) + 1) for e in edges], []
    if 0 < y.sum() < len(y):
        bins = [np.searchsorted(e, c, "right") for e, c in zip(edges, x.T)]
        total = np.full(len(y), bias)

        def sums(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-total))
            return np.bincount(at, y - p, size), np.bincount(at, p * (1 - p), size)

        for _ in range(rounds):
            for table, at in zip(tables, bins):
                step = rate * _leaves(*sums(at, len(table)))
                table += step
                total += step[at]
        coarse = [b * PAIR_BINS // len(t) for b, t in zip(bins, tables)]
        cells = {(i, j): coarse[i] * PAIR_BINS + coarse[j] for i, j in combinations(range(len(tables)), 2)}
        square = lambda at: [s.reshape(PAIR_BINS, PAIR_BINS) for s in sums(at, PAIR_BINS**2)]
        best = sorted(cells, key=lambda p: -_quarters(*square(cells[p]))[0])[:pairs]
        found = [(i, j, np.zeros((PAIR_BINS, PAIR_BINS))) for i, j in best]
        for _ in range(rounds // 3):
            for i, j, table in found:
                step = rate * _quarters(*square(cells[i, j]))[1]
                table += step
                total += step.ravel()[cells[i, j]]
    return Additive(bias, edges, tables, found)


def evaluate(model: Additive, x: np.ndarray) -> np.ndarray:
    bins = [np.searchsorted(e, c, "right") for e, c in zip(model.edges, x.T)]
    total = model.bias + sum(t[b] for t, b in zip(model.tables, bins))
    coarse = [b * PAIR_BINS // len(t) for b, t in zip(bins, model.tables)]
    for i, j, table in model.pairs:
        total = total + table[coarse[i], coarse[j]]
    return 1 / (1 + np.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> DataFrame:
    """(doc_id, held_out, score, predicted) for each row of ``docs`` (doc_id, held_out, text).

    Learns from ``labels`` (doc_id, quality) of documents that are not held
    out, from at most about ``most`` of them, chosen by a hash of the id.
    Labels other than 0 and 1 do not count. A null text counts as empty.
    """
    stage = Stage(docs.sparkSession, "score_quality")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            x = pa.array(features(batch.column("text")).tolist(), pa.list_(pa.float32()))
            yield pa.record_batch([batch.column("doc_id"), batch.column("held_out"), x], ["doc_id", "held_out", "x"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = stage.save(docs.select("doc_id", "held_out", F.col("text").cast("string").alias("text")).mapInArrow(
        measure, f"doc_id {kind}, held_out boolean, x array<float>"), "features")
    known = labels.where("quality in (0, 1)").select("doc_id", "quality")
    examples = stage.save(measured.where("not held_out").join(known, "doc_id").select("doc_id", "x", "quality"), "examples")
    share = most / max(most, examples.count())
    rows = examples.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).orderBy("doc_id").collect()
    x = np.array([r.x for r in rows], np.float32).reshape(-1, len(FEATURES))
    model = fit(x, np.array([r.quality for r in rows], float))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = evaluate(model, batch.column("x").flatten().to_numpy().reshape(-1, len(FEATURES))).astype(float)
            yield pa.record_batch([batch.column("doc_id"), batch.column("held_out"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                  ["doc_id", "held_out", "score", "predicted"])

    return measured.mapInArrow(apply, f"doc_id {kind}, held_out boolean, score double, predicted int")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labels of two thirds of them."""
    docs = read(spark, folder, "documents").select("doc_id", "text", held_out("doc_id", 3, 1).alias("held_out"))
    return score_quality(docs, read(spark, folder, "labels"))
