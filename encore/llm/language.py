"""Language identification by the nearest centroid of character n-gram vectors.

A text is a vector of hashed counts of its letter pairs and triples
(UTF-8 bytes, lower case, everything but letters as one space), with
logarithmic term and inverse document frequencies and unit length. Each
language has several centroids, clustered from a bounded sample of its texts.
The language of the nearest one by cosine is predicted. Short texts are farther
from any centroid than long ones, so a text is rejected if it is farther from
its language than nearly all texts of about its length that this was learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.staging import free_name, pieces, read
from encore.llm.words import text_bytes

SLOT_BITS = 11
SLOTS = 1 << SLOT_BITS
#: Rows whose vectors are held at once, bytes of text in them (a longer text is a block of its own), and bytes counted at once.
ROWS, TEXT_BYTES, COUNTED = 512, 2 << 20, 1 << 20
#: Texts are told apart by the binary logarithm of their number of n-grams, up to this.
LENGTHS = 20
UNKNOWN = "und"
_SPACES = np.zeros(256, bool)
_SPACES[[*range(65), *range(91, 97), *range(123, 128)]] = True
_CODES = np.where(_SPACES, 32, np.arange(256)).astype(np.uint32)


class Centroids(NamedTuple):
    languages: list[str]
    vectors: np.ndarray
    limits: np.ndarray  # least cosine by centroid and length
    weights: np.ndarray


def counts(column: pa.Array) -> np.ndarray:
    """Hashed counts of each row's letter pairs and triples; none crosses rows."""
    data, rows = text_bytes(pc.utf8_lower(column))
    space = _SPACES[data]
    keep = np.ones(len(data), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    codes = _CODES[data[keep]]
    ends = np.concatenate(([0], np.cumsum(keep, dtype=np.int64)))[rows]
    out = np.zeros(len(column) * SLOTS, np.int64)
    for start in range(0, len(codes), COUNTED):
        part = codes[start : start + COUNTED + 2]
        row = np.searchsorted(ends, np.arange(start, start + len(part)), "right") - 1
        for n in (2, 3):
            size = min(len(part) - n + 1, COUNTED)
            if size > 0:
                mixed = part[:size].copy()
                for i in range(1, n):
                    mixed *= np.uint32(0x9E3779B1)
                    mixed += part[i : size + i]
                mixed *= np.uint32(0x85EBCA6B)
                mixed >>= np.uint32(32 - SLOT_BITS)
                whole = row[:size] == row[n - 1 : size + n - 1]
                out += np.bincount(row[:size][whole] * SLOTS + mixed[whole], minlength=len(out))
    return out.reshape(len(column), SLOTS)


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, text, TEXT_BYTES):
        for i in range(0, len(piece), ROWS):
            yield piece.slice(i, ROWS)


def vectors(column: pa.Array, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of the texts, and their length classes."""
    n = counts(column)
    x = np.log1p(n.astype(np.float32)) * weights
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9), np.minimum(np.log2(n.sum(1) + 1).astype(int), LENGTHS - 1)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """How many texts have each slot, followed by the number of texts."""

    def run(batches):
        held = np.zeros(SLOTS + 1, np.int64)
        for block in blocks(batches):
            held[:SLOTS] += (counts(block.column("text")) > 0).sum(0)
            held[SLOTS] += len(block)
        yield pa.record_batch([pa.array(np.arange(SLOTS + 1)), pa.array(held)], ["slot", "n"])

    rows = docs.select("text").mapInArrow(run, "slot long, n long").groupBy("slot").sum("n").collect()
    out = np.zeros(SLOTS + 1)
    for slot, n in rows:
        out[slot] = n
    return out


def cluster(x: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    """Unit centroids of unit vectors by cosine, started from equal shares along the vectors' main direction."""
    spread = x - x.mean(0)
    main = spread[np.argmax((spread**2).sum(1))]
    for _ in range(steps):
        main = spread.T @ (spread @ main)
        main /= max(np.linalg.norm(main), 1e-9)
    own = np.empty(len(x), int)
    own[np.argsort(spread @ main, kind="stable")] = np.arange(len(x)) * k // len(x)
    for _ in range(steps):
        centres = np.array([x[own == i].sum(0) for i in np.unique(own)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
        own = (x @ centres.T).argmax(1)
    return centres


def least_cosines(close: np.ndarray, length: np.ndarray, share: float, slack: float, enough: int = 50) -> np.ndarray:
    """For each length class, ``slack`` times the cosine that all but ``share`` of the texts of about that length reach.

    Classes with few examples take the limit of the next shorter one that has
    enough; below all of these nothing is rejected.
    """
    limits = np.zeros(LENGTHS)
    for n in range(LENGTHS):
        near = close[abs(length - n) <= 1]
        limits[n] = slack * np.quantile(near, share) if len(near) >= enough else limits[max(n - 1, 0)]
    return limits


def learn(examples: DataFrame, per_language: int = 1000, clusters: int = 4,
          least_share: float = 0.05, beyond: float = 0.01, slack: float = 0.85) -> Centroids | None:
    """Centroids from (text, lang); None without examples.

    Document frequencies cover every example. Centroids are clustered from
    about ``per_language`` examples of each language, taken by a hash of the
    text; a cluster with less than ``least_share`` of them is left out, since
    a few wrong labels would form one. A text is rejected where its cosine is
    under ``slack`` times what all but a share of ``beyond`` of the language's
    examples of about its length reach.
    """
    examples = examples.where("text is not null and lang is not null and text rlike '\\\\p{L}'")
    examples = examples.select("text", "lang")
    by_language = dict(examples.groupBy("lang").count().collect())
    if not by_language:
        return None
    frequency = document_frequencies(examples)
    weights = np.log((1 + frequency[SLOTS]) / (1 + frequency[:SLOTS])).astype(np.float32) + 1
    share = F.create_map(*[F.lit(v) for k, n in by_language.items() for v in (k, min(1.0, per_language / n))])
    chosen = examples.where((F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)) < share[F.col("lang")])

    def run(batches):
        for block in blocks(batches):
            x, length = vectors(block.column("text"), weights)
            yield pa.record_batch([block.column("lang"), pa.array([v.tobytes() for v in x.astype(np.float16)], pa.binary()), pa.array(length, pa.int32())],
                                  ["lang", "x", "length"])

    found: dict[str, list[tuple[bytes, int]]] = {}
    for lang, x, length in chosen.mapInArrow(run, "lang string, x binary, length int").toLocalIterator():
        found.setdefault(lang, []).append((bytes(x), length))
    languages, centres, limits = [], [], []
    for lang in sorted(found):
        rows = sorted(found[lang])
        x = np.frombuffer(b"".join(v for v, _ in rows), np.float16).reshape(-1, SLOTS).astype(np.float32)
        own = cluster(x, clusters)
        own = own[np.bincount((x @ own.T).argmax(1), minlength=len(own)) >= least_share * len(x)]
        languages += [lang] * len(own)
        centres += [*own]
        limits += [least_cosines((x @ own.T).max(1), np.array([n for _, n in rows]), beyond, slack)] * len(own)
    return Centroids(languages, np.array(centres), np.array(limits), weights)


def identify(docs: DataFrame, model: Centroids | None, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred, score (cosine to the nearest centroid, 0 to 1) and rejected.

    A text that is null or has no letter is ``und``, with score 0, and
    rejected; so is every text when there is no model. Columns that already
    have one of these names are replaced.
    """
    made = ("lang_pred", "score", "rejected")
    docs = docs.drop(*made)
    names = docs.columns
    letters = free_name(docs, "has_letters")

    def run(batches):
        for block in blocks(batches, text):
            known = block.column(letters).to_numpy(zero_copy_only=False)
            if model is None:
                known, best, score, far = np.zeros(len(block), bool), np.zeros(len(block), int), np.zeros(len(block)), True
            else:
                x, length = vectors(block.column(text), model.weights)
                close = x @ model.vectors.T
                best, score = close.argmax(1), np.clip(close.max(1), 0, 1).astype(float)
                far = score < model.limits[best, length]
            lang = [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            columns = [block.column(c) for c in names]
            yield pa.record_batch([*columns, pa.array(lang, pa.string()), pa.array(np.where(known, score, 0.0)), pa.array(~known | far)], [*names, *made])

    schema = docs.select(*names).schema.add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return docs.withColumn(letters, F.expr(f"coalesce(`{text}` rlike '\\\\p{{L}}', false)")).mapInArrow(run, schema)


def held_out(id: str, parts: int, part: int) -> Column:
    """True for rows whose id, as text, has a CRC-32 with this remainder; null ids count as text without characters."""
    return F.crc32(F.coalesce(F.col(id).cast("string"), F.lit("")).cast("binary")) % parts == part


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang", held_out("doc_id", 4, 2).alias("held_out"))
    model = learn(docs.where("not held_out").select("text", "lang"))
    return identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Documents in a language that the labelled ones show; texts without letters or far from all of them go."""
    places = {c: f"column_{i}" for i, c in enumerate(docs.columns)}
    judged = identify(docs.toDF(*places.values()), learn(docs.select("text", "lang")), places["text"])
    return judged.where("not rejected").select(*[F.col(place).alias(c) for c, place in places.items()])
