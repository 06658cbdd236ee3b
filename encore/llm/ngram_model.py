"""An interpolated modified Kneser-Ney bigram model, counted and applied with Spark.

Tokens are a text's words and then one end. Tasks count word pairs, which are
dealt by ranges of the first word's hash and summed; how many different words
come before each word is dealt and summed once more by the second. The sums
are stored as sorted hash arrays on shared storage. Scoring tasks map those
files into memory, so a worker holds only the pages it looks up.
"""

from __future__ import annotations

import io
import os
import tempfile
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.language import held_out
from encore.llm.staging import Stage, pieces, read
from encore.llm.words import find_words, mix

START, END = np.uint64(1), np.uint64(2)
#: Text bytes counted at once, and documents for each part of the model.
COUNTED_BYTES, PART_DOCS = 16 << 20, 4000


#: Values that each table has for a key.
TABLES = {"contexts": 4, "pairs": 1, "followers": 1}


class Model(NamedTuple):
    """Where the arrays are, and what holds for all of them.

    ``discounts`` and ``lower`` are what pairs, and words by the number of
    different words before them, lose when seen once, twice and more often.
    """

    folder: str
    parts: int
    stored_from: int
    tokens: int
    types: int
    discounts: tuple[float, float, float]
    lower: tuple[float, float, float]
    lower_total: int
    lower_rest: float


def token_pairs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token, the one before it, and the place of each row's first token."""
    words = find_words(column)
    tokens = np.insert(words.hashes, words.first[1:], END)
    first = words.first + np.arange(len(words.first))
    before = np.r_[START, tokens[:-1]]
    before[first[:-1]] = START
    return tokens, before, first


def summed(keys: tuple[np.ndarray, ...], values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order (the first counts most) and the sum of each one's values."""
    order = np.lexsort(keys[::-1])
    keys = [k[order] for k in keys]
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], 0)
    at = np.flatnonzero(new)
    return *[k[at] for k in keys], np.add.reduceat(values[order], at) if len(at) else values


def part_cuts(words: np.ndarray, parts: int) -> np.ndarray:
    """Where each part begins and ends in sorted hashes."""
    return np.r_[0, np.searchsorted(words, np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)), len(words)]


def _write(folder: str, name: str, *rows: np.ndarray) -> None:
    held = io.BytesIO()
    np.save(held, np.array(rows, np.uint64))
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    # Attempts of one task write the same bytes; the last to end wins.
    own = f"{path}/.{name}-{os.getpid()}-{os.urandom(4).hex()}"
    with store.open_output_stream(own) as out:
        out.write(held.getbuffer())
    store.move(own, f"{path}/{name}.npy")


@cache
def _mapped(folder: str, name: str) -> np.ndarray:
    """The array in a file, mapped into memory; a remote file is first copied to a local one that has no name.

    A part to which no hash belonged has no file, and no columns here.
    """
    store, path = fs.FileSystem.from_uri(f"{folder}/{name}.npy")
    if store.get_file_info(path).type == fs.FileType.NotFound:
        return np.zeros((1 + TABLES[name.partition("-")[0]], 0), np.uint64)
    if isinstance(store, fs.LocalFileSystem):
        return np.load(path, mmap_mode="r")
    with tempfile.NamedTemporaryFile() as own, store.open_input_stream(path) as source:
        while block := source.read(1 << 24):
            own.write(block)
        own.flush()
        return np.load(own.name, mmap_mode="r")


def look_up(folder: str, table: str, parts: int, keys: np.ndarray, by: np.ndarray | None = None) -> np.ndarray:
    """The values of each key, 0 where it is missing; ``by``, in order, has the hashes that say which part."""
    cuts = part_cuts(keys if by is None else by, parts)
    out = np.zeros((TABLES[table], len(keys)), np.uint64)
    for part in np.flatnonzero(np.diff(cuts)).tolist():
        rows, own = _mapped(folder, f"{table}-{part}"), slice(cuts[part], cuts[part + 1])
        if rows.shape[1]:
            at = np.minimum(np.searchsorted(rows[0], keys[own]), rows.shape[1] - 1)
            out[:, own] = np.where(rows[0][at] == keys[own], rows[1:][:, at], 0)
    return out


def pair_key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(mix(before) + word)


def discounts(n: np.ndarray) -> tuple[float, float, float]:
    """Kneser-Ney discounts from how many things were seen 1, 2, 3 and 4 times."""
    n = np.maximum(n.astype(float), 0.5)
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(float(np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0.05, k - 0.05)) for k in (1, 2, 3))


def discounted(counts: np.ndarray, lost: tuple[float, float, float]) -> np.ndarray:
    return np.maximum(counts - np.array([0, *lost])[np.minimum(counts, 3).astype(int)], 0)


def train(docs: DataFrame, stored_from: int = 2) -> Model:
    """Count the column ``text``; null counts as empty.

    All pairs make the discounts and the words' own probabilities. Pairs seen
    fewer than ``stored_from`` times are then given up to the latter, as is
    usual in pruned models; 1 stores every pair.
    """
    stage = Stage(docs.sparkSession, "ngram_model")
    folder, parts = f"{stage.folder}/model", max(8, docs.count() // PART_DOCS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, most=COUNTED_BYTES):
            word, before, _ = token_pairs(batch.column("text"))
            before, word, n = summed((before, word), np.ones(len(word), np.uint32))
            cuts = part_cuts(before, parts)
            for part in np.flatnonzero(np.diff(cuts)).tolist():
                own = slice(cuts[part], cuts[part + 1])
                contexts, followers = np.unique(before[own], return_counts=True)
                yield row(part, contexts, followers.astype(np.uint32), word[own], n[own].astype(np.uint32))

    def row(part: int, *arrays: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array([part], pa.int32()), *[pa.array([a.tobytes()], pa.binary()) for a in arrays]], ["part", *"abcd"[: len(arrays)]])

    def joined(table: pa.Table, name: str, kind) -> np.ndarray:
        return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

    def store_pairs(table: pa.Table) -> pa.Table:
        before = np.repeat(joined(table, "a", np.uint64), joined(table, "b", np.uint32))
        before, word, n = summed((before, joined(table, "c", np.uint64)), joined(table, "d", np.uint32).astype(np.int64))
        part = table.column("part")[0].as_py()
        first = np.flatnonzero(np.r_[True, before[1:] != before[:-1]])
        few = [np.add.reduceat((n == k) if k < 3 else (n >= 3), first, dtype=np.int64) for k in (1, 2, 3)]
        _write(folder, f"contexts-{part}", before[first], np.add.reduceat(n, first), *few)
        kept = n >= stored_from
        keys = pair_key(before[kept], word[kept])
        order = np.argsort(keys)
        _write(folder, f"pairs-{part}", keys[order], n[kept][order])
        word, contexts = summed((word,), np.ones(len(word), np.uint32))
        cuts = part_cuts(word, parts)
        rows = [row(p, word[cuts[p] : cuts[p + 1]], contexts[cuts[p] : cuts[p + 1]].astype(np.uint32)) for p in np.flatnonzero(np.diff(cuts)).tolist()]
        out = pa.Table.from_batches(rows)
        seen = [int((n == k).sum()) for k in (1, 2, 3, 4)] + [int(n.sum()), len(first)]
        return out.append_column("seen", pa.array([seen] + [[0] * 6] * (len(out) - 1), pa.list_(pa.int64())))

    def store_words(table: pa.Table) -> pa.Table:
        word, n = summed((joined(table, "a", np.uint64),), joined(table, "b", np.uint32).astype(np.int64))
        _write(folder, f"followers-{table.column('part')[0].as_py()}", word, n)
        seen = [int((n == k).sum()) for k in (1, 2, 3, 4)] + [int(n.sum()), int((n >= 3).sum())]
        return pa.table({"seen": pa.array([seen], pa.list_(pa.int64()))})

    def totals(frame: DataFrame) -> np.ndarray:
        return np.array([x or 0 for x in frame.agg(*[F.sum(F.col("seen")[i]) for i in range(6)]).first()])

    pairs = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "part int, a binary, b binary, c binary, d binary")
    before = stage.save(pairs.groupBy("part").applyInArrow(store_pairs, "part int, a binary, b binary, seen array<long>"), "words_by_context")
    words = stage.save(before.groupBy("part").applyInArrow(store_words, "seen array<long>"), "words")
    high, low = totals(before), totals(words)
    lower = discounts(low[:4])
    rest = lower[0] * low[0] + lower[1] * low[1] + lower[2] * low[5]
    return Model(folder, parts, stored_from, int(high[4]), int(high[5]), discounts(high[:4]), lower, int(low[4]), float(rest))


def probabilities(model: Model, before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """P(word | before) for pairs of hashes in the order of ``before``."""
    words, at = np.unique(word, return_inverse=True)
    own = discounted(look_up(model.folder, "followers", model.parts, words)[0], model.lower)
    total = max(model.lower_total, 1)
    lower = ((own + (model.lower_rest if model.lower_total else 1) / (model.types + 1)) / total)[at]
    contexts, at = np.unique(before, return_inverse=True)
    seen, once, twice, more = look_up(model.folder, "contexts", model.parts, contexts)[:, at].astype(float)
    pairs = look_up(model.folder, "pairs", model.parts, pair_key(before, word), before)[0]
    one, two, three = model.discounts
    freed = one * once + two * twice + three * more
    for k, (n, lost) in enumerate(((once, one), (twice, two)), 1):
        if k < model.stored_from:
            freed = freed + n * (k - lost)
    known = seen > 0
    seen = np.maximum(seen, 1)
    return np.where(known, discounted(pairs, model.discounts) / seen + freed / seen * lower, lower)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` (doc_id, held_out, text) with token counts and log10 probabilities in place of the text.

    base_score takes tokens as independent, with one added to every count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            word, before, first = token_pairs(batch.column("text"))
            order = np.lexsort((word, before))
            logs = np.empty(len(word))
            logs[order] = np.log10(probabilities(model, before[order], word[order]))
            tokens, at = np.unique(word, return_inverse=True)
            seen = look_up(model.folder, "contexts", model.parts, tokens)[0]
            seen[tokens == END] = look_up(model.folder, "contexts", model.parts, np.array([START]))[0]
            seen = seen[at].astype(float)
            base = np.log10((seen + 1) / (model.tokens + model.types + 1))
            sums = [np.add.reduceat(x, first[:-1]) for x in ((seen > 0).astype(np.int64), base, logs)]
            n = len(batch)
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(np.diff(first)), pa.array(sums[0]), pa.array(np.full(n, model.tokens)),
                 pa.array(sums[1]), pa.array(sums[2])],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "held_out", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is by a model of six sevenths of them."""
    docs = read(spark, folder, "documents").select("doc_id", "text", held_out("doc_id", 7, 2).alias("held_out"))
    return score(docs, train(docs.where("not held_out").select("text")))
