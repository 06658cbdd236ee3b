"""Find and remove benchmark passages in documents with suffix automata.

Items become sequences of word hashes (runs of ASCII letters, digits and
characters beyond ASCII; ASCII upper case counts as lower case). A generalised
suffix automaton of them tells for every document word the longest passage
ending there that is also in an item. A match of ``window`` words is a hit, as
is a whole item that is shorter. Words reach the automaton only where each
pair of neighbours also occurs in the items, since no match crosses any other.

Items are dealt into automata of bounded size; documents pass through one
after the other, so neither a task nor the driver needs them all at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.staging import free_name, pieces, read
from encore.llm.words import ALPHANUMERIC, find_words, text_bytes

WINDOW = 10
#: Item words in one automaton.
AUTOMATON_WORDS = 200_000


class SuffixAutomaton:
    """States for the distinct passages of the items; ``items`` holds a bit for each item that has them."""

    def __init__(self, sequences: tuple[tuple[int, ...], ...], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.items = [-1], [0], [0]
        for i, sequence in enumerate(sequences):
            last = 0
            for word in sequence:
                last = self._extend(last, word)
                self.items[last] |= 1 << i
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.items[self.link[state]] |= self.items[state]
        self.short: dict[int, list[tuple[int, int]]] = {}
        for i, sequence in enumerate(sequences):
            if len(sequence) < window:
                state = 0
                for word in sequence:
                    state = self.next[state][word]
                self.short.setdefault(state, []).append((len(sequence), i))

    def _add(self, length: int, next: dict[int, int], link: int) -> int:
        self.next.append(next)
        self.length.append(length)
        self.link.append(link)
        self.items.append(0)
        return len(self.next) - 1

    def _split(self, parent: int, child: int, word: int) -> int:
        """The state for the shorter passages of ``child`` that end a passage of ``parent``."""
        if self.length[child] == self.length[parent] + 1:
            return child
        twin = self._add(self.length[parent] + 1, dict(self.next[child]), self.link[child])
        self.link[child] = twin
        while parent >= 0 and self.next[parent].get(word) == child:
            self.next[parent][word] = twin
            parent = self.link[parent]
        return twin

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, self.next[last][word], word)
        new = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, self.next[last][word], word)
        return new

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """(end, length, items) for the window or short items that end at each word."""
        state = held = 0
        for at, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                held = self.length[state]
            if word in self.next[state]:
                state, held = self.next[state][word], held + 1
            else:
                held = 0
            up = state
            if held >= self.window:
                while self.length[self.link[up]] >= self.window:
                    up = self.link[up]
                yield at, self.window, self.items[up]
            if self.short:
                while up > 0:
                    for length, item in self.short.get(up, ()):
                        if length <= held:
                            yield at, length, 1 << item
                    up = self.link[up]


@cache
def _prepared(sequences: tuple[tuple[int, ...], ...], window: int) -> tuple[SuffixAutomaton, np.ndarray, np.ndarray, int]:
    """The automaton, the items' words and neighbouring pairs, and the fewest words of a match."""
    words = np.unique(np.array([w for s in sequences for w in s], np.uint64))
    pairs = np.unique(np.array([p for s in sequences for p in _pairs(np.array(s, np.uint64)).tolist()], np.uint64))
    return SuffixAutomaton(sequences, window), words, pairs, min(window, *map(len, sequences), window)


def _pairs(hashes: np.ndarray) -> np.ndarray:
    return hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]


def _within(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(known, values), max(len(known) - 1, 0))
    return known[at] == values if len(known) else np.zeros(len(values), bool)


def find_hits(column: pa.Array, sequences: tuple[tuple[int, ...], ...], window: int) -> tuple:
    """The words of each row, whether each is hit, and {row: bits of the items found}."""
    automaton, vocabulary, pairs, fewest = _prepared(sequences, window)
    words = find_words(column, ALPHANUMERIC)
    known = _within(words.hashes, vocabulary)
    joined = np.zeros(len(known), bool)
    joined[1:] = known[1:] & known[:-1]
    joined[words.first[words.first < len(known)]] = False
    joined[1:][joined[1:]] = _within(_pairs(words.hashes)[joined[1:]], pairs)
    starts = np.flatnonzero(known & ~joined)
    ends = np.flatnonzero(known & ~np.r_[joined[1:], False][: len(known)]) + 1
    hit, items = np.zeros(len(known), bool), {}
    long = ends - starts >= fewest
    rows = np.searchsorted(words.first, starts[long], "right") - 1
    for start, end, row in zip(starts[long].tolist(), ends[long].tolist(), rows.tolist()):
        for at, length, found in automaton.matches(words.hashes[start:end].tolist()):
            hit[start + at - length : start + at] = True
            items[row] = items.get(row, 0) | found
    return words, hit, items


def benchmark_parts(benchmark: DataFrame) -> Iterator[tuple[list[str], tuple[tuple[int, ...], ...]]]:
    """(item ids as text, word hashes) in parts of about AUTOMATON_WORDS words; items without id or words are left out."""

    def run(batches):
        for piece in pieces(batches):
            words = find_words(piece.column("text"), ALPHANUMERIC)
            yield pa.record_batch([piece.column("id"), pa.array([words.hashes[a:b].tobytes() for a, b in zip(words.first, words.first[1:])], pa.binary())], ["id", "words"])

    rows = benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("id"), "text")
    ids, sequences, held = [], [], 0
    for id, words in rows.mapInArrow(run, "id string, words binary").where("octet_length(words) > 0").toLocalIterator():
        ids.append(id)
        sequences.append(tuple(np.frombuffer(words, np.uint64).tolist()))
        held += len(sequences[-1])
        if held >= AUTOMATON_WORDS:
            yield ids, tuple(sequences)
            ids, sequences, held = [], [], 0
    if ids:
        yield ids, tuple(sequences)


def mark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``hits`` (a bit for each word, set where it is in a benchmark passage), ``n_words`` and ``items``.

    ``items`` lists the ids of the items found, as text. Null texts have no
    words. ``docs`` has none of these three columns.
    """
    docs = docs.withColumns({"hits": F.lit(None).cast("binary"), "n_words": F.lit(0).cast("long"), "items": F.array().cast("array<string>")})
    parts = [*benchmark_parts(benchmark)] or [([], ())]
    for ids, sequences in parts:
        docs = docs.mapInArrow(_pass(ids, sequences, window), docs.schema)
    return docs


def _pass(ids: list[str], sequences: tuple[tuple[int, ...], ...], window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            if sequences:
                words, hit, items = find_hits(batch.column("text"), sequences, window)
            else:
                words = find_words(batch.column("text"), ALPHANUMERIC)
                hit, items = np.zeros(len(words.hashes), bool), {}
            hits, found = [], []
            for i, (a, b, earlier) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), batch.column("hits").to_pylist())):
                own = np.packbits(hit[a:b])
                hits.append((own | np.frombuffer(earlier, np.uint8) if earlier else own).tobytes())
                found.append([ids[k] for k in range(items.get(i, 0).bit_length()) if items[i] >> k & 1])
            found = [sorted({*a, *b}) for a, b in zip(batch.column("items").to_pylist(), found)] if items else batch.column("items")
            new = {"hits": pa.array(hits, pa.binary()), "n_words": pa.array(words.counts), "items": pa.array(found, pa.list_(pa.string())) if items else found}
            yield pa.record_batch([new.get(n, c) for n, c in zip(batch.schema.names, batch.columns)], batch.schema.names)

    return run


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each document the number of its words, of those in benchmark passages, and the items found."""
    marked = mark(docs.select("doc_id", F.col("text").cast("string")), benchmark, window)

    def counted(batches):
        for batch in batches:
            hit = [int(np.bitwise_count(np.frombuffer(h, np.uint8)).sum()) for h in batch.column("hits").to_pylist()]
            names = batch.column("items").to_pylist()
            digest = [hashlib.sha256(",".join(n).encode()).hexdigest() for n in names]
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(hit, pa.int64()), pa.array([len(n) for n in names], pa.int64()),
                 pa.array(digest, pa.string()), pa.array([h > 0 for h in hit], pa.bool_())],
                ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return marked.drop("text").mapInArrow(
        counted, f"doc_id {kind}, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean")


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, most: float = 0.5) -> DataFrame:
    """``docs`` without the benchmark passages in their texts.

    A document of which more than ``most`` of the words are in passages goes
    altogether. Where a passage is cut, its words and what stands between them
    go, and ``n_chars``, if there is one, is counted again. All other rows
    stay as they are.
    """
    row = free_name(docs, "row")
    marked = mark(docs.select(F.struct(*docs.columns).alias(row), F.col("text").cast("string").alias("text")), benchmark, window)

    def cut(batches):
        for batch in pieces(batches):
            _, rows = text_bytes(batch.column("text"))
            words = find_words(batch.column("text"), ALPHANUMERIC)
            texts, keep = batch.column("text").to_pylist(), []
            for i, hits in enumerate(batch.column("hits").to_pylist()):
                a, b = words.first[i], words.first[i + 1]
                hit = np.unpackbits(np.frombuffer(hits, np.uint8), count=b - a).astype(bool)
                keep.append(hit.sum() <= most * (b - a))
                if hit.any() and keep[-1]:
                    texts[i] = without(texts[i].encode(), hit, words.starts[a:b] - rows[i], words.ends[a:b] - rows[i])
            yield pa.record_batch([batch.column(row), pa.array(texts, pa.string())], [row, "text"]).filter(pa.array(keep, pa.bool_()))

    cleaned = marked.drop("items", "n_words").mapInArrow(cut, marked.select(row, "text").schema)
    columns = [F.col("text") if c == "text" else F.col(f"{row}.{c}") for c in docs.columns]
    cleaned = cleaned.select(*columns, (~F.col("text").eqNullSafe(F.col(f"{row}.text"))).alias(row))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col(row), F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def without(text: bytes, hit: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> str:
    """The text without the runs of words that are hit, given all words' byte ranges."""
    edge = np.diff(np.r_[0, hit.astype(np.int8), 0])
    out, at = [], 0
    for first, last in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1):
        out.append(text[at : starts[first]])
        at = ends[last]
    return b"".join([*out, text[at:]]).decode()


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten-word passages of benchmark items, and of which."""
    return contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
