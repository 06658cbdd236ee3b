"""Documents whose sets of word shingles are nearly equal, found exactly.

Two sets with Jaccard similarity of ``percent`` or more differ in at most H
shingles, where H follows from their sizes. All possible shingles are dealt by
hash into more than H segments, so such sets agree in at least one whole
segment (the pigeonhole principle). Sizes fall into bands, each with its own
number of segments; a pair's sizes are in the same band or in adjacent ones,
so every set is dealt by the segments of its own band and of the next.

Segments in which a set has no shingle would match by chance. Each band gets
as many spare segments as sets usually have empty ones, and a set leaves its
empty segments out while the spare ones make up for them: one non-empty match
still remains. Sets with more empty segments than that index those too.

Sets that meet in a segment are tied to the smallest of them, in each task
before the shuffle and once more after it, so that a group of k copies gives
about k candidates. A parity bitmap of each set gives a lower bound of the
difference and removes chance meetings; what remains is verified on the texts.
Groups that are then in one component need no more. Where a group still spans
several, they are tied to its most typical set, and then all pairs across
components are compared by their bitmaps, in blocks that return only what may
be similar, for the same verification.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.components import components
from encore.llm.staging import Stage, pieces, read
from encore.llm.words import Sets, mix, row_sums, shingle_sets

#: Documents for each part of the segment index.
PART_DOCS = 4000
#: Sets of one segment that are compared with each other, or with as many others, at once.
BLOCK = 1024


def most_apart(total, percent: int):
    """Largest number of shingles in which two sets of ``total`` shingles together may differ."""
    return (100 - percent) * total // (100 + percent)


@cache
def bands(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each size band up to one beyond ``largest``: its greatest size, segments and spare segments."""
    low, found = 1, []
    while len(found) < 2 or found[-2][0] < largest:
        high = max(low, low * 100 // percent)
        apart, spare = most_apart(2 * high, percent), 0
        while apart:
            segments = apart + 1 + spare
            empty = segments * math.exp(-low * percent / 100 / segments)
            more = min(apart, math.ceil(empty + 3 * math.sqrt(empty)))
            if more <= spare:
                break
            spare = more
        found.append((high, apart + 1 + spare if apart else 0, spare))
        low = high + 1
    return tuple(np.array(x) for x in zip(*found))


def segment_keys(sets: Sets, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit keys of the segments that each set is found by, and their rows.

    Sets of so few shingles that only equal ones are similar have none.
    """
    sizes = sets.sizes
    tops, segments, spares = bands(percent, 1 << int(sizes.max(initial=1)).bit_length())
    own = np.searchsorted(tops, np.maximum(sizes, 1))
    keys, rows = [], []
    for band in (own, own + 1):
        count = np.where(sizes > 0, segments[band], 0)
        first = np.r_[0, np.cumsum(count)]
        used = count[sets.rows] > 0
        hashes, row = sets.hashes[used], sets.rows[used]
        dealt = mix(hashes + band[row].astype(np.uint64)) >> np.uint64(32)
        at = (dealt * count[row].astype(np.uint64) >> np.uint64(32)).astype(np.int64) + first[row]
        held = np.bincount(at, minlength=first[-1])
        low = np.bincount(at, (hashes & np.uint64(2**32 - 1)).astype(float), first[-1]).astype(np.uint64)
        high = np.bincount(at, (hashes >> np.uint64(32)).astype(float), first[-1]).astype(np.uint64)
        owner = np.repeat(np.arange(len(sizes)), count)
        name = (band[owner] << 32) + np.arange(first[-1]) - first[owner]
        many_empty = np.bincount(owner[held == 0], minlength=len(sizes)) > spares[band]
        put = (held > 0) | many_empty[owner]
        keys.append(mix(low + (high << np.uint64(32)) + mix(name.astype(np.uint64)))[put])
        rows.append(owner[put])
    return np.concatenate(keys), np.concatenate(rows)


def set_ids(sets: Sets) -> np.ndarray:
    """A 63-bit id of each row's set, the same for equal sets."""
    return (mix(row_sums(mix(sets.hashes), sets.first)) >> np.uint64(1)).astype(np.int64)


def parity_bits(sets: Sets) -> list[bytes]:
    """For each set, the parity of its shingles in each of 2 to 4 times as many slots."""
    slots = np.array([max(64, 1 << int(2 * n - 1).bit_length()) if n else 0 for n in sets.sizes.tolist()], np.int64)
    first = np.r_[0, np.cumsum(slots)]
    at = (sets.hashes & (slots[sets.rows] - 1).astype(np.uint64)).astype(np.int64) + first[sets.rows]
    packed = np.packbits((np.bincount(at, minlength=first[-1]) & 1).astype(np.uint8), bitorder="little").tobytes()
    return [packed[a // 8 : b // 8] for a, b in zip(first[:-1].tolist(), first[1:].tolist())]


def least_apart(a: bytes, b: bytes) -> int:
    """A lower bound of the number of shingles in which two sets differ."""
    x, y = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def tie(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The smallest node of each key; and the key, the smallest and the other node for every further node."""
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    new_key = np.ones(len(keys), bool)
    new_key[1:] = keys[1:] != keys[:-1]
    starts = np.flatnonzero(new_key)
    least = np.repeat(nodes[starts], np.diff(np.r_[starts, len(keys)]))
    other = nodes != least
    other[1:] &= new_key[1:] | (nodes[1:] != nodes[:-1])
    return starts, keys, nodes, np.flatnonzero(other)


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = shingle_sets(batch.column("text"), size)
            yield pa.record_batch(
                [batch.column("id"), pa.array(sets.sizes), pa.array(set_ids(sets)), pa.array(parity_bits(sets), pa.binary())],
                ["id", "n", "node", "bits"],
            )

    return run


def _index(size: int, percent: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = shingle_sets(batch.column("text"), size)
            keys, rows = segment_keys(sets, percent)
            nodes = set_ids(sets)[rows]
            starts, keys, nodes, others = tie(keys, nodes)
            least = nodes[starts][np.searchsorted(starts, others, "right") - 1]
            part = ((keys & np.uint64(2**32 - 1)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
            short = (keys >> np.uint64(32)).astype(np.uint32)
            kept = [(part[starts], short[starts], nodes[starts]), (part[others], short[others], nodes[others], least)]
            kept = [[x[np.argsort(group[0], kind="stable")] for x in group] for group in kept]
            used = np.unique(kept[0][0])
            cuts = [(np.searchsorted(g[0], used).tolist(), np.searchsorted(g[0], used, "right").tolist()) for g in kept]
            columns = [
                pa.array([column[a:b].tobytes() for a, b in zip(*cut)], pa.binary())
                for group, cut in zip(kept, cuts)
                for column in group[1:]
            ]
            yield pa.record_batch([pa.array(used), *columns], ["part", "keys", "nodes", "tied_keys", "tied", "ties"])

    return run


def _meetings(table: pa.Table) -> pa.Table:
    """Ties of one part of the index: those that tasks found before the shuffle, and those between tasks."""
    if not table.num_rows:
        return pa.table({"key": pa.array([], pa.int64()), "a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    whole = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
    starts, keys, nodes, others = tie(whole("keys", np.uint32), whole("nodes", np.int64))
    least = nodes[starts][np.searchsorted(starts, others, "right") - 1]
    key = np.r_[keys[others], whole("tied_keys", np.uint32)].astype(np.int64) + (table.column("part")[0].as_py() << 32)
    return pa.table({"key": key, "a": np.r_[least, whole("ties", np.int64)], "b": np.r_[nodes[others], whole("tied", np.int64)]})


def _possible(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, m, x, y = (batch.column(c).to_pylist() for c in ("n_a", "n_b", "bits_a", "bits_b"))
            keep = [least_apart(x[i], y[i]) <= most_apart(n[i] + m[i], percent) for i in range(len(n))]
            yield batch.select(["a", "b", "votes"]).filter(pa.array(keep, pa.bool_()))

    return run


def _close(percent: int):
    """Pairs within a segment, from different components, that their parity bits do not tell apart."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("low", "ascending"), ("high", "ascending")])
        key, low, high, block, node, n, root = (table.column(c).to_numpy() for c in ("key", "low", "high", "block", "node", "n", "root"))
        bits = [np.frombuffer(b, np.uint64) for b in table.column("bits").to_pylist()]
        starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])][: len(key)])
        found = [np.zeros((2, 0), np.int64)]
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(key)]):
            width = min(map(len, bits[start:end]))
            folded = np.array([np.bitwise_xor.reduce(b.reshape(-1, width)) for b in bits[start:end]])
            own = slice(start, end)
            second = np.flatnonzero(block[own] == high[start])
            for i in np.flatnonzero(block[own] == low[start]).tolist():
                others = second[second > i] if low[start] == high[start] else second
                others = others[root[own][others] != root[start + i]]
                apart = np.bitwise_count(folded[others] ^ folded[i]).sum(1, dtype=np.int64)
                others = others[apart <= most_apart(n[own][others] + n[start + i], percent)]
                if len(others):
                    found.append(np.sort([np.full(len(others), node[start + i]), node[own][others]], 0))
        a, b = np.concatenate(found, 1)
        return pa.table({"a": a, "b": b})

    return run


def _similar(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text_a"):
            one, two = (shingle_sets(batch.column(c), size) for c in ("text_a", "text_b"))
            keep = []
            for i in range(len(batch)):
                x, y = (s.hashes[s.first[i] : s.first[i + 1]] for s in (one, two))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents linked by Jaccard similarity of their ``size``-word shingle sets.

    Returns (``id``, n_shingles, component_id) for each row; component_id is
    the smallest id that the row reaches over links, its own included.
    Upper-case ASCII letters count as lower case and words end at ASCII white
    space. Documents without words link with nothing. A row without an id has
    component_id null, and ties no others together. Rows that repeat an id
    belong together. Ids are integers.
    """
    stage = Stage(docs.sparkSession, "near_copies")
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    sets = stage.save(docs.mapInArrow(_sketches(size), "id long, n long, node long, bits binary"), "sets")
    named = docs.where("id is not null")
    parts = max(16, sets.count() // PART_DOCS)
    index = named.mapInArrow(
        _index(size, percent, parts),
        "part int, keys binary, nodes binary, tied_keys binary, tied binary, ties binary",
    )
    ties = stage.save(index.groupBy("part").applyInArrow(_meetings, "key long, a long, b long"), "ties")

    with_sets = sets.where("id is not null and n > 0").groupBy("node").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("bits").alias("bits"))
    met = stage.save(
        ties.select("a").unionByName(ties.select(F.col("b").alias("a"))).distinct()
        .join(with_sets, F.col("a") == F.col("node")).select("node", "id", "n", "bits"), "met")
    texts = stage.save(docs.join(met.select("node", "id"), "id").groupBy("node").agg(F.min("text").alias("text")), "texts")

    def side(frame: DataFrame, end: str) -> DataFrame:
        return frame.select(*[F.col(c).alias(end if c == "node" else f"{c}_{end}") for c in frame.columns])

    def possible(pairs: DataFrame) -> DataFrame:
        sketch = met.select("node", "n", "bits")
        return pairs.join(side(sketch, "a"), "a").join(side(sketch, "b"), "b").mapInArrow(
            _possible(percent), "a long, b long, votes long")

    def similar(pairs: DataFrame) -> DataFrame:
        return pairs.select("a", "b").join(side(texts, "a"), "a").join(side(texts, "b"), "b").mapInArrow(
            _similar(size, percent), "a long, b long")

    def across(pairs: DataFrame, roots: DataFrame) -> DataFrame:
        for end in ("a", "b"):
            pairs = pairs.join(roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}")), end, "left")
        return pairs.where("coalesce(root_a, a) <> coalesce(root_b, b)").select("a", "b")

    tied = stage.save(possible(ties.groupBy("a", "b").agg(F.count("*").alias("votes"))), "tied")
    best = tied.groupBy("b").agg(F.max_by("a", F.struct("votes", "a")).alias("a"))
    links = stage.save(similar(best), "best_links")
    rest = across(tied.join(best, ["a", "b"], "left_anti"), components(links, stage, "best"))
    links = links.unionByName(stage.save(similar(rest), "more_links"))
    roots = components(links, stage, "more")

    members = ties.select("key", F.col("a").alias("node")).unionByName(ties.select("key", F.col("b").alias("node"))).distinct()
    members = stage.save(members.join(met.select("node", "n"), "node"), "members")

    def mixed() -> DataFrame:
        """Members of the segments that span several components, with their roots."""
        rooted = members.join(roots, "node", "left").select("key", "node", "n", F.coalesce("root", "node").alias("root"))
        keys = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("key")
        return rooted.join(keys, "key")

    # A copy with few changes shares most segments and is similar to most others: tie the rest to it first.
    left = stage.save(mixed().join(members.groupBy("node").agg(F.count("*").alias("shared")), "node"), "mixed")
    centre = left.groupBy("key").agg(F.max_by(F.struct("node", "root"), F.struct("shared", "node")).alias("centre"))
    pairs = left.join(centre, "key").where("root <> centre.root").select(
        F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b"), F.lit(1).cast("long").alias("votes"))
    links = links.unionByName(stage.save(similar(possible(pairs.distinct())), "centre_links"))
    roots = components(links, stage, "centred")

    left = stage.save(mixed(), "still_mixed")
    blocks = left.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = left.join(blocks, "key").withColumn("block", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))
    tiles = dealt.select("*", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other")).select(
        "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "n", "root")
    packs = max(16, left.count() // (8 * BLOCK))
    tiles = tiles.join(met.select("node", "bits"), "node").withColumn("pack", F.pmod(F.xxhash64("key", "low", "high"), F.lit(packs)))
    close = tiles.groupBy("pack").applyInArrow(_close(percent), "a long, b long")
    links = links.unionByName(stage.save(similar(close.distinct()), "last_links"))

    roots = components(links, stage, "all")
    rows = sets.join(roots, "node", "left").select("id", "n", F.coalesce("root", "node").alias("root"))
    least = rows.where("n > 0 and id is not null").groupBy("root").agg(F.min("id").alias("least"))
    return rows.join(least, "root", "left").select(
        F.col("id").alias(id), F.col("n").alias("n_shingles"),
        F.expr("case when n > 0 and id is not null then least else id end").alias("component_id"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_copies(read(spark, folder, "documents"), size=3, percent=90)


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and all without an id.

    Five-word shingles and a similarity of 0.8. Of rows that repeat an id, all stay.
    """
    groups = near_copies(docs.select("doc_id", "text"))
    copies = groups.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
