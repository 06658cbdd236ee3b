"""Draw documents by importance, so that the drawn ones resemble a target corpus.

Words and runs of words are hashed into buckets. A document's weight is the mean
log ratio of its buckets' shares in the target and in all documents; a random
term hashed from its id turns the highest scores into a draw without
replacement. The cutoff is found by counting: each job counts the rows below
several thresholds, which narrow until exactly the wanted number is below, first
by score, then by id among ties. Nothing is sorted but the drawn rows.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.staging import Stage, pieces, read
from encore.llm.words import ALPHANUMERIC, find_words, row_sums, text_bytes

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Longer runs are hashed one by one.
LONG_RUN = 64
#: Thresholds that one job counts at.
THRESHOLDS = 15


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC_TABLE = _crc_table()


def crc32_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each range of bytes, one byte of all ranges at a time."""
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    sorted_starts, longest_first = starts[order], -lengths[order]
    state = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    for i in range(min(LONG_RUN, int(lengths.max(initial=0)))):
        going = int(np.searchsorted(longest_first, -i))
        part = state[:going]
        state[:going] = CRC_TABLE[(part ^ data[sorted_starts[:going] + i]) & 0xFF] ^ (part >> 8)
    out = np.empty(len(starts), np.uint32)
    out[order] = ~state
    for i in order[: int(np.searchsorted(longest_first, -LONG_RUN))].tolist():
        out[i] = zlib.crc32(data[starts[i] : ends[i]])
    return out


def feature_buckets(column: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all runs of 1 to ``longest`` words, the row of each, and the rows' numbers of words."""
    words = find_words(column, ALPHANUMERIC)
    data, _ = text_bytes(column)
    row = np.repeat(np.arange(len(column)), words.counts)
    starts, ends = words.starts, words.ends
    data = LOWER[data]
    if longest > 1:  # all words, each followed by one space, so that every run is a range of bytes
        lengths = ends - starts
        places = np.cumsum(lengths + 1) - lengths - 1
        packed = np.full(int((lengths + 1).sum()), 32, np.uint8)
        packed[np.arange(int(lengths.sum())) + np.repeat(np.arange(len(starts)), lengths)] = data[
            np.arange(int(lengths.sum())) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)]
        data, starts, ends = packed, places, places + lengths
    found, rows = [], []
    for size in range(1, longest + 1):
        n = max(len(starts) - size + 1, 0)
        whole = row[:n] == row[size - 1 : size - 1 + n]
        found.append(crc32_of(data, starts[:n][whole], ends[size - 1 : size - 1 + n][whole]) % np.uint32(buckets))
        rows.append(row[:n][whole])
    if longest == 1:
        return found[0], rows[0], words.counts
    order = np.argsort(np.concatenate(rows), kind="stable")
    return np.concatenate(found)[order], np.concatenate(rows)[order], words.counts


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Features of all texts per bucket; each task sends its sums only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in pieces(batches):
            total += np.bincount(feature_buckets(batch.column("text"), longest, buckets)[0], minlength=buckets)
        full = np.flatnonzero(total)
        yield pa.record_batch([pa.array(full, pa.int64()), pa.array(total[full])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    found = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "bucket long, n long")
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():  # no more rows than buckets
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed share in the target and in the source, in thousandths rounded down."""
    n, s_all, t_all = len(source), float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + n) / ((s + 1.0) * (t_all + n))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def score_documents(docs: DataFrame, gains: np.ndarray, longest: int = 1, seed: int = 2024) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of each document."""
    buckets = len(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found, rows, n_words = feature_buckets(batch.column("text"), longest, buckets)
            first = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            sums, n = row_sums(gains[found].view(np.uint64), first).view(np.int64), np.diff(first)
            weight = np.where(n > 0, sums // np.maximum(n, 1), 0)
            noise = [math.floor(-1000 * math.log(-math.log((int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296)))
                     for i in batch.column("doc_id").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), *[pa.array(a.astype(np.int64)) for a in (n_words, n, weight, weight + np.array(noise, np.int64))]],
                                  ["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long, score long")


def first_rows(rows: DataFrame, keys: list[Column], n: int) -> Column:
    """A condition that holds for exactly the first ``n`` rows by integer ``keys``, which together are unique."""
    chosen, tied = F.lit(False), F.lit(True)
    for key in keys:
        low, high, count = rows.where(tied).agg(F.min(key), F.max(key), F.count("*")).first()
        if count <= n:
            return chosen | tied
        while low < high:
            points = sorted({low + (high - low) * i // (THRESHOLDS + 1) for i in range(1, THRESHOLDS + 1)} | {low})
            counts = rows.where(tied).agg(*[F.count_if(key <= F.lit(p)) for p in points]).first()
            enough = next((i for i, found in enumerate(counts) if found >= n), None)
            if enough is None:
                low = points[-1] + 1
            else:
                high = points[enough]
                low = points[enough - 1] + 1 if enough else high
        n -= rows.where(tied & (key < F.lit(low))).count()
        chosen, tied = chosen | (tied & (key < F.lit(low))), tied & (key == F.lit(low))
    return chosen | tied


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
             longest: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Score every document and rank the drawn ones: (doc_id, n_words, n_features, weight, score, rank).

    Drawn are the highest scores, ``percent`` of the documents that have
    ``least_words`` words, ties to the smaller doc_id; the others' rank is null.
    Words are runs of ASCII letters, digits and all characters beyond ASCII,
    where only A-Z count as a-z; features are all runs of up to ``longest``
    words. Null and empty texts have no words. Rows that share a doc_id are
    documents of their own; null ids come before all others. Other columns are
    ignored.
    """
    stage = Stage(docs.sparkSession, "resample")
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = stage.save(score_documents(docs, gains, longest, seed).withColumn("place", F.monotonically_increasing_id()), "scored")
    able = scored.where(F.col("n_words") >= least_words)
    wanted = able.count() * percent // 100
    keys = [-F.col("score"), F.coalesce("doc_id", F.lit(-(2**63))), F.col("place")]
    drawn = F.lit(False) if not wanted else (F.col("n_words") >= least_words) & first_rows(able, keys, wanted)

    ordered = stage.save(scored.where(drawn).repartitionByRange(*keys).sortWithinPartitions(*keys)
                         .withColumn("at", F.monotonically_increasing_id()), "drawn")
    part, within = F.shiftright("at", 33), F.col("at").bitwiseAND(F.lit(2**33 - 1))
    sizes = sorted(ordered.groupBy(part).count().collect())  # one row per partition
    before = dict(zip((p for p, _ in sizes), np.cumsum([0, *[n for _, n in sizes]]).tolist()))
    offsets = docs.sparkSession.createDataFrame([*before.items()], "part long, before long")
    ranked = ordered.join(F.broadcast(offsets), part == F.col("part")).withColumn("rank", F.col("before") + within + 1)
    columns = ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    return ranked.select(*columns).unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")).select(*columns))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's language."""
    return resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
