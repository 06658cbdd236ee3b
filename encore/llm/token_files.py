"""Token ids of a corpus as Parquet files that can be read in part.

Documents lie in ascending order of their id. A row holds the ids as a list, and
as plain columns what is needed to find them: the file's part, the ids before
the document within the part, and their number. Ids are stored as a dictionary
(few distinct ids) or as packed differences, in row groups and pages of a set
size whose indexes let a reader skip what it doesn't ask for. A second, small
table says where each part starts.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.staging import pieces, read
from encore.llm.tokens import VOCABULARY, tokenizer
from encore.session import run_dir

END_ID = 1
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
#: Words whose ids a worker remembers; then it starts over.
KNOWN_WORDS = 500_000
#: A run of these after a letter is encoded apart from the word.
SIGNS = ".,;:!?"


def word_parts(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Each word without case and without the signs at its end, and these signs.

    What may hold a special token stays as it is. So do words that end in
    letters beyond U+00FF, some of which become a letter and a mark.
    """
    special = pc.match_substring(words, "<")
    lower = pc.if_else(special, words, pc.ascii_lower(words))
    stems = pc.utf8_rtrim(lower, SIGNS)
    apart = pc.and_not(pc.match_substring_regex(stems, "[a-zß-öø-ÿ]$"), special)
    signs = pc.replace_substring_regex(lower, f"(?s)^.*[^{SIGNS}]", "")
    return pc.if_else(apart, stems, lower), pc.if_else(apart, signs, "")


class WordIds:
    """Ids of texts, put together from those of their words, each encoded once.

    For vocabularies that drop white space and case and never join letters with
    signs, so that no token depends on what stands beyond. Texts are cut at
    spaces and newlines only; other white space is left to the tokenizer.
    """

    def __init__(self, path: str):
        self.encoder = tokenizer(path)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = array("i"), array("q", [0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the number of ids of each text."""
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        parts = pa.concat_arrays(word_parts(coded.dictionary)).dictionary_encode()
        distinct = parts.dictionary.to_pylist()
        new = [p for p in distinct if p not in self.known]
        for part, found in zip(new, self.encoder.encode_batch_fast(new, add_special_tokens=False)):
            self.known[part] = len(self.known)
            self.ids.extend(found.ids)
            self.ends.append(len(self.ids))
        at = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        ids, ends = np.array(self.ids, np.int32), np.array(self.ends, np.int64)
        part = at[parts.indices.to_numpy()].reshape(2, -1).T[coded.indices.to_numpy()].ravel()
        sizes = ends[part + 1] - ends[part]
        sums = np.concatenate(([0], np.cumsum(sizes)))
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        return ids[np.repeat(ends[part] - sums[:-1], sizes) + np.arange(sums[-1])], np.diff(sums[2 * bounds])


@cache
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def encoded(texts: pa.Array, path: str, by_word: bool) -> tuple[np.ndarray, np.ndarray]:
    if by_word:
        return word_ids(path).encode(texts)
    found = [e.ids for e in tokenizer(path).encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
    return np.fromiter((i for ids in found for i in ids), np.int32), np.array([len(ids) for ids in found], np.int64)


def write_token_files(docs: DataFrame, folder: str, path: str, end_id: int = END_ID, by_word: bool = True,
                      dictionary: bool = True, row_group_bytes: int = ROW_GROUP_BYTES, page_bytes: int = PAGE_BYTES) -> None:
    """Encode whole texts with the tokenizer file at ``path`` and write them to ``folder``, which must not hold any yet.

    ``end_id`` follows each document. A null text counts as empty. Rows that
    share a doc_id are documents of their own, in the order of a hash of their
    texts; null ids come first. ``by_word`` suits vocabularies that drop white
    space and case; without it, texts are encoded as a whole. ``dictionary`` chooses
    dictionary encoding over differences. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in pieces(batches):
            ids, sizes = encoded(batch.column("text"), path, by_word)
            ends = np.cumsum(sizes + 1)
            out = np.full(int(ends[-1]), end_id, np.int32)
            inside = np.ones(len(out), bool)
            inside[ends - 1] = False
            out[inside] = ids
            starts = np.concatenate(([0], ends))
            yield pa.record_batch([
                batch.column("doc_id"), pa.array(np.full(len(sizes), part, np.int32)), pa.array(before + starts[:-1]), pa.array(sizes + 1),
                pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(out))], ["doc_id", "part", "before", "n_tokens", "ids"])
            before += int(ends[-1])

    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    (texts.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
     .mapInArrow(run, f"doc_id {kind}, part int, before long, n_tokens long, ids array<int>")
     .write.option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes)
     .option("parquet.writer.version", "v1" if dictionary else "v2").option("parquet.enable.dictionary", str(dictionary).lower())
     .parquet(f"{folder}/tokens"))
    sizes = docs.sparkSession.read.parquet(f"{folder}/tokens").groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("n_docs"))
    # One row per part.
    sizes.withColumn("start", F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")).coalesce(1).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str, first: int | None = None, end: int | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, ids), where ``start`` counts the ids of all documents before.

    With ``first`` and ``end``, only documents that hold any of the ids from
    place ``first`` up to, but without, ``end``; files and row groups beyond
    are skipped. Columns that aren't used are not read.
    """
    tokens, parts = spark.read.parquet(f"{folder}/tokens"), spark.read.parquet(f"{folder}/parts").select(F.col("part").alias("of"), F.col("start").alias("base"), F.col("n_tokens").alias("size"))
    start = F.col("base") + F.col("before")
    inside = F.lit(True)
    if first is not None or end is not None:
        first, end = first or 0, 2**62 if end is None else end
        low, high, base = parts.where((F.col("base") < end) & (F.col("base") + F.col("size") > first)).agg(F.min("of"), F.max("of"), F.min("base")).first()
        if low is None:
            return read_token_files(spark, folder).limit(0)
        tokens = tokens.where(F.col("part").between(low, high))
        if low == high:
            tokens = tokens.where(F.col("before") < end - base)
        inside = (start < end) & (start + F.col("n_tokens") > first)
    return tokens.join(parts, F.expr("part = of")).where(inside).select("doc_id", start.alias("start"), "n_tokens", "ids")


def id_checksums(tokens: DataFrame) -> DataFrame:
    """The documents of token files with a CRC-32 of their ids, as little-endian 32-bit numbers, in place of the ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("ids")
            ids, at = column.values.to_numpy().astype("<u4", copy=False), column.offsets.to_numpy().tolist()
            sums = pa.array([zlib.crc32(ids[a:b]) for a, b in zip(at, at[1:])], pa.int64())
            yield pa.record_batch([*[batch.column(c) for c in ("doc_id", "start", "n_tokens")], sums], ["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list what they hold, as read back."""
    out = run_dir(spark, "token_files")
    write_token_files(read(spark, folder, "documents"), out, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return id_checksums(read_token_files(spark, out))
