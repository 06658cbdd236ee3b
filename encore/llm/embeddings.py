"""Near-duplicate vectors by cosine, in tiles of quantised products.

Vectors of one label are dealt into blocks, and every pair of blocks is a task
of its own. A tile first multiplies the vectors rounded to 8 bits. Each
vector's rounding error is known exactly, so the product bounds the true
cosine from both sides; only pairs whose bounds enclose the threshold are
multiplied again in double precision. A tile returns the number of links of
each vector and a spanning forest of them, never the pairs themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.components import components
from encore.llm.staging import Stage, read

#: Vectors in a block; a tile holds a few matrices of this size squared.
BLOCK = 2048
#: Pairs that are multiplied again at once.
AGAIN = 1 << 16


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers from -127 to 127, each vector's step, and the length of its rounding error."""
    step = np.abs(unit).max(1) / 127
    whole = np.rint(unit / step[:, None])
    return whole.astype(np.int8), step, np.linalg.norm(unit - whole * step[:, None], axis=1)


def linked(x: np.ndarray, y: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``x`` and ``y`` (unit vectors in double precision) have a cosine of at least ``threshold``."""
    (a, step_a, error_a), (b, step_b, error_b) = quantise(x), quantise(y)
    # Sums of 8-bit products are whole numbers that single precision holds exactly up to 2**24.
    about = np.zeros((len(x), len(y)))
    for i in range(0, x.shape[1], 1024):
        about += a[:, i : i + 1024].astype(np.float32) @ b[:, i : i + 1024].astype(np.float32).T
    about *= step_a[:, None]
    about *= step_b
    # x.y - a.b = (x - a).b + x.(y - b), where b is at most 1 + error_b long and x is 1.
    slack = error_a[:, None] * (1 + error_b) + error_b + 1e-9
    sure = about - slack >= threshold
    rows, columns = np.nonzero(~sure & (about + slack >= threshold))
    for i in range(0, len(rows), AGAIN):
        r, c = rows[i : i + AGAIN], columns[i : i + AGAIN]
        sure[r, c] = np.einsum("ij,ij->i", x[r], y[c]) >= threshold
    return sure


def forest(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that span the components of the links between a tile's rows and columns."""
    rows, columns = [], []
    new_rows, new_columns = links.any(1), links.any(0)
    while new_rows.any():
        edge = np.array([new_rows.argmax()])
        new_rows[edge] = False
        while len(edge):  # one breadth-first step from rows to columns, and one back
            reached = np.flatnonzero(links[edge].any(0) & new_columns)
            rows.append(edge[links[np.ix_(edge, reached)].argmax(0)] if len(reached) else reached)
            columns.append(reached)
            new_columns[reached] = False
            edge = np.flatnonzero(links[:, reached].any(1) & new_rows)
            rows.append(edge)
            columns.append(reached[links[np.ix_(edge, reached)].argmax(1)] if len(edge) else edge)
            new_rows[edge] = False
    return np.concatenate(rows).astype(int), np.concatenate(columns).astype(int)


def near_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding, label).

    Only vectors of equal label and length are compared. A vector that is
    null, all zero, or has null or non-finite parts links with nothing, like
    one without a label or id. component_id is the smallest vec_id reachable
    by links; ``kept`` marks the vector that has it. Rows that repeat a vec_id
    are vectors of their own that share a component.
    """
    stage = Stage(vectors.sparkSession, "near_vectors")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("x"), F.col("label").alias("label"))
    sound = rows.where("vec_id is not null and label is not null and size(x) > 0 and exists(x, v -> v <> 0)"
                       " and forall(x, v -> v is not null and not isnan(v) and abs(v) < double('infinity'))")
    # Equal vectors are one, with the number of times it occurs.
    distinct = sound.groupBy("label", "x").agg(F.min("vec_id").alias("id"), F.count("*").alias("times"))
    distinct = stage.save(distinct.withColumn("kind", F.xxhash64("label", F.size("x"))), "distinct")
    sizes = distinct.groupBy("kind").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = distinct.join(sizes, "kind").withColumn("block", F.pmod(F.xxhash64("id", "x"), F.col("blocks")).cast("int"))
    tiles = dealt.select("kind", "block", "id", "times", "x", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other")).select(
        "kind", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "times", "x")

    def compare(table: pa.Table) -> pa.Table:
        block, id, times = (table.column(c).to_numpy() for c in ("block", "id", "times"))
        x = table.column("x").combine_chunks().flatten().to_numpy().reshape(len(block), -1)
        x = x / np.abs(x).max(1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        one, two = np.flatnonzero(block == low), np.flatnonzero(block == high)
        found = linked(x[one], x[two], threshold)
        if low == high:
            np.fill_diagonal(found, False)
        a, b = forest(found) if found.any() else (np.zeros(0, int), np.zeros(0, int))
        counts = [(id[one], found @ times[two].astype(float))] + ([] if low == high else [(id[two], times[one].astype(float) @ found)])
        ids = np.concatenate([c[0] for c in counts])
        n = np.concatenate([c[1] for c in counts]).astype(np.int64)
        ids, n = ids[n > 0], n[n > 0]
        return pa.table({"a": np.r_[ids, id[one][a]], "b": np.r_[ids, id[two][b]], "n": np.r_[n, np.zeros(len(a), np.int64)]})

    found = stage.save(tiles.groupBy("kind", "low", "high").applyInArrow(compare, "a long, b long, n long"), "tiles")
    others = found.where("n > 0").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    distinct_links = distinct.join(others, "id", "left").select("label", "x", "id", (F.coalesce("others", F.lit(0)) + F.col("times") - 1).alias("n_links"))
    roots = components(found.where("n = 0").select("a", "b"), stage)
    grouped = distinct_links.join(roots, distinct_links.id == roots.node, "left").select("label", "x", "n_links", F.coalesce("root", "id").alias("component"))
    return rows.join(grouped, ["label", "x"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
        (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.93 to each other within their label."""
    return near_vectors(read(spark, folder, "embeddings"))
