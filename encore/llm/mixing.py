"""Mix sources to target weights by repeating each document a Poisson number of times.

A source's target weight, over its share of all text bytes, is the mean
number of times its documents appear. Each document's own number comes from
inverting the Poisson distribution at a uniform value hashed from the row and
a seed, so the same input and seed give the same mixture on any cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.staging import Stage, free_name, read

#: Larger means are drawn as sums of several draws of at most this mean, for which exp(-mean) is a normal number.
LARGEST_MEAN = 500


def source_rates(docs: DataFrame, weights: DataFrame | None = None, temperature: float = 0.5, size: float = 1.0) -> DataFrame:
    """(source, rate): the mean repetitions that give each source its weight.

    ``weights`` (source, weight) are relative; sources missing there, or with
    a weight that is null or negative, get none. Without weights a source
    weighs its bytes to the power ``temperature``. The mixture has about
    ``size`` times the bytes of the input. Rows without a source are one source.
    """
    bytes_by = docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("double").alias("bytes"))
    if weights is None:
        weighed = bytes_by.withColumn("weight", F.pow("bytes", F.lit(temperature)))
    else:
        given = weights.groupBy(F.col("source").alias("named")).agg(F.greatest(F.sum("weight"), F.lit(0.0)).alias("weight"))
        weighed = bytes_by.join(given, F.expr("source <=> named"), "left").fillna(0.0, ["weight"])
    totals = weighed.agg(F.sum("bytes").alias("b"), F.sum("weight").alias("w")).first()
    scale = size * totals["b"] / totals["w"] if totals["w"] else 0.0
    return weighed.select("source", (F.col("weight") / F.col("bytes") * scale).alias("rate"))


def cumulative_poisson(mean: str) -> str:
    """SQL for the array of P(X <= k), k = 0, 1, ..., until the rest is too small for a double."""
    last = f"cast(ceil({mean} + 12 * sqrt({mean}) + 20) as int)"
    return f"""aggregate(sequence(1, {last}), named_struct('p', exp(-{mean}), 'sums', array(exp(-{mean}))),
        (s, k) -> named_struct('p', s.p * {mean} / k, 'sums', concat(s.sums, array(element_at(s.sums, -1) + s.p * {mean} / k))), s -> s.sums)"""


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Every document as often as drawn, in a globally shuffled order, with ``copy`` counted from 1.

    ``rates`` is (source, rate); documents of other sources are left out, as
    are those drawn zero times. Equal rows are drawn alike. A column that is
    already named ``copy`` is replaced.
    """
    stage = Stage(docs.sparkSession, "mix_sources")
    key, named, parts, sums = (free_name(docs, n) for n in ("row_key", "rate_source", "rate_parts", "rate_sums"))
    table = rates.where("rate > 0").select(
        F.col("source").alias(named), F.ceil(F.col("rate") / LARGEST_MEAN).cast("int").alias(parts), "rate")
    table = table.withColumn("mean", F.col("rate") / F.col(parts)).select(named, parts, F.expr(cumulative_poisson("mean")).alias(sums))
    table = stage.save(table, "rates")  # its size is then known when the join is planned
    uniform = f"(xxhash64(`{key}`, i) & 9007199254740991) / 9007199254740992D"
    drawn = f"aggregate(sequence(1, `{parts}`), 0, (n, i) -> n + size(filter(`{sums}`, c -> {uniform} >= c)))"
    columns = [c for c in docs.columns if c.lower() != "copy"]
    keyed = docs.withColumn(key, F.xxhash64(F.lit(seed), "doc_id", "source", "text"))
    copies = keyed.join(table, F.expr(f"source <=> `{named}`")).select(
        *columns, key, F.explode(F.expr(f"case when {drawn} > 0 then sequence(1, {drawn}) end")).alias("copy"))
    place = free_name(copies, "place")
    copies = copies.withColumn(place, F.xxhash64(F.lit(seed + 1), key, "copy"))
    return copies.repartition(place).sortWithinPartitions(place).select(*columns, "copy")


def mixed_sources(docs: DataFrame) -> DataFrame:
    """Sources weighed by the square root of their bytes, in a mixture as large as the input."""
    return mix_sources(docs, source_rates(docs))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, mixed so that small sources count for more than their size."""
    return mixed_sources(read(spark, folder, "documents"))
