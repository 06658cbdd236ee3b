"""As-of lookup: for each probe row, the latest observation of its key at or before it.

Spark has no as-of join, and a plain window per key puts a hot key's whole
history in one task.  This lookup splits time into fixed buckets:

* within a (key, bucket), probes and observations are sorted together and
  the running maximum gives the latest observation so far;
* across buckets, each (key, bucket) gets the latest observation of all
  earlier buckets from a running maximum over one summary row per
  (key, bucket), a table bounded by keys times buckets.

The answer is the later of the two.  No pairs are emitted, and a hot key's
rows are spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_BUCKET_SECONDS = 3600.0


def latest_at_or_before(probes: DataFrame, observations: DataFrame, key: str, probe_time: str,
                        obs_time: str, obs_value: str,
                        bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Probe rows plus ``asof``: struct(t, v) of the latest observation at or before.

    Observations are ordered by (time, value), so among observations at the
    same time the larger value wins.  ``asof`` is NULL when the key has no
    observation at or before the probe.  Times are epoch seconds (DOUBLE).
    """
    width = F.lit(float(bucket_seconds))
    obs = observations.select(
        F.col(key).alias("_k"),
        F.floor(F.col(obs_time) / width).alias("_b"),
        F.col(obs_time).alias("_t"),
        F.lit(0).alias("_kind"),
        F.struct(F.col(obs_time).alias("t"), F.col(obs_value).alias("v")).alias("_o"),
    )
    probe_cols = probes.columns
    row_type = F.struct(*[F.col(c) for c in probe_cols])
    prb = probes.select(
        F.col(key).alias("_k"),
        F.floor(F.col(probe_time) / width).alias("_b"),
        F.col(probe_time).alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(obs.schema["_o"].dataType).alias("_o"),
        row_type.alias("_row"),
    )
    row_schema = prb.schema["_row"].dataType
    both = obs.withColumn("_row", F.lit(None).cast(row_schema)).unionByName(prb)
    running = Window.partitionBy("_k", "_b").orderBy("_t", "_kind").rowsBetween(
        Window.unboundedPreceding, 0)
    within = both.withColumn("_in", F.max("_o").over(running)).where(F.col("_kind") == 1).select(
        "_k", "_b", "_row", "_in")

    summary = obs.groupBy("_k", "_b").agg(F.max("_o").alias("_last"))
    probe_buckets = prb.select("_k", "_b").distinct().withColumn(
        "_last", F.lit(None).cast(obs.schema["_o"].dataType))
    keyed = summary.unionByName(probe_buckets).groupBy("_k", "_b").agg(F.max("_last").alias("_last"))
    earlier = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prior = keyed.withColumn("_prior", F.max("_last").over(earlier)).select("_k", "_b", "_prior")

    answered = within.join(prior, ["_k", "_b"], "left")
    return answered.select(
        *[F.col(f"_row.{c}").alias(c) for c in probe_cols],
        F.greatest(F.col("_in"), F.col("_prior")).alias("asof"),
    )
