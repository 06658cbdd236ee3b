"""Monitoring and volume analytics over warehouse events and the prediction log.

Every aggregate here is decomposable (partial aggregation per task, then a
merge after the shuffle), so a hot track or a hot day never gathers its raw
rows in one task: only one partial row per task and group crosses the
network.  Approximate answers use mergeable sketches (``percentile_approx``,
HyperLogLog++ in ``approx_count_distinct``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.functions import labels as L
from encore.functions.time import after_epoch, parse_utc_text, utc_day
from encore.session import ensure_utc

# Sketch accuracy for quantiles: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation for distinct counts (well inside a 5% bound).
DISTINCT_RSD = 0.01


def approx_popularity_quantiles(events: DataFrame) -> DataFrame:
    """Per event type (NULL its own group): exact rows, approximate p50/p90/p99."""
    q = F.percentile_approx("popularity", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        events.groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "event_type", "rows",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )


def _dated(events: DataFrame) -> DataFrame:
    ensure_utc(events.sparkSession)
    return events.where(after_epoch(F.col("timestamp"))).withColumn("day", utc_day(F.col("timestamp")))


def approx_distinct_tracks_daily(events: DataFrame) -> DataFrame:
    """Per UTC day and country: exact events and approximate distinct tracks."""
    return _dated(events).groupBy("day", "country").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("track_id", DISTINCT_RSD).alias("tracks"),
    )


def heavy_hitter_tracks(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Tracks holding at least ``min_share`` of all rows, with exact counts.

    Per-track counts come from one partial/final aggregation; the grand
    total is the sum of those counts (NULL track ids included), a scalar
    subquery over the same aggregated exchange, which Spark reuses.
    """
    counts = events.groupBy("track_id").agg(F.count(F.lit(1)).alias("events"))
    total = counts.agg(F.sum("events")).scalar()
    return (
        counts.where(F.col("track_id").isNotNull())
        .withColumn("share", F.col("events") / total)
        .where(F.col("share") >= F.lit(min_share))
        .select("track_id", "events", "share")
    )


def top_tracks_daily(events: DataFrame, k: int = 10) -> DataFrame:
    """Each UTC day's ``k`` most frequent tracks, ties by track id.

    Counts per (day, track) are aggregated first; the per-day ranking then
    filters ``row_number() <= k``, which Spark plans with a window group
    limit that keeps only the local top ``k`` per day before the shuffle.
    """
    counts = (
        _dated(events).where(F.col("track_id").isNotNull())
        .groupBy("day", "track_id").agg(F.count(F.lit(1)).alias("events"))
    )
    w = Window.partitionBy("day").orderBy(F.col("events").desc(), F.col("track_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int").alias("rank"), "track_id", "events")
    )


def daily_event_mix(events: DataFrame) -> DataFrame:
    """Per UTC day, event type and country: events, distinct tracks, mean popularity."""
    return _dated(events).groupBy("day", "event_type", "country").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("track_id").alias("tracks"),
        F.avg("popularity").alias("avg_popularity"),
    )


def daily_prediction_mix(predictions: DataFrame) -> DataFrame:
    """Per UTC day and model version: predictions per class and in total."""
    ensure_utc(predictions.sparkSession)
    p = F.col("prediction")
    named = list(L.CLASS_NAMES.values())
    return (
        predictions.withColumn("day", utc_day(F.col("timestamp")))
        .groupBy("day", "model_version")
        .agg(
            *[F.count_if(p == name).alias(name) for name in named],
            F.count_if(~p.isin(*named) | p.isNull()).alias("unknown"),
            F.count(F.lit(1)).alias("total"),
        )
    )


def track_state(events: DataFrame) -> DataFrame:
    """Per-track state: events, latest observed popularity and its time, last ingest.

    The popularity is that of the latest recommendation or search result by
    event time, ties to the larger popularity (``max_by`` over a struct, so
    the choice is order-independent).
    """
    ensure_utc(events.sparkSession)
    observed = F.col("event_type").isin(*L.POPULARITY_EVENT_TYPES)
    order = F.when(observed, F.struct(F.col("timestamp").alias("t"), F.col("popularity").alias("p")))
    return (
        events.where(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.max(order).alias("_latest"),
            F.max(parse_utc_text(F.col("ingestion_timestamp"))).alias("last_ingested"),
        )
        .select(
            "track_id", "events",
            F.col("_latest.p").alias("popularity"),
            F.col("_latest.t").alias("popularity_at"),
            "last_ingested",
        )
    )


def merge_track_state(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge two per-track state tables into one.

    Counts add, the latest popularity wins by (time, popularity) and the
    last ingest is the maximum, so merging batches in any grouping or
    order gives the same table.
    """
    both = current.unionByName(updates)
    latest = F.when(
        F.col("popularity_at").isNotNull() | F.col("popularity").isNotNull(),
        F.struct(F.col("popularity_at").alias("t"), F.col("popularity").alias("p")),
    )
    return (
        both.groupBy("track_id")
        .agg(
            F.sum("events").alias("events"),
            F.max(latest).alias("_latest"),
            F.max("last_ingested").alias("last_ingested"),
        )
        .select(
            "track_id", F.col("events").cast("bigint").alias("events"),
            F.col("_latest.p").alias("popularity"),
            F.col("_latest.t").alias("popularity_at"),
            "last_ingested",
        )
    )


def append_track_state(events: DataFrame, path: str, batch_id: int) -> None:
    """Add one batch of events to the track table as a partial state.

    Each batch writes its per-track partial state to its own folder
    (rewritten whole on retry); ``read_track_state`` merges all partials.
    Because the merge is associative and commutative, any batching and
    order of the events give the same table.
    """
    from encore.sinks.tables import replace_batch

    replace_batch(track_state(events), path, batch_id, [])


def read_track_state(spark, path: str) -> DataFrame:
    """The current track table: all partial states merged."""
    from encore.sinks.batches import BatchTable

    return merged_track_states(BatchTable(spark, path).read()).drop("batch_id")


def merged_track_states(partials: DataFrame) -> DataFrame:
    """Partial states merged to one row per track, with the newest batch it comes from."""
    merged = merge_track_state(partials.drop("batch_id").limit(0), partials.drop("batch_id"))
    newest = partials.groupBy("track_id").agg(F.max("batch_id").alias("batch_id"))
    return merged.join(newest, "track_id")


def compact_track_state(spark, path: str) -> None:
    """Merge the partial states of all batches for readers of the track table."""
    from encore.sinks.batches import BatchTable

    BatchTable(spark, path).compact(merged_track_states)


_DAY = 'CAST(make_timestamp(CAST(floor("timestamp" * 1000000) AS BIGINT)) AS DATE)'

# DuckDB SQL: daily volume by event type and country.
DAILY_EVENT_MIX_SQL = f"""
SELECT {_DAY} AS day, event_type, country, count(*) AS events,
       count(DISTINCT track_id) AS tracks, avg(popularity) AS avg_popularity
FROM warehouse_events WHERE "timestamp" > 0
GROUP BY 1, 2, 3
"""

# DuckDB SQL: daily predictions per class and model version.
DAILY_PREDICTION_MIX_SQL = f"""
SELECT {_DAY} AS day, model_version,
       count(*) FILTER (WHERE prediction = 'low') AS low,
       count(*) FILTER (WHERE prediction = 'medium') AS medium,
       count(*) FILTER (WHERE prediction = 'high') AS high,
       count(*) FILTER (WHERE prediction IS NULL OR prediction NOT IN ('low', 'medium', 'high'))
         AS unknown,
       count(*) AS total
FROM prediction_log
GROUP BY 1, 2
"""

# DuckDB SQL: each day's ten most frequent tracks.
TOP_TRACKS_DAILY_SQL = f"""
WITH c AS (
  SELECT {_DAY} AS day, track_id, count(*) AS events
  FROM warehouse_events WHERE track_id IS NOT NULL AND "timestamp" > 0 GROUP BY 1, 2),
r AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY events DESC, track_id) AS INTEGER)
         AS rank, track_id, events FROM c)
SELECT * FROM r WHERE rank <= 10
"""

# DuckDB SQL: tracks with at least 1% of all rows.
HEAVY_HITTER_TRACKS_SQL = """
WITH c AS (SELECT track_id, count(*) AS events FROM warehouse_events GROUP BY 1),
t AS (SELECT sum(events) AS total FROM c)
SELECT track_id, events, events / total AS share
FROM c, t WHERE track_id IS NOT NULL AND events / total >= 0.01
"""

# DuckDB SQL: one state row per track.
TRACK_LATEST_STATE_SQL = """
WITH obs AS (
  SELECT track_id, popularity, "timestamp",
         row_number() OVER (PARTITION BY track_id ORDER BY "timestamp" DESC, popularity DESC) AS rn
  FROM warehouse_events
  WHERE track_id IS NOT NULL AND event_type IN ('recommendation', 'search_result')),
agg AS (
  SELECT track_id, count(*) AS events,
         max(TRY_CAST(ingestion_timestamp AS TIMESTAMP)) AS last_ingested
  FROM warehouse_events WHERE track_id IS NOT NULL GROUP BY 1)
SELECT a.track_id, a.events, o.popularity, o."timestamp" AS popularity_at, a.last_ingested
FROM agg a LEFT JOIN obs o ON a.track_id = o.track_id AND o.rn = 1
"""


def class_mix_by_hour(predictions: DataFrame, events: DataFrame) -> DataFrame:
    """Served class shares per hour of day and model version beside the observed shares.

    Predicted shares come from the prediction log (the request's hour);
    observed shares from recommendation and search-result events of the
    warehouse, labelled by popularity, at the same UTC hour.  A served mix
    far from the observed one at some hours shows a model drifting or
    leaning on the hour.  Both sides are small aggregates joined on hour.
    """
    from encore.functions.time import epoch_to_instant, utc_hour

    names = list(L.CLASS_NAMES.values())
    served = predictions.where(F.col("prediction").isin(*names)).groupBy(
        F.col("features.hour_of_day").alias("hour_of_day"), "model_version"
    ).agg(
        F.count(F.lit(1)).alias("served"),
        *[F.avg((F.col("prediction") == n).cast("double")).alias(f"served_{n}") for n in names],
    )
    label = L.class_name(L.popularity_label(F.col("popularity")))
    observed = events.where(
        F.col("event_type").isin(*L.POPULARITY_EVENT_TYPES) & F.col("popularity").isNotNull()
    ).groupBy(utc_hour(epoch_to_instant(F.col("timestamp"))).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("observed"),
        *[F.avg((label == n).cast("double")).alias(f"observed_{n}") for n in names],
    )
    return served.join(observed, "hour_of_day", "left")
