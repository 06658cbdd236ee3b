"""Model registry and evaluation-history queries.

The metrics and versions tables hold one row per training run, so they are
small by construction.  Lookups against them avoid pairwise joins (the
as-of lookup), and the one ordered window (the live-model timeline) runs
over promoted registrations only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.functions.time import epoch_to_instant
from encore.operators.asof import latest_at_or_before

ACCURACY_GATE = 0.65
F1_GATE = 0.60
RETRAIN_BELOW = 0.75
DEFAULT_ACCURACY = 1.0

def gate_decision(accuracy, f1, acc_gate: float = ACCURACY_GATE, f1_gate: float = F1_GATE):
    """'yes' when both metrics reach their inclusive thresholds, else 'no'."""
    return F.when((accuracy >= acc_gate) & (f1 >= f1_gate), F.lit("yes")).otherwise(F.lit("no"))


def quality_gate(metrics: DataFrame, acc_gate: float = ACCURACY_GATE,
                 f1_gate: float = F1_GATE) -> DataFrame:
    """Each evaluated run with its go-live decision."""
    return metrics.select(
        "run_id", "run_time", "accuracy", "f1_score", "model_version",
        gate_decision(F.col("accuracy"), F.col("f1_score"), acc_gate, f1_gate).alias("decision"),
    )


def _newest_metric_order():
    return F.struct(F.col("run_time").alias("t"), F.col("run_id").alias("r"),
                    F.col("accuracy").alias("a"))


def latest_accuracy(metrics: DataFrame | None) -> DataFrame:
    """The newest accuracy by run time (ties: larger run id, then accuracy).

    Rows without a run time are ignored; with no row left the accuracy is
    1.0 and run id and time are NULL.  ``None`` stands for an absent table.
    """
    if metrics is None:
        spark = _active_spark()
        return spark.createDataFrame(
            [(DEFAULT_ACCURACY, None, None)], "accuracy double, run_id string, run_time timestamp"
        )
    newest = metrics.where(F.col("run_time").isNotNull()).agg(
        F.max(_newest_metric_order()).alias("m")
    )
    return newest.select(
        F.coalesce(F.col("m.a"), F.lit(DEFAULT_ACCURACY)).alias("accuracy"),
        F.col("m.r").alias("run_id"),
        F.col("m.t").alias("run_time"),
    )


def _active_spark():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()


def parse_force(raw):
    """The force flag: true only when the text lower-cased is exactly 'true'."""
    return F.coalesce(F.lower(raw) == F.lit("true"), F.lit(False))


def retrain_decision(calls: DataFrame, metrics: DataFrame,
                     threshold: float = RETRAIN_BELOW,
                     bucket_seconds: float = 86_400.0) -> DataFrame:
    """Per retrain-hook call: force flag, accuracy as of the call, and the decision.

    The accuracy is the newest metric with ``run_time`` at or before the
    call (ties: larger run id, then larger accuracy), found with the
    bucketed as-of lookup: calls and metrics are matched within day buckets
    and carried across buckets from one summary row per day, so no
    call-metric pairs are formed.
    """
    timed = metrics.where(F.col("run_time").isNotNull()).select(
        F.lit(0).alias("_k"),
        (F.unix_micros("run_time") / F.lit(1_000_000.0)).alias("_t"),
        F.struct(F.col("run_id").alias("r"), F.col("accuracy").alias("a")).alias("_v"),
    )
    probes = calls.select(
        "call_id", "force", F.lit(0).alias("_k"),
        (F.unix_micros("received_at") / F.lit(1_000_000.0)).alias("_t"),
    )
    matched = latest_at_or_before(probes, timed, "_k", "_t", "_t", "_v", bucket_seconds)
    return matched.select(
        "call_id",
        parse_force(F.col("force")).alias("force"),
        F.coalesce(F.col("asof.v.a"), F.lit(DEFAULT_ACCURACY)).alias("accuracy"),
    ).withColumn("retrain", F.col("force") | (F.col("accuracy") < F.lit(threshold)))


def live_model(versions: DataFrame) -> DataFrame:
    """The serving model: latest promoted registration (ties: larger version)."""
    return (
        versions.where(F.col("promoted"))
        .orderBy(F.col("created_at").desc(), F.col("model_version").desc())
        .limit(1)
        .select("model_version", "run_id", "path", "created_at")
    )


def live_model_timeline(versions: DataFrame) -> DataFrame:
    """When each promoted version was live: [valid_from, valid_to).

    Versions are ordered within their day; the last of a day ends with the
    first of the next day that has any, found over one row per day.
    """
    promoted = versions.where(F.col("promoted")).select(
        "model_version", "created_at", F.to_date("created_at").alias("_day"),
        F.struct("created_at").alias("_at"))
    within = Window.partitionBy("_day").orderBy("created_at", "model_version")
    days = promoted.groupBy("_day").agg(F.min("_at").alias("_first"))
    following = days.select(F.col("_day").alias("_d"), F.lead("_first").over(Window.orderBy("_day")).alias("_next"))
    ended = promoted.withColumn("_end", F.lead("_at").over(within))
    return ended.join(following, ended["_day"].eqNullSafe(following["_d"])).select(
        "model_version",
        F.col("created_at").alias("valid_from"),
        F.coalesce("_end", "_next")["created_at"].alias("valid_to"),
    )


def prediction_volume_by_version(predictions: DataFrame, versions: DataFrame) -> DataFrame:
    """Predictions served per model version, first/last seen, registry status."""
    per_version = predictions.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.min("timestamp").alias("_lo"),
        F.max("timestamp").alias("_hi"),
    )
    registry = versions.select(
        F.col("model_version").alias("_mv"), F.col("promoted").alias("_promoted"),
        F.lit(True).alias("_known"),
    )
    joined = per_version.join(registry, per_version.model_version == registry._mv, "left")
    return joined.select(
        "model_version", "predictions",
        epoch_to_instant(F.col("_lo")).alias("first_seen"),
        epoch_to_instant(F.col("_hi")).alias("last_seen"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("known"),
        F.col("_promoted").alias("promoted"),
    )


def version_decision(metrics: DataFrame, model_version: str,
                     acc_gate: float = ACCURACY_GATE, f1_gate: float = F1_GATE) -> DataFrame:
    """One row: 'yes' when any metrics row of the version passes the gate."""
    gated = quality_gate(metrics.where(F.col("model_version") == model_version), acc_gate, f1_gate)
    return gated.agg(
        F.coalesce(F.max(F.col("decision") == "yes"), F.lit(False)).alias("passes")
    )


def promotion_row(versions: DataFrame, metrics: DataFrame, model_version: str,
                  run_id, path: str, train_accuracy, created_at,
                  force: bool = False, acc_gate: float = ACCURACY_GATE,
                  f1_gate: float = F1_GATE) -> DataFrame:
    """The registration row for a model version.

    The existing row when the version is registered; otherwise a new row,
    promoted when ``force`` or when its gate decision is 'yes'.
    """
    decision = version_decision(metrics, model_version, acc_gate, f1_gate)
    candidate = decision.select(
        F.lit(model_version).alias("model_version"),
        F.lit(run_id).cast("string").alias("run_id"),
        F.lit(path).alias("path"),
        F.lit(train_accuracy).cast("double").alias("train_accuracy"),
        (F.lit(bool(force)) | F.col("passes")).alias("promoted"),
        F.lit(created_at).cast("timestamp").alias("created_at"),
    )
    existing = versions.where(F.col("model_version") == model_version).select(
        "model_version", "run_id", "path", "train_accuracy", "promoted", "created_at"
    )
    fresh = candidate.join(existing.select("model_version"), "model_version", "left_anti")
    return existing.unionByName(fresh)


def _utc(col: str) -> str:
    return f"CAST({col} AT TIME ZONE 'UTC' AS TIMESTAMP)"


# DuckDB SQL: each evaluated run with its gate decision.
QUALITY_GATE_SQL = f"""
SELECT run_id, {_utc('run_time')} AS run_time, accuracy, f1_score, model_version,
       CASE WHEN accuracy >= 0.65 AND f1_score >= 0.60 THEN 'yes' ELSE 'no' END AS decision
FROM model_metrics
"""

# DuckDB SQL: the newest accuracy, 1.0 when there is none.
LATEST_ACCURACY_SQL = f"""
WITH best AS (
  SELECT accuracy, run_id, run_time FROM model_metrics WHERE run_time IS NOT NULL
  ORDER BY run_time DESC, run_id DESC, accuracy DESC LIMIT 1)
SELECT coalesce((SELECT accuracy FROM best), 1.0) AS accuracy,
       (SELECT run_id FROM best) AS run_id,
       (SELECT {_utc('run_time')} FROM best) AS run_time
"""

# DuckDB SQL: the retrain decision per hook call.
RETRAIN_DECISION_SQL = """
WITH acc AS (
  SELECT c.call_id, c.force,
         coalesce((SELECT m.accuracy FROM model_metrics m
                   WHERE m.run_time IS NOT NULL AND m.run_time <= c.received_at
                   ORDER BY m.run_time DESC, m.run_id DESC, m.accuracy DESC LIMIT 1), 1.0)
           AS accuracy
  FROM trigger_calls c)
SELECT call_id, coalesce(lower(force) = 'true', false) AS force, accuracy,
       coalesce(lower(force) = 'true', false) OR accuracy < 0.75 AS retrain
FROM acc
"""

# DuckDB SQL: the live model version.
LIVE_MODEL_SQL = f"""
SELECT model_version, run_id, path, {_utc('created_at')} AS created_at
FROM model_versions WHERE promoted
ORDER BY created_at DESC, model_version DESC
LIMIT 1
"""

# DuckDB SQL: when each promoted version was live.
LIVE_MODEL_TIMELINE_SQL = f"""
SELECT model_version, {_utc('created_at')} AS valid_from,
       {_utc('lead(created_at) OVER (ORDER BY created_at, model_version)')} AS valid_to
FROM model_versions WHERE promoted
"""

# DuckDB SQL: predictions served per model version with registry status.
PREDICTION_VOLUME_BY_VERSION_SQL = """
WITH p AS (
  SELECT model_version, count(*) AS predictions, min("timestamp") AS lo, max("timestamp") AS hi
  FROM prediction_log GROUP BY model_version)
SELECT p.model_version, p.predictions,
       make_timestamp(CAST(floor(p.lo * 1000000) AS BIGINT)) AS first_seen,
       make_timestamp(CAST(floor(p.hi * 1000000) AS BIGINT)) AS last_seen,
       v.model_version IS NOT NULL AS known,
       v.promoted
FROM p LEFT JOIN model_versions v ON p.model_version = v.model_version
"""
