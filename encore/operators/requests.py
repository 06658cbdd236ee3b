"""Scoring requests: validation, decoding and the prediction record.

A request's instance holds six numbers in serving order:
hour_of_day, event_type_search_result, country_CO, country_ES, country_MX,
country_US.  Checks are array expressions evaluated per row in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import labels as L

SERVING_ORDER = ["hour_of_day", "event_type_search_result", "country_CO", "country_ES",
                 "country_MX", "country_US"]
COUNTRY_FLAGS = SERVING_ORDER[2:]

PREDICTION_SCHEMA = (
    "request_id bigint, timestamp double, "
    "features struct<hour_of_day: bigint, event_type_search_result: int, country: string>, "
    "prediction string, track_id string, model_version string"
)


def _element(i: int):
    return F.get(F.col("instance"), i)


def request_reason():
    """The first failing check, or NULL for a valid request."""
    inst = F.col("instance")
    hour = _element(0)
    flags = [_element(i) for i in range(1, 6)]
    countries = [_element(i) for i in range(2, 6)]
    is_bit = [f.isin(0.0, 1.0) for f in flags]
    all_bits = is_bit[0]
    for b in is_bit[1:]:
        all_bits = all_bits & b
    ones = sum((F.when(c == 1.0, 1).otherwise(0) for c in countries), F.lit(0))
    return (
        F.when(inst.isNull(), F.lit("missing"))
        .when(F.size(inst) != 6, F.lit("length"))
        .when(F.exists(inst, lambda x: x.isNull()), F.lit("null_element"))
        .when(~((hour == F.floor(hour)) & (hour >= 0) & (hour <= 23)), F.lit("hour"))
        .when(~all_bits, F.lit("flag"))
        .when(ones > 1, F.lit("countries"))
    )


def _with_reason(requests: DataFrame) -> DataFrame:
    return requests.withColumn("reason", request_reason())


def request_features(requests: DataFrame) -> DataFrame:
    """Valid requests decoded into serving features (country flag name or NULL)."""
    country = F.lit(None).cast("string")
    for i, name in reversed(list(enumerate(COUNTRY_FLAGS, start=2))):
        country = F.when(_element(i) == 1.0, F.lit(name)).otherwise(country)
    return _with_reason(requests).where(F.col("reason").isNull()).select(
        "request_id", "track_id",
        _element(0).cast("bigint").alias("hour_of_day"),
        _element(1).cast("int").alias("event_type_search_result"),
        country.alias("country"),
        "received_at",
    )


def request_rejects(requests: DataFrame) -> DataFrame:
    """Requests that fail validation, with the first failing check."""
    return _with_reason(requests).where(F.col("reason").isNotNull()).select("request_id", "reason")


def features_struct():
    """The logged ``features`` struct of a decoded request."""
    return F.struct(
        F.col("hour_of_day").cast("bigint").alias("hour_of_day"),
        F.col("event_type_search_result").cast("int").alias("event_type_search_result"),
        F.col("country").alias("country"),
    )


def prediction_records(scored: DataFrame, model_version) -> DataFrame:
    """Scored requests as prediction-log rows (class id to its name).

    ``scored`` holds request_id, track_id, received_at, the ``_features``
    struct and the class id in ``prediction``.
    """
    return scored.select(
        "request_id",
        (F.unix_micros("received_at") / F.lit(1_000_000.0)).alias("timestamp"),
        F.col("_features").alias("features"),
        L.class_name(F.col("prediction")).alias("prediction"),
        "track_id",
        F.lit(model_version).cast("string").alias("model_version"),
    )


_REASON_SQL = """
CASE
  WHEN instance IS NULL THEN 'missing'
  WHEN len(instance) <> 6 THEN 'length'
  WHEN len(list_filter(instance, lambda x: x IS NULL)) > 0 THEN 'null_element'
  WHEN NOT (instance[1] = floor(instance[1]) AND instance[1] BETWEEN 0 AND 23) THEN 'hour'
  WHEN len(list_filter(instance[2:6], lambda x: x NOT IN (0.0, 1.0))) > 0 THEN 'flag'
  WHEN len(list_filter(instance[3:6], lambda x: x = 1.0)) > 1 THEN 'countries'
END
"""

# DuckDB SQL: valid requests decoded into serving features.
REQUEST_FEATURES_SQL = f"""
SELECT request_id, track_id, CAST(instance[1] AS BIGINT) AS hour_of_day,
       CAST(instance[2] AS INTEGER) AS event_type_search_result,
       CASE WHEN instance[3] = 1 THEN 'country_CO' WHEN instance[4] = 1 THEN 'country_ES'
            WHEN instance[5] = 1 THEN 'country_MX' WHEN instance[6] = 1 THEN 'country_US' END
         AS country
FROM score_requests WHERE ({_REASON_SQL}) IS NULL
"""

# DuckDB SQL: rejected requests with the first failing check.
REQUEST_REJECTS_SQL = f"""
SELECT request_id, reason FROM (SELECT request_id, {_REASON_SQL} AS reason FROM score_requests)
WHERE reason IS NOT NULL
"""
