"""Ingest operators: topic messages to documents, warehouse rows and rejects.

All operators start from ``parse_messages``, one projection that decodes
each message once.  Everything stays in native expressions (VARIANT parsing,
``try_variant_get``), so a scan of the topic runs inside whole-stage codegen
with no Python in the hot path, and the same operators serve a batch read of
the topic's history and every micro-batch of the live stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions import messages as M
from encore.functions.time import after_epoch, epoch_to_instant_rounded, iso_text
from encore.operators.topk import last_needed
from encore.session import ensure_utc

MESSAGE_KEY = ["topic", "partition", "offset"]

# The nine typed warehouse columns, in table order.
WAREHOUSE_TEXT_FIELDS = ["track_id", "track_name", "artist", "album"]
WAREHOUSE_COLUMNS = [
    "track_id", "track_name", "artist", "album", "popularity",
    "event_type", "country", "timestamp", "ingestion_timestamp",
]

STAGE_PARSE = "parse"
STAGE_WAREHOUSE = "warehouse"
REASON_POPULARITY = "popularity"
REASON_TIMESTAMP = "timestamp"

ARCHIVE_WINDOW = "60 seconds"


def keep_where(df: DataFrame, predicate) -> DataFrame:
    """Rows of ``df`` for which ``predicate(row)`` holds, judged on computed columns.

    A plain ``where`` on a parsed column is pushed below the projection
    that parses, which inlines the JSON parse into the filter and evaluates
    it again there.  Keeping rows through ``inline`` of a filtered one-row
    array evaluates the predicate on the projection's output instead, so
    each message is parsed once.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.filter(F.array(row), predicate)))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Decode every message once.

    Output columns: the message key (topic, partition, offset), the message
    time ``message_time``, the parsed value ``v`` (VARIANT), the object
    ``obj`` (map of key to VARIANT, NULL unless the value is an object),
    ``parse_reason`` (NULL when the message is a document) and the ingestion
    stamp ``ingestion_timestamp``, the message time as naive UTC ISO text.
    Columns whose names start with an underscore are passed through.
    """
    ensure_utc(messages.sparkSession)
    passthrough = [c for c in messages.columns if c.startswith("_")]
    text = M.message_text(F.col("value"))
    staged = messages.select(
        *MESSAGE_KEY,
        F.col("timestamp").alias("message_time"),
        F.col("value"),
        *passthrough,
        text.alias("_text"),
    ).withColumn(
        "_wrapped", F.when(F.is_valid_utf8(F.col("_text")), M.parse_wrapped(F.col("_text")))
    ).withColumn("v", M.parse_variant(F.col("_wrapped"))).withColumn("obj", M.as_object(F.col("v")))
    return staged.select(
        *MESSAGE_KEY,
        "message_time",
        *passthrough,
        "v",
        "obj",
        M.parse_reason(F.col("value"), F.col("_text"), F.col("v"), F.col("obj")).alias(
            "parse_reason"
        ),
        iso_text(F.col("message_time")).alias("ingestion_timestamp"),
    )


def documents_from_parsed(parsed: DataFrame) -> DataFrame:
    """Accepted messages as JSON documents stamped with their ingestion time."""
    return keep_where(parsed, lambda r: r["parse_reason"].isNull()).select(
        *MESSAGE_KEY,
        M.with_keys_replaced(
            F.col("obj"), "ingestion_timestamp", F.col("ingestion_timestamp")
        ).alias("doc"),
    )


def message_documents(messages: DataFrame) -> DataFrame:
    """One schemaless document per accepted message.

    A message is accepted when its value is valid UTF-8 holding one JSON
    object.  The document keeps every key and nested value and carries
    ``ingestion_timestamp``, the message time as UTC ISO text, replacing
    any value already there.
    """
    return documents_from_parsed(parse_messages(messages))


def _warehouse_fields(parsed: DataFrame) -> DataFrame:
    v = F.col("v")
    popularity = M.coerce_int_or_default(M.field(v, "popularity"), 0)
    timestamp = M.coerce_float_or_default(M.field(v, "timestamp"), 0.0)
    text_fields = [
        F.try_variant_get(v, f"$.{name}", "string").alias(name)
        for name in WAREHOUSE_TEXT_FIELDS
    ]
    passthrough = [c for c in parsed.columns if c.startswith("_")]
    return parsed.select(
        *MESSAGE_KEY,
        "message_time",
        "parse_reason",
        "obj",
        *passthrough,
        *text_fields,
        popularity.alias("popularity"),
        F.try_variant_get(v, "$.event_type", "string").alias("event_type"),
        F.try_variant_get(v, "$.country", "string").alias("country"),
        timestamp.alias("timestamp"),
        "ingestion_timestamp",
    ).withColumn(
        "warehouse_reason",
        F.when(F.col("parse_reason").isNotNull(), F.lit(None).cast("string"))
        .when(F.col("popularity").isNull(), F.lit(REASON_POPULARITY))
        .when(F.col("timestamp").isNull(), F.lit(REASON_TIMESTAMP)),
    )


def ingest_outcomes(messages: DataFrame) -> DataFrame:
    """Every message with its warehouse fields and its ingest outcome.

    ``stage`` is NULL for an accepted row, ``parse`` or ``warehouse`` for a
    rejected one, with ``reason`` saying why.  The parsed object ``obj``
    and ``message_time`` are kept, so documents, archive lines, warehouse
    rows and rejects can all be cut from one parse.
    """
    return outcomes_from_parsed(parse_messages(messages))


def outcomes_from_parsed(parsed: DataFrame) -> DataFrame:
    typed = _warehouse_fields(parsed)
    return typed.withColumn(
        "stage",
        F.when(F.col("parse_reason").isNotNull(), F.lit(STAGE_PARSE)).when(
            F.col("warehouse_reason").isNotNull(), F.lit(STAGE_WAREHOUSE)
        ),
    ).withColumn("reason", F.coalesce("parse_reason", "warehouse_reason"))


def compact_outcomes(messages: DataFrame) -> DataFrame:
    """Every message's outcome with its stamped document as text, without the parsed object.

    This is what a fan-out keeps in memory for one batch: the warehouse
    columns, stage and reason, message time, and ``doc`` (NULL for a
    message that does not parse), the same text the document store and
    the archive receive.  Caching text instead of the parsed map keeps the
    cached batch small and cheap to serialise.
    """
    parsed = parse_messages(messages)
    outcomes = outcomes_from_parsed(parsed.withColumn("_event_time", archive_time("event")))
    doc = F.when(F.col("parse_reason").isNull(), M.with_keys_replaced(
        F.col("obj"), "ingestion_timestamp", F.col("ingestion_timestamp")))
    return outcomes.select(*MESSAGE_KEY, "message_time", "_event_time", *WAREHOUSE_COLUMNS,
                           "parse_reason", "stage", "reason", doc.alias("doc"))


def warehouse_rows_from_outcomes(outcomes: DataFrame,
                                 columns: list[str] | None = None) -> DataFrame:
    rows = outcomes.select(*(columns or [*MESSAGE_KEY, *WAREHOUSE_COLUMNS]), "stage")
    return keep_where(rows, lambda r: r["stage"].isNull()).drop("stage")


def warehouse_rows(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Project parsed messages onto the nine typed warehouse columns.

    Strings are NULL when absent or null.  ``popularity`` is 0 when absent
    and is coerced like Python's ``int``; ``timestamp`` is 0.0 when absent
    and coerced like ``float``; an explicit null or junk rejects the row.
    Other keys, ``query`` included, are dropped.  ``columns`` narrows the
    output (the rows kept are the same), so a job that needs one column
    does not carry the others past the row filter.
    """
    return warehouse_rows_from_outcomes(ingest_outcomes(messages), columns)


def rejects_from_outcomes(outcomes: DataFrame) -> DataFrame:
    rows = outcomes.select(*MESSAGE_KEY, "stage", "reason")
    return keep_where(rows, lambda r: r["stage"].isNotNull())


def message_rejects(messages: DataFrame) -> DataFrame:
    """Every message ingest rejects, with the stage and the reason.

    Stage ``parse``: null, encoding, syntax or shape.  Stage ``warehouse``:
    popularity (checked first) or timestamp.
    """
    return rejects_from_outcomes(ingest_outcomes(messages))


def ingest_reconciliation(messages: DataFrame) -> DataFrame:
    """Message counts per ingest outcome, in one aggregation pass.

    accepted + rejected_parse + rejected_warehouse = total.
    """
    stage = F.col("stage")
    counts = ingest_outcomes(messages).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(stage.isNull()).alias("accepted"),
        F.count_if(stage == STAGE_PARSE).alias("rejected_parse"),
        F.count_if(stage == STAGE_WAREHOUSE).alias("rejected_warehouse"),
    )
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("outcome"), F.col(name).alias("messages"))
                    for name in ["total", "accepted", "rejected_parse", "rejected_warehouse"]
                ]
            )
        ).alias("o")
    ).select("o.outcome", "o.messages")


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Payloads delivered more than once within a topic.

    Messages are grouped by topic and payload identity: the SHA-256 digest
    and the byte length of the value.  Only the digest (not the payload)
    crosses the shuffle, and the aggregation is partial per task.  The first
    copy is the smallest (timestamp, partition, offset), taken with ``min``
    over a struct, so the choice does not depend on task order.
    """
    present = messages.where(F.col("value").isNotNull() & (F.length("value") > 0))
    order = F.struct(
        F.unix_micros("timestamp").alias("t"), F.col("partition").alias("p"),
        F.col("offset").alias("o"),
    )
    grouped = present.groupBy(
        "topic", F.sha2("value", 256).alias("_digest"), F.length("value").alias("_len")
    ).agg(
        F.min(order).alias("first"),
        F.count(F.lit(1)).alias("copies"),
        F.min(F.unix_micros("timestamp")).alias("_lo"),
        F.max(F.unix_micros("timestamp")).alias("_hi"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        "topic",
        F.col("first.p").alias("first_partition"),
        F.col("first.o").alias("first_offset"),
        "copies",
        ((F.col("_hi") - F.col("_lo")) / F.lit(1_000_000.0)).alias("span_seconds"),
    )


def archive_time(clock: str = "ingestion") -> Column:
    """The time archive windows follow: ``ingestion`` (message time) or ``event``.

    ``event`` uses the payload's numeric ``timestamp`` (from the parsed
    ``v`` column); documents without one fall back to their ingestion time.
    """
    if clock == "ingestion":
        return F.col("message_time")
    if clock == "event":
        seconds = F.try_variant_get(F.col("v"), "$.timestamp", "double")
        return F.coalesce(epoch_to_instant_rounded(seconds), F.col("message_time"))
    raise ValueError(f"unknown archive clock {clock!r}; use 'ingestion' or 'event'")


def archive_rows_from_parsed(parsed: DataFrame, clock: str = "ingestion") -> DataFrame:
    """Accepted documents as JSON lines tagged with their 60-second window.

    The window is a tumbling window, aligned to the epoch, start inclusive
    and end exclusive, of ingestion (message) time by default.
    """
    docs = keep_where(parsed.withColumn("_archive_time", archive_time(clock)),
                      lambda r: r["parse_reason"].isNull())
    return docs.select(
        *MESSAGE_KEY,
        F.window("_archive_time", ARCHIVE_WINDOW).start.alias("window_start"),
        M.with_keys_replaced(
            F.col("obj"), "ingestion_timestamp", F.col("ingestion_timestamp")
        ).alias("line"),
    )


def raw_archive(messages: DataFrame, clock: str = "ingestion") -> DataFrame:
    """Every accepted document as a JSON line with its archive window start."""
    return archive_rows_from_parsed(parse_messages(messages), clock)


def replay_parse(messages: DataFrame) -> DataFrame:
    """Parse historical messages for replay, with a reject reason.

    Accepted: a document whose ``timestamp`` holds a JSON number that maps
    to a representable instant.  The document's timestamp becomes UTC ISO
    text, rounded to the microsecond; no ingestion stamp is added.
    """
    parsed = parse_messages(messages)
    ts_field = M.field(F.col("v"), "timestamp")
    instant = epoch_to_instant_rounded(F.try_variant_get(ts_field, "$", "double"))
    staged = parsed.select(
        *MESSAGE_KEY, "message_time", "obj", "parse_reason",
        F.when(M.is_json_number(ts_field), instant).alias("_instant"),
    )
    return staged.select(
        *MESSAGE_KEY,
        "message_time",
        F.when(F.col("parse_reason").isNotNull(), F.col("parse_reason"))
        .when(F.col("_instant").isNull(), F.lit(REASON_TIMESTAMP))
        .alias("reason"),
        F.when(
            F.col("parse_reason").isNull() & F.col("_instant").isNotNull(),
            M.with_keys_replaced(F.col("obj"), "timestamp", iso_text(F.col("_instant"))),
        ).alias("doc"),
        F.col("obj"),
    )


def replay_documents(messages: DataFrame) -> DataFrame:
    """Historical documents with the event time as UTC ISO text."""
    docs = replay_parse(messages).select(*MESSAGE_KEY, "reason", "doc")
    return keep_where(docs, lambda r: r["reason"].isNull()).select(*MESSAGE_KEY, "doc")


def _doc_text_or_na(doc_json: Column, key: str) -> Column:
    value = F.try_variant_get(F.try_parse_json(doc_json), f"$.{key}", "string")
    return F.coalesce(value, F.lit("N/A"))


def replay_trace(documents: DataFrame) -> DataFrame:
    """One trace record per replayed document: track and user, ``N/A`` when missing."""
    return documents.select(
        *MESSAGE_KEY,
        _doc_text_or_na(F.col("doc"), "track_id").alias("track_id"),
        _doc_text_or_na(F.col("doc"), "user_id").alias("user_id"),
    )


def bounded_replay_read(
    messages: DataFrame, start_time=None, max_records: int | None = 5919
) -> DataFrame:
    """A bounded slice of the topic's history, in message-time order.

    Messages at or after ``start_time`` (when given), ordered by timestamp,
    partition and offset, the first ``max_records`` of them.  A count of
    messages per hour, which reads only their times, tells the last hour that
    is needed; only messages up to it are read and sorted.
    """
    selected = messages
    if start_time is not None:
        selected = selected.where(F.col("timestamp") >= F.lit(start_time).cast("timestamp"))
    selected = selected.select(*MESSAGE_KEY, "timestamp", "key", "value")
    if max_records is None:
        return selected
    hours = selected.groupBy(F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000)).alias("hour"))
    last = last_needed(hours.agg(F.count(F.lit(1)).alias("n")), "hour", int(max_records))
    if last is not None:
        early = F.col("timestamp") < F.timestamp_micros(F.lit((last + 1) * 3_600_000_000))
        selected = selected.where(early if start_time is not None else early | F.col("timestamp").isNull())
    return selected.orderBy("timestamp", "partition", "offset").limit(int(max_records))


def search_term_stats(messages: DataFrame) -> DataFrame:
    """Search-result events per search term: volume, distinct tracks, mean popularity.

    ``query`` is the term exactly as sent; absent, null or non-string terms
    form one NULL group.  The mean covers only the documents the warehouse
    projection keeps.
    """
    parsed = keep_where(parse_messages(messages), lambda r: r["parse_reason"].isNull())
    rows = parsed.select(
        *MESSAGE_KEY,
        M.field_text(F.col("v"), "query").alias("query"),
        F.try_variant_get(F.col("v"), "$.event_type", "string").alias("_event_type"),
        F.try_variant_get(F.col("v"), "$.track_id", "string").alias("_track_id"),
        M.coerce_int_or_default(M.field(F.col("v"), "popularity"), 0).alias("_pop"),
        M.coerce_float_or_default(M.field(F.col("v"), "timestamp"), 0.0).alias("_ts"),
    )
    rows = keep_where(rows, lambda r: r["_event_type"] == "search_result")
    kept = F.col("_pop").isNotNull() & F.col("_ts").isNotNull()
    return rows.groupBy("query").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("_track_id").alias("tracks"),
        F.avg(F.when(kept, F.col("_pop"))).alias("avg_popularity"),
    )


def event_lag_quantiles(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC day of message time: count and p50/p95/p99 of arrival lag.

    Lag is message time minus payload time in seconds, over warehouse rows
    with a payload time after the epoch.  ``percentile_approx`` keeps a
    bounded-size sketch per day and merges partial sketches, so no day's
    rows are gathered in one place; with ``accuracy`` 10,000 the rank
    error is at most 1/10,000 of the day's rows.
    """
    outcomes = ingest_outcomes(messages).select("message_time", "timestamp", "stage")
    rows = keep_where(outcomes, lambda r: r["stage"].isNull() & after_epoch(r["timestamp"]))
    lag = F.unix_micros("message_time") / F.lit(1_000_000.0) - F.col("timestamp")
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return (
        rows.groupBy(F.to_date("message_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
        .select(
            "day", "messages",
            F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"),
        )
    )



# DuckDB SQL: the first 5,919 messages in message-time order.
BOUNDED_REPLAY_READ_SQL = """
SELECT topic, "partition", "offset", CAST("timestamp" AT TIME ZONE 'UTC' AS TIMESTAMP) AS "timestamp",
       "key", "value"
FROM topic_messages
ORDER BY "timestamp", "partition", "offset"
LIMIT 5919
"""

# DuckDB SQL: payloads delivered more than once.
DUPLICATE_DELIVERIES_SQL = """
WITH m AS (
  SELECT topic, "value", "partition", "offset", "timestamp",
         row_number() OVER (PARTITION BY topic, "value"
                            ORDER BY "timestamp", "partition", "offset") AS rn,
         count(*) OVER (PARTITION BY topic, "value") AS copies,
         epoch_us(max("timestamp") OVER (PARTITION BY topic, "value"))
           - epoch_us(min("timestamp") OVER (PARTITION BY topic, "value")) AS span_us
  FROM topic_messages WHERE "value" IS NOT NULL AND octet_length("value") > 0)
SELECT topic, "partition" AS first_partition, "offset" AS first_offset, copies,
       span_us / 1000000.0 AS span_seconds
FROM m WHERE rn = 1 AND copies >= 2
"""

# DuckDB SQL stating the ingest outcome of every message: the parse reason,
# the coerced popularity and timestamp, and the warehouse columns.
_MESSAGE_OUTCOMES_SQL = r"""
WITH s AS (
  SELECT topic, "partition", "offset", "value", "timestamp" AT TIME ZONE 'UTC' AS mt,
         TRY(decode("value")) AS t
  FROM topic_messages),
p AS (
  SELECT *, CASE WHEN "value" IS NULL THEN 'null' WHEN t IS NULL THEN 'encoding'
                 WHEN NOT json_valid(t) THEN 'syntax'
                 WHEN TRY(json_type(t)) <> 'OBJECT' THEN 'shape' END AS parse_reason
  FROM s),
f AS (
  SELECT *,
    CASE WHEN parse_reason IS NULL THEN TRY(json_type(t, '$.popularity')) END AS pt,
    CASE WHEN parse_reason IS NULL THEN TRY(json_extract_string(t, '$.popularity')) END AS ps,
    CASE WHEN parse_reason IS NULL THEN TRY(json_type(t, '$.timestamp')) END AS tt,
    CASE WHEN parse_reason IS NULL THEN TRY(json_extract_string(t, '$.timestamp')) END AS tv
  FROM p),
c AS (
  SELECT *,
    CASE WHEN pt IS NULL THEN 0
         WHEN pt = 'BOOLEAN' THEN CASE WHEN ps = 'true' THEN 1 ELSE 0 END
         WHEN pt IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(ps AS BIGINT)
         WHEN pt = 'DOUBLE' THEN TRY_CAST(trunc(CAST(ps AS DOUBLE)) AS BIGINT)
         WHEN pt = 'VARCHAR' AND regexp_matches(ps, '^\s*[+-]?[0-9]+\s*$')
           THEN TRY_CAST(trim(ps, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS BIGINT)
    END AS popularity,
    CASE WHEN tt IS NULL THEN 0.0
         WHEN tt = 'BOOLEAN' THEN CASE WHEN tv = 'true' THEN 1.0 ELSE 0.0 END
         WHEN tt IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(tv AS DOUBLE)
         WHEN tt = 'VARCHAR'
              AND regexp_matches(tv, '^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))\s*$')
           THEN TRY_CAST(trim(tv, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)
    END AS ts
  FROM f),
o AS (
  SELECT *,
    CASE WHEN parse_reason IS NOT NULL THEN 'parse'
         WHEN popularity IS NULL OR ts IS NULL THEN 'warehouse' END AS stage,
    coalesce(parse_reason, CASE WHEN popularity IS NULL THEN 'popularity'
                                WHEN ts IS NULL THEN 'timestamp' END) AS reason
  FROM c)
"""

_WAREHOUSE_SELECT_SQL = r"""
SELECT topic, "partition", "offset",
       json_extract_string(t, '$.track_id') AS track_id,
       json_extract_string(t, '$.track_name') AS track_name,
       json_extract_string(t, '$.artist') AS artist,
       json_extract_string(t, '$.album') AS album,
       popularity,
       json_extract_string(t, '$.event_type') AS event_type,
       json_extract_string(t, '$.country') AS country,
       ts AS "timestamp",
       strftime(mt, '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN epoch_us(mt) % 1000000 = 0 THEN ''
                 ELSE '.' || lpad(CAST(epoch_us(mt) % 1000000 AS VARCHAR), 6, '0') END
         AS ingestion_timestamp
FROM o WHERE stage IS NULL
"""

# DuckDB SQL: the nine typed warehouse columns of every accepted message.
WAREHOUSE_ROWS_SQL = _MESSAGE_OUTCOMES_SQL + _WAREHOUSE_SELECT_SQL

# DuckDB SQL: every rejected message with stage and reason.
MESSAGE_REJECTS_SQL = _MESSAGE_OUTCOMES_SQL + """
SELECT topic, "partition", "offset", stage, reason FROM o WHERE stage IS NOT NULL
"""

# DuckDB SQL: message counts per ingest outcome.
INGEST_RECONCILIATION_SQL = _MESSAGE_OUTCOMES_SQL + """
SELECT 'total' AS outcome, count(*) AS messages FROM o
UNION ALL SELECT 'accepted', count(*) FILTER (WHERE stage IS NULL) FROM o
UNION ALL SELECT 'rejected_parse', count(*) FILTER (WHERE stage = 'parse') FROM o
UNION ALL SELECT 'rejected_warehouse', count(*) FILTER (WHERE stage = 'warehouse') FROM o
"""

# DuckDB SQL: the events-per-minute panel straight from the messages.
EVENTS_PER_MINUTE_FROM_MESSAGES_SQL = _MESSAGE_OUTCOMES_SQL + """,
rows AS (""" + _WAREHOUSE_SELECT_SQL + """),
flat AS (SELECT CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799
                THEN make_timestamp(CAST(floor("timestamp" * 1000000) AS BIGINT)) END AS event_timestamp
         FROM rows),
bound AS (SELECT max(event_timestamp) - INTERVAL 1 HOUR AS cutoff FROM flat)
SELECT date_trunc('minute', event_timestamp) AS minute, count(*) AS event_count
FROM flat, bound WHERE event_timestamp >= cutoff
GROUP BY 1 ORDER BY 1 DESC
"""


def rejects_by_day(messages: DataFrame) -> DataFrame:
    """Rejected messages per UTC day of message time, stage and reason.

    Watches ingest quality: a jump in one reason on one day points at a
    producer change or a broken upstream feed.
    """
    rejects = keep_where(
        ingest_outcomes(messages).select("message_time", "stage", "reason"),
        lambda r: r["stage"].isNotNull())
    return rejects.groupBy(F.to_date("message_time").alias("day"), "stage", "reason").agg(
        F.count(F.lit(1)).alias("messages"))


def archive_window_counts(messages: DataFrame) -> DataFrame:
    """Archive lines per 60-second window, with the first and last message time in it.

    The archive should hold exactly one line per accepted document; these
    counts let it be checked window by window against the topic.
    """
    parsed = keep_where(parse_messages(messages).select("message_time", "parse_reason"),
                        lambda r: r["parse_reason"].isNull())
    return parsed.groupBy(F.window("message_time", ARCHIVE_WINDOW).start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("message_time").alias("first_message"),
        F.max("message_time").alias("last_message"),
    )


# DuckDB SQL: rejected messages per day, stage and reason.
REJECTS_BY_DAY_SQL = _MESSAGE_OUTCOMES_SQL + """
SELECT CAST(mt AS DATE) AS day, stage, reason, count(*) AS messages
FROM o WHERE stage IS NOT NULL GROUP BY 1, 2, 3
"""

# DuckDB SQL: search-result documents per search term.
SEARCH_TERM_STATS_SQL = _MESSAGE_OUTCOMES_SQL + """
SELECT CASE WHEN TRY(json_type(t, '$.query')) = 'VARCHAR'
            THEN json_extract_string(t, '$.query') END AS query,
       count(*) AS events,
       count(DISTINCT json_extract_string(t, '$.track_id')) AS tracks,
       avg(CASE WHEN stage IS NULL THEN popularity END) AS avg_popularity
FROM o
WHERE parse_reason IS NULL AND json_extract_string(t, '$.event_type') = 'search_result'
GROUP BY 1
"""

# DuckDB SQL: one trace record per replayed document.
REPLAY_TRACE_SQL = _MESSAGE_OUTCOMES_SQL + """
SELECT topic, "partition", "offset",
       coalesce(json_extract_string(t, '$.track_id'), 'N/A') AS track_id,
       coalesce(json_extract_string(t, '$.user_id'), 'N/A') AS user_id
FROM o
WHERE parse_reason IS NULL AND tt IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND TRY_CAST(tv AS DOUBLE) BETWEEN -62135596800 AND 253402300799
"""
