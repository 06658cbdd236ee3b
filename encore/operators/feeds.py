"""Catalog feed normalisation: landed API responses to flat track events.

Each landed response is one row with its JSON body.  Bodies are decoded with
``from_json`` against fixed schemas (unknown fields are ignored), arrays are
expanded with ``posexplode`` so every event keeps its 0-based position, and
new releases are paired with their album-track lookups by an equi-join on
(poll_id, album_id).  Responses landed twice under a new id are collapsed
first, so a repeated landing does not repeat events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEW_RELEASES = "new_releases"
ALBUM_TRACKS = "album_tracks"
RECOMMENDATIONS = "recommendations"
SEARCH = "search"

# Tracks kept per album from its track lookup.
TRACKS_PER_ALBUM = 5

_ARTISTS = "artists ARRAY<STRUCT<name: STRING>>"
_TRACK = f"STRUCT<id: STRING, name: STRING, {_ARTISTS}, album: STRUCT<name: STRING>, popularity: BIGINT>"
NEW_RELEASES_BODY = "albums STRUCT<items: ARRAY<STRUCT<id: STRING, name: STRING>>>"
ALBUM_TRACKS_BODY = f"items ARRAY<STRUCT<id: STRING, name: STRING, {_ARTISTS}>>"
RECOMMENDATIONS_BODY = f"tracks ARRAY<{_TRACK}>"
SEARCH_BODY = f"tracks STRUCT<items: ARRAY<{_TRACK}>>"

RESPONSE_COLUMNS = [
    "response_id", "poll_id", "feed", "status", "country", "query", "album_id",
    "fetched_at", "body",
]
FLAT_COLUMNS = [
    "feed", "response_id", "position", "track_id", "track_name", "artist", "album",
    "popularity", "event_type", "query", "country", "timestamp",
]

# Fields each feed carries in its published message, in message order.
MESSAGE_FIELDS = {
    NEW_RELEASES: ["track_id", "track_name", "artist", "album", "event_type", "country",
                   "timestamp"],
    RECOMMENDATIONS: ["track_id", "track_name", "artist", "album", "popularity", "event_type",
                      "country", "timestamp"],
    SEARCH: ["track_id", "track_name", "artist", "album", "popularity", "event_type", "query",
             "country", "timestamp"],
}


def successful_responses(responses: DataFrame) -> DataFrame:
    """Responses with HTTP status 200, unchanged; failures yield no events."""
    return responses.where(F.col("status") == 200).select(*RESPONSE_COLUMNS)


def distinct_landings(responses: DataFrame) -> DataFrame:
    """Collapse responses identical in every column but response_id.

    The copy with the smallest response_id stands for the group.  Bodies are
    compared by digest and length, so grouping sends none of them through the
    shuffle; response_id must be unique.
    """
    others = [c for c in RESPONSE_COLUMNS if c not in ("response_id", "body")]
    chosen = responses.groupBy(*others, F.sha2("body", 256), F.length("body")).agg(F.min("response_id").alias("response_id"))
    return responses.join(chosen.select("response_id"), "response_id", "left_semi").select(*RESPONSE_COLUMNS)


def _usable(responses: DataFrame, feed: str) -> DataFrame:
    ok = responses.where((F.col("status") == 200) & (F.col("feed") == feed))
    return distinct_landings(ok)


def _first_artist(artists: Column) -> Column:
    return F.get(artists, 0)["name"]


def _has_artist(artists: Column) -> Column:
    return F.coalesce(F.size(artists) > 0, F.lit(False))


def flatten_new_releases(responses: DataFrame) -> DataFrame:
    """One new_release event per track of each new album (first five tracks).

    Albums come from new_releases bodies; their tracks from the album_tracks
    response of the same poll and album.  Albums whose lookup failed yield
    nothing; a track with no artists is dropped alone.
    """
    albums = _usable(responses, NEW_RELEASES).select(
        "poll_id", "country",
        F.explode(F.from_json("body", NEW_RELEASES_BODY)["albums"]["items"]).alias("a"),
    ).select(
        "poll_id", "country", F.col("a.id").alias("album_id"), F.col("a.name").alias("album")
    )
    tracks = _usable(responses, ALBUM_TRACKS).select(
        "poll_id", "album_id", "response_id", F.col("fetched_at").alias("timestamp"),
        F.posexplode(F.from_json("body", ALBUM_TRACKS_BODY)["items"]).alias("position", "t"),
    ).where(F.col("position") < TRACKS_PER_ALBUM)
    paired = albums.join(tracks, ["poll_id", "album_id"], "inner")
    return paired.where(_has_artist(F.col("t.artists"))).select(
        "poll_id", "response_id", F.col("position").cast("int").alias("position"),
        F.col("t.id").alias("track_id"), F.col("t.name").alias("track_name"),
        _first_artist(F.col("t.artists")).alias("artist"),
        "album", F.lit("new_release").alias("event_type"), "country", "timestamp",
    )


def _flatten_tracks(responses: DataFrame, feed: str, body_schema: str, path, event_type: str,
                    with_query: bool) -> DataFrame:
    body = F.from_json("body", body_schema)
    tracks = path(body)
    exploded = _usable(responses, feed).select(
        "poll_id", "response_id", "country", "query", F.col("fetched_at").alias("timestamp"),
        F.posexplode(tracks).alias("position", "t"),
    )
    kept = exploded.where(_has_artist(F.col("t.artists")) & F.col("t.album").isNotNull())
    cols = [
        "poll_id", "response_id", F.col("position").cast("int").alias("position"),
        F.col("t.id").alias("track_id"), F.col("t.name").alias("track_name"),
        _first_artist(F.col("t.artists")).alias("artist"),
        F.col("t.album.name").alias("album"),
        F.col("t.popularity").alias("popularity"),
        F.lit(event_type).alias("event_type"),
    ]
    if with_query:
        cols.append("query")
    cols += ["country", "timestamp"]
    return kept.select(*cols)


def flatten_recommendations(responses: DataFrame) -> DataFrame:
    """One recommendation event per track, with popularity and the requested market."""
    return _flatten_tracks(responses, RECOMMENDATIONS, RECOMMENDATIONS_BODY,
                           lambda b: b["tracks"], "recommendation", with_query=False)


def flatten_search(responses: DataFrame) -> DataFrame:
    """One search_result event per track, carrying the search term as typed."""
    return _flatten_tracks(responses, SEARCH, SEARCH_BODY,
                           lambda b: b["tracks"]["items"], "search_result", with_query=True)


def catalog_feed_flatten(responses: DataFrame) -> DataFrame:
    """All three feeds as one table of flat events, unioned by column name."""
    parts = [
        flatten_new_releases(responses).withColumn("feed", F.lit(NEW_RELEASES)),
        flatten_recommendations(responses).withColumn("feed", F.lit(RECOMMENDATIONS)),
        flatten_search(responses).withColumn("feed", F.lit(SEARCH)),
    ]
    out = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(
        parts[2], allowMissingColumns=True
    )
    return out.select(
        *[F.col(c).cast(t) for c, t in zip(FLAT_COLUMNS, _FLAT_TYPES)]
    )


_FLAT_TYPES = ["string", "bigint", "int", "string", "string", "string", "string", "bigint",
               "string", "string", "string", "double"]


def event_messages(flat: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat events as keyless JSON messages (``key``, ``value`` binary).

    Each feed's message carries only the fields that feed has; a field the
    feed has but whose value is missing is sent as JSON null.  Columns in
    ``keep`` stay beside the message.
    """
    keep_nulls = {"ignoreNullFields": "false"}
    value = None
    for feed, fields in MESSAGE_FIELDS.items():
        js = F.to_json(F.struct(*[F.col(f) for f in fields]), keep_nulls)
        value = F.when(F.col("feed") == feed, js) if value is None else value.when(
            F.col("feed") == feed, js
        )
    return flat.select(
        *keep, F.lit(None).cast("binary").alias("key"), value.cast("binary").alias("value")
    )


def feed_health(responses: DataFrame) -> DataFrame:
    """Per feed and HTTP status: responses, distinct polls, empty ``{}`` bodies."""
    stripped = F.regexp_replace(F.col("body"), r"^\s+|\s+$", "")
    return responses.groupBy("feed", "status").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_distinct("poll_id").alias("polls"),
        F.count_if(stripped == "{}").alias("empty_bodies"),
    )


# DuckDB SQL: responses with status 200.
SUCCESSFUL_RESPONSES_SQL = """
SELECT response_id, poll_id, feed, status, country, query, album_id, fetched_at, body
FROM feed_responses WHERE status = 200
"""

# DuckDB SQL: responses per feed and status.
FEED_HEALTH_SQL = r"""
SELECT feed, status, count(*) AS responses, count(DISTINCT poll_id) AS polls,
       count(*) FILTER (WHERE regexp_replace(body, '^\s+|\s+$', '', 'g') = '{}') AS empty_bodies
FROM feed_responses GROUP BY 1, 2
"""

_DISTINCT_OK = """
SELECT min(response_id) AS response_id, poll_id, feed, status, country, query, album_id,
       fetched_at, body
FROM feed_responses WHERE status = 200 AND feed = '{feed}'
GROUP BY poll_id, feed, status, country, query, album_id, fetched_at, body
"""
_TRACK_TYPE = ('{"id":"VARCHAR","name":"VARCHAR","artists":[{"name":"VARCHAR"}],'
               '"album":{"name":"VARCHAR"},"popularity":"BIGINT"}')


def _tracks_sql(feed: str, nested: bool, event_type: str, with_query: bool) -> str:
    """Flatten one track feed; ``nested`` when tracks sit under ``tracks.items``."""
    tracks = f'{{"items":[{_TRACK_TYPE}]}}' if nested else f"[{_TRACK_TYPE}]"
    schema = f'{{"tracks":{tracks}}}'
    items = "b.tracks.items" if nested else "b.tracks"
    query = "query, " if with_query else ""
    return f"""
WITH ok AS ({_DISTINCT_OK.format(feed=feed)}),
parsed AS (SELECT *, from_json(body, '{schema}') AS b FROM ok),
e AS (SELECT poll_id, response_id, query, country, fetched_at,
             unnest({items}) AS t, unnest(range(len({items}))) AS position FROM parsed)
SELECT poll_id, response_id, CAST(position AS INTEGER) AS position, t.id AS track_id,
       t.name AS track_name, t.artists[1].name AS artist, t.album.name AS album,
       t.popularity AS popularity, '{event_type}' AS event_type, {query}country,
       fetched_at AS "timestamp"
FROM e WHERE len(t.artists) > 0 AND t.album IS NOT NULL
"""


# DuckDB SQL: one recommendation event per surviving track.
FLATTEN_RECOMMENDATIONS_SQL = _tracks_sql("recommendations", False, "recommendation", False)
# DuckDB SQL: one search_result event per surviving track.
FLATTEN_SEARCH_SQL = _tracks_sql("search", True, "search_result", True)

# DuckDB SQL: new-release tracks paired with their album lookups.
FLATTEN_NEW_RELEASES_SQL = f"""
WITH rel AS ({_DISTINCT_OK.format(feed='new_releases')}),
trk AS ({_DISTINCT_OK.format(feed='album_tracks')}),
albums AS (
  SELECT poll_id, country, unnest(from_json(body, '{{"albums":{{"items":[{{"id":"VARCHAR","name":"VARCHAR"}}]}}}}').albums.items) AS a
  FROM rel),
items AS (
  SELECT poll_id, album_id, response_id, fetched_at,
         unnest(b.items) AS t, unnest(range(len(b.items))) AS position
  FROM (SELECT *, from_json(body, '{{"items":[{{"id":"VARCHAR","name":"VARCHAR","artists":[{{"name":"VARCHAR"}}]}}]}}') AS b FROM trk))
SELECT i.poll_id, i.response_id, CAST(i.position AS INTEGER) AS position, i.t.id AS track_id,
       i.t.name AS track_name, i.t.artists[1].name AS artist, a.a.name AS album,
       'new_release' AS event_type, a.country, i.fetched_at AS "timestamp"
FROM albums a JOIN items i ON a.poll_id = i.poll_id AND a.a.id = i.album_id
WHERE i.position < 5 AND len(i.t.artists) > 0
"""

# DuckDB SQL: all three feeds as one table of flat events.
CATALOG_FEED_FLATTEN_SQL = f"""
SELECT 'new_releases' AS feed, response_id, position, track_id, track_name, artist, album,
       CAST(NULL AS BIGINT) AS popularity, event_type, CAST(NULL AS VARCHAR) AS query, country,
       "timestamp"
FROM ({FLATTEN_NEW_RELEASES_SQL})
UNION ALL
SELECT 'recommendations', response_id, position, track_id, track_name, artist, album,
       popularity, event_type, NULL, country, "timestamp"
FROM ({FLATTEN_RECOMMENDATIONS_SQL})
UNION ALL
SELECT 'search', response_id, position, track_id, track_name, artist, album, popularity,
       event_type, query, country, "timestamp"
FROM ({FLATTEN_SEARCH_SQL})
"""
