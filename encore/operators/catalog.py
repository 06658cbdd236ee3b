"""The track catalog: what API responses last said about each track."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.operators.feeds import ALBUM_TRACKS, RECOMMENDATIONS, SEARCH

_TRACKS = "ARRAY<STRUCT<id: STRING, name: STRING, artists: ARRAY<STRUCT<name: STRING>>, popularity: BIGINT>>"


def _tracks() -> Column:
    """The track objects of a response, wherever its feed keeps them."""
    feed = F.col("feed")
    return (
        F.when(feed == ALBUM_TRACKS, F.from_json("body", f"items {_TRACKS}")["items"])
        .when(feed == RECOMMENDATIONS, F.from_json("body", f"tracks {_TRACKS}")["tracks"])
        .when(feed == SEARCH, F.from_json("body", f"tracks STRUCT<items: {_TRACKS}>")["tracks"]["items"])
    )


def track_catalog(responses: DataFrame) -> DataFrame:
    """One row per track id of the successful responses.

    ``track_name``, ``artists`` and ``popularity`` each come from the latest
    track object that has them, so a response that leaves one out does not
    erase it.  ``first_seen``, ``last_seen`` and ``responses`` say when and how
    often responses held the track.
    """
    seen = responses.where("status = 200").select(
        "response_id", "fetched_at", F.posexplode(_tracks()).alias("place", "t")
    ).where("t.id is not null")
    order = [F.col(c) for c in ("fetched_at", "response_id", "place")]

    def latest(value: Column, known: Column) -> Column:
        return F.max(F.when(known, F.struct(*order, value.alias("value"))))["value"]

    artists = F.col("t.artists")
    return seen.groupBy(F.col("t.id").alias("track_id")).agg(
        latest(F.col("t.name"), F.col("t.name").isNotNull()).alias("track_name"),
        latest(artists["name"], F.size(artists) > 0).alias("artists"),
        latest(F.col("t.popularity"), F.col("t.popularity").isNotNull()).alias("popularity"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count_distinct("response_id").alias("responses"),
    )


_TRACKS_SQL = '[{"id":"VARCHAR","name":"VARCHAR","artists":[{"name":"VARCHAR"}],"popularity":"BIGINT"}]'

# DuckDB SQL: the newest known name, artists and popularity of each track.
TRACK_CATALOG_SQL = f"""
WITH bodies AS (
  SELECT response_id, fetched_at, CASE feed
    WHEN 'album_tracks' THEN from_json(body, '{{"items":{_TRACKS_SQL}}}').items
    WHEN 'recommendations' THEN from_json(body, '{{"tracks":{_TRACKS_SQL}}}').tracks
    WHEN 'search' THEN from_json(body, '{{"tracks":{{"items":{_TRACKS_SQL}}}}}').tracks.items END AS tracks
  FROM feed_responses WHERE status = 200 AND feed <> 'new_releases'),
seen AS (SELECT response_id, fetched_at, unnest(tracks) AS t, unnest(range(len(tracks))) AS place FROM bodies)
SELECT t.id AS track_id,
       first(t.name ORDER BY fetched_at DESC, response_id DESC, place DESC)
         FILTER (t.name IS NOT NULL) AS track_name,
       first(list_transform(t.artists, lambda a: a.name) ORDER BY fetched_at DESC, response_id DESC, place DESC)
         FILTER (len(t.artists) > 0) AS artists,
       first(t.popularity ORDER BY fetched_at DESC, response_id DESC, place DESC)
         FILTER (t.popularity IS NOT NULL) AS popularity,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(DISTINCT response_id) AS responses
FROM seen WHERE t.id IS NOT NULL GROUP BY t.id
"""
