"""The track table, kept current as warehouse events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from encore.operators.analytics import append_track_state


def start_track_state(events: DataFrame, path: str, checkpoint: str,
                      trigger: str | None = "60 seconds", available_now: bool = False):
    """Merge each micro-batch of events into the track table at ``path``; returns the running query."""
    writer = (events.writeStream
              .foreachBatch(lambda df, batch: append_track_state(df, path, batch))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()
