"""Listening time and skip rate metrics. Track durations are only available in the raw API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, try_divide

from playledger.functions.times import month_start
from playledger.operators.lookup import join_dimension
from playledger.operators.sequences import with_adjacent_times
from playledger.schemas import PLAY_KEY
from playledger.sources.responses import classify_responses, json_integer, json_string
from playledger.workspace import materialize


def track_durations(responses: DataFrame) -> DataFrame:
    """Return the maximum ``duration_ms`` per ``track_id``, considering only positive integers that fit in an INT."""
    pages = classify_responses(
        responses, "ARRAY<STRUCT<track: STRUCT<id: VARIANT, duration_ms: VARIANT>>>"
    )
    tracks = pages.select(inline("items.track")).select(
        json_string(col("id")).alias("track_id"),
        json_integer(col("duration_ms")).try_cast("int").alias("duration"),
    )
    valid_tracks = tracks.filter("track_id IS NOT NULL AND duration > 0")
    return valid_tracks.groupBy("track_id").agg(F.max("duration").alias("duration_ms"))


def time_and_skips(plays: DataFrame, durations: DataFrame) -> DataFrame:
    """Compute total plays, plays with a known duration, skips and seconds listened per listener and month.

    A play lasts until the track ends or the listener's next play starts, whichever is earlier. It counts as a skip
    if it lasts less than half the track's duration.
    """
    with_next_time = with_adjacent_times(plays.select(*PLAY_KEY, "track_id"), *PLAY_KEY)
    return (
        join_dimension(
            with_next_time,
            materialize(durations, "track-durations"),
            ["track_id"],
            skew_of=plays,
        )
        .withColumn("whole", expr("duration_ms * 1000L"))
        .withColumn(
            "pause",
            expr("bigint(CAST(next_time - timestamp_id AS DECIMAL(18, 6)) * 1000000)"),
        )
        .withColumn("heard", expr("IF(pause < whole, pause, whole)"))
        .groupBy("listener_id", month_start("timestamp_id").alias("month"))
        .agg(
            count("*").alias("plays"),
            count("whole").alias("timed_plays"),
            expr("count_if(2 * heard < whole) AS skipped_plays"),
            expr("coalesce(sum(heard), 0) / 1e6 AS seconds_heard"),
        )
        .withColumn("skip_rate", try_divide("skipped_plays", "timed_plays"))
    )
