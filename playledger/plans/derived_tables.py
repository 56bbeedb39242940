"""Derived tables that extend the star schema: a track dimension, a track-artist bridge and album history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    bitwise_not,
    col,
    count,
    count_distinct,
    element_at,
    explode,
    isnotnull,
    max_by,
    struct,
    unix_micros,
    when,
)

from playledger.operators.items import explode_items
from playledger.operators.ranking import first_per_key, add_row_numbers
from playledger.operators.sequences import block_of, value_runs, with_adjacent_times
from playledger.workspace import materialize


def track_dimension(plays: DataFrame) -> DataFrame:
    """Build one row per track with the latest non-null value of each attribute and its play statistics."""
    recency = struct("timestamp_id", bitwise_not("listener_id"))
    latest_attributes = (
        max_by(name, when(isnotnull(name), recency)).alias(name)
        for name in ("track_name", "popularity", "album_id", "artist_id")
    )
    by_track = plays.dropna(subset="track_id").groupBy("track_id")
    play_stats = by_track.agg(
        F.min("timestamp_id").alias("first_played"),
        F.max("timestamp_id").alias("last_played"),
        count("*").alias("plays"),
        count_distinct("listener_id").alias("listeners"),
    )
    # Aggregate the attributes separately: with the distinct count, they would be shuffled once per track and listener.
    return by_track.agg(*latest_attributes).join(play_stats, "track_id")


def track_credits(pages: DataFrame) -> DataFrame:
    """Build the bridge table from tracks to all their credited artists, using the latest fetch of each track."""
    tracks = explode_items(
        pages, track_id=col("items.track.id"), credits=col("items.track.artists")
    )
    tracks = tracks.filter(
        "track_id IS NOT NULL AND array_size(credits) > 0"
    ).selectExpr(
        "track_id",
        "fetched_at",
        "listener_id",
        "pos",
        "credits.id AS ids",
        "credits.name AS names",
    )
    latest = first_per_key(
        tracks, ["track_id"], [-unix_micros("fetched_at"), "listener_id", "pos"]
    )
    position = array_position("ids", col("artist_id")).cast("int")
    return latest.withColumn(
        "artist_id", explode(array_distinct(array_compact("ids")))
    ).select(
        "track_id",
        "artist_id",
        position.alias("credit_position"),
        element_at("names", position).alias("artist_name"),
    )


def album_versions(pages: DataFrame) -> DataFrame:
    """Build the SCD Type 2 album history. Each version is valid from its first fetch until the next version starts."""
    album_records = explode_items(
        pages,
        album_id=col("items.track.album.id"),
        title=col("items.track.album.name"),
        release_text=col("items.track.album.release_date"),
        track_count=col("items.track.album.total_tracks"),
    ).dropna(subset="album_id")
    snapshots = first_per_key(
        album_records, ["album_id", "fetched_at"], ["listener_id", "pos"]
    )
    tracked_columns = ["title", "release_text", "track_count"]
    versions = materialize(
        value_runs(snapshots, "album_id", "fetched_at", tracked_columns),
        "album-versions",
    )
    numbered = add_row_numbers(
        versions, ["album_id"], block_of(versions, "started_at"), ["started_at"]
    )
    return with_adjacent_times(numbered, "album_id", "started_at").selectExpr(
        "album_id",
        "int(number) AS version",
        *tracked_columns,
        "started_at AS valid_from",
        "next_time AS valid_to"
    )
