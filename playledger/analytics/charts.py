"""Rankings of artists, albums and tracks. Ties are broken by the smallest id, so ranks are unique."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    desc,
    lag,
    to_date,
    trunc,
    when,
)

from playledger.functions.times import month_start
from playledger.operators.lookup import join_dimension
from playledger.operators.ranking import top_per_key
from playledger.schemas import ARTIST_KEY


def listener_favourites(plays: DataFrame, limit: int) -> DataFrame:
    """Return each listener's top ``limit`` artists by ``plays``, with ``rank`` and the listener's ``total_plays``."""
    plays_with_artist = plays.dropna(subset="artist_id")
    counts = plays_with_artist.groupBy("listener_id", "artist_id").agg(
        count("*").alias("plays")
    )
    # A windowed sum would need all of a listener's artists in one task, so aggregate separately and join to the top N.
    totals = plays_with_artist.groupBy("listener_id").agg(
        count("*").alias("total_plays")
    )
    return top_per_key(
        counts, ["listener_id"], [desc("plays"), "artist_id"], limit
    ).join(totals, "listener_id")


def top_artists_per_listener(
    plays: DataFrame, artists: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each listener's most played artists, with the artist name and share of the listener's plays."""
    top_artists = join_dimension(
        listener_favourites(plays, limit),
        artists.select("artist_id", "name"),
        ARTIST_KEY,
        skew_of=plays,
    )
    return top_artists.selectExpr(
        "listener_id",
        "rank",
        "artist_id",
        "name AS artist_name",
        "plays",
        "plays / total_plays AS share",
    )


def top_albums_by_month(
    plays: DataFrame, albums: DataFrame, limit: int = 20
) -> DataFrame:
    """Return each month's top albums, ranked by distinct listeners and then by play count."""
    counts = (
        plays.dropna(subset="album_id")
        .groupBy(month_start("timestamp_id").alias("month"), "album_id")
        .agg(
            count_distinct("listener_id").alias("listeners"), count("*").alias("plays")
        )
    )
    top_albums = top_per_key(
        counts, ["month"], [desc("listeners"), desc("plays"), "album_id"], limit
    )
    return top_albums.join(albums, "album_id", "left").select(
        "month", "rank", "album_id", "title", "release_date", "listeners", "plays"
    )


def weekly_track_chart(plays: DataFrame, limit: int = 50) -> DataFrame:
    """Return each week's most played tracks, with the prior week's rank, weeks on chart and best rank to date.

    Weeks start on Monday.
    """
    counts = (
        plays.dropna(subset="track_id")
        .groupBy(trunc(to_date("timestamp_id"), "week").alias("week_start"), "track_id")
        .agg(count("*").alias("plays"))
    )
    track_window = Window.partitionBy("track_id").orderBy("week_start")
    charted_last_week = lag("week_start").over(track_window) == date_sub(
        "week_start", 7
    )
    return top_per_key(
        counts, ["week_start"], [desc("plays"), "track_id"], limit
    ).select(
        "week_start",
        "rank",
        "track_id",
        "plays",
        when(charted_last_week, lag("rank").over(track_window)).alias("previous_rank"),
        count("*").over(track_window).alias("weeks_on_chart"),
        F.min("rank").over(track_window).alias("best_rank"),
    )


def forgotten_favourites(
    plays: DataFrame, min_plays: int = 5, min_inactive_days: int = 60, limit: int = 10
) -> DataFrame:
    """Return each listener's top tracks last played at least ``min_inactive_days`` before their latest play."""
    favourites = (
        plays.dropna(subset="track_id")
        .groupBy("listener_id", "track_id")
        .agg(count("*").alias("plays"), F.max("timestamp_id").alias("last_played"))
        .filter(col("plays") >= min_plays)
    )
    last_active = plays.groupBy("listener_id").agg(
        to_date(F.max("timestamp_id")).alias("last_active")
    )
    inactive_favourites = (
        join_dimension(favourites, last_active, ["listener_id"], "inner", skew_of=plays)
        .withColumn("days_silent", datediff("last_active", to_date("last_played")))
        .filter(col("days_silent") >= min_inactive_days)
    )
    top_tracks = top_per_key(
        inactive_favourites, ["listener_id"], [desc("plays"), "track_id"], limit
    )
    return top_tracks.select(
        "listener_id", "rank", "track_id", "plays", "last_played", "days_silent"
    )
