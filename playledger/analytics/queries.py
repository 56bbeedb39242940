"""Entry points that run the listening reports on the star schema stored in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from playledger.analytics import (
    catalogue,
    charts,
    habits,
    history,
    listening_time,
    taste,
)
from playledger.sources.inputs import read_input, read_stored


def listening_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema into one wide table, preserving every play."""
    return history.listening_history(**read_stored(spark, data_dir))


def plays_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up plays by month, artist and album, with subtotals and a grand total."""
    return history.plays_rollup(**read_stored(spark, data_dir, "plays"))


def year_in_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per listener and year."""
    return history.year_in_review(**read_stored(spark, data_dir, "plays", "artists"))


def top_artists_per_listener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's top 10 artists by play count."""
    return charts.top_artists_per_listener(
        **read_stored(spark, data_dir, "plays", "artists")
    )


def top_albums_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 20 albums by distinct listeners."""
    return charts.top_albums_by_month(**read_stored(spark, data_dir, "plays", "albums"))


def weekly_track_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top 50 tracks, with the prior week's rank, best rank and weeks on chart."""
    return charts.weekly_track_chart(**read_stored(spark, data_dir, "plays"))


def forgotten_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 10 tracks per listener that they played at least five times but have not played for 60 days."""
    return charts.forgotten_favourites(**read_stored(spark, data_dir, "plays"))


def listening_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each listener's plays by weekday and local hour."""
    return habits.listening_clock(**read_stored(spark, data_dir, "plays"))


def daily_listening_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's daily play counts, with missing dates zero-filled."""
    return habits.daily_listening_trend(**read_stored(spark, data_dir, "plays"))


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's longest and current streak of consecutive listening days."""
    return habits.listening_streaks(**read_stored(spark, data_dir, "plays"))


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each listener's plays using a 30-minute inactivity gap."""
    return habits.listening_sessions(**read_stored(spark, data_dir, "plays"))


def tracks_on_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive plays of the same track."""
    return habits.tracks_on_repeat(**read_stored(spark, data_dir, "plays"))


def listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new listeners."""
    return habits.listener_retention(**read_stored(spark, data_dir, "plays"))


def monthly_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each listener's monthly plays that are by artists new to them."""
    return taste.monthly_discovery(**read_stored(spark, data_dir, "plays"))


def taste_diversity_and_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listener's monthly artist entropy and cosine similarity to the previous month."""
    return taste.taste_diversity_and_drift(**read_stored(spark, data_dir, "plays"))


def release_decade_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each listener's plays by release decade."""
    return taste.release_decade_mix(**read_stored(spark, data_dir, "plays", "albums"))


def popularity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listener's track popularity statistics and percent rank among all listeners."""
    return taste.popularity_profile(**read_stored(spark, data_dir, "plays"))


def track_popularity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's popularity trend as the slope of its daily score."""
    return catalogue.track_popularity_trend(**read_stored(spark, data_dir, "plays"))


def listening_time_and_skips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listener's monthly listening time and skip rate, using durations from the raw API responses."""
    durations = listening_time.track_durations(
        read_input(spark, data_dir, "raw_responses")
    )
    return listening_time.time_and_skips(
        read_input(spark, data_dir, "stored_plays"), durations
    )


def album_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each album's completion rate across its listeners."""
    return catalogue.album_completion(**read_stored(spark, data_dir, "plays", "albums"))


def new_release_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly plays and listeners for new albums in the first eight weeks after release."""
    return catalogue.new_release_uptake(
        **read_stored(spark, data_dir, "plays", "albums")
    )
