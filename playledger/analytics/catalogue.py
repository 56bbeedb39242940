"""Popularity and engagement metrics for tracks and albums."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    max_by,
    min_by,
    regr_slope,
    to_date,
    unix_date,
)

from playledger.operators.lookup import join_dimension
from playledger.schemas import ALBUM_KEY, PLAY_KEY


def track_popularity_trend(plays: DataFrame) -> DataFrame:
    """Return the first and last daily score and least-squares slope for each track scored on at least two dates."""
    daily_scores = (
        plays.dropna(subset=["track_id", "popularity"])
        .groupBy("track_id", unix_date(to_date("timestamp_id")).alias("day"))
        .agg(F.max("popularity").cast("int").alias("score"))
    )
    trends = daily_scores.groupBy("track_id").agg(
        count("*").alias("days"),
        min_by("score", "day").alias("first_score"),
        max_by("score", "day").alias("last_score"),
        regr_slope("score", "day").alias("slope_per_day"),
    )
    return trends.filter("days >= 2")


def album_completion(plays: DataFrame, albums: DataFrame) -> DataFrame:
    """Compute each album's mean completion rate and the number of listeners who played every track."""
    # Pre-aggregate listeners by distinct track count so that popular albums contribute few rows to the join.
    listener_counts = (
        plays.dropna(subset=["track_id", "album_id"])
        .groupBy("album_id", "listener_id")
        .agg(count_distinct("track_id").alias("heard"))
        .groupBy("album_id", "heard")
        .agg(count("*").alias("n"))
    )
    return (
        listener_counts.join(albums.filter("track_count > 0"), "album_id")
        .groupBy("album_id", "title", "track_count")
        .agg(
            F.sum("n").alias("listeners"),
            expr("sum(IF(heard >= track_count, n, 0)) AS complete_listeners"),
            expr(
                "sum(n * least(heard, track_count)) / sum(n * track_count) AS mean_completion"
            ),
        )
    )


def new_release_uptake(
    plays: DataFrame, albums: DataFrame, num_weeks: int = 8
) -> DataFrame:
    """Count weekly plays, listeners and cumulative listeners for the first ``num_weeks`` weeks after release.

    Only albums released on or after the date of the earliest play are included.
    """
    history_start = plays.agg(to_date(F.min("timestamp_id"))).scalar()
    new_releases = albums.filter(col("release_date") >= history_start).select(
        "album_id", "release_date"
    )
    per_listener = (
        join_dimension(
            plays.select(*PLAY_KEY, "album_id"), new_releases, ALBUM_KEY, "inner"
        )
        .withColumn("age", datediff(to_date("timestamp_id"), "release_date"))
        .filter(col("age").between(0, 7 * num_weeks - 1))
        .groupBy("album_id", "listener_id", expr("int(age DIV 7) AS release_week"))
        .agg(count("*").alias("n"))
    )
    first_week = F.min("release_week").over(
        Window.partitionBy("album_id", "listener_id")
    )
    album_window = Window.partitionBy("album_id").orderBy("release_week")
    return (
        per_listener.withColumn("is_newcomer", col("release_week") == first_week)
        .groupBy("album_id", "release_week")
        .agg(
            F.sum("n").alias("plays"),
            count("*").alias("listeners"),
            count_if("is_newcomer").alias("newcomers"),
        )
        .withColumn("listeners_so_far", F.sum("newcomers").over(album_window))
        .drop("newcomers")
    )
