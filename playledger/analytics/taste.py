"""Metrics on each listener's music preferences and how they change over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    count_if,
    expr,
    lag,
    sqrt,
    when,
)

from playledger.functions.times import month_start
from playledger.operators.lookup import join_dimension
from playledger.schemas import ALBUM_KEY


def monthly_discovery(plays: DataFrame) -> DataFrame:
    """Compute the number of first-time artists and their share of plays per listener and month."""
    first_month = F.min("month").over(Window.partitionBy("listener_id", "artist_id"))
    return (
        _monthly_artist_plays(plays)
        .withColumn("is_new", col("month") == first_month)
        .groupBy("listener_id", "month")
        .agg(
            F.sum("n").alias("plays"),
            count("*").alias("artists"),
            count_if("is_new").alias("new_artists"),
            expr("sum(IF(is_new, n, 0)) / sum(n) AS discovery_share"),
        )
    )


def taste_diversity_and_drift(plays: DataFrame) -> DataFrame:
    """Compute each listener's monthly entropy of plays by artist and cosine similarity to the prior calendar month."""
    prev_month = add_months("month", -1)
    artist_window = Window.partitionBy("listener_id", "artist_id").orderBy("month")
    prev_plays = when(
        lag("month").over(artist_window) == prev_month, lag("n").over(artist_window)
    ).otherwise(0)
    monthly_stats = (
        _monthly_artist_plays(plays)
        .withColumns({"n": col("n").cast("double"), "n_before": prev_plays})
        .groupBy("listener_id", "month")
        .agg(
            count("*").alias("artists"),
            expr(
                "IF(count(*) = 1, 0, log2(sum(n)) - sum(n * log2(n)) / sum(n)) AS entropy_bits"
            ),
            expr("sum(n * n_before) AS overlap"),
            expr("sum(n * n) AS squares"),
        )
    )
    listener_window = Window.partitionBy("listener_id").orderBy("month")
    cosine = col("overlap") / sqrt(
        col("squares") * lag("squares").over(listener_window)
    )
    similarity = when(lag("month").over(listener_window) == prev_month, cosine)
    return monthly_stats.select(
        "listener_id",
        "month",
        "artists",
        "entropy_bits",
        similarity.alias("similarity_to_previous"),
    )


def release_decade_mix(plays: DataFrame, albums: DataFrame) -> DataFrame:
    """Compute each listener's play count, album count and share of plays by release decade (null if unknown)."""
    album_plays = plays.groupBy("listener_id", "album_id").agg(count("*").alias("n"))
    album_decades = albums.selectExpr(
        "album_id", "year(release_date) - pmod(year(release_date), 10) AS decade"
    )
    return (
        join_dimension(album_plays, album_decades, ALBUM_KEY, skew_of=plays)
        .groupBy("listener_id", "decade")
        .agg(F.sum("n").alias("plays"), count("album_id").alias("albums"))
        .withColumn(
            "share",
            col("plays") / F.sum("plays").over(Window.partitionBy("listener_id")),
        )
    )


def popularity_profile(plays: DataFrame) -> DataFrame:
    """Compute each listener's mean and exact median popularity, and their percent rank by median.

    Popularity is a SMALLINT, so each median needs at most 65,536 counters and there are fewer than 131,072 distinct
    medians. The distinct medians are therefore ranked and broadcast instead of ranking every listener.
    """
    profiles = (
        plays.dropna(subset="popularity")
        .groupBy("listener_id", "popularity")
        .agg(count("*").alias("n"))
        .groupBy("listener_id")
        .agg(
            F.sum("n").alias("scored_plays"),
            expr("sum(n * popularity) / sum(n) AS mean_popularity"),
            expr("percentile(popularity, 0.5, n) AS median_popularity"),
        )
    )
    median_ranks = (
        profiles.groupBy("median_popularity")
        .agg(count("*").alias("listeners"))
        .selectExpr(
            "median_popularity",
            "sum(listeners) OVER (ORDER BY median_popularity) - listeners AS lower",
            "sum(listeners) OVER () - 1 AS others",
        )
    )
    ranked_profiles = profiles.join(
        broadcast(median_ranks), "median_popularity", "left"
    )
    return ranked_profiles.selectExpr(
        *profiles.columns, "lower / greatest(others, 1) AS mainstream_rank"
    )


def _monthly_artist_plays(plays: DataFrame) -> DataFrame:
    plays_with_artist = plays.dropna(subset="artist_id").withColumn(
        "month", month_start("timestamp_id")
    )
    return plays_with_artist.groupBy("listener_id", "artist_id", "month").agg(
        count("*").alias("n")
    )
