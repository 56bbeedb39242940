"""Denormalized listening history, rollup totals and yearly listener summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, to_date, try_divide, year

from playledger.functions.times import month_start
from playledger.operators.lookup import join_dimension
from playledger.schemas import ALBUM_KEY, ARTIST_KEY


def listening_history(
    plays: DataFrame, albums: DataFrame, artists: DataFrame
) -> DataFrame:
    """Left join plays to the album and artist dimensions, leaving unmatched attributes null."""
    with_albums = join_dimension(plays, albums, ALBUM_KEY)
    return join_dimension(with_albums, artists, ARTIST_KEY, skew_of=plays).selectExpr(
        "listener_id",
        "timestamp_id",
        "track_id",
        "track_name",
        "popularity",
        "album_id",
        "title AS album_title",
        "release_date",
        "track_count",
        "artist_id",
        "name AS artist_name",
        "url AS artist_url",
        "datediff(to_date(timestamp_id), release_date) AS album_age_days",
    )


def plays_rollup(plays: DataFrame) -> DataFrame:
    """Roll up plays, exact distinct listeners and mean popularity by month, artist and album, with a grand total."""
    rollup_cols = ["month", "artist_id", "album_id"]
    # The rollup expands each row to all four levels, so pre-aggregate by listener to reduce its input.
    per_listener = (
        plays.withColumn("month", month_start("timestamp_id"))
        .groupBy(*rollup_cols, "listener_id")
        .agg(
            count("*").alias("plays"),
            F.sum("popularity").alias("points"),
            count("popularity").alias("scored"),
        )
    )
    totals = per_listener.rollup(*rollup_cols).agg(
        expr(
            "array('album', 'artist', 'month', 'all')[bit_count(grouping_id())] AS level"
        ),
        F.sum("plays").alias("plays"),
        count_distinct("listener_id").alias("listeners"),
        try_divide(F.sum("points"), F.sum("scored")).alias("mean_popularity"),
    )
    return totals.filter("plays > 0").select(
        "level", *rollup_cols, "plays", "listeners", "mean_popularity"
    )


def year_in_review(plays: DataFrame, artists: DataFrame) -> DataFrame:
    """Return total plays, distinct counts, top track, top artist and busiest day per listener and year."""
    group_cols = ["listener_id", "year"]
    dimension_cols = ["play_date", "track_id", "album_id", "artist_id"]
    with_dates = plays.withColumns(
        {"play_date": to_date("timestamp_id"), "year": year("timestamp_id")}
    )
    # Each grouping set yields one row per value of its dimension, with the other dimension columns set to null.
    counts = with_dates.groupingSets(
        [[*group_cols, col_name] for col_name in dimension_cols],
        *group_cols,
        *dimension_cols,
    ).agg(count("*").alias("n"))

    def get_most_played(col_name: str) -> Column:
        return expr(
            f"min_by({col_name}, struct(-n, {col_name})) FILTER (WHERE {col_name} IS NOT NULL)"
        )

    yearly_stats = counts.groupBy(*group_cols).agg(
        expr("sum(n) FILTER (WHERE play_date IS NOT NULL) AS plays"),
        count("play_date").alias("active_days"),
        count("track_id").alias("tracks"),
        count("album_id").alias("albums"),
        count("artist_id").alias("artists"),
        get_most_played("track_id").alias("top_track_id"),
        get_most_played("artist_id").alias("top_artist_id"),
        get_most_played("play_date").alias("busiest_date"),
        expr("max(n) FILTER (WHERE play_date IS NOT NULL) AS busiest_date_plays"),
    )
    artist_names = artists.selectExpr(
        "artist_id AS top_artist_id", "name AS top_artist_name"
    )
    return join_dimension(
        yearly_stats,
        artist_names,
        ["top_artist_id"],
        skew_of=plays.selectExpr("artist_id AS top_artist_id"),
    ).select(
        *group_cols,
        "plays",
        "active_days",
        "tracks",
        "albums",
        "artists",
        "top_track_id",
        "top_artist_id",
        "top_artist_name",
        "busiest_date",
        "busiest_date_plays",
    )
