"""Listening activity over time: trends, streaks, sessions and retention.

Plays are pre-aggregated by hour, date or time slot before applying a window to a high-volume listener, so the window
partition size is bounded by the time range rather than the play count.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    date_sub,
    datediff,
    expr,
    hour,
    isnotnull,
    lead,
    min_by,
    months_between,
    posexplode,
    row_number,
    sequence,
    size,
    to_date,
    xxhash64,
)

from playledger.functions.times import month_start
from playledger.operators.lookup import find_hot_keys
from playledger.operators.sequences import (
    block_of,
    chain_spans,
    session_slots,
    value_runs,
)
from playledger.rules import SESSION_GAP


def daily_plays(plays: DataFrame) -> DataFrame:
    """Count ``plays`` per listener and ``play_date``."""
    return plays.groupBy("listener_id", to_date("timestamp_id").alias("play_date")).agg(
        count("*").alias("plays")
    )


def listening_clock(plays: DataFrame) -> DataFrame:
    """Compute each listener's play count and share of plays by weekday (1 is Monday) and local hour."""
    counts = plays.groupBy(
        "listener_id",
        expr("weekday(timestamp_id) + 1 AS weekday"),
        hour("timestamp_id").alias("hour"),
    ).agg(count("*").alias("plays"))
    return counts.withColumn(
        "share", col("plays") / F.sum("plays").over(Window.partitionBy("listener_id"))
    )


def daily_listening_trend(plays: DataFrame) -> DataFrame:
    """Compute each listener's daily play count, seven-day moving average and running total.

    Missing dates between a listener's first and last play are filled with zero plays.
    """
    listener_window = Window.partitionBy("listener_id").orderBy("play_date")
    fill_end_date = coalesce(
        date_sub(lead("play_date").over(listener_window), 1), "play_date"
    )
    daily_series = (
        daily_plays(plays)
        .withColumn("dates", sequence("play_date", fill_end_date))
        .select(
            "listener_id", "plays", posexplode("dates").alias("days_since", "play_date")
        )
        .selectExpr("listener_id", "play_date", "IF(days_since = 0, plays, 0) AS plays")
    )
    return daily_series.withColumns(
        {
            "mean_7d": avg("plays").over(listener_window.rowsBetween(-6, 0)),
            "running_plays": F.sum("plays").over(listener_window),
        }
    )


def listening_streaks(plays: DataFrame) -> DataFrame:
    """Return each listener's streak count and their longest and current streak of consecutive listening days."""
    day_number = row_number().over(
        Window.partitionBy("listener_id").orderBy("play_date")
    )
    streaks = (
        daily_plays(plays)
        .withColumn("streak", date_sub("play_date", day_number))
        .groupBy("listener_id", "streak")
        .agg(
            F.min("play_date").alias("start"),
            F.max("play_date").alias("end"),
            expr("int(count(*)) AS days"),
        )
    )
    latest_date = plays.agg(to_date(F.max("timestamp_id"))).scalar()
    return (
        streaks.withColumn("is_current", datediff(latest_date, "end") <= 1)
        .groupBy("listener_id")
        .agg(
            count("*").alias("streaks"),
            F.max("days").alias("longest_days"),
            expr("min_by(start, struct(-days, start)) AS longest_start"),
            expr("max(IF(is_current, days, 0)) AS current_days"),
        )
    )


def listening_sessions(plays: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each listener's plays, starting a new numbered session after inactivity of ``gap`` or longer.

    This takes a single shuffle. Only hot keys (listeners too large for one task) are sessionized by time slot instead.
    """

    def aggregate_sessions(df: DataFrame, artist_count: Column) -> DataFrame:
        return df.groupBy(
            "listener_id", expr("int(session_number) AS session_number")
        ).agg(
            F.min("timestamp_id").alias("started_at"),
            F.max("timestamp_id").alias("ended_at"),
            count("*").alias("plays"),
            artist_count.cast("long").alias("artists"),
            min_by("track_id", "timestamp_id").alias("first_track_id"),
        )

    def sessionize_by_listener(df: DataFrame) -> DataFrame:
        intervals = df.withColumns(
            dict.fromkeys(["started_at", "ended_at"], col("timestamp_id"))
        )
        return aggregate_sessions(
            chain_spans(intervals, gap), size(collect_set("artist_id"))
        )

    if not (hot_key_hashes := find_hot_keys(plays, ["listener_id"])):
        return sessionize_by_listener(plays)
    is_hot_key = xxhash64("listener_id").isin(*hot_key_hashes)
    slots = chain_spans(
        session_slots(plays.filter(is_hot_key), "timestamp_id", gap), gap
    )
    hot_key_plays = plays.filter(is_hot_key).withColumn(
        "slot", block_of(plays, "timestamp_id", gap)
    )
    sessionized = hot_key_plays.join(
        slots.select("listener_id", "slot", "session_number"), ["listener_id", "slot"]
    )
    return sessionize_by_listener(plays.filter(~is_hot_key)).union(
        aggregate_sessions(sessionized, count_distinct("artist_id"))
    )


def tracks_on_repeat(plays: DataFrame, min_plays: int = 3) -> DataFrame:
    """Find each listener's runs of at least ``min_plays`` consecutive plays of the same track."""
    runs = value_runs(plays, "listener_id", "timestamp_id", ["track_id"], min_plays)
    repeats = runs.filter(isnotnull("track_id"))
    return repeats.selectExpr(
        "listener_id", "started_at", "ended_at", "track_id", "length AS plays"
    )


def listener_retention(plays: DataFrame) -> DataFrame:
    """Compute retention for each monthly cohort of new listeners, through the latest month in the data."""
    cohort_activity = (
        plays.select("listener_id", month_start("timestamp_id").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("listener_id"))
        )
        .groupBy(
            "cohort_month",
            expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(count("*").alias("listeners"))
    )
    latest_month = plays.agg(month_start(F.max("timestamp_id"))).scalar()
    return (
        cohort_activity.groupBy("cohort_month")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(months_since, listeners))) AS by_month"
            )
        )
        .withColumn("months", months_between(latest_month, "cohort_month").cast("int"))
        .withColumn("months_since", expr("explode(sequence(0, months))"))
        .selectExpr(
            "cohort_month",
            "months_since",
            "by_month[0] AS cohort_size",
            "coalesce(by_month[months_since], 0) AS active_listeners",
        )
        .withColumn("retention", expr("active_listeners / cohort_size"))
    )
