"""Polling coverage audits: measure the plays the load misses because the API returns only the most recent ones."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    coalesce,
    col,
    count,
    desc,
    expr,
    to_date,
    transform,
    when,
)

from playledger.functions.times import (
    to_micros,
    parse_played_at,
    add_duration,
    to_local_time,
    utc_date,
)
from playledger.operators.lookup import join_dimension
from playledger.operators.merging import filter_by_date
from playledger.operators.ranking import first_per_key, top_per_key
from playledger.operators.sequences import BLOCK, with_adjacent_times
from playledger.rules import DEFAULT_RULES, LoadRules
from playledger.schemas import FEED_PLAY_KEY, PAGE_KEY, PLAY_KEY

POLLING_HOURS = (24, 12, 6, 3, 1)


def latest_plays(feed: DataFrame, limit: int = DEFAULT_RULES.cap) -> DataFrame:
    """Return each listener's latest plays ranked by ``recency``, keeping the first delivery of each play."""
    plays = first_per_key(
        feed.dropna(subset="played_at"), FEED_PLAY_KEY, ["received_at", "log_id"]
    )
    latest = top_per_key(
        plays, ["listener_id"], [desc("played_at")], limit, rank="recency"
    )
    return latest.select("listener_id", "recency", "played_at", "track_id", "artist_id")


def cycle_coverage(feed: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Count plays per listener and UTC date, and how many exceed the cap of a single daily fetch."""
    return (
        _distinct_plays(feed)
        .groupBy("listener_id", utc_date("played_at").alias("cycle_date"))
        .agg(count("*").alias("plays"))
        .selectExpr(
            "*",
            f"greatest(plays - {rules.cap}, 0) AS plays_beyond_cap",
            f"plays >= {rules.cap} AS saturated",
        )
    )


def reconcile(
    feed: DataFrame, stored_plays: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile the fact table against the feed, per listener and local date.

    A feed play is ``matched`` if it is stored, ``lost`` if it is missing but the listener has a later stored play, and
    ``pending`` otherwise. A stored play within the feed's time range but missing from the feed is ``unlogged``.
    """
    feed_plays = feed.dropna(subset="played_at").select(
        "listener_id",
        to_local_time("played_at", rules.utc_offset).alias("timestamp_id"),
    )
    time_col = col("timestamp_id")
    feed_start, feed_end = (
        feed_plays.agg(agg_func(time_col)).scalar() for agg_func in (F.min, F.max)
    )
    stored_plays = filter_by_date(
        stored_plays, lambda day: day >= to_date(feed_start)
    ).filter(time_col >= feed_start)

    combined = feed_plays.selectExpr(*PLAY_KEY, "true AS logged").union(
        stored_plays.filter(time_col <= feed_end).selectExpr(*PLAY_KEY, "false")
    )
    plays = combined.groupBy(*PLAY_KEY).agg(
        expr("any(logged) AS is_logged"), expr("any(NOT logged) AS is_stored")
    )
    last_stored = stored_plays.groupBy("listener_id").agg(
        F.max(time_col).alias("last_stored")
    )
    return (
        join_dimension(plays, last_stored, ["listener_id"], skew_of=combined)
        .withColumn("is_passed", expr("coalesce(last_stored > timestamp_id, false)"))
        .groupBy("listener_id", to_date(time_col).alias("play_date"))
        .agg(
            expr("count_if(is_logged AND is_stored) AS matched"),
            expr("count_if(NOT is_stored AND is_passed) AS lost"),
            expr("count_if(NOT is_stored AND NOT is_passed) AS pending"),
            expr("count_if(NOT is_logged) AS unlogged"),
        )
    )


def polling_gaps(pages: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Return the fetches that may have missed plays since the previous fetch.

    ``window_gap``: the time since the previous fetch exceeds the lookback. ``cap_gap``: the page is full and its
    oldest play is later than the previous fetch.
    """
    fetches = pages.select(
        *PAGE_KEY,
        array_size("items.played_at").alias("item_count"),
        array_min(transform("items.played_at", parse_played_at)).alias(
            "oldest_played_at"
        ),
    )
    fetches = fetches.dropna(subset="item_count").distinct()
    window_gap = col("fetched_at") > add_duration("previous_fetched_at", rules.lookback)
    cap_gap = expr(
        f"coalesce(item_count >= {rules.cap} AND oldest_played_at > previous_fetched_at, false)"
    )
    return (
        with_adjacent_times(fetches, "listener_id", "fetched_at")
        .withColumnRenamed("previous_time", "previous_fetched_at")
        .withColumns({"window_gap": window_gap, "cap_gap": cap_gap})
        .filter("window_gap OR cap_gap")
        .select(
            *PAGE_KEY,
            "previous_fetched_at",
            "oldest_played_at",
            "window_gap",
            "cap_gap",
        )
    )


def recommend_polling_period(
    feed: DataFrame,
    rules: LoadRules = DEFAULT_RULES,
    hours: Sequence[int] = POLLING_HOURS,
) -> DataFrame:
    """Return each listener's peak play count for each polling period, and the longest period within the cap.

    A sweep-line algorithm emits +1 at each play time and -1 one period later; the peak is the maximum running sum.
    This is linear in the number of plays, whereas a sliding window frame is quadratic for a high-volume account.
    Running sums are computed per time bucket, then offset by the cumulative total of the preceding buckets.
    """

    def build_event_sql(offset_hours: int, deltas: Sequence[int]) -> str:
        fields = (f"{delta} AS step_{period}" for period, delta in zip(hours, deltas))
        return f"struct(unix_micros(played_at) + {to_micros(timedelta(hours=offset_hours))} AS moment, {', '.join(fields)})"

    start_event = build_event_sql(0, [1] * len(hours))
    end_events = (
        build_event_sql(period, [-(period == other) for other in hours])
        for period in hours
    )
    events = _distinct_plays(feed).selectExpr(
        "listener_id", f"inline(array({start_event}, {', '.join(end_events)}))"
    )

    # The default RANGE frame includes all events with the same timestamp, which makes the interval end exclusive.
    event_window = Window.partitionBy("listener_id", "block").orderBy("moment")
    buckets = (
        events.withColumn("block", expr(f"moment - pmod(moment, {to_micros(BLOCK)})"))
        .withColumns(
            {
                f"level_{period}": F.sum(f"step_{period}").over(event_window)
                for period in hours
            }
        )
        .groupBy("listener_id", "block")
        .agg(
            *(expr(f"max(level_{period}) AS high_{period}") for period in hours),
            *(expr(f"sum(step_{period}) AS balance_{period}") for period in hours),
        )
    )
    bucket_window = Window.partitionBy("listener_id").orderBy("block")
    running_totals = buckets.withColumns(
        {
            f"after_{period}": F.sum(f"balance_{period}").over(bucket_window)
            for period in hours
        }
    )
    peaks = running_totals.groupBy("listener_id").agg(
        *(
            expr(
                f"max(after_{period} - balance_{period} + high_{period}) AS peak_{period}h"
            )
            for period in hours
        )
    )
    periods_within_cap = (
        when(col(f"peak_{period}h") <= rules.cap, period)
        for period in sorted(hours, reverse=True)
    )
    return peaks.withColumn("advised_hours", coalesce(*periods_within_cap))


def _distinct_plays(feed: DataFrame) -> DataFrame:
    return feed.select(*FEED_PLAY_KEY).dropna().distinct()
