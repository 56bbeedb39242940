"""Data quality metrics for daily monitoring of the sources and the load."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from playledger.functions.fitness import fetch_cutoff, has_null, has_unfit_value
from playledger.functions.items import ALBUM_FIELDS, ARTIST_FIELDS, PLAY_FIELDS
from playledger.functions.times import add_duration, utc_date
from playledger.operators.items import flatten_items, keep_recent
from playledger.operators.sequences import consecutive_plays
from playledger.rules import DEFAULT_RULES, LoadRules
from playledger.schemas import FEED_PLAY_KEY, PAGE_KEY


def profile_item_errors(
    pages: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Count invalid recent ``items`` and the ``pages`` containing them, per UTC fetch date, field and error type.

    A rejected page records only its first error type. This report identifies the field to raise with the API provider.
    """
    field_errors = [
        struct(
            lit(field).alias("field"),
            when(has_null([field]), "null_value")
            .when(has_unfit_value([field]), "unfit_value")
            .alias("flaw"),
        )
        for field in dict.fromkeys(PLAY_FIELDS + ALBUM_FIELDS + ARTIST_FIELDS)
    ]
    # Deduplicate redeliveries after filtering, when only the few invalid items remain.
    return (
        keep_recent(flatten_items(pages, rules), fetch_cutoff(rules))
        .select(*PAGE_KEY, "pos", inline(array(*field_errors)))
        .dropna(subset="flaw")
        .distinct()
        .groupBy(utc_date("fetched_at").alias("fetch_date"), "field", "flaw")
        .agg(count("*").alias("items"), count_distinct(*PAGE_KEY).alias("pages"))
    )


def feed_health(feed: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Count the feed's distinct ``plays`` and delivery anomalies per UTC play date.

    ``resent`` plays arrived in multiple messages, and ``conflicting`` plays with different tracks. ``late`` plays first
    arrived after the lookback, so the streaming jobs never count them. ``early`` plays arrived before their event time.
    """
    plays = (
        feed.dropna(subset="played_at")
        .groupBy(*FEED_PLAY_KEY)
        .agg(
            expr("min(log_id) != max(log_id) AS is_resent"),
            expr("min(track_id) != max(track_id) AS is_conflicting"),
            F.min("received_at").alias("arrived_at"),
        )
    )
    return plays.groupBy(utc_date("played_at").alias("play_date")).agg(
        count("*").alias("plays"),
        count_if("is_resent").alias("resent"),
        count_if("is_conflicting").alias("conflicting"),
        count_if(col("arrived_at") > add_duration("played_at", rules.lookback)).alias(
            "late"
        ),
        count_if(col("arrived_at") < col("played_at")).alias("early"),
    )


def crowded_plays(
    plays: DataFrame, gap_threshold: timedelta = timedelta(seconds=30)
) -> DataFrame:
    """Return each listener's count and share of plays starting less than ``gap_threshold`` after the previous play.

    Using the play time as a key assumes that a listener plays one track at a time. A high share indicates an account
    that violates this assumption, whose simultaneous plays would be treated as duplicates.
    """
    short_gap_counts = (
        consecutive_plays(plays, "track_id", gap=gap_threshold)
        .groupBy("listener_id")
        .agg(count("*").alias("crowded"))
    )
    return (
        plays.groupBy("listener_id")
        .agg(count("*").alias("plays"))
        .join(short_gap_counts, "listener_id", "left")
        .selectExpr("listener_id", "plays", "coalesce(crowded, 0) AS crowded_plays")
        .withColumn("crowded_share", expr("crowded_plays / plays"))
    )
