"""Backfill plays lost to truncated pages and missed runs from the service's uncapped feed.

The feed only identifies a play's track and artist. The remaining attributes are imputed from the stored play of the
same track, by any listener, that is nearest in time (the *donor*).
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bitwise_not,
    col,
    desc,
    expr,
    greatest,
    lag,
    lead,
    least,
    struct,
    to_date,
)

from playledger.functions.fitness import is_storable
from playledger.functions.times import to_local_time
from playledger.operators.conforming import add_insert_timestamp
from playledger.operators.lookup import join_dimension
from playledger.operators.merging import filter_by_date, filter_new_rows
from playledger.operators.ranking import first_per_key
from playledger.operators.sequences import BLOCK, block_of
from playledger.rules import DEFAULT_RULES, LoadRules
from playledger.schemas import PLAY_COLUMNS, PLAY_KEY
from playledger.sources.star import Star
from playledger.workspace import materialize

_DETAIL_COLUMNS = ("track_name", "popularity", "album_id")
_TRACK_TIME_KEY = ["track_id", "timestamp_id"]


def recover_from_feed(
    feed: DataFrame,
    star: Star,
    rules: LoadRules = DEFAULT_RULES,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Return all missing plays with imputed details and insert the valid ones, which are flagged ``recovered``."""
    stored = star.plays.read()
    missing = materialize(lost_plays(feed, stored, rules), "lost-plays")
    imputed = missing.join(
        find_nearest_play_details(missing, stored), _TRACK_TIME_KEY, "left"
    )
    imputed = materialize(
        imputed.select(*PLAY_COLUMNS, is_storable(PLAY_COLUMNS).alias("recovered")),
        "completed",
    )
    star.plays.append(
        add_insert_timestamp(imputed.filter("recovered"), loaded_at, rules)
    )
    return imputed


def lost_plays(
    feed: DataFrame, stored: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return the first delivery of each feed play that is not stored and predates its listener's latest stored play."""
    plays = feed.dropna(subset="played_at").withColumn(
        "timestamp_id", to_local_time("played_at", rules.utc_offset)
    )
    first_day = to_date(plays.agg(F.min("timestamp_id")).scalar())
    recent = filter_by_date(stored, lambda day: day >= first_day)
    missing = filter_new_rows(
        first_per_key(plays, PLAY_KEY, ["received_at", "log_id"]), recent, PLAY_KEY
    )
    watermarks = recent.groupBy("listener_id").agg(
        F.max("timestamp_id").alias("last_stored")
    )
    skipped = join_dimension(
        missing, watermarks, ["listener_id"], "inner", skew_of=feed
    ).filter("timestamp_id < last_stored")
    return skipped.select(*PLAY_KEY, "track_id", "artist_id")


def find_nearest_play_details(targets: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the details of the nearest valid stored play for each ``track_id`` and ``timestamp_id`` in ``targets``.

    Ties go to the earlier play, then to the smaller listener id. Stored plays outside the target time range are
    pre-aggregated to two rows per track before the shuffle. The rest are searched per time block to avoid skew from
    popular tracks.
    """
    timestamp = col("timestamp_id")
    start, end = (
        targets.agg(agg_func(timestamp)).scalar() for agg_func in (F.min, F.max)
    )
    candidates = stored.filter(is_storable(_DETAIL_COLUMNS)).select(
        "track_id",
        least(greatest(timestamp, start - BLOCK), end + BLOCK).alias("timestamp_id"),
        struct(
            timestamp, bitwise_not("listener_id").alias("seniority"), *_DETAIL_COLUMNS
        ).alias("before"),
        struct(
            timestamp, col("listener_id").alias("seniority"), *_DETAIL_COLUMNS
        ).alias("after"),
    )
    nearest = F.max("before").alias("before"), F.min("after").alias("after")
    events = candidates.unionByName(
        targets.selectExpr(*_TRACK_TIME_KEY, "true AS is_wanted"),
        allowMissingColumns=True,
    )
    timeline = (
        events.dropna(subset="track_id")
        .groupBy(*_TRACK_TIME_KEY)
        .agg(*nearest, F.max("is_wanted").alias("is_wanted"))
    )
    timeline = materialize(
        timeline.withColumn("block", block_of(timeline, "timestamp_id")),
        "track-moments",
    )

    def fill_neighbours(df: DataFrame, keys: list[str], order_by: str) -> DataFrame:
        asc_window, desc_window = (
            Window.partitionBy(*keys).orderBy(sort(order_by)) for sort in (asc, desc)
        )
        return df.withColumns(
            {
                "before": F.max("before").over(asc_window),
                "after": F.min("after").over(desc_window),
            }
        )

    block_window = Window.partitionBy("track_id").orderBy("block")
    adjacent_blocks = fill_neighbours(
        timeline.groupBy("track_id", "block").agg(*nearest), ["track_id"], "block"
    ).select(
        "track_id",
        "block",
        lag("before").over(block_window).alias("earlier"),
        lead("after").over(block_window).alias("later"),
    )
    neighbours = (
        fill_neighbours(timeline, ["track_id", "block"], "timestamp_id")
        .filter("is_wanted")
        .join(adjacent_blocks, ["track_id", "block"])
        .selectExpr(
            *_TRACK_TIME_KEY,
            "coalesce(before, earlier) AS before",
            "coalesce(after, later) AS after",
        )
    )
    after_is_nearer = "before IS NULL OR after.timestamp_id - timestamp_id < timestamp_id - before.timestamp_id"
    donors = neighbours.withColumn(
        "donor", expr(f"IF({after_is_nearer}, after, before)")
    )
    return donors.select(
        *_TRACK_TIME_KEY, *(f"donor.{name}" for name in _DETAIL_COLUMNS)
    )
