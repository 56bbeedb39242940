"""Audience, delay and frequency estimates. Each uses a bounded-size sketch per group, regardless of group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    to_date,
    when,
    xxhash64,
)

from playledger.functions.times import month_start
from playledger.operators.frequent import find_frequent_values

# 2**14 HyperLogLog registers: at most 16 KB per sketch, for a standard error of 0.8%.
HLL_PRECISION = 14

# Bounds a quantile's rank error to 1 / 2000 of the row count.
QUANTILE_ACCURACY = 2000


def build_monthly_reach_sketches(plays: DataFrame) -> DataFrame:
    """Compute the exact ``plays`` count and a mergeable HLL sketch of distinct ``listeners`` per artist and month."""
    return (
        plays.dropna(subset="artist_id")
        .groupBy("artist_id", month_start("timestamp_id").alias("month"))
        .agg(
            count("*").alias("plays"),
            hll_sketch_agg("listener_id", HLL_PRECISION).alias("listeners"),
        )
    )


def estimate_artist_reach(sketches: DataFrame) -> DataFrame:
    """Estimate listeners from :func:`build_monthly_reach_sketches`, adding a rollup row (null month) per artist."""
    artist_totals = sketches.groupBy("artist_id").agg(
        F.sum("plays").alias("plays"), hll_union_agg("listeners").alias("listeners")
    )
    return sketches.unionByName(artist_totals, allowMissingColumns=True).select(
        "artist_id",
        "month",
        "plays",
        hll_sketch_estimate("listeners").alias("listeners_estimate"),
    )


def estimate_rolling_audience(plays: DataFrame, days: int = 28) -> DataFrame:
    """For each date with plays, count plays and estimate distinct listeners and tracks over the trailing ``days``.

    Each window includes its end date. Plays are sketched once per date; only the sketches are replicated per window.
    """
    daily_sketches = plays.groupBy(to_date("timestamp_id").alias("day")).agg(
        count("*").alias("plays"),
        hll_sketch_agg("listener_id", HLL_PRECISION).alias("listeners"),
        # Hash the id first: the sketch ignores empty strings, which are valid ids here.
        hll_sketch_agg(
            when(isnotnull("track_id"), xxhash64("track_id")), HLL_PRECISION
        ).alias("tracks"),
    )
    windows = (
        daily_sketches.withColumn("age", expr(f"explode(sequence(0, {days - 1}))"))
        .groupBy(date_add("day", col("age")).alias("play_date"))
        .agg(
            F.sum("plays").alias("plays"),
            hll_sketch_estimate(hll_union_agg("listeners")).alias("listeners_estimate"),
            hll_sketch_estimate(hll_union_agg("tracks")).alias("tracks_estimate"),
            F.min("age").alias("days_since_play"),
        )
    )
    return windows.filter("days_since_play = 0").drop("days_since_play")


def estimate_load_delay_quantiles(plays: DataFrame) -> DataFrame:
    """Estimate the monthly p50, p90 and p99 delay from play time to insert time, in seconds."""
    delay_expr = "double(CAST(date_time_inserted - timestamp_id AS DECIMAL(18, 6)))"
    return (
        plays.dropna(subset="date_time_inserted")
        .groupBy(month_start("timestamp_id").alias("month"))
        .agg(
            count("*").alias("plays"),
            expr(
                f"percentile_approx({delay_expr}, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS q"
            ),
        )
        .selectExpr(
            "month",
            "plays",
            "q[0] AS p50_seconds",
            "q[1] AS p90_seconds",
            "q[2] AS p99_seconds",
        )
    )


def find_heavy_hitter_tracks(plays: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find every track with at least ``min_share`` of all plays, and none with less than half that, in one pass."""
    return find_frequent_values(plays, col("track_id"), min_share).toDF(
        "track_id", "plays_estimate", "total_plays"
    )
