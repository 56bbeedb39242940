"""Approximate queries over the stored plays in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from playledger.sketches import estimates
from playledger.sources.inputs import read_input
from playledger.sources.tables import publish
from playledger.workspace import make_unique_path


def approx_artist_reach(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write ``artist_reach_sketches`` and use them to estimate each artist's monthly and overall distinct listeners."""
    sketches = estimates.build_monthly_reach_sketches(
        read_input(spark, data_dir, "stored_plays")
    )
    return estimates.estimate_artist_reach(
        publish(
            sketches,
            location or make_unique_path(spark, "sketches"),
            "artist_reach_sketches",
        )
    )


def approx_rolling_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listeners and tracks over the trailing 28 days for each date with plays."""
    return estimates.estimate_rolling_audience(
        read_input(spark, data_dir, "stored_plays")
    )


def approx_load_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of the delay from play time to insert time."""
    return estimates.estimate_load_delay_quantiles(
        read_input(spark, data_dir, "stored_plays")
    )


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter tracks that account for at least 0.1% of all plays."""
    return estimates.find_heavy_hitter_tracks(
        read_input(spark, data_dir, "stored_plays")
    )
