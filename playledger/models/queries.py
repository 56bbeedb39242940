"""Queries that train and evaluate the models on the stored plays in a data directory.

Scores and other artifacts are written to ``location``, by default a new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from playledger.models import (
    activity,
    artist_recommendation,
    embeddings,
    next_track,
    segments,
)
from playledger.models.evaluation import BacktestResult
from playledger.sources.inputs import read_input
from playledger.sources.tables import publish
from playledger.workspace import make_unique_path


def recommend_artists(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Recommend ten new artists per listener, holding out each listener's most recently discovered artist."""
    backtest = artist_recommendation.backtest(
        read_input(spark, data_dir, "stored_plays")
    )
    return _publish_backtest(backtest, location, "recommend_artists")


def predict_next_track(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Predict the five most likely next tracks per listener, holding out each listener's latest play."""
    backtest = next_track.backtest(read_input(spark, data_dir, "stored_plays"))
    return _publish_backtest(backtest, location, "predict_next_track")


def predict_listener_lapse(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return each recently active listener's churn risk as of 28 days before the history ends, and the outcome."""
    backtest = activity.backtest_lapse(read_input(spark, data_dir, "stored_plays"))
    return _publish_backtest(backtest, location, "predict_listener_lapse")


def forecast_weekly_plays(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return each listener's forecast and actual plays for the week starting 21 days before the history ends."""
    backtest = activity.backtest_weekly_plays(
        read_input(spark, data_dir, "stored_plays")
    )
    return _publish_backtest(backtest, location, "forecast_weekly_plays")


def listener_segments(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Segment listeners by listening hours and write each segment's mean profile to ``segment_profiles``."""
    segmentation = segments.segment_listeners(
        read_input(spark, data_dir, "stored_plays")
    )
    publish(
        segmentation.segments,
        location or make_unique_path(spark, "models"),
        "segment_profiles",
    )
    return segmentation.members


def track_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding per track, such that tracks played in similar contexts have similar vectors."""
    return embeddings.compute_track_embeddings(
        read_input(spark, data_dir, "stored_plays")
    )


def _publish_backtest(
    backtest: BacktestResult, location: str | None, name: str
) -> DataFrame:
    backtest.report(
        location or make_unique_path(backtest.predictions.sparkSession, "models"), name
    )
    return backtest.predictions
