"""K-means segmentation of listeners by their hour-of-day listening profiles."""

import logging
import math
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, expr, lit

from playledger.session import run_concurrently
from playledger.workspace import cached, materialize, materialize_and_measure

logger = logging.getLogger(__name__)

_HOURS = range(24)
_LISTENERS_PER_PARTITION = 200_000
_MIN_PARTITIONS = 4


@dataclass(frozen=True)
class Segmentation:
    """``members`` has one row per listener; ``segments`` has one per segment, with its size and ``mean_profile``."""

    members: DataFrame
    segments: DataFrame


def build_hourly_profiles(plays: DataFrame, min_plays: int) -> DataFrame:
    """Return ``plays``, ``peak_hour`` and a ``profile`` of 24 hourly shares per listener with ``min_plays`` or more."""
    count_exprs = ", ".join(f"count_if(hour = {hour})" for hour in _HOURS)
    return (
        plays.selectExpr("listener_id", "hour(timestamp_id) AS hour")
        .groupBy("listener_id")
        .agg(count("*").alias("plays"), expr(f"array({count_exprs}) AS counts"))
        .filter(col("plays") >= min_plays)
        .selectExpr(
            "listener_id",
            "plays",
            "int(array_position(counts, array_max(counts)) - 1) AS peak_hour",
            "transform(counts, n -> n / plays) AS profile",
        )
    )


def segment_listeners(
    plays: DataFrame, segments: int = 4, min_plays: int = 20, restarts: int = 6
) -> Segmentation:
    """Cluster the output of :func:`build_hourly_profiles`, keeping the lowest-cost of several seeded k-means runs."""
    profiles, stats = materialize_and_measure(
        build_hourly_profiles(plays, min_plays),
        "profiles",
        listeners=count("*"),
        differ=F.min("profile") != F.max("profile"),
    )
    if stats["differ"]:
        assigned = _assign_clusters(profiles, stats["listeners"], segments, restarts)
    else:
        assigned = profiles.withColumn("segment", lit(0))
    means = array(*(expr(f"avg(profile[{hour}])") for hour in _HOURS)).alias(
        "mean_profile"
    )
    centroids = materialize(
        assigned.groupBy("segment").agg(count("*").alias("listeners"), means),
        "segments",
    )
    sq_diffs = "zip_with(profile, mean_profile, (share, mean) -> pow(share - mean, 2))"
    members = assigned.join(broadcast(centroids), "segment").selectExpr(
        "listener_id",
        "plays",
        "peak_hour",
        "segment",
        f"sqrt(aggregate({sq_diffs}, 0D, (a, b) -> a + b)) AS distance",
    )
    return Segmentation(members, centroids)


def _assign_clusters(
    profiles: DataFrame, num_listeners: int, k: int, restarts: int
) -> DataFrame:
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    # K-means initialisation samples per partition, so partitioning and row order must depend only on the listeners.
    partitions = max(
        _MIN_PARTITIONS, math.ceil(num_listeners / _LISTENERS_PER_PARTITION)
    )
    features = (
        vectors.repartition(partitions, "listener_id")
        .sortWithinPartitions("listener_id")
        .select("features")
    )
    estimators = [
        KMeans(k=k, seed=seed, maxIter=50, tol=1e-3, predictionCol="segment")
        for seed in range(restarts)
    ]
    with cached(features):
        models = run_concurrently(
            profiles.sparkSession,
            (partial(estimator.fit, features) for estimator in estimators),
        )
    # Runs that find the same clusters differ in cost only by rounding error, so take the first of them.
    min_cost = min(model.summary.trainingCost for model in models)
    best_model = next(
        model
        for model in models
        if math.isclose(model.summary.trainingCost, min_cost, abs_tol=1e-9)
    )
    if best_model.summary.numIter >= best_model.getMaxIter():
        logger.warning(
            "the segments were still moving at the limit of %d iterations",
            best_model.getMaxIter(),
        )
    return best_model.transform(vectors)
