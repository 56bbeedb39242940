"""Track embeddings learned from co-occurrence in listening sessions.

Tracks played within a few steps of each other in a session share an edge, weighted by inverse distance. Each track
starts with a pseudo-random vector, which is repeatedly replaced by the normalised weighted mean of its neighbours'
vectors (Cleora; Rychalska et al., 2021). Each iteration is a join and a sum, so the vectors stay distributed, whereas
Word2Vec needs the whole vocabulary in one JVM.

Aggregating directly after the join would shuffle a full vector for nearly every edge. Instead, edges are bucketed by
source track, and a single task joins and aggregates each bucket while streaming the vectors. The edges are shuffled
once, and each iteration shuffles one vector per track.
"""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager, ExitStack
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, when, xxhash64

from playledger.graphs.edges import symmetrize_edges, merge_parallel_edges
from playledger.operators.sequences import consecutive_plays
from playledger.session import run_concurrently, session_settings
from playledger.workspace import cached, materialize, materialize_and_measure, measure

# Self-loops retain part of each track's own vector. Without them, an isolated pair of tracks would just swap vectors.
_SELF_LOOP_WEIGHT = 0.15

# Each task holds the sums for one bucket. Every bucket reads all vectors, so the bucket count is capped to keep the
# work linear; buckets that exceed memory spill to disk.
_SUMS_PER_BAND = 16_000_000
_SUFFICIENT_BUCKETS = 64

# Minimum number of edges that justifies an additional core.
_EDGES_PER_CORE = 250_000

# Keep one task per bucket in the union, and reuse the generated code across buckets.
_SPARK_SETTINGS = {
    "spark.sql.unionOutputPartitioning": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}


def compute_track_embeddings(
    plays: DataFrame, dimensions: int = 32, reach: int = 3, iterations: int = 5
) -> DataFrame:
    """Return each track's ``plays`` count and unit-length ``embedding``, so dot products are cosine similarities.

    More ``iterations`` emphasise broad communities over close neighbours. Tracks that never co-occur with another
    track get the zero vector.
    """
    # The graph is keyed by 64-bit hashes, which join several times faster than the ids.
    plays = plays.withColumn("node", when(isnotnull("track_id"), xxhash64("track_id")))
    metrics = {"links": F.count("*"), "tracks": expr("count_if(source = target)")}
    edges, stats = materialize_and_measure(
        _build_cooccurrence_graph(plays, reach), "company", **metrics
    )
    spark = plays.sparkSession
    cores = min(
        spark.sparkContext.defaultParallelism, 1 + stats["links"] // _EDGES_PER_CORE
    )
    partitions = max(cores, math.ceil(stats["tracks"] * dimensions / _SUMS_PER_BAND))

    axes = range(dimensions)
    init_expr = f"transform(sequence(1, {dimensions}), axis -> float(xxhash64(target, axis) / pow(2, 63))) AS vector"
    vectors = edges.filter("source = target").selectExpr("target", init_expr)
    with session_settings(spark, _SPARK_SETTINGS), ExitStack() as caches:
        buckets = _bucket_edges_by_source(
            edges, min(partitions, max(cores, _SUFFICIENT_BUCKETS))
        )
        buckets = [
            caches.enter_context(_cache_sorted_by_target(bucket, partitions))
            for bucket in buckets
        ]
        for _ in range(iterations):
            with _cache_sorted_by_target(vectors, partitions) as cached_vectors:
                # The planner only sees a cache's partitioning once it is materialised.
                run_concurrently(spark, [df.count for df in (cached_vectors, *buckets)])
                vectors = materialize(
                    _aggregate_neighbour_vectors(buckets, cached_vectors, dimensions),
                    "vectors",
                )
    means = measure(
        vectors, **{f"x{axis}": expr(f"avg(vector[{axis}])") for axis in axes}
    )

    # Averaging adds a common component to all vectors. Mean-centring gives unrelated tracks a similarity near zero.
    centred_exprs = (f"vector[{axis}] - ({means[f'x{axis}'] or 0}D)" for axis in axes)
    embeddings = _normalize_vectors(
        vectors.selectExpr("target", *centred_exprs)
    ).withColumnRenamed("target", "node")
    tracks = (
        plays.dropna(subset="track_id")
        .groupBy("track_id", "node")
        .agg(F.count("*").alias("plays"))
    )
    return tracks.join(embeddings, "node", "left").selectExpr(
        "track_id",
        "plays",
        f"coalesce(vector, array_repeat(0F, {dimensions})) AS embedding",
    )


def _build_cooccurrence_graph(plays: DataFrame, reach: int) -> DataFrame:
    """Build the symmetric graph of tracks played within ``reach`` steps of each other, including self-loops."""
    transitions = consecutive_plays(plays, "node", reach).filter("previous != node")
    edges = symmetrize_edges(
        transitions.selectExpr(
            "previous AS source", "node AS target", "1 / distance AS weight"
        )
    )
    with_loops = f"inline(array(struct(target, weight), struct(source AS target, weight * {_SELF_LOOP_WEIGHT} AS weight)))"
    return merge_parallel_edges(edges.selectExpr("source", with_loops))


def _bucket_edges_by_source(edges: DataFrame, count: int) -> list[DataFrame]:
    """Split the edges into ``count`` buckets, keeping edges with the same ``source`` together."""
    return [
        edges.filter(f"pmod(source, {count}) = {bucket}") for bucket in range(count)
    ]


def _cache_sorted_by_target(
    rows: DataFrame, partitions: int
) -> AbstractContextManager[DataFrame]:
    """Cache ``rows`` so that a sort-merge join on ``target`` does not need to shuffle or sort them."""
    return cached(
        rows.repartition(partitions, "target").sortWithinPartitions("target"),
        StorageLevel.DISK_ONLY,
    )


def _aggregate_neighbour_vectors(
    bands: Sequence[DataFrame], vectors: DataFrame, dimensions: int
) -> DataFrame:
    """Compute each track's normalised weighted sum of neighbour ``vectors`` from the edge buckets in ``bands``."""
    sums = [expr(f"sum(weight * vector[{axis}])") for axis in range(dimensions)]
    joined = (
        bucket.join(vectors.hint("merge"), "target").coalesce(1) for bucket in bands
    )
    return _normalize_vectors(
        reduce(
            DataFrame.union, (edges.groupBy("source").agg(*sums) for edges in joined)
        )
    )


def _normalize_vectors(rows: DataFrame) -> DataFrame:
    """Convert a node column followed by one column per dimension into ``target`` and an L2-normalised ``vector``."""
    axes = [f"x{axis}" for axis in range(len(rows.columns) - 1)]
    return (
        rows.toDF("target", *axes)
        .selectExpr(
            "*",
            f"greatest(sqrt({' + '.join(f'{x} * {x}' for x in axes)}), 1e-30) AS length",
        )
        .selectExpr(
            "target",
            f"array({', '.join(f'float({x} / length)' for x in axes)}) AS vector",
        )
    )
