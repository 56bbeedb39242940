"""Recommendations of artists that a listener has not played yet.

The model is a mixture of popularity charts. Artists are clustered into communities on the play transition graph. Each
community has a chart ranked by listener count, and an overall chart covers all artists. An artist's score is the
listener's weight for a chart times the artist's share of that chart, taking the maximum over the artist's two charts.

This gives an exact top-k without scoring the full catalogue: if a listener has played h artists in a chart, only the
chart's first h + 10 entries can be in their top ten.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, max_by

from playledger.graphs.communities import louvain
from playledger.graphs.transitions import transition_edges
from playledger.models.evaluation import BacktestResult, MetricScore
from playledger.operators.lookup import join_dimension
from playledger.operators.ranking import add_row_numbers, top_per_key
from playledger.schemas import ARTIST_KEY
from playledger.workspace import materialize, materialize_and_measure

_LISTENER_ARTIST_KEY = ["listener_id", "artist_id"]
_OVERALL_CHART = "overall"
_OVERALL_WEIGHT = 0.5
_CHART_ENTRIES_PER_ROW = 10_000

# Standard modularity gives communities that are too coarse to distinguish listener preferences.
COMMUNITY_RESOLUTION = 10.0


def backtest(
    plays: DataFrame,
    limit: int = 10,
    min_artists: int = 10,
    resolution: float = COMMUNITY_RESOLUTION,
) -> BacktestResult:
    """Hold out each listener's most recently discovered artist, generate recommendations and count the hits.

    Only listeners with at least ``min_artists`` artists are evaluated. The baseline recommends the unplayed artists
    with the most listeners.
    """
    plays = plays.dropna(subset="artist_id").select(
        *_LISTENER_ARTIST_KEY, "timestamp_id"
    )
    holdout, metrics = materialize_and_measure(
        get_latest_discoveries(plays, min_artists), "hidden", cases=count("*")
    )
    training_plays = join_dimension(plays, holdout, _LISTENER_ARTIST_KEY, "left_anti")
    candidates = materialize(
        generate_chart_candidates(training_plays, limit, resolution), "candidates"
    )

    recommendations = rank_candidates(candidates, limit)
    baseline = top_per_key(
        candidates.filter(col("chart") == _OVERALL_CHART),
        ["listener_id"],
        ["place"],
        limit,
    )
    hits = (
        predictions.join(holdout, _LISTENER_ARTIST_KEY).count()
        for predictions in (recommendations, baseline)
    )
    return BacktestResult(
        recommendations, MetricScore(f"hits in {limit}", metrics["cases"], *hits)
    )


def recommend(plays: DataFrame, limit: int = 10) -> DataFrame:
    """Train on all of ``plays`` and return each listener's top unplayed artists, with ``rank`` and ``score``."""
    return rank_candidates(
        generate_chart_candidates(plays.dropna(subset="artist_id"), limit), limit
    )


def get_latest_discoveries(plays: DataFrame, min_artists: int) -> DataFrame:
    """Return the artist with the latest first play for each listener with at least ``min_artists`` artists."""
    return (
        plays.groupBy(*_LISTENER_ARTIST_KEY)
        .agg(F.min("timestamp_id").alias("discovered_at"))
        .groupBy("listener_id")
        .agg(
            max_by("artist_id", "discovered_at").alias("artist_id"),
            count("*").alias("artists"),
        )
        .filter(col("artists") >= min_artists)
        .select(*_LISTENER_ARTIST_KEY)
    )


def generate_chart_candidates(
    plays: DataFrame, limit: int, resolution: float = COMMUNITY_RESOLUTION
) -> DataFrame:
    """Return unplayed artists that could be in a listener's top ``limit``, with ``chart``, ``place`` and ``score``."""
    play_counts = materialize(
        plays.groupBy(*_LISTENER_ARTIST_KEY).agg(count("*").alias("plays")), "heard"
    )
    charts = materialize(_build_charts(plays, play_counts, resolution), "charts")
    chart_weights = (
        join_dimension(
            play_counts, charts.select("artist_id", "chart"), ARTIST_KEY, "inner"
        )
        .groupBy("listener_id", "chart")
        .agg(
            expr(
                f"sum(sqrt(plays)) * IF(chart = '{_OVERALL_CHART}', {_OVERALL_WEIGHT}, 1) AS weight"
            ),
            expr(f"count(*) + {limit} AS depth"),
        )
    )
    # Explode chart positions in two steps to limit array size for shared accounts with long histories.
    positions = (
        chart_weights.withColumn(
            "start", expr(f"explode(sequence(1, depth, {_CHART_ENTRIES_PER_ROW}))")
        )
        .withColumn(
            "place",
            expr(
                f"explode(sequence(start, least(depth, start + {_CHART_ENTRIES_PER_ROW - 1})))"
            ),
        )
        .select("listener_id", "chart", "weight", "place")
    )
    candidates = join_dimension(positions, charts, ["chart", "place"], "inner")
    return candidates.join(play_counts, _LISTENER_ARTIST_KEY, "left_anti").selectExpr(
        *_LISTENER_ARTIST_KEY, "chart", "place", "weight * share AS score"
    )


def rank_candidates(candidates: DataFrame, limit: int) -> DataFrame:
    """Rank the output of :func:`generate_chart_candidates` and keep the top ``limit`` artists per listener."""
    scored = candidates.groupBy(*_LISTENER_ARTIST_KEY).agg(
        F.max("score").alias("score")
    )
    top_artists = top_per_key(
        scored, ["listener_id"], [desc("score"), "artist_id"], limit
    )
    return top_artists.select("listener_id", "rank", "artist_id", "score")


def _detect_communities(edges: DataFrame, resolution: float) -> DataFrame:
    """Run Louvain at ``resolution``, falling back to the default if the graph is too small to group any artists."""
    communities = louvain(edges, resolution=resolution)
    return (
        louvain(edges)
        if resolution > 1 and communities.filter("group_size > 1").isEmpty()
        else communities
    )


def _build_charts(
    plays: DataFrame, play_counts: DataFrame, resolution: float
) -> DataFrame:
    """Compute each artist's ``place`` and ``share`` in the overall chart and in their community's chart, if any."""
    communities = _detect_communities(
        transition_edges(plays), resolution
    ).withColumnRenamed("node", "artist_id")
    entries = (
        play_counts.groupBy("artist_id")
        .agg(count("*").alias("listeners"))
        .join(communities, "artist_id", "left")
        .selectExpr(
            "artist_id",
            "listeners",
            f"explode(array('{_OVERALL_CHART}', 'scene ' || group_id)) AS chart",
        )
    )
    entries = materialize(entries.dropna(), "chart-entries")
    block = expr("struct(-listeners, left(artist_id, 2))")
    ranked = add_row_numbers(
        entries, ["chart"], block, [desc("listeners"), "artist_id"], "place"
    )
    totals = entries.groupBy("chart").agg(F.sum("listeners").alias("total"))
    return join_dimension(
        ranked, totals, ["chart"], "inner", skew_of=entries
    ).selectExpr("chart", "place", "artist_id", "listeners / total AS share")
