"""Next-track prediction for each listener.

The backoff model combines four candidate sources: tracks that followed the listener's last track in any session, the
listener's top tracks, the top tracks on the last track's album, and the most popular tracks overall. A track's score
is the maximum of its weighted scores, so the top candidates from each source are enough for an exact top-k ranking.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, inline, struct

from playledger.models.evaluation import BacktestResult, MetricScore
from playledger.operators.lookup import join_dimension
from playledger.operators.merging import filter_new_rows
from playledger.operators.ranking import top_per_key
from playledger.operators.sequences import consecutive_plays
from playledger.schemas import PLAY_KEY
from playledger.workspace import materialize, materialize_and_measure

_LISTENER_TRACK_KEY = ["listener_id", "track_id"]
_ALBUM_WEIGHT = 0.3
_OVERALL_WEIGHT = 0.01


def backtest(plays: DataFrame, limit: int = 5) -> BacktestResult:
    """Hold out the latest play of each listener with at least two plays, predict it, and count the hits.

    The baseline predicts the listener's own most played tracks.
    """
    plays = plays.dropna(subset="track_id").select(*PLAY_KEY, "track_id", "album_id")
    holdout, stats = materialize_and_measure(
        _get_latest_plays(plays).filter("plays >= 2"), "hidden", cases=count("*")
    )
    training = filter_new_rows(plays, holdout, PLAY_KEY)

    predictions = materialize(
        predict(training, limit).join(holdout, "listener_id", "left_semi"),
        "next-tracks",
    )
    baseline = _score_top_tracks(training, "listener_id", limit)
    hits = (
        df.join(holdout, _LISTENER_TRACK_KEY).count() for df in (predictions, baseline)
    )
    return BacktestResult(
        predictions, MetricScore(f"hits in {limit}", stats["cases"], *hits)
    )


def predict(plays: DataFrame, limit: int = 5) -> DataFrame:
    """Return the tracks most likely to follow each listener's latest play, with their ``rank``."""
    plays = plays.dropna(subset="track_id")
    latest_plays = _get_latest_plays(plays).selectExpr(
        "listener_id", "track_id AS previous", "album_id"
    )
    latest_plays = materialize(latest_plays, "last-plays")

    transition_scores = _score_top_tracks(
        consecutive_plays(plays, "track_id"), "previous", limit
    )
    album_scores = _score_top_tracks(plays, "album_id", limit, _ALBUM_WEIGHT)
    candidate_dfs = [
        join_dimension(latest_plays, transition_scores, ["previous"], "inner"),
        _score_top_tracks(plays, "listener_id", limit),
        join_dimension(latest_plays, album_scores, ["album_id"], "inner"),
        _get_popular_candidates(latest_plays, plays, limit),
    ]
    candidates = reduce(
        DataFrame.union,
        (df.select(*_LISTENER_TRACK_KEY, "score") for df in candidate_dfs),
    )
    scored = candidates.groupBy(*_LISTENER_TRACK_KEY).agg(F.max("score").alias("score"))
    top_tracks = top_per_key(
        scored, ["listener_id"], [desc("score"), "track_id"], limit
    )
    return top_tracks.select("listener_id", "rank", "track_id")


def _get_latest_plays(plays: DataFrame) -> DataFrame:
    last = F.max(struct("timestamp_id", "track_id", "album_id")).alias("last")
    return (
        plays.groupBy("listener_id")
        .agg(last, count("*").alias("plays"))
        .select("listener_id", "last.*", "plays")
    )


def _score_top_tracks(
    df: DataFrame, group_col: str, limit: int, weight: float = 1.0
) -> DataFrame:
    """Score the top tracks per ``group_col`` by weighted play share, adding 1 to the total to smooth small groups."""
    counts = df.groupBy(group_col, "track_id").agg(count("*").alias("n"))
    totals = counts.groupBy(group_col).agg(F.sum("n").alias("total"))
    top_tracks = top_per_key(counts, [group_col], [desc("n"), "track_id"], limit).join(
        totals, group_col
    )
    return top_tracks.selectExpr(
        group_col, "track_id", f"{weight}D * n / (total + 1) AS score"
    )


def _get_popular_candidates(
    latest_plays: DataFrame, plays: DataFrame, limit: int
) -> DataFrame:
    top_tracks = (
        plays.groupBy("track_id")
        .agg(count("*").alias("n"))
        .orderBy(desc("n"), "track_id")
        .limit(limit)
    )
    scores = top_tracks.agg(
        expr("collect_list(struct(track_id, n)) AS hits"), F.sum("n").alias("total")
    ).selectExpr(
        f"transform(hits, hit -> struct(hit.track_id, {_OVERALL_WEIGHT}D * hit.n / total AS score))"
    )
    return latest_plays.withColumn("hits", scores.scalar()).select(
        "listener_id", inline("hits")
    )
