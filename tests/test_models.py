"""Model tests: independently recomputed holdout metrics, data leakage checks and edge cases."""

import random
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from playledger.models import (
    activity,
    artist_recommendation,
    embeddings,
    next_track,
    queries,
    segments,
)
from playledger.sources.inputs import read_input
from tests.builders import DAY, HOUR, MINUTE, make_plays_df
from tests.compare import assert_same_table, collect_sorted_rows, fetch_sql_rows

START = datetime(2024, 1, 1)
DAYS_AGO_SQL = "(SELECT *, max(timestamp_id::DATE) OVER () - timestamp_id::DATE AS ago FROM stored_plays)"


def make_plays_from_sequences(spark, sequences):
    """Build a plays DataFrame with one session per listener, using each letter as both track ID and artist ID."""
    return make_plays_df(
        spark,
        (
            (listener_id, START + position * MINUTE, letter, letter)
            for listener_id, sequence in enumerate(sequences)
            for position, letter in enumerate(sequence)
        ),
    )


def collect_ranked_lists(df):
    ranked_lists = defaultdict(list)
    for listener_id, rank, item_id, *_ in collect_sorted_rows(df):
        assert (
            rank == len(ranked_lists[listener_id]) + 1
            and item_id not in ranked_lists[listener_id]
        )
        ranked_lists[listener_id].append(item_id)
    return dict(ranked_lists)


def read_reported_score(spark, output_dir, name):
    return collect_sorted_rows(
        spark.read.parquet(str(output_dir / f"{name}_score" / "v00000"))
    )[0][1:]


def test_recommendations_beat_popularity_baseline_on_held_out_artists(
    spark, medium_dir, tmp_path
):
    discoveries_sql = """
        SELECT listener_id, list(artist_id ORDER BY first_play) FROM (
            SELECT listener_id, artist_id, min(timestamp_id) AS first_play
            FROM stored_plays WHERE artist_id IS NOT NULL GROUP BY ALL
        ) GROUP BY listener_id"""
    history = dict(fetch_sql_rows(medium_dir, discoveries_sql))
    held_out = {
        listener: artists.pop()
        for listener, artists in history.items()
        if len(artists) >= 10
    }
    artists, listener_counts = np.unique(
        [artist for artists in history.values() for artist in artists],
        return_counts=True,
    )
    popular_artists = artists[np.argsort(-listener_counts, kind="stable")].tolist()
    baseline_hits = sum(
        artist
        in [
            other
            for other in popular_artists[: len(history[listener]) + 10]
            if other not in history[listener]
        ][:10]
        for listener, artist in held_out.items()
    )

    recommendations = collect_ranked_lists(
        queries.recommend_artists(spark, medium_dir, str(tmp_path))
    )

    assert all(
        len(set(recommendations[listener]) - set(known_artists)) == 10
        for listener, known_artists in history.items()
    )
    hits = sum(
        artist in recommendations[listener] for listener, artist in held_out.items()
    )
    assert hits >= 2 * baseline_hits
    assert read_reported_score(spark, tmp_path, "recommend_artists") == (
        len(held_out),
        hits,
        baseline_hits,
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_recommendations_exhaust_small_catalogue_without_leaking_held_out_plays(spark):
    plays = make_plays_from_sequences(
        spark, ["abcZ", "ab", "d", [None], ["e", None, "a"]]
    )
    recommendations = collect_ranked_lists(
        artist_recommendation.backtest(plays, min_artists=4).predictions
    )
    actual = {
        listener: "".join(sorted(artists))
        for listener, artists in recommendations.items()
    }
    assert actual == {0: "de", 1: "cde", 2: "abce", 4: "bcd"}


def test_top_chart_candidates_give_same_top_scores_as_scoring_all_artists(
    spark, small_dir
):
    plays = read_input(spark, small_dir, "stored_plays").dropna(subset="artist_id")
    catalogue_size = plays.select("artist_id").distinct().count()
    all_candidates = artist_recommendation.generate_chart_candidates(
        plays, catalogue_size
    )

    rankings = (
        artist_recommendation.recommend(plays, 10),
        artist_recommendation.rank_candidates(all_candidates, 10),
    )
    assert_same_table(*(ranking.drop("artist_id").toArrow() for ranking in rankings))


def test_related_artist_ranks_above_more_popular_artist(spark):
    plays = make_plays_from_sequences(spark, ["abab", *["abcacb"] * 2, *["xyzxzy"] * 6])
    assert collect_ranked_lists(artist_recommendation.recommend(plays, limit=2))[0] == [
        "c",
        "x",
    ]


def test_next_track_predictions_beat_listener_top_tracks_baseline(
    spark, medium_dir, tmp_path
):
    history_sql = """
        SELECT listener_id, list(track_id ORDER BY timestamp_id)
        FROM stored_plays WHERE track_id IS NOT NULL GROUP BY listener_id HAVING count(*) >= 2"""
    history = dict(fetch_sql_rows(medium_dir, history_sql))
    held_out = {listener: tracks.pop() for listener, tracks in history.items()}
    baseline_hits = sum(
        held_out[listener]
        in sorted(sorted(set(tracks)), key=tracks.count, reverse=True)[:5]
        for listener, tracks in history.items()
    )

    predictions = collect_ranked_lists(
        queries.predict_next_track(spark, medium_dir, str(tmp_path))
    )

    assert {
        listener: len(tracks) for listener, tracks in predictions.items()
    } == dict.fromkeys(held_out, 5)
    hits = sum(track in predictions[listener] for listener, track in held_out.items())
    assert hits >= 2 * baseline_hits
    assert read_reported_score(spark, tmp_path, "predict_next_track") == (
        len(held_out),
        hits,
        baseline_hits,
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_next_track_model_learns_from_other_listeners_without_leaking_held_out_plays(
    spark,
):
    plays = make_plays_from_sequences(spark, ["abababZ", "caY", "d", ["a", None]])
    predictions = collect_ranked_lists(next_track.backtest(plays).predictions)
    assert {listener: sorted(tracks) for listener, tracks in predictions.items()} == {
        0: list("abcd"),
        1: list("abcd"),
    }
    assert predictions[1][0] == "b"


def test_lapse_risk_auc_beats_recent_play_count_baseline(spark, medium_dir, tmp_path):
    expected_sql = f"""
        SELECT listener_id, count(*) FILTER (ago BETWEEN 29 AND 56) AS recent, min(ago) > 28
        FROM {DAYS_AGO_SQL} GROUP BY listener_id HAVING recent > 0"""
    rows = collect_sorted_rows(
        queries.predict_listener_lapse(spark, medium_dir, str(tmp_path))
    )
    assert [row[:3] for row in rows] == fetch_sql_rows(medium_dir, expected_sql)

    _, recent_plays, lapsed, risk = map(np.array, zip(*rows))
    model_auc, baseline_auc = (
        (np.sign(score[lapsed, None] - score[~lapsed]).mean() + 1) / 2
        for score in (risk, -recent_plays)
    )
    assert 0 <= risk.min() and risk.max() <= 1 and model_auc > baseline_auc + 0.05
    assert read_reported_score(
        spark, tmp_path, "predict_listener_lapse"
    ) == pytest.approx((len(rows), model_auc, baseline_auc))


def test_weekly_forecast_mse_beats_previous_week_baseline(spark, medium_dir, tmp_path):
    expected_sql = f"""
        SELECT listener_id, count(*) FILTER (ago BETWEEN 22 AND 28), count(*) FILTER (ago BETWEEN 15 AND 21)
        FROM {DAYS_AGO_SQL} GROUP BY listener_id HAVING max(ago) > 21"""
    rows = collect_sorted_rows(
        queries.forecast_weekly_plays(spark, medium_dir, str(tmp_path))
    )
    assert [row[:3] for row in rows] == fetch_sql_rows(medium_dir, expected_sql)

    _, previous, actual, forecast = map(np.array, zip(*rows))
    model_mse, baseline_mse = (
        ((predicted - actual) ** 2).mean() for predicted in (forecast, previous)
    )
    assert forecast.min() >= 0 and model_mse < 0.8 * baseline_mse
    assert read_reported_score(
        spark, tmp_path, "forecast_weekly_plays"
    ) == pytest.approx((len(rows), model_mse, baseline_mse))


@pytest.mark.parametrize(
    ("backtest", "days"),
    [(activity.backtest_lapse, 28), (activity.backtest_weekly_plays, 21)],
)
def test_plays_on_or_after_cutoff_do_not_leak_into_predictions(
    spark, small_dir, backtest, days
):
    plays = read_input(spark, small_dir, "stored_plays")
    ((latest,),) = collect_sorted_rows(plays.agg(F.max("timestamp_id")))
    before_cutoff = plays.filter(to_date("timestamp_id") < latest.date() - days * DAY)
    altered_plays = before_cutoff.union(make_plays_df(spark, [(-1, latest, "t", "a")]))

    original, altered = (
        [row[-1] for row in collect_sorted_rows(backtest(df).predictions)]
        for df in (plays, altered_plays)
    )
    assert original and original == pytest.approx(altered, abs=1e-6)


def test_activity_models_fall_back_with_insufficient_training_history(spark):
    plays = make_plays_df(
        spark,
        [
            (1, START, None, None),
            (2, START + 3 * DAY, "t", "a"),
            (2, START + 32 * DAY, "t", "a"),
        ],
    )

    lapse = activity.backtest_lapse(plays)
    weekly = activity.backtest_weekly_plays(plays, cutoff_days=28)

    assert collect_sorted_rows(lapse.predictions) == [
        (1, 1, True, 0.5),
        (2, 1, False, 0.5),
    ]
    assert collect_sorted_rows(weekly.predictions) == [(1, 1, 0, 1.0), (2, 1, 0, 1.0)]


def kmeans_cost(points, seed):
    centroids = points[
        np.random.default_rng(seed).choice(len(points), 4, replace=False)
    ]
    for _ in range(100):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == segment].mean(axis=0) for segment in np.unique(labels)]
        )
    return distances.min(axis=1).sum()


def test_segments_have_low_cost_are_deterministic_and_report_centroids(
    spark, medium_dir, tmp_path
):
    hours_sql = "SELECT listener_id, list(hour(timestamp_id)) FROM stored_plays GROUP BY ALL HAVING count(*) >= 20"
    counts = {
        listener: np.bincount(hours, minlength=24)
        for listener, hours in fetch_sql_rows(medium_dir, hours_sql)
    }
    profiles = np.array([by_hour / by_hour.sum() for by_hour in counts.values()])

    rows = collect_sorted_rows(
        queries.listener_segments(spark, medium_dir, str(tmp_path))
    )

    assert [row[:3] for row in rows] == [
        (listener, n.sum(), n.argmax()) for listener, n in counts.items()
    ]
    *_, labels, distances = map(np.array, zip(*rows))
    centroids = np.array(
        [profiles[labels == segment].mean(axis=0) for segment in range(4)]
    )
    assert distances == pytest.approx(
        np.linalg.norm(profiles - centroids[labels], axis=1)
    )
    assert (distances**2).sum() <= 1.02 * min(
        kmeans_cost(profiles, seed) for seed in range(10)
    )
    saved_profiles = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "segment_profiles" / "v00000"))
    )
    assert np.array([profile for *_, profile in saved_profiles]) == pytest.approx(
        centroids
    )

    repartitioned_result = segments.segment_listeners(
        read_input(spark, medium_dir, "stored_plays").repartition(5)
    )
    assert [row[:4] for row in collect_sorted_rows(repartitioned_result.members)] == [
        row[:4] for row in rows
    ]


def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark):
    plays = [
        (days, START + day * DAY + 9 * HOUR, None, None)
        for days in (19, 20, 21)
        for day in range(days)
    ]
    assert collect_sorted_rows(
        segments.segment_listeners(make_plays_df(spark, plays)).members
    ) == [(20, 20, 9, 0, 0), (21, 21, 9, 0, 0)]


def held_out_accuracy(spark, data_dir, month=12):
    """Return how often an adjacent track in ``month`` outscores a random one, as (embeddings, same-artist baseline)."""
    train_df = read_input(spark, data_dir, "stored_plays").filter(
        f"month(timestamp_id) < {month}"
    )
    vectors = {
        track: np.array(vector)
        for track, _, vector in collect_sorted_rows(
            embeddings.compute_track_embeddings(train_df)
        )
    }
    artists = dict(
        fetch_sql_rows(
            data_dir,
            "SELECT track_id, min(artist_id) FROM stored_plays GROUP BY track_id",
        )
    )
    adjacent_tracks_sql = f"""
        SELECT track_id, lag(track_id) OVER w AS previous FROM stored_plays WHERE month(timestamp_id) = {month}
        WINDOW w AS (PARTITION BY listener_id ORDER BY timestamp_id)
        QUALIFY previous != track_id AND timestamp_id < lag(timestamp_id) OVER w + INTERVAL 30 MINUTE"""
    pairs = [
        pair
        for pair in fetch_sql_rows(data_dir, adjacent_tracks_sql)
        if all(track in vectors for track in pair)
    ]
    negative_samples = random.Random(0).sample(
        [second for _, second in pairs], len(pairs)
    )

    def accuracy(similarity):
        margins = [
            similarity(a, b) - similarity(a, negative)
            for (a, b), negative in zip(pairs, negative_samples)
        ]
        return (np.sign(margins).mean() + 1) / 2

    return accuracy(lambda a, b: vectors[a] @ vectors[b]), accuracy(
        lambda a, b: artists[a] == artists[b]
    )


def test_embeddings_rank_held_out_adjacent_tracks_above_random_tracks(
    spark, medium_dir
):
    assert held_out_accuracy(spark, medium_dir)[0] > 0.8


def test_embeddings_beat_same_artist_baseline_on_small_dataset(spark, small_dir):
    model_accuracy, baseline_accuracy = held_out_accuracy(spark, small_dir)
    assert model_accuracy > baseline_accuracy + 0.1


@pytest.mark.parametrize(
    ("backtest", "better"),
    [
        (artist_recommendation.backtest, max),
        (next_track.backtest, max),
        (activity.backtest_lapse, max),
        (activity.backtest_weekly_plays, min),
    ],
)
def test_models_beat_baselines_outside_tuning_period(
    spark, medium_dir, backtest, better
):
    # Model structures and weights were tuned on end-of-year scores, so evaluate on earlier months.
    score = backtest(
        read_input(spark, medium_dir, "stored_plays").filter("month(timestamp_id) < 10")
    ).score
    assert better(score.model, score.baseline) != score.baseline


def test_embeddings_beat_same_artist_baseline_outside_tuning_period(spark, medium_dir):
    model_accuracy, baseline_accuracy = held_out_accuracy(spark, medium_dir, month=9)
    assert model_accuracy > baseline_accuracy + 0.1


def test_embeddings_have_unit_norm_or_zero_norm_without_cooccurrences(spark):
    plays = make_plays_from_sequences(
        spark, ["abcacbab", "cbabca", "xyzxzyxy", "zyxyzx", "qq", [None, "r"]]
    )
    vectors = {
        track: np.array(vector)
        for track, _, vector in collect_sorted_rows(
            embeddings.compute_track_embeddings(plays, 4)
        )
    }

    assert {
        track: round(np.linalg.norm(vector), 5) for track, vector in vectors.items()
    } == {track: track not in "qr" for track in "abcqrxyz"}
    assert vectors["a"] @ vectors["b"] > vectors["a"] @ vectors["x"] + 0.2
