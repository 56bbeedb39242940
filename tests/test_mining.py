"""Test that pruning optimizations do not change mining results."""

import random
from datetime import datetime
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id

from playledger.mining import itemsets, queries_sql, related, similar
from playledger.sources.inputs import read_input
from playledger.sources.literals import literal_rows
from tests.builders import MINUTE, make_plays_df
from tests.compare import assert_matches_sql, collect_sorted_rows


def make_plays_from_artists(spark, artists_by_listener):
    return make_plays_df(
        spark,
        (
            (listener_id, datetime(2024, 1, 1) + play_index * MINUTE, "t", str(artist))
            for listener_id, artists in enumerate(artists_by_listener)
            for play_index, artist in enumerate(artists)
        ),
    )


@pytest.mark.parametrize("long_basket", [2, 17])
def test_splitting_long_baskets_preserves_exact_counts(spark, awkward_dir, long_basket):
    itemsets_df = itemsets.find_frequent_artist_sets(
        read_input(spark, awkward_dir, "stored_plays"), long_basket=long_basket
    )
    assert_matches_sql(itemsets_df, awkward_dir, queries_sql.FREQUENT_ARTIST_SETS_SQL)


@pytest.mark.parametrize(
    ("threshold", "min_artists"), [(Fraction(1, 2), 10), (Fraction(3, 10), 1)]
)
def test_similar_listeners_match_brute_force(spark, threshold, min_artists):
    rng = random.Random(0)
    artist_sets = [set(rng.sample(range(24), rng.randrange(1, 22))) for _ in range(90)]
    artist_sets += [set(range(10))] * 40 + [set(range(20)), set(range(21))]
    artist_sets += [set(range(1500)), set(range(500, 2000)), set(range(501, 2001))]
    expected = [
        (listener_a, listener_b, len(set_a & set_b))
        for (listener_a, set_a), (listener_b, set_b) in combinations(
            enumerate(artist_sets), 2
        )
        if min(len(set_a), len(set_b)) >= min_artists
        and len(set_a & set_b) >= threshold * len(set_a | set_b)
    ]

    similar_df = similar.find_similar_listeners(
        make_plays_from_artists(spark, artist_sets), threshold, min_artists
    )
    assert (
        collect_sorted_rows(similar_df, "listener_a", "listener_b", "shared_artists")
        == expected
    )


def test_pair_generation_for_long_basket_is_distributed_across_partitions(spark):
    basket_df = literal_rows(
        spark,
        [(1, 10, code) for code in range(1000)],
        "basket INT, blocks INT, code INT",
    )
    pairs_df = itemsets.generate_pairs_per_group(
        basket_df, ["basket"], "code", "a", "b"
    )

    partition_sizes = [
        count
        for _, count in collect_sorted_rows(
            pairs_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert (
        sum(partition_sizes)
        == pairs_df.distinct().filter("a < b").count()
        == 1000 * 999 // 2
    )
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


def test_prunes_candidates_when_listeners_play_only_popular_artists(spark, monkeypatch):
    rng = random.Random(0)
    original_candidates = similar._candidates
    candidate_dfs = []
    artist_sets = [set(rng.sample(range(40), 10)) for _ in range(1000)]
    monkeypatch.setattr(
        similar,
        "_candidates",
        lambda *args: candidate_dfs.append(original_candidates(*args))
        or candidate_dfs[0],
    )

    pair_count = similar.find_similar_listeners(
        make_plays_from_artists(spark, artist_sets)
    ).count()

    assert pair_count == sum(
        2 * len(set_a & set_b) >= len(set_a | set_b)
        for set_a, set_b in combinations(artist_sets, 2)
    )
    assert candidate_dfs[0].count() < 0.01 * 1000 * 999 / 2


def test_related_artists_excludes_listeners_with_more_than_fifty_artists(spark):
    plays_df = make_plays_from_artists(
        spark, [range(50), range(50), range(100, 151), range(100, 151)]
    )
    actual = collect_sorted_rows(
        related.find_related_artists(plays_df, limit=1),
        "artist_id",
        "shared_fans",
        "jaccard",
    )
    assert actual == sorted((str(artist), 2, 1.0) for artist in range(50))
