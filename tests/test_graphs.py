"""Test graph algorithms against single-machine reference implementations and graphs with known results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from playledger.graphs import queries, queries_sql
from playledger.graphs.communities import louvain
from playledger.graphs.components import collaboration_components, connected_components
from playledger.graphs.pagerank import pagerank
from playledger.sources.literals import literal_rows
from tests.builders import FETCHED_AT, make_artist_credit, item, make_pages_df
from tests.compare import collect_sorted_rows, fetch_sql_rows

EDGES_SCHEMA = "source STRING, target STRING, weight BIGINT"


def modularity(edges, labels):
    total_weight = sum(weight for *_, weight in edges)
    volumes = Counter()
    for source, target, weight in edges:
        volumes[labels[source]] += weight
        volumes[labels[target]] += weight
    internal_weight = sum(
        weight for source, target, weight in edges if labels[source] == labels[target]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def sequential_louvain(edges):
    adjacency = defaultdict(Counter)
    degrees = Counter()
    for source, target, weight in edges:
        for node, neighbour in ((source, target), (target, source)):
            degrees[node] += weight
            adjacency[node][neighbour] += weight * (node != neighbour)
    labels = {node: node for node in degrees}
    volumes = dict(degrees)
    total_degree = sum(degrees.values())
    moved = True
    while moved:
        moved = False
        for node, current_label in labels.items():
            volumes[current_label] -= degrees[node]
            weight_by_label = Counter({current_label: 0})
            for neighbour, weight in adjacency[node].items():
                weight_by_label[labels[neighbour]] += weight
            best_label = max(
                weight_by_label,
                key=lambda label: weight_by_label[label] * total_degree
                - volumes[label] * degrees[node],
            )
            labels[node], moved = best_label, moved or best_label != current_label
            volumes[best_label] += degrees[node]
    if len(set(labels.values())) == len(labels):
        return labels
    coarse_labels = sequential_louvain(
        [(labels[source], labels[target], weight) for source, target, weight in edges]
    )
    return {node: coarse_labels[label] for node, label in labels.items()}


@pytest.mark.usefixtures("without_broadcasts")
def test_pagerank_redistributes_dangling_node_scores_uniformly(spark):
    weights = np.array(
        [[0, 3, 1, 0, 0], [1, 0, 0, 2, 0], [0] * 5, [0] * 5, [5, 0, 1, 0, 0]]
    )
    edges = [
        (str(source), str(target), int(weights[source, target]))
        for source, target in np.argwhere(weights)
    ]
    transition_matrix = np.where(weights.any(axis=1, keepdims=True), weights, 1.0)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.full(5, 1 / 5)
    for _ in range(7):
        expected = 0.15 / 5 + 0.85 * expected @ transition_matrix

    scores = collect_sorted_rows(
        pagerank(literal_rows(spark, edges, EDGES_SCHEMA), iterations=7)
    )
    assert [score for _, score in scores] == pytest.approx(expected, rel=1e-12)


def test_connected_components_handles_long_chains_hubs_and_isolated_nodes(spark):
    nodes = [f"n{number:04}" for number in random.Random(0).sample(range(9999), 700)]
    chain = nodes[:500]
    star = nodes[500:697]
    isolated_nodes = nodes[697:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        (isolated_nodes[0], isolated_nodes[0]),
    ]

    components_df = connected_components(
        literal_rows(spark, [[node] for node in nodes], "node STRING"),
        literal_rows(spark, [(*edge, 1) for edge in edges], EDGES_SCHEMA),
    )
    expected_groups = [chain, star, *([node] for node in isolated_nodes)]
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(group), len(group)) for group in expected_groups for node in group
    )


def test_counts_distinct_collaborators_on_track_with_many_artists(spark):
    artist_lists = [
        [f"c{number}" for number in range(20_000)],
        ["c0", "c1", "solo", None, "c0"],
        ["loner"],
        [],
    ]
    items = [
        item(
            None,
            artists=[make_artist_credit(artist_id, "Ava") for artist_id in artist_ids],
        )
        for artist_ids in artist_lists
    ]

    stats_by_artist = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            collaboration_components(make_pages_df(spark, (1, FETCHED_AT, items)))
        )
    }

    assert len(stats_by_artist) == 20_002
    assert [
        stats_by_artist[artist_id] for artist_id in ("c1", "c2", "solo", "loner")
    ] == [
        ("c0", 20_001, 20_000),
        ("c0", 20_001, 19_999),
        ("c0", 20_001, 2),
        ("loner", 1, 0),
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_louvain_recovers_planted_cliques(spark):
    cliques = [
        [f"{letter}{number:03}" for number in range(size)]
        for letter, size in zip("abcd", (120, 120, 110, 2))
    ]
    edges = [(*pair, 1) for clique in cliques for pair in combinations(clique, 2)] + [
        ("a007", "b007", 1)
    ]

    actual = collect_sorted_rows(louvain(literal_rows(spark, edges, EDGES_SCHEMA)))
    assert actual == [
        (node, clique[0], len(clique)) for clique in cliques for node in clique
    ]


@pytest.mark.parametrize("folder", ["tiny_dir", "medium_dir", "awkward_dir"])
def test_modularity_is_close_to_sequential_louvain(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    edges = [
        row[:3] for row in fetch_sql_rows(data_dir, queries_sql.ARTIST_TRANSITIONS_SQL)
    ]
    reference_labels = sequential_louvain(edges)

    actual_labels = dict(
        collect_sorted_rows(
            queries.artist_communities(spark, data_dir), "artist_id", "community_id"
        )
    )
    assert actual_labels.keys() == reference_labels.keys()
    assert (
        modularity(edges, actual_labels) >= modularity(edges, reference_labels) - 0.05
    )


def test_louvain_warns_when_pass_or_level_limit_is_reached(spark, caplog):
    chain_df = literal_rows(
        spark, [(str(node), str(node + 1), 1) for node in range(30)], EDGES_SCHEMA
    )
    louvain(chain_df, max_levels=1, max_passes=1)
    assert "limit of 1 passes" in caplog.text and "limit of 1 levels" in caplog.text


def test_communities_do_not_depend_on_row_order_or_partitioning(spark):
    rng = random.Random(1)
    edges = [
        (str(rng.randrange(40)), str(rng.randrange(40)), rng.randrange(1, 3))
        for _ in range(120)
    ]
    assert collect_sorted_rows(
        louvain(literal_rows(spark, edges, EDGES_SCHEMA).coalesce(1))
    ) == collect_sorted_rows(
        louvain(literal_rows(spark, edges[::-1], EDGES_SCHEMA).repartition(7))
    )
