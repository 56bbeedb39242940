"""Connected components, and artist collaboration networks built from shared track credits."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_distinct,
    explode,
    expr,
    monotonically_increasing_id,
    negative,
)

from playledger.graphs.edges import (
    symmetrize_edges,
    compose_labels,
    contract_edges,
    assign_group_ids,
)
from playledger.operators.lookup import join_dimension
from playledger.operators.ranking import first_per_key
from playledger.workspace import materialize, materialize_and_measure


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's minimum node as ``group_id`` and its size as ``group_size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node picks the member of its neighbourhood
    with the minimum hash as its parent, then merges into its grandparent. For any graph, each iteration is expected to
    remove a constant fraction of the nodes, so even long chains take O(log n) iterations, each smaller than the last.
    """
    levels = [nodes.selectExpr("node", "node AS label")]
    remaining_edges = symmetrize_edges(
        edges.select("source", "target").filter("source != target")
    )
    for iteration in count():
        remaining_edges, metrics = materialize_and_measure(
            remaining_edges.distinct(), "edges", edges=F.count("*")
        )
        if not metrics["edges"]:
            return assign_group_ids(compose_labels(levels))
        neighbourhoods = remaining_edges.selectExpr(
            "source AS node", "explode(array(source, target)) AS member"
        )
        parents = neighbourhoods.groupBy("node").agg(
            expr(f"min_by(member, xxhash64(member, {iteration})) AS label")
        )
        parents = materialize(parents, "choices")
        levels.append(materialize(compose_labels([parents, parents]), "labels"))
        remaining_edges = contract_edges(remaining_edges, levels[-1])


def collaboration_components(pages: DataFrame) -> DataFrame:
    """Return each credited artist's collaboration component, its size, and their number of direct collaborators."""
    credits = pages.select(explode("items.track.artists").alias("artists"))
    lineups = credits.selectExpr(
        "sort_array(array_distinct(array_compact(artists.id))) AS lineup"
    ).distinct()
    members = lineups.withColumn("lineup_id", monotonically_increasing_id()).selectExpr(
        "lineup_id",
        "array_size(lineup) AS size",
        "get(lineup, 0) AS first",
        "explode(lineup) AS node",
    )
    members = materialize(members, "lineup-members")

    # An edge from each member to the first connects a lineup without generating all pairs.
    edges = members.selectExpr("node AS source", "first AS target")
    components = connected_components(members.select("node").distinct(), edges)
    return components.join(_count_collaborators(members), "node").toDF(
        "artist_id", "component_id", "component_size", "collaborators"
    )


def _count_collaborators(members: DataFrame) -> DataFrame:
    """Count each node's distinct collaborators across its lineups.

    The node's largest lineup is counted from its size, which avoids a quadratic self-join on a very large lineup.
    Only its smaller lineups are expanded to find additional collaborators.
    """
    largest = first_per_key(members, ["node"], [negative("size"), "lineup_id"])
    largest = largest.selectExpr(
        "node", "lineup_id AS largest_id", "size AS largest_size"
    )
    smaller = join_dimension(members, largest, ["node"], "inner").filter(
        "lineup_id != largest_id"
    )
    extra_counts = (
        join_dimension(
            smaller,
            members.selectExpr("lineup_id", "node AS partner"),
            ["lineup_id"],
            "inner",
            skew_of=members,
        )
        .join(
            members.selectExpr("lineup_id AS largest_id", "node AS partner"),
            ["largest_id", "partner"],
            "left_anti",
        )
        .groupBy("node")
        .agg(count_distinct("partner").alias("added"))
    )
    return largest.join(extra_counts, "node", "left").selectExpr(
        "node", "largest_size - 1 + coalesce(added, 0)"
    )
