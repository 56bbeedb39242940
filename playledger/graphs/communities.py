"""Community detection with a synchronous variant of the Louvain method (Blondel et al., 2008).

Nodes move to the neighbouring community with the highest modularity gain until the gain is small. Each community is
then contracted into one node of a smaller graph, and the process repeats. Moves depend only on ids and integer
weights, so the result is deterministic.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from playledger.graphs.edges import (
    symmetrize_edges,
    compose_labels,
    contract_edges,
    merge_parallel_edges,
    assign_group_ids,
)
from playledger.operators.lookup import find_hot_keys, join_dimension, salted_join
from playledger.operators.sizing import limit_broadcast_threshold
from playledger.workspace import materialize, materialize_and_measure

logger = logging.getLogger(__name__)

# One node in five skips its move in each pass. Neighbours that always moved simultaneously could oscillate forever.
_SKIP_MOVE_ONE_IN = 5


def louvain(
    edges: DataFrame,
    tolerance: float = 0.02,
    max_levels: int = 10,
    max_passes: int = 20,
    resolution: float = 1.0,
) -> DataFrame:
    """Detect communities in a graph of ``source``, ``target`` and ``weight``, treating the edges as undirected.

    Returns each ``node`` with its community's minimum node as ``group_id`` and its size as ``group_size``. Passes and
    levels stop when the estimated modularity gain is below ``tolerance``, or with a warning at their limits. A
    ``resolution`` above 1 produces more and smaller communities (Reichardt and Bornholdt, 2006).
    """
    undirected = merge_parallel_edges(
        symmetrize_edges(edges.filter("source != target"))
    )
    edges, metrics = materialize_and_measure(
        undirected, "edges", volume=F.sum("weight")
    )
    degrees = edges.selectExpr("source AS node", "weight AS degree")
    levels = []
    while True:
        singletons = (
            degrees.groupBy("node")
            .agg(F.sum("degree").alias("degree"))
            .withColumn("label", col("node"))
        )
        labels, gain = _optimize_level(
            edges, singletons, metrics["volume"] or 1, tolerance, max_passes, resolution
        )
        levels.append(labels)
        if gain < tolerance or len(levels) == max_levels:
            if gain >= tolerance:
                logger.warning(
                    "communities were still merging at the limit of %d levels",
                    max_levels,
                )
            return assign_group_ids(compose_labels(levels))
        edges = materialize(
            merge_parallel_edges(contract_edges(edges, labels)), "edges"
        )
        degrees = labels.selectExpr("label AS node", "degree")


def _optimize_level(
    edges: DataFrame,
    labels: DataFrame,
    total_volume: int,
    tolerance: float,
    max_passes: int,
    resolution: float,
) -> tuple[DataFrame, float]:
    """Run local-moving passes on one level; return its final labels and the total estimated modularity gain."""
    hot_keys = find_hot_keys(edges, ["source"])
    gains = [0.0]
    for pass_index in range(max_passes):
        # Limit broadcasts, or every join in every pass would collect all the labels to the driver.
        with limit_broadcast_threshold(edges.sparkSession):
            next_labels = _move_nodes(
                edges, labels, total_volume, hot_keys, pass_index, resolution
            )
            labels, metrics = materialize_and_measure(
                next_labels, "communities", gain=F.round(F.sum("gain"), 9)
            )
        gains.append(metrics["gain"] or 0.0)
        # In a dense graph the gains start small and grow, so stop on a small gain only when it is no longer rising.
        if gains[-1] < tolerance and gains[-1] <= gains[-2]:
            break
    else:
        logger.warning("nodes were still moving at the limit of %d passes", max_passes)
    return labels, sum(gains)


def _move_nodes(
    edges: DataFrame,
    labels: DataFrame,
    total_volume: int,
    hot_keys: Mapping[int, int],
    pass_index: int,
    resolution: float,
) -> DataFrame:
    """Run one pass; return each node's next ``label`` and the modularity ``gain`` of its best move in isolation."""
    volumes = labels.groupBy("label").agg(F.sum("degree").alias("volume"))
    members = join_dimension(
        labels.select("node", "label", "degree"), volumes, ["label"], "inner"
    )
    candidates = (
        salted_join(
            edges,
            members.selectExpr("node AS target", "label", "volume"),
            ["target"],
            hot_keys,
        )
        .groupBy("source", "label", "volume")
        .agg(F.sum("weight").alias("weight"))
    )
    assignments = members.selectExpr(
        "node AS source", "degree", "label AS home", "volume - degree AS home_volume"
    )

    # In the first pass every community is a singleton, so moving only towards a higher (degree, id) prevents swaps.
    is_eligible = (
        "label != home"
        if pass_index
        else "volume > degree OR (volume = degree AND label > home)"
    )
    is_active = (
        f"pmod(xxhash64(source, {pass_index}), {_SKIP_MOVE_ONE_IN}) != 0"
        if pass_index
        else "true"
    )
    null_model_factor = f"{resolution}D * degree / {total_volume}"
    best_moves = (
        salted_join(candidates, assignments, ["source"], hot_keys)
        .groupBy("source", "degree", "home", "home_volume")
        .agg(
            expr(
                f"max(struct(weight - {null_model_factor} * volume AS pull, label)) FILTER (WHERE {is_eligible}) AS best"
            ),
            expr(
                f"sum(IF(label = home, weight, 0)) - {null_model_factor} * home_volume AS home_pull"
            ),
        )
    )
    return best_moves.selectExpr(
        "source AS node",
        "degree",
        f"IF(best.pull > home_pull AND {is_active}, best.label, home) AS label",
        f"2 * greatest(best.pull - home_pull, 0) / {total_volume} AS gain",
    )
