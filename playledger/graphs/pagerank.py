"""Weighted PageRank implemented with joins and aggregations.

Dangling nodes (those without outgoing edges) distribute their score uniformly, which normally requires a global sum
between iterations. Here a virtual node holds that sum instead: every link to a dangling node also links to the
virtual node, which in turn links to every node. An iteration is then one join and one aggregation, and several
iterations run as a single job. The links are shuffled once; after that only the scores are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from playledger.operators.lookup import join_dimension, repeated_join
from playledger.workspace import materialize, materialize_and_measure

_VIRTUAL_NODE_ID = -1
_ITERATIONS_PER_JOB = 5


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute a ``score`` per ``node`` for a graph of ``source``, ``target`` and ``weight``. Scores sum to 1."""
    edges = materialize(edges, "edges")
    endpoints = edges.selectExpr(
        "inline(array(struct(source AS node, weight), struct(target AS node, NULL AS weight)))"
    )
    nodes, metrics = materialize_and_measure(
        endpoints.groupBy("node")
        .agg(F.sum("weight").alias("outgoing"))
        .withColumn("id", monotonically_increasing_id()),
        "nodes",
        nodes=count("*"),
        dead_ends=count_if(isnull("outgoing")),
    )
    uniform_prob = 1 / max(metrics["nodes"], 1)
    links = materialize(_build_transition_links(edges, nodes, uniform_prob), "links")

    base_score = when(
        col("id") == _VIRTUAL_NODE_ID, metrics["dead_ends"] * uniform_prob
    ).otherwise(uniform_prob)
    incoming_score = expr("sum(share * score) AS received")
    next_score = ((1 - damping) * base_score + damping * col("received")).alias("score")
    scores = (
        links.filter(col("id") == _VIRTUAL_NODE_ID)
        .selectExpr("to_id AS id")
        .withColumn("score", base_score)
    )
    with repeated_join(links, ["id"]) as join_links:
        for iteration in range(1, iterations + 1):
            contributions = join_links(scores).groupBy("to_id").agg(incoming_score)
            scores = contributions.toDF("id", "received").select("id", next_score)
            if iteration % _ITERATIONS_PER_JOB == 0 or iteration == iterations:
                scores = materialize(scores, "scores")
    return nodes.join(scores, "id").select("node", "score")


def _build_transition_links(
    edges: DataFrame, nodes: DataFrame, uniform_prob: float
) -> DataFrame:
    """Return the ``share`` of its score that each ``id`` passes to ``to_id``, including the virtual node's links."""
    sources = nodes.selectExpr("node AS source", "id", "outgoing")
    targets = nodes.selectExpr(
        "node AS target", "id AS to_id", "outgoing IS NULL AS to_dead_end"
    )
    indexed_edges = join_dimension(
        join_dimension(edges, sources, ["source"], "inner"),
        targets,
        ["target"],
        "inner",
        skew_of=edges,
    )
    to_id_expr = f"explode(IF(to_dead_end, array(to_id, {_VIRTUAL_NODE_ID}), array(to_id))) AS to_id"
    return (
        indexed_edges.selectExpr("id", to_id_expr, "weight / outgoing AS share")
        .union(targets.select(lit(_VIRTUAL_NODE_ID), "to_id", lit(uniform_prob)))
        .union(
            targets.agg(
                lit(_VIRTUAL_NODE_ID),
                lit(_VIRTUAL_NODE_ID),
                count_if("to_dead_end") * uniform_prob,
            )
        )
    )
