"""Edge and label transformations shared by the graph algorithms.

An edge has a ``source`` and a ``target``; a label mapping assigns each ``node`` a ``label``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from playledger.operators.lookup import join_dimension
from playledger.workspace import materialize


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, using a single scan."""
    other_columns = [name for name in edges.columns if name not in ("source", "target")]
    endpoints_expr = "inline(array(struct(source, target), struct(target AS source, source AS target)))"
    return edges.selectExpr(endpoints_expr, *other_columns)


def merge_parallel_edges(edges: DataFrame) -> DataFrame:
    """Merge edges with the same ``source`` and ``target``, summing their ``weight``."""
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of every edge with their labels and drop the resulting self-loops."""
    other_columns = [name for name in edges.columns if name not in ("source", "target")]
    relabelled = edges
    for endpoint in ("source", "target"):
        endpoint_labels = labels.selectExpr(
            f"node AS {endpoint}", f"label AS {endpoint}_label"
        )
        relabelled = join_dimension(
            relabelled, endpoint_labels, [endpoint], "inner", skew_of=edges
        )
    return relabelled.selectExpr(
        "source_label AS source", "target_label AS target", *other_columns
    ).filter("source != target")


def compose_labels(levels: Sequence[DataFrame]) -> DataFrame:
    """Resolve each node of the first label mapping to its final label, stopping where a level has no match.

    Composition starts from the last, smallest level, so each level is joined only once.
    """
    resolved = levels[-1].select("node", "label")
    for level in reversed(levels[:-1]):
        joined = join_dimension(
            level.select("node", "label"), resolved.toDF("label", "final"), ["label"]
        )
        resolved = joined.selectExpr("node", "coalesce(final, label) AS label")
    return resolved


def assign_group_ids(labels: DataFrame) -> DataFrame:
    """Return each ``node`` with its label's minimum node as ``group_id`` and node count as ``group_size``."""
    labels = materialize(labels, "labels")
    groups = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return join_dimension(labels, groups, ["label"], "inner").select(
        "node", "group_id", "group_size"
    )
