"""The artist transition graph, built from consecutive plays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from playledger.operators.lookup import join_dimension
from playledger.operators.sequences import consecutive_plays
from playledger.workspace import materialize


def artist_transition_events(plays: DataFrame) -> DataFrame:
    """Return one row per in-session transition of a ``listener_id`` from artist ``source`` to another, ``target``."""
    transitions = consecutive_plays(plays, "artist_id").filter("previous != artist_id")
    return transitions.selectExpr(
        "listener_id", "previous AS source", "artist_id AS target"
    )


def transition_edges(plays: DataFrame) -> DataFrame:
    """Count :func:`artist_transition_events` per directed ``source`` and ``target`` edge as its ``weight``."""
    return (
        artist_transition_events(plays)
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def artist_transitions(plays: DataFrame) -> DataFrame:
    """Return the transition count, distinct listener count and transition probability per ordered artist pair."""
    pairs = artist_transition_events(plays).groupBy("source", "target")
    pairs = pairs.agg(
        count("*").alias("transitions"),
        count_distinct("listener_id").alias("listeners"),
    )
    pairs = materialize(pairs, "transitions")
    outgoing_totals = pairs.groupBy("source").agg(F.sum("transitions").alias("leaving"))
    return join_dimension(pairs, outgoing_totals, ["source"], "inner").selectExpr(
        "source AS from_artist_id",
        "target AS to_artist_id",
        "transitions",
        "listeners",
        "transitions / leaving AS probability",
    )
