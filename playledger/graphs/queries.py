"""Artist graph queries over the input tables of a data directory."""

from pyspark.sql import DataFrame, SparkSession

from playledger.graphs import components, transitions
from playledger.graphs.communities import louvain
from playledger.graphs.pagerank import pagerank
from playledger.sources.inputs import read_input


def artist_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute artist-to-artist transition counts and probabilities."""
    return transitions.artist_transitions(read_input(spark, data_dir, "stored_plays"))


def artist_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each artist's centrality in the transition graph with 20 iterations of PageRank."""
    edges = transitions.transition_edges(read_input(spark, data_dir, "stored_plays"))
    return pagerank(edges).toDF("artist_id", "score")


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of artists who are played together, as a proxy for the genres that the data lacks."""
    edges = transitions.transition_edges(read_input(spark, data_dir, "stored_plays"))
    return louvain(edges).toDF("artist_id", "community_id", "community_size")


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of artists linked by shared track credits."""
    return components.collaboration_components(
        read_input(spark, data_dir, "play_pages")
    )
