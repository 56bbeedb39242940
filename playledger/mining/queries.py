"""Co-occurrence reports over the stored plays in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from playledger.mining import itemsets, related, similar
from playledger.sources.inputs import read_input


def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's top ten related artists by fan overlap."""
    return related.find_related_artists(read_input(spark, data_dir, "stored_plays"))


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs and triples of artists that listeners often play on the same day."""
    return itemsets.find_frequent_artist_sets(
        read_input(spark, data_dir, "stored_plays")
    )


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listener pairs whose artist sets have Jaccard similarity >= 0.5, without comparing every pair."""
    return similar.find_similar_listeners(read_input(spark, data_dir, "stored_plays"))
