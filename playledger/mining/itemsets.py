"""Frequent itemset mining (Apriori) for pairs and triples of artists that a listener plays on the same day.

A basket is the set of artists played by one listener on one date. Only frequent artists are paired, and triples are
built only from frequent pairs.

Baskets from shared accounts are far too large for one task to generate their pairs. Their artists are
hash-partitioned into blocks, and each pair of blocks is processed independently.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    sort_array,
)

from playledger.operators.lookup import join_dimension
from playledger.operators.sizing import get_shuffle_partitions
from playledger.schemas import ARTIST_KEY
from playledger.workspace import materialize

_BASKET_KEY = ["listener_id", "play_date"]


def find_frequent_artist_sets(
    plays: DataFrame,
    min_baskets: int = 10,
    min_support: Fraction = Fraction(1, 10_000),
    long_basket: int = 200,
) -> DataFrame:
    """Return the frequent artist pairs and triples with their lift.

    An itemset must appear in at least ``min_baskets`` baskets and at least a ``min_support`` fraction of all baskets.
    """
    basket_items = (
        plays.selectExpr(
            "listener_id", "to_date(timestamp_id) AS play_date", "artist_id"
        )
        .dropna()
        .distinct()
    )
    basket_items = materialize(basket_items, "basket-members")
    basket_sizes = basket_items.groupBy(*_BASKET_KEY).agg(count("*").alias("size"))
    large_baskets = basket_sizes.filter(col("size") > long_basket).withColumn(
        "blocks", ceil(col("size") / long_basket)
    )
    total_baskets = basket_sizes.count()
    min_count = max(min_baskets, math.ceil(total_baskets * min_support))

    frequent_artists = (
        basket_items.groupBy("artist_id")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_count)
    )
    # Rarer artists get higher codes. Itemsets are only extended with lower codes, which limits popular artists' fan-out.
    frequent_artists = frequent_artists.orderBy(desc("baskets")).withColumn(
        "code", monotonically_increasing_id()
    )
    frequent_artists = materialize(frequent_artists, "frequent-artists")
    encoded_items = join_dimension(
        basket_items, frequent_artists.drop("baskets"), ARTIST_KEY, "inner"
    )
    encoded_items = join_dimension(
        encoded_items,
        materialize(large_baskets, "long-baskets"),
        _BASKET_KEY,
        skew_of=basket_items,
    )
    encoded_items = materialize(
        encoded_items.selectExpr(*_BASKET_KEY, "coalesce(blocks, 1) AS blocks", "code"),
        "coded-members",
    )

    def count_frequent_itemsets(
        occurrences: DataFrame, item_columns: Sequence[str]
    ) -> DataFrame:
        counts = occurrences.groupBy(*item_columns).agg(count("*").alias("baskets"))
        return materialize(counts.filter(col("baskets") >= min_count), "frequent-sets")

    basket_pairs = generate_pairs_per_group(
        encoded_items, _BASKET_KEY, "code", "b", "c"
    )
    pairs = count_frequent_itemsets(basket_pairs, ["b", "c"])
    # A candidate triple is an artist plus two more popular artists in the basket that each form a frequent pair with it.
    frequent_basket_pairs = join_dimension(basket_pairs, pairs, ["b", "c"], "left_semi")
    triples = count_frequent_itemsets(
        generate_pairs_per_group(
            frequent_basket_pairs, [*_BASKET_KEY, "c"], "b", "a", "b"
        ),
        ["a", "b", "c"],
    )
    return _decode_and_add_lift(pairs, frequent_artists, total_baskets).union(
        _decode_and_add_lift(triples, frequent_artists, total_baskets)
    )


def generate_pairs_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    lower_column: str,
    higher_column: str,
) -> DataFrame:
    """Generate all pairs of ``value_column`` values within each group, as ``lower_column`` and ``higher_column``.

    Values are hash-partitioned into the number of blocks given by the ``blocks`` column, and each task processes one
    pair of blocks at a time.
    """
    replicated = df.selectExpr(
        *group_keys,
        "blocks",
        f"{value_column} AS _code",
        f"pmod(xxhash64({value_column}), blocks) AS _block",
        "explode(sequence(0, blocks - 1)) AS _partner",
    ).withColumns(
        {
            "_first": least("_block", "_partner"),
            "_second": greatest("_block", "_partner"),
        }
    )
    block_pair_key = [*group_keys, "blocks", "_first", "_second"]
    # Set the partition count explicitly, or AQE would coalesce these small partitions before they explode into pairs.
    block_pairs = (
        replicated.repartition(get_shuffle_partitions(df.sparkSession), *block_pair_key)
        .groupBy(*block_pair_key)
        .agg(
            expr("collect_list(IF(_block = _first, _code, NULL)) AS _ones"),
            expr("collect_list(IF(_block = _first, NULL, _code)) AS _others"),
        )
    )
    return (
        block_pairs.selectExpr("*", "posexplode(_ones) AS (_place, _one)")
        .selectExpr(
            *group_keys,
            "blocks",
            "_one",
            "explode(IF(_first = _second, slice(_ones, 1, _place), _others)) AS _two",
        )
        .selectExpr(
            *group_keys,
            "blocks",
            f"least(_one, _two) AS {lower_column}",
            f"greatest(_one, _two) AS {higher_column}",
        )
    )


def _decode_and_add_lift(
    itemsets: DataFrame, frequent_artists: DataFrame, total_baskets: int
) -> DataFrame:
    """Decode each counted itemset into sorted artist ids and add its lift."""
    item_columns = [name for name in itemsets.columns if name != "baskets"]
    decoded = itemsets
    for column in item_columns:
        artists = frequent_artists.selectExpr(
            f"code AS {column}",
            f"artist_id AS id_{column}",
            f"baskets AS baskets_{column}",
        )
        decoded = join_dimension(decoded, artists, [column], "inner", skew_of=itemsets)
    expected_support = reduce(
        mul, (col(f"baskets_{column}") / total_baskets for column in item_columns)
    )
    return decoded.select(
        sort_array(array(*(f"id_{column}" for column in item_columns))).alias(
            "artist_ids"
        ),
        "baskets",
        (col("baskets") / total_baskets / expected_support).alias("lift"),
    )
