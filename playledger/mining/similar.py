"""Set similarity join of listeners by the artists they play, using prefix filtering (Xiao et al., 2008).

When each listener's artists are sorted by ascending popularity, two similar listeners must have overlapping prefixes.
Listeners are therefore joined only on their rarest artists, and very popular artists generate no candidates. The
exception is listeners who play only popular artists, so the join also prunes pairs with a 128-bit bitmap filter
(Sandes et al., 2020). Candidates are then verified, and there are no false negatives.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from playledger.operators.lookup import join_dimension
from playledger.operators.ranking import add_row_numbers
from playledger.schemas import ARTIST_KEY
from playledger.workspace import materialize

# Lists longer than this (a listener's artists or an artist's listeners) are split across several tasks.
_LONG_LIST_THRESHOLD = 1000

_BITMAP_COLUMNS = ("odd_bits", "even_bits")


def find_similar_listeners(
    plays: DataFrame, min_jaccard: Fraction = Fraction(1, 2), min_artists: int = 10
) -> DataFrame:
    """Return listener pairs with at least ``min_artists`` artists each and Jaccard similarity >= ``min_jaccard``.

    Identical artist sets are deduplicated before comparison. Each distinct set is identified by ``taste``, the
    smallest id among its listeners.
    """
    listener_artists = materialize(
        plays.select("listener_id", "artist_id").dropna().distinct(), "listener-artists"
    )
    fingerprint = ["size", "hash_1", "hash_2"]
    listeners = listener_artists.groupBy("listener_id").agg(
        count("*").alias("size"),
        expr("bit_xor(xxhash64(1, artist_id)) AS hash_1"),
        expr("bit_xor(xxhash64(2, artist_id)) AS hash_2"),
        # Each artist flips one bit, so the bitmaps' Hamming distance is a lower bound on the symmetric difference size.
        expr(
            "bit_xor(shiftleft(xxhash64(artist_id) & 1, hash(artist_id))) AS odd_bits"
        ),
        expr(
            "bit_xor(shiftleft(~xxhash64(artist_id) & 1, hash(artist_id))) AS even_bits"
        ),
    )
    listeners = listeners.filter(col("size") >= min_artists)
    distinct_sets = listeners.groupBy(*fingerprint).agg(
        F.min("listener_id").alias("taste"), count("*").alias("holders")
    )
    listener_sets = materialize(
        join_dimension(listeners, distinct_sets, fingerprint, "inner"), "tastes"
    )

    distinct_sets = listener_sets.filter("listener_id = taste")
    signatures = distinct_sets.select("listener_id", "taste", "size", *_BITMAP_COLUMNS)
    sets = join_dimension(listener_artists, signatures, ["listener_id"], "inner").drop(
        "listener_id"
    )
    similar_sets = _find_similar_sets(sets, min_jaccard).unionByName(
        distinct_sets.filter("holders > 1").selectExpr(
            "taste AS a", "taste AS b", "size AS shared", "1D AS jaccard"
        )
    )

    pairs = materialize(similar_sets, "similar-tastes")
    for side in ("a", "b"):
        side_listeners = listener_sets.selectExpr(
            f"taste AS {side}", f"listener_id AS listener_{side}"
        )
        pairs = join_dimension(side_listeners, pairs, [side], "inner")
    return pairs.filter("a != b OR listener_a < listener_b").selectExpr(
        "least(listener_a, listener_b) AS listener_a",
        "greatest(listener_a, listener_b) AS listener_b",
        "shared AS shared_artists",
        "jaccard",
    )


def _find_similar_sets(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return similar pairs of distinct sets ``a`` and ``b``, with their ``shared`` artist count and ``jaccard``."""
    candidates = materialize(_candidates(sets, min_jaccard), "candidate-pairs")
    artists_of_a = join_dimension(
        candidates, sets.selectExpr("taste AS a", "artist_id"), ["a"], "inner"
    )
    return (
        artists_of_a.join(
            sets.selectExpr("taste AS b", "artist_id"), ["b", "artist_id"], "left_semi"
        )
        .groupBy("a", "b", "sizes", "needed")
        .agg(count("*").alias("shared"))
        .filter("shared >= needed")
        .selectExpr("a", "b", "shared", "shared / (sizes - shared) AS jaccard")
    )


def _candidates(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return candidate pairs of a smaller set ``a`` and a larger set ``b`` that may reach the ``needed`` overlap.

    If two sorted lists share n artists, the first two matches are followed by at least n - 2 artists in both lists.
    """

    def build_ceil_expr(fraction: Fraction, size_expr: str) -> str:
        return f"(({size_expr}) * {fraction.numerator} + {fraction.denominator - 1}) DIV {fraction.denominator}"

    artist_frequencies = sets.groupBy("artist_id").agg(count("*").alias("audience"))
    sets_with_frequency = materialize(
        join_dimension(sets, artist_frequencies, ARTIST_KEY, "inner"), "rated-artists"
    )
    # The hash breaks ties between equally frequent artists, so even a long run of ties is split into blocks.
    sort_key = expr("audience * 256 + pmod(hash(artist_id), 256)")
    block = when(col("size") > _LONG_LIST_THRESHOLD, sort_key).otherwise(0)
    ranked = add_row_numbers(
        sets_with_frequency, ["taste"], block, [sort_key, "artist_id"]
    )
    prefixes = ranked.selectExpr(
        "taste",
        "size",
        *_BITMAP_COLUMNS,
        "artist_id",
        "size - number + 2 AS reach",
        f"audience DIV {_LONG_LIST_THRESHOLD} + 1 AS splits",
    ).filter(f"reach >= {build_ceil_expr(min_jaccard, 'size')}")
    prefixes = materialize(prefixes, "prefixes")

    def build_side_columns(side: str, salt_expr: str) -> list[str]:
        aliased_columns = (
            f"{column} AS {column}_{side}"
            for column in ("size", "reach", *_BITMAP_COLUMNS)
        )
        return [
            "artist_id",
            f"{salt_expr} AS split",
            f"taste AS {side}",
            *aliased_columns,
        ]

    overlap_ratio = min_jaccard / (1 + min_jaccard)
    smaller = prefixes.filter(f"reach >= {build_ceil_expr(overlap_ratio, '2 * size')}")
    larger = prefixes.selectExpr(
        *build_side_columns("b", "pmod(xxhash64(taste), splits)")
    )
    return (
        smaller.selectExpr(*build_side_columns("a", "explode(sequence(0, splits - 1))"))
        .join(larger, ["artist_id", "split"])
        .selectExpr(
            "*",
            "size_a + size_b AS sizes",
            f"{build_ceil_expr(overlap_ratio, 'size_a + size_b')} AS needed",
        )
        .filter(
            "(size_a < size_b OR (size_a = size_b AND a < b)) AND least(size_a, reach_a, reach_b) >= needed"
        )
        .filter(
            "bit_count(odd_bits_a ^ odd_bits_b) + bit_count(even_bits_a ^ even_bits_b) <= sizes - 2 * needed"
        )
        .groupBy("a", "b", "sizes", "needed")
        .agg(count("*").alias("met"))
        .filter("met >= least(needed, 2)")
        .drop("met")
    )
