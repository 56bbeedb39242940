"""Fact-to-dimension joins that handle data skew by salting hot keys."""

import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence, when, xxhash64

from playledger.operators.frequent import find_frequent_values
from playledger.operators.sizing import fits_broadcast, get_shuffle_partitions
from playledger.workspace import cached

# Keys below this share are left to adaptive query execution. This caps the hot key list at 20,000 hashes.
_MIN_HOT_KEY_SHARE = 1e-4

# Salted keys are hash-partitioned, so salt buckets nearly as large as a partition would be distributed unevenly.
# The salt count per key is capped at the larger of _SUFFICIENT_SALTS and the number of partitions.
_SALTS_PER_PARTITION = 128
_SUFFICIENT_SALTS = 1024

JoinType = Literal["left", "inner", "left_semi", "left_anti"]


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: JoinType = "left",
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Compute ``facts.join(dimension, keys, how)`` without sending all the rows of a hot key to one task.

    A dimension within the session's broadcast threshold is joined directly, without shuffling the facts. Otherwise,
    a single-pass sketch finds the hot keys for a :func:`salted_join`. If the facts are expensive to compute, pass a
    cheaper DataFrame with the same hot keys, such as their source table, as ``skew_of`` to scan instead.
    """
    hot = (
        []
        if fits_broadcast(dimension)
        else find_hot_keys(facts if skew_of is None else skew_of, keys)
    )
    return salted_join(facts, dimension, keys, hot, how)


def find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Find the keys, including the null key, that would each fill at least half a shuffle partition.

    Returns a mapping from key hash to salt count, which grows with the key's share of the rows. Facts within the
    broadcast threshold cannot overload a task and are not scanned.
    """
    if fits_broadcast(facts):
        return {}
    partitions = get_shuffle_partitions(facts.sparkSession)
    frequent = find_frequent_values(
        facts, xxhash64(*keys), max(0.5 / partitions, _MIN_HOT_KEY_SHARE)
    )
    salt_counts = {
        row.value: _SALTS_PER_PARTITION * partitions * row.estimate / row.total
        for row in frequent.collect()
    }
    return {
        key: min(2 ** math.ceil(math.log2(n)), max(partitions, _SUFFICIENT_SALTS))
        for key, n in salt_counts.items()
    }


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    hot: Mapping[int, int],
    how: JoinType = "inner",
) -> DataFrame:
    """Join facts to a dimension, salting each hot key with the number of salts given in ``hot``.

    Only the dimension rows for hot keys are replicated, once per salt. ``hot`` affects partitioning, never the result.
    """
    if not hot:
        return facts.join(dimension, list(keys), how)
    return (
        _salt_facts(facts, keys, hot)
        .join(_replicate_dimension(dimension, keys, hot), [*keys, "_salt"], how)
        .drop("_salt")
    )


@contextmanager
def repeated_join(
    facts: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins ``facts`` to a dimension, for repeated use in iterative jobs.

    The facts are salted, shuffled and sorted once, then cached until the context exits, so each join shuffles only
    its dimension. Facts within the broadcast threshold skip this preparation.
    """
    if fits_broadcast(facts):
        yield lambda dimension: facts.join(dimension, list(keys))
        return
    hot = find_hot_keys(facts, keys)
    salted, on = (
        (_salt_facts(facts, keys, hot), [*keys, "_salt"])
        if hot
        else (facts, list(keys))
    )
    with cached(
        salted.repartition(
            get_shuffle_partitions(facts.sparkSession), *on
        ).sortWithinPartitions(*on)
    ) as cached_df:
        # The planner only sees a cache's partitioning once it is materialised.
        cached_df.count()
        yield lambda dimension: cached_df.join(
            _replicate_dimension(dimension, keys, hot) if hot else dimension, on
        ).drop("_salt")


def _get_salt_count(keys: Sequence[str], hot: Mapping[int, int]) -> Column:
    num_salts = lit(1)
    for count in sorted(set(hot.values())):
        num_salts = when(
            xxhash64(*keys).isin([key for key in hot if hot[key] == count]), count
        ).otherwise(num_salts)
    return num_salts


def _salt_facts(
    facts: DataFrame, keys: Sequence[str], hot: Mapping[int, int]
) -> DataFrame:
    num_salts = _get_salt_count(keys, hot)
    # A row recomputed after executor loss must get the same salt, and floating-point sums are not deterministic.
    hash_columns = [
        name
        for name, data_type in facts.dtypes
        if not re.search("float|double|map<|variant", data_type)
    ]
    return facts.withColumn(
        "_salt",
        when(num_salts > 1, pmod(F.hash(*hash_columns), num_salts)).otherwise(0),
    )


def _replicate_dimension(
    dimension: DataFrame, keys: Sequence[str], hot: Mapping[int, int]
) -> DataFrame:
    return dimension.withColumn(
        "_salt", explode(sequence(lit(0), _get_salt_count(keys, hot) - 1))
    )
