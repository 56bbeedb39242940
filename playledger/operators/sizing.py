"""Plan-based DataFrame size estimates for broadcast and partitioning decisions."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from playledger.session import session_settings

_STORED_BYTES_PER_PARTITION = 32 * 2**20

# Broadcast size limit for iterative joins, since every broadcast passes through the driver.
ITERATIVE_BROADCAST_BYTES = 256 * 2**10

# During a sort, rows take up to 20 times their Parquet size.
_STORED_BYTES_PER_SORT = 4 * 2**20

# Spark's default size estimate for a source without statistics.
_UNKNOWN_BYTES = 2**63 - 1


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the size estimate the optimizer uses to choose a join strategy. Does not trigger a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(rows) <= _get_broadcast_threshold(rows.sparkSession)


def limit_broadcast_threshold(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the broadcast threshold at ``ITERATIVE_BROADCAST_BYTES`` for an iterative computation."""
    threshold = min(_get_broadcast_threshold(spark), ITERATIVE_BROADCAST_BYTES)
    return session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution (AQE) coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(spark: SparkSession, stored_bytes: int) -> int:
    """Choose enough partitions for ``stored_bytes`` and to use every core, capped at :func:`get_shuffle_partitions`."""
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        stored_bytes // _STORED_BYTES_PER_PARTITION,
    )
    return min(target_partitions, get_shuffle_partitions(spark))


def repartition_for_sort(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition ``rows`` by ``keys``, scaling the partition count with data size to keep per-task sorts small.

    AQE cannot do this: it only coalesces partitions, based on their compressed size. Inputs that are small or of
    unknown size are returned unchanged.
    """
    # A join's size estimate is the product of its inputs, which is less informative than the total source size.
    num_partitions = (
        min(estimate_size_bytes(rows), _estimate_source_bytes(rows))
        // _STORED_BYTES_PER_SORT
    )
    if not num_partitions:
        return rows
    return rows.repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


def _estimate_source_bytes(rows: DataFrame) -> int:
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
