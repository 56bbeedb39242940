"""Single-pass, bounded-memory detection of a column's most frequent values (heavy hitters)."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

# A frequent-items sketch tracking m items has a count error below 3.5 / m of all rows. Spark caps m at one million.
_ERROR_FACTOR = 3.5
_MAX_TRACKED_VALUES = 1_000_000

# Per-partition sketches are first merged in this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 512


def find_frequent_values(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return the non-null values found in at least ``min_share`` of the rows, as ``value``, ``estimate`` and ``total``.

    Regardless of input order, every value that reaches ``min_share`` is returned, none below ``min_share / 2`` is,
    and each estimate is off by at most ``min_share / 4`` of the total. The result therefore has at most
    ``2 / min_share`` rows. ``total`` is exact.
    """
    max_error = min_share / 4
    sketch_size = math.ceil(_ERROR_FACTOR / max_error)
    if sketch_size > _MAX_TRACKED_VALUES:
        raise ValueError(
            f"a share of {min_share} needs a sketch of more than {_MAX_TRACKED_VALUES} items"
        )
    values = df.select(value.alias("value")).dropna()
    sketches = (
        values.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(value, {sketch_size}) AS sketch"),
            count("*").alias("total"),
        )
        # Group by a constant, because a global aggregation would also run on empty input and fail.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
            F.sum("total").alias("total"),
        )
    )
    items = sketches.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))", "total"
    )
    frequent = items.filter(col("count") >= col("total") * (min_share - max_error))
    return frequent.selectExpr("item AS value", "count AS estimate", "total")
