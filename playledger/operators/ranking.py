"""Skew-tolerant operators for per-key deduplication, top-N selection and row numbering.

The deduplication and top-N operators reduce each input partition to its local candidates before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first full row in ascending ``order_by`` order.

    Uses an aggregate rather than a window because Catalyst would push a downstream anti join below a window,
    and that join would then shuffle every row of a hot key to one task.
    """
    columns = df.columns
    values = struct(*(name for name in columns if name not in keys))
    first_rows = df.groupBy(*keys).agg(
        min_by(values, struct(*order_by)).alias("winner")
    )
    return first_rows.select(*keys, "winner.*").select(columns)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, numbered from 1 in the column ``rank``.

    Spark applies the limit before the shuffle up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(col(rank) <= limit)


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    output_col: str = "number",
) -> DataFrame:
    """Number the rows of each key from 1 without shuffling an entire key to one task. Scans ``df`` twice.

    Rows are ordered by ``block`` and then by ``order_by``. They are numbered within their block and offset by the row
    count of the preceding blocks, so a window partition holds either one block's rows or one row per block.
    """
    with_block = df.withColumn("_block", block)
    size = col("_size")
    offsets = (
        with_block.groupBy(*keys, "_block")
        .agg(count("*").alias("_size"))
        .withColumn(
            "_offset",
            F.sum(size).over(Window.partitionBy(*keys).orderBy("_block")) - size,
        )
    )
    row_number = col("_offset") + F.row_number().over(
        Window.partitionBy(*keys, "_block").orderBy(*order_by)
    )
    return with_block.join(offsets, [*keys, "_block"]).select(
        *df.columns, row_number.alias(output_col)
    )
