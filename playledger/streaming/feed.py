"""Late-event filtering and bounded-state deduplication for the live play feed.

An event is late if it arrives more than the lookback after its play time. Lateness depends only on the row's own
timestamps, so results are independent of micro-batch boundaries. The feed must arrive in ``received_at`` order, within
the rules' ``disorder`` tolerance.
"""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from playledger.functions.times import add_duration
from playledger.rules import DEFAULT_RULES, LoadRules
from playledger.schemas import FEED, FEED_PLAY_KEY


def stream_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the feed from Parquet files in a landing directory. The jobs also accept any stream with this schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(FEED).options(**options).parquet(path)


def is_on_time(rules: LoadRules = DEFAULT_RULES) -> Column:
    """Return whether an event arrived within the lookback (inclusive), or null if it has no play time."""
    return col("received_at") <= add_duration("played_at", rules.lookback)


def dedup_stream(
    feed: DataFrame,
    keys: Sequence[str] = FEED_PLAY_KEY,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Emit each distinct key once, in the batch of its first on-time event. ``keys`` must include ``played_at``."""
    return dedup_events(
        feed.filter(is_on_time(rules)).select(*keys),
        [feed.select("received_at")],
        rules,
    )


def dedup_events(
    events: DataFrame,
    arrival_streams: Sequence[DataFrame],
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Deduplicate ``events`` with a ``played_at`` watermark that lags arrival time by the lookback plus ``disorder``.

    A plain watermark tracks the latest play time, so one future-dated play would make Spark drop valid events. Each
    stream in ``arrival_streams`` has a single column of arrival times and contributes a watermark but no rows to the
    union. Spark uses the minimum watermark, so state is evicted only once no on-time event can still affect it.
    """
    delay = f"{(rules.lookback + rules.disorder).total_seconds()} seconds"
    watermarked = _dedup_within_arrow_batches(events).withWatermark("played_at", delay)
    for arrival_times in arrival_streams:
        watermark_only_df = (
            arrival_times.toDF("played_at")
            .dropna()
            .withWatermark("played_at", delay)
            .filter("played_at IS NULL")
        )
        watermarked = watermarked.unionByName(
            watermark_only_df, allowMissingColumns=True
        )
    return watermarked.distinct()


def _dedup_within_arrow_batches(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch.

    Streaming deduplication has no map-side aggregation, so a burst of duplicates would all be shuffled to one task.
    """

    def dedup_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(dedup_batches, df.schema)
