"""Helpers for starting streaming jobs and replaying stored tables as file streams."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from playledger.operators.sizing import estimate_size_bytes, choose_partition_count
from playledger.session import run_concurrently, session_settings
from playledger.sources import folders
from playledger.sources.responses import land_responses, stream_responses
from playledger.workspace import make_unique_path

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_SETTINGS = {
    # The arrival-time watermark in playledger.streaming.feed requires Spark to use the minimum watermark.
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    # No job here emits output when only the watermark advances; the next batch with data evicts the state.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class Arrivals:
    """A replay input: stored ``rows`` and the name of their arrival timestamp column."""

    rows: DataFrame
    time: str

    def land(self, df: DataFrame, path: str, partition_by: str) -> None:
        """Write ``df`` as partitioned files in this input's landing format."""
        df.write.parquet(path, partitionBy=partition_by)

    def stream(self, path: str) -> DataFrame:
        """Read the landed files as a stream."""
        return self.rows.sparkSession.readStream.schema(self.rows.schema).parquet(path)


class ResponseArrivals(Arrivals):
    """A replay input of raw API responses, landed as JSON Lines."""

    def land(self, df: DataFrame, path: str, partition_by: str) -> None:
        land_responses(df, path, partition_by)

    def stream(self, path: str) -> DataFrame:
        return stream_responses(self.rows.sparkSession, path)


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Pass each micro-batch of new or changed rows to ``batch_handler``, resuming from ``checkpoint``.

    The query processes all available data and stops, unless ``every`` sets a trigger interval. A batch may be
    reprocessed after a restart. State is kept off-heap in RocksDB unless the session configures another state store.
    """
    spark = stream.sparkSession
    trigger = (
        {"processingTime": f"{every.total_seconds()} seconds"}
        if every
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(batch_handler)
        .trigger(**trigger)
    )
    with session_settings(
        spark,
        {
            **_STREAM_SETTINGS,
            **(
                {}
                if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
                else _ROCKSDB_SETTINGS
            ),
        },
    ):
        return writer.start(checkpointLocation=checkpoint)


def replay(
    start_query: Callable[..., StreamingQuery], deliveries: int = 3, **inputs: Arrivals
) -> None:
    """Replay each input in arrival order, split into ``deliveries`` file batches of roughly equal size.

    After each delivery, the job is restarted with ``start_query(**streams)`` and runs until it has caught up. Each
    delivery is therefore one micro-batch, and all but the first are read after resuming from the checkpoint.
    """
    spark = next(iter(inputs.values())).rows.sparkSession
    replay_dir = make_unique_path(spark, "replay")
    # Allow more concurrent file writers than deliveries; otherwise each task sorts all its rows before writing.
    with session_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(deliveries + 1)}
    ):
        run_concurrently(
            spark,
            (
                partial(
                    _write_delivery_batches,
                    inputs[name],
                    deliveries,
                    f"{replay_dir}/waiting/{name}",
                )
                for name in inputs
            ),
        )
    streams = {
        name: arrivals.stream(f"{replay_dir}/landed/{name}/*")
        for name, arrivals in inputs.items()
    }
    # Adaptive query execution cannot coalesce stateful partitions, and each one costs a commit per batch.
    state_partitions = choose_partition_count(
        spark, sum(estimate_size_bytes(arrivals.rows) for arrivals in inputs.values())
    )
    for delivery_index in range(deliveries):
        for name in inputs:
            staging_path = f"{replay_dir}/waiting/{name}/delivery={delivery_index}"
            if folders.exists(spark, staging_path):
                folders.move(
                    spark, staging_path, f"{replay_dir}/landed/{name}/{delivery_index}"
                )
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(state_partitions)}
        ):
            query = start_query(**streams)
        query.awaitTermination()


def _write_delivery_batches(arrivals: Arrivals, deliveries: int, path: str) -> None:
    """Write the rows partitioned by delivery. Rows with the same arrival timestamp go to the same partition."""
    timestamped_df = arrivals.rows.withColumn("arrival", unix_micros(arrivals.time))
    probabilities = [i / deliveries for i in range(1, deliveries)]
    boundaries = (
        timestamped_df.approxQuantile("arrival", probabilities, 0.01)
        if probabilities
        else []
    )
    delivery_index = sum(
        ((col("arrival") > int(boundary)).cast("int") for boundary in boundaries),
        start=lit(0),
    )
    arrivals.land(
        timestamped_df.withColumn("delivery", delivery_index).drop("arrival"),
        path,
        "delivery",
    )
