"""Monitoring for rows dropped by the watermark in stateful streams.

Spark drops rows that arrive after their state was evicted and reports them only in its progress metrics. Jobs started
here log those counts and write them to the ``disordered_rows`` table. Dropped rows may be duplicates or lost plays; to
recover the latter, reprocess the feed into a new location with a larger ``disorder`` tolerance.
"""

import logging
import threading
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playledger.schemas import BIGINT, TEXT, build_schema
from playledger.sources.literals import literal_rows
from playledger.sources.tables import Table, TableSpec
from playledger.streaming.runner import start_foreach_batch
from playledger.streaming.upserts import UpsertTable

logger = logging.getLogger(__name__)

DISORDERED_ROWS = TableSpec(
    "disordered_rows",
    build_schema(table_name=TEXT, batch_id=BIGINT, rows_dropped=BIGINT),
    ("table_name", "batch_id"),
)
_POLL_INTERVAL_SECONDS = 5


class MonitoredQuery(StreamingQuery):
    """A streaming query that records dropped row counts before each batch, while awaited, and on termination."""

    def __init__(self, query: StreamingQuery, target: UpsertTable) -> None:
        super().__init__(query._jsq)
        self._name = target.spec.name
        self._account = Table(target.changes.spark, target.location, DISORDERED_ROWS)
        self._recorded: set[int] = set()
        self._lock = threading.Lock()

    def awaitTermination(self, timeout: int | None = None) -> bool | None:
        while True:
            try:
                terminated = super().awaitTermination(timeout or _POLL_INTERVAL_SECONDS)
            finally:
                self.record_drops()
            if terminated or timeout:
                return terminated if timeout else None

    def stop(self) -> None:
        super().stop()
        self.record_drops()

    def record_drops(self) -> None:
        """Log and store nonzero dropped row counts for completed batches that have not been recorded yet."""
        with self._lock:
            for progress in self.recentProgress:
                batch_id = progress["batchId"]
                dropped_count = sum(
                    state["numRowsDroppedByWatermark"]
                    for state in progress["stateOperators"]
                )
                if dropped_count and batch_id not in self._recorded:
                    logger.warning(
                        "batch %d of %s dropped %d rows as out of order",
                        batch_id,
                        self._name,
                        dropped_count,
                    )
                    metrics_df = literal_rows(
                        self._account.spark,
                        [(self._name, batch_id, dropped_count)],
                        DISORDERED_ROWS.schema,
                    )
                    self._account.append_new(metrics_df)
                    self._recorded.add(batch_id)


def start_stateful(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    target: UpsertTable,
    every: timedelta | None = None,
) -> MonitoredQuery:
    """Start a watermarked stream that updates ``target`` via :func:`start_foreach_batch`, monitoring dropped rows."""
    started_queries: list[MonitoredQuery] = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for query in started_queries:
            query.record_drops()
        batch_handler(batch_df, batch_id)

    started_queries.append(
        MonitoredQuery(
            start_foreach_batch(stream, process_batch, target.checkpoint, every), target
        )
    )
    return started_queries[0]
