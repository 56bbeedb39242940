"""Merge-on-read upserts for append-only tables.

Parquet has no MERGE, and rewriting the full table for every micro-batch would be expensive. Instead, each batch appends
only its changed rows, tagged with the batch ID, and readers select the latest row per key. Reprocessing a batch appends
the same rows again, which does not affect the result.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, negative

from playledger.operators.ranking import first_per_key
from playledger.operators.sizing import repartition_for_sort
from playledger.operators.spans import DateSpan
from playledger.schemas import BIGINT, BOOLEAN, extend_schema
from playledger.sources.tables import Table, TableSpec

COMPACTION_INTERVAL = 50


class UpsertTable:
    """A merge-on-read table in ``location``, written by a single streaming query that uses ``checkpoint``."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: TableSpec,
        compact_every: int | None = None,
    ) -> None:
        self.spec = spec
        self.location = location
        self.compact_every = compact_every
        changelog_schema = extend_schema(spec.schema, batch_id=BIGINT, removed=BOOLEAN)
        self.changes = Table(spark, location, replace(spec, schema=changelog_schema))
        self.checkpoint = f"{self.changes.path}/_progress"

    def upsert(self, df: DataFrame, batch_id: int) -> int:
        """Upsert ``df`` by key, treating rows where ``removed`` is true as tombstones."""
        if (
            self.compact_every
            and batch_id
            and batch_id % self.compact_every == 0
            and self._is_worth_compacting()
        ):
            self.compact(batch_id)
        is_removed = col("removed") if "removed" in df.columns else lit(False)
        return self.changes.append(
            df.withColumns({"batch_id": lit(batch_id), "removed": is_removed})
        )

    def read(
        self, span: DateSpan | None = None, before_batch: int | None = None
    ) -> DataFrame:
        """Return the current snapshot, or the one preceding ``before_batch`` even if that batch has already run."""
        changes = self.changes.read(span)
        if before_batch is not None:
            changes = changes.filter(col("batch_id") < before_batch)
        # A batch updates a key at most once, so there are no hot keys and a pre-shuffle sort would drop few rows.
        latest_df = first_per_key(
            repartition_for_sort(changes, self.spec.key),
            self.spec.key,
            [negative("batch_id")],
        )
        return latest_df.filter("NOT removed").select(self.spec.schema.names)

    def compact(self, next_batch_id: int) -> None:
        """Compact all changes before ``next_batch_id`` into a new table version with one row per key."""
        snapshot_df = self.read(before_batch=next_batch_id)
        self.changes.replace(
            snapshot_df.withColumns(
                {"batch_id": lit(next_batch_id - 1), "removed": lit(False)}
            )
        )

    def _is_worth_compacting(self) -> bool:
        """Return whether compaction is worth a full rewrite.

        Date-partitioned tables grow without bound, so they need at least as many new changes as compacted rows.
        """
        if not self.spec.layout:
            return True
        changes = self.changes.read()
        is_new = col("batch_id") > changes.agg(F.min("batch_id")).scalar()
        return (
            changes.select(is_new.alias("is_new"))
            .selectExpr("count_if(is_new) >= count_if(NOT is_new)")
            .first()[0]
        )
