"""Delete listener data in response to erasure requests.

Each affected table is rewritten as a new version without those rows, so an interrupted run loses no other data and a
rerun completes the erasure. The library only deletes directories it wrote in the same run. Versions from earlier runs
still contain the erased rows, so they are reported for their owner to delete.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, lit

from playledger.operators.lookup import join_dimension
from playledger.plans.page_load import (
    CORRUPT_RESPONSES,
    REJECTED_PAGES,
    SATURATED_PAGES,
)
from playledger.plans.staged_load import QUARANTINED_PLAYS
from playledger.session import run_concurrently
from playledger.sources.star import Star
from playledger.sources.tables import Table
from playledger.workspace import materialize, materialize_and_measure

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErasureResult:
    """Before and after row counts per table and listener, and the ``superseded`` directories still to be deleted."""

    counts: DataFrame
    superseded: list[str]


def erase(tables: Sequence[Table], listeners: DataFrame) -> ErasureResult:
    """Delete all rows whose ``listener_id`` is in ``listeners``. Tables with no matching rows are not rewritten."""
    requests = materialize(
        listeners.selectExpr("listener_id", "true AS erased").distinct(),
        "erasure-requests",
    )
    counts = run_concurrently(
        listeners.sparkSession,
        [partial(_erase_from, table, requests) for table in tables],
    )
    superseded = [folder for table in tables for folder in table.drop_own_superseded()]
    if superseded:
        logger.warning(
            "the erasure is complete only once these old versions are removed: %s",
            ", ".join(superseded),
        )
    return ErasureResult(reduce(DataFrame.union, counts), superseded)


def get_listener_tables(star: Star) -> list[Table]:
    """Return the fact table of a Parquet star schema and the quarantine and audit tables written by its loads."""
    return [
        star.plays,
        *map(
            star.table,
            (REJECTED_PAGES, SATURATED_PAGES, CORRUPT_RESPONSES, QUARANTINED_PLAYS),
        ),
    ]


def _erase_from(table: Table, requests: DataFrame) -> DataFrame:
    def count_by_listener(output_col: str) -> DataFrame:
        return table.read().groupBy("listener_id").agg(count("*").alias(output_col))

    counts_before = (
        count_by_listener("rows_before")
        .join(requests, "listener_id", "left")
        .fillna(False, ["erased"])
    )
    counts_before, totals = materialize_and_measure(
        counts_before, "rows-before", listeners=count_if("erased")
    )
    if totals["listeners"]:
        table.replace(
            join_dimension(table.read(), requests, ["listener_id"], "left_anti")
        )
    report = counts_before.join(
        count_by_listener("rows_after"), "listener_id", "left"
    ).fillna(0, ["rows_after"])
    name = lit(table.spec.name).alias("table_name")
    return materialize(
        report.select(name, "listener_id", "erased", "rows_before", "rows_after"),
        "erasure-counts",
    )
