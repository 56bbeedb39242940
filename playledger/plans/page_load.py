"""Daily load: append new albums, artists and plays from fetched pages to the star schema.

The play, album and artist rows of every page are validated before the first write. Dimensions are written before
plays, so readers never see a loaded play without its album and artist. Writes are idempotent because they insert
only new keys, so an interrupted load can be completed by rerunning it.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from playledger import schemas
from playledger.operators import checks, items
from playledger.operators.conforming import is_inserted_by_load, add_insert_timestamp
from playledger.operators.screening import (
    ACCEPTED_STATUSES,
    REJECTED_STATUSES,
    explode_accepted_items,
    classify_pages,
)
from playledger.operators.spans import DateSpan
from playledger.rules import DEFAULT_RULES, LoadRules
from playledger.schemas import PAGE_KEY
from playledger.session import run_concurrently
from playledger.sources.responses import decode_pages
from playledger.sources.star import Star
from playledger.sources.tables import Table, TableSpec
from playledger.workspace import cached, materialize, measure, temporary_workspace

logger = logging.getLogger(__name__)

REJECTED_PAGES = TableSpec(
    "rejected_pages",
    schemas.extend_schema(schemas.PAGES, reason=schemas.TEXT),
    PAGE_KEY,
)
SATURATED_PAGES = TableSpec(
    "saturated_pages",
    schemas.build_schema(
        listener_id=schemas.BIGINT, fetched_at=schemas.INSTANT, items_kept=schemas.INT
    ),
    PAGE_KEY,
)
CORRUPT_RESPONSES = TableSpec(
    "corrupt_responses",
    schemas.extend_schema(schemas.RESPONSES, reason=schemas.TEXT),
    PAGE_KEY,
)


class LoadStopped(Exception):
    """Raised when a load stops on request before writing plays."""


@dataclass(frozen=True)
class LoadReport:
    """Metrics for a single load. Duplicate deliveries of a page are counted once.

    ``items_removed`` counts items older than the lookback window; ``pages_empty`` counts pages with no items left.
    """

    pages: int
    pages_rejected: int
    pages_saturated: int
    plays_inserted: int
    albums_inserted: int
    artists_inserted: int
    pages_empty: int
    items_removed: int


@dataclass(frozen=True)
class _PageTotals:
    pages: int
    rejected: int
    saturated: int
    empty: int
    removed: int
    play_dates: DateSpan


def run_load(
    pages: DataFrame,
    star: Star,
    rules: LoadRules = DEFAULT_RULES,
    loaded_at: datetime | None = None,
    should_stop: Callable[[], bool] | None = None,
) -> LoadReport:
    """Load pages into the star schema.

    Each page is filtered against its own ``fetched_at``, so the result does not depend on when the load runs.
    Rejected pages are quarantined in ``rejected_pages`` with a reason, and pages at the item limit are recorded in
    ``saturated_pages``. Raises :class:`LoadStopped` if ``should_stop`` returns true after the dimensions are written.
    """
    with cached(prepare_pages_for_load(pages, rules)) as prepared_pages:
        return load_prepared_pages(prepared_pages, star, rules, loaded_at, should_stop)


def load_and_reconcile(
    pages: DataFrame, star: Star, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Load pages as in :func:`run_load` and return a reconciliation of page and item counts per listener.

    Each item read is counted as removed (stale), rejected with its page, known (stored or duplicate), or inserted.
    """
    loaded_at = datetime.now(timezone.utc)
    is_rejected = col("status").isin(*REJECTED_STATUSES)
    with cached(prepare_pages_for_load(pages, rules)) as prepared_pages:
        load_prepared_pages(prepared_pages, star, rules, loaded_at)
        source_counts = (
            prepared_pages.select(*PAGE_KEY, "status", "items_read", "items_kept")
            .distinct()
            .groupBy("listener_id")
            .agg(
                count("*").alias("pages"),
                count_if(is_rejected).alias("pages_rejected"),
                expr("count_if(status = 'empty') AS pages_empty"),
                expr("sum(items_read) AS items_read"),
                expr("sum(items_read - items_kept) AS items_removed"),
                F.sum(when(is_rejected, col("items_kept")).otherwise(0)).alias(
                    "items_rejected"
                ),
            )
        )
        play_aggs = count_if(is_inserted_by_load(loaded_at, rules)).alias(
            "plays_inserted"
        ), count("*").alias("plays_after")
        report = source_counts.join(
            star.plays.read().groupBy("listener_id").agg(*play_aggs),
            "listener_id",
            "left",
        ).fillna(0)
        items_known = expr(
            "items_read - items_removed - items_rejected - plays_inserted AS items_known"
        )
        return materialize(
            report.select(
                *source_counts.columns, items_known, "plays_inserted", "plays_after"
            ),
            "load-account",
        )


def load_responses(
    responses: DataFrame,
    star: Star,
    rules: LoadRules = DEFAULT_RULES,
    loaded_at: datetime | None = None,
) -> LoadReport:
    """Load raw responses as in :func:`run_load`, quarantining non-page response bodies in ``corrupt_responses``."""
    is_page = col("outcome") == "page"
    decoded = decode_pages(responses).withColumn("body", when(~is_page, col("body")))
    with temporary_workspace(responses.sparkSession):
        # Materialize because Spark's cache misses on the decoding plan, so each later step would reparse every response.
        prepared_responses = materialize(
            prepare_pages_for_load(decoded, rules), "screened-answers"
        )
        corrupt_responses = prepared_responses.filter(~is_page).selectExpr(
            *PAGE_KEY, "body", "outcome AS reason"
        )
        if quarantined_count := star.table(CORRUPT_RESPONSES).append_new(
            items.dedup_pages(corrupt_responses)
        ):
            logger.warning(
                "%d answers were no pages; see the table %s",
                quarantined_count,
                CORRUPT_RESPONSES.name,
            )
        return load_prepared_pages(
            prepared_responses.filter(is_page), star, rules, loaded_at
        )


def load_albums(
    pages: DataFrame, albums: Table, rules: LoadRules = DEFAULT_RULES
) -> int:
    """Run only the album step of :func:`run_load` and return the number of albums inserted."""
    candidates = items.project_albums(
        explode_accepted_items(classify_pages(pages, rules))
    )
    return _load_dimension(
        items.dedup_albums(candidates), albums, checks.validate_albums
    )


def load_artists(
    pages: DataFrame, artists: Table, rules: LoadRules = DEFAULT_RULES
) -> int:
    """Run only the artist step of :func:`run_load` and return the number of artists inserted."""
    candidates = items.project_artists(
        explode_accepted_items(classify_pages(pages, rules))
    )
    return _load_dimension(
        items.dedup_artists(candidates), artists, checks.validate_artists
    )


def prepare_pages_for_load(pages: DataFrame, rules: LoadRules) -> DataFrame:
    """Classify pages and add item counts, retaining ``kept`` only if accepted and ``items`` only if rejected."""
    status = col("status")
    return classify_pages(pages, rules).withColumns(
        {
            "items_read": expr("coalesce(array_size(items), 0)"),
            "items_kept": expr("coalesce(array_size(kept), 0)"),
            "kept": when(status.isin(*ACCEPTED_STATUSES), col("kept")),
            "items": when(status.isin(*REJECTED_STATUSES), col("items")),
        }
    )


def load_prepared_pages(
    prepared_pages: DataFrame,
    star: Star,
    rules: LoadRules,
    loaded_at: datetime | None = None,
    should_stop: Callable[[], bool] | None = None,
) -> LoadReport:
    """Load the output of :func:`prepare_pages_for_load` into the star schema. The input is read several times."""
    totals = _compute_page_totals(prepared_pages)
    accepted_items = explode_accepted_items(prepared_pages)
    albums_inserted, artists_inserted, *_ = run_concurrently(
        star.spark,
        [
            lambda: star.albums.append_new(
                items.dedup_albums(items.project_albums(accepted_items))
            ),
            lambda: star.artists.append_new(
                items.dedup_artists(items.project_artists(accepted_items))
            ),
            lambda: _quarantine_rejected_pages(prepared_pages, star, totals.rejected),
            lambda: _report_saturated_pages(prepared_pages, star, totals.saturated),
        ],
    )
    if should_stop and should_stop():
        raise LoadStopped(
            "stopped after the dimensions; run the load again to insert its plays"
        )
    plays = add_insert_timestamp(
        items.dedup_plays(items.project_plays(accepted_items)), loaded_at, rules
    )
    plays_inserted = star.plays.append_new(plays, totals.play_dates)
    insert_counts = plays_inserted, albums_inserted, artists_inserted
    report = LoadReport(
        totals.pages,
        totals.rejected,
        totals.saturated,
        *insert_counts,
        totals.empty,
        totals.removed,
    )
    logger.info("%s", report)
    return report


def _load_dimension(
    candidates: DataFrame, table: Table, validate: Callable[[DataFrame], DataFrame]
) -> int:
    candidates = materialize(candidates, f"candidate-{table.spec.name}")
    checks.require_passing(validate(candidates))
    return table.append_new(candidates)


def _compute_page_totals(prepared_pages: DataFrame) -> _PageTotals:
    """Count the pages by status. As the load's first action, this validates every page before anything is written."""
    pages = prepared_pages.selectExpr(
        *PAGE_KEY,
        "status",
        "items_read - items_kept AS removed",
        "to_date(array_min(kept.timestamp_id)) AS oldest",
        "to_date(array_max(kept.timestamp_id)) AS newest",
    ).distinct()
    totals = measure(
        pages,
        pages=count("*"),
        rejected=count_if(col("status").isin(*REJECTED_STATUSES)),
        saturated=count_if(col("status") == "saturated"),
        empty=count_if(col("status") == "empty"),
        removed=expr("coalesce(sum(removed), 0)"),
        **DateSpan.totals(pages.oldest, pages.newest),
    )
    counts = (
        totals[name] for name in ("pages", "rejected", "saturated", "empty", "removed")
    )
    return _PageTotals(*counts, DateSpan.from_totals(totals))


def _quarantine_rejected_pages(
    prepared_pages: DataFrame, star: Star, rejected_count: int
) -> None:
    if rejected_count:
        rejected_pages = prepared_pages.filter(col("status").isin(*REJECTED_STATUSES))
        quarantine_rows = rejected_pages.selectExpr(
            *PAGE_KEY, "items", "status AS reason"
        )
        star.table(REJECTED_PAGES).append_new(items.dedup_pages(quarantine_rows))
        logger.warning(
            "%d pages were rejected; see the table %s",
            rejected_count,
            REJECTED_PAGES.name,
        )


def _report_saturated_pages(
    prepared_pages: DataFrame, star: Star, saturated_count: int
) -> None:
    if saturated_count:
        saturated_pages = prepared_pages.filter("status = 'saturated'").select(
            *PAGE_KEY, "items_kept"
        )
        star.table(SATURATED_PAGES).append_new(saturated_pages.distinct())
        logger.warning(
            "%d pages were full, so plays may be lost; see the table %s",
            saturated_count,
            SATURATED_PAGES.name,
        )
