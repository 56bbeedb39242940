"""Dry-run queries that preview a load without writing to the star schema."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count,
    explode,
    expr,
    to_date,
    when,
)

from playledger.functions.times import instant_literal, to_local_time
from playledger.operators.items import (
    dedup_plays,
    dedup_pages,
    flatten_items,
    keep_recent,
    project_plays,
)
from playledger.operators.merging import (
    get_existing_keys,
    filter_by_date,
    filter_new_rows,
)
from playledger.operators.screening import ACCEPTED_STATUSES, classify_pages
from playledger.operators.spans import DateSpan
from playledger.rules import DEFAULT_RULES, LoadRules
from playledger.schemas import PAGE_KEY, PLAY_COLUMNS, PLAY_KEY
from playledger.workspace import materialize_and_measure


def find_new_recent_plays(
    pages: DataFrame,
    stored_plays: DataFrame,
    rules: LoadRules = DEFAULT_RULES,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the plays at or after ``as_of`` minus the lookback that are not in ``stored_plays``.

    ``as_of`` defaults to the latest fetch time. Items need a parseable timestamp; nothing else is validated.
    """
    reference_time = (
        instant_literal(as_of) if as_of else pages.agg(F.max("fetched_at")).scalar()
    )
    cutoff = to_local_time(reference_time, rules.utc_offset - rules.lookback)
    recent_items = keep_recent(
        flatten_items(pages, rules).dropna(subset="timestamp_id"), cutoff
    )
    recent_stored_plays = filter_by_date(
        stored_plays, lambda day: day >= to_date(cutoff)
    ).filter(col("timestamp_id") >= cutoff)
    return filter_new_rows(
        dedup_plays(project_plays(recent_items)), recent_stored_plays, PLAY_KEY
    ).select(*PLAY_COLUMNS)


def build_page_report(
    pages: DataFrame, stored_plays: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Report status, item counts and new plays per distinct page, attributing each play to its earliest fetch."""
    summaries = classify_pages(pages, rules).select(
        *PAGE_KEY,
        expr("coalesce(array_size(items), 0L) AS items_read"),
        expr("coalesce(array_size(kept), 0L) AS items_kept"),
        "status",
        when(col("status").isin(*ACCEPTED_STATUSES), col("kept.timestamp_id")).alias(
            "times"
        ),
    )
    date_aggs = DateSpan.totals(
        to_date(array_min("times")), to_date(array_max("times"))
    )
    summaries, totals = materialize_and_measure(
        dedup_pages(summaries), "page-summaries", **date_aggs
    )
    first_fetches = (
        summaries.select(*PAGE_KEY, explode("times").alias("timestamp_id"))
        .groupBy(*PLAY_KEY)
        .agg(F.min("fetched_at").alias("fetched_at"))
    )
    existing_keys = get_existing_keys(
        stored_plays, PLAY_KEY, DateSpan.from_totals(totals)
    )
    insert_counts = (
        filter_new_rows(first_fetches, existing_keys, PLAY_KEY)
        .groupBy(*PAGE_KEY)
        .agg(count("*").alias("inserted"))
    )
    return summaries.join(insert_counts, list(PAGE_KEY), "left").selectExpr(
        *PAGE_KEY,
        "items_read",
        "items_read - items_kept AS items_removed",
        "items_kept",
        "status",
        "coalesce(inserted, 0) AS plays_inserted",
    )
