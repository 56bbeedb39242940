"""Daily loads with table-backed run state: one load per logical date, run by any scheduler or as a backfill.

Before its first write, each attempt logs to ``load_plans`` the albums and artists it will insert and the insert
timestamp of its plays. A date's run record therefore counts the inserts of all its attempts, even interrupted ones.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr, negative

from playledger.functions.times import instant_literal, utc_date
from playledger.operators.conforming import add_insert_timestamp
from playledger.operators.ranking import first_per_key
from playledger.operators.screening import explode_accepted_items
from playledger.operators.spans import DateSpan
from playledger.plans.page_load import (
    LoadReport,
    load_prepared_pages,
    prepare_pages_for_load,
)
from playledger.rules import DEFAULT_RULES, LoadRules
from playledger.schemas import BIGINT, DATE, PAGE_KEY, TEXT, WALL_TIME, build_schema
from playledger.sources.literals import literal_rows
from playledger.sources.star import Star
from playledger.sources.tables import DatePartitioning, TableSpec
from playledger.workspace import cached, materialize, measure

_COUNT_COLUMNS = (
    "pages",
    "pages_rejected",
    "plays_inserted",
    "albums_inserted",
    "artists_inserted",
)

# A date gets an additional run record when it is reloaded for late-arriving pages.
LOAD_RUNS = TableSpec(
    "load_runs",
    build_schema(run_date=DATE, **dict.fromkeys(_COUNT_COLUMNS, BIGINT)),
    ("run_date", "pages"),
)
LOAD_PLANS = TableSpec(
    "load_plans",
    build_schema(
        run_date=DATE, date_time_inserted=WALL_TIME, album_id=TEXT, artist_id=TEXT
    ),
    key=(),
    layout=DatePartitioning("run_date", "run_date"),
)


def load_date(
    pages: DataFrame, star: Star, run_date: date, rules: LoadRules = DEFAULT_RULES
) -> LoadReport:
    """Load the pages fetched on a UTC date, record the run in ``load_runs``, and return this attempt's report."""
    with cached(
        prepare_pages_for_load(_filter_by_fetch_date(pages, run_date, run_date), rules)
    ) as prepared:
        return _attempt_load(prepared, star, run_date, rules)


def get_completed_runs(star: Star) -> DataFrame:
    """Return the latest run record for each completed date."""
    return first_per_key(
        star.table(LOAD_RUNS).read(), ["run_date"], [negative("pages")]
    )


def find_pending_dates(pages: DataFrame, star: Star) -> list[date]:
    """Return the UTC fetch dates with no ``load_runs`` record or with more pages than recorded, oldest first."""
    page_counts = (
        pages.select(*PAGE_KEY)
        .distinct()
        .groupBy(utc_date("fetched_at").alias("run_date"))
        .count()
    )
    pending = page_counts.join(get_completed_runs(star), "run_date", "left").filter(
        "count > coalesce(pages, 0)"
    )
    return sorted(row.run_date for row in pending.select("run_date").collect())


def catch_up(
    pages: DataFrame,
    star: Star,
    rules: LoadRules = DEFAULT_RULES,
    through: date = date.max,
    should_stop: Callable[[], bool] | None = None,
) -> DataFrame:
    """Load each pending date up to ``through`` in order, as :func:`load_date` does, and return all completed runs.

    The backlog is read and validated once, regardless of how many dates it spans. A completed date is reloaded if
    it has late-arriving pages.
    """
    if dates := [
        run_date for run_date in find_pending_dates(pages, star) if run_date <= through
    ]:
        dated_pages = _filter_by_fetch_date(pages, dates[0], dates[-1]).withColumn(
            "run_date", utc_date("fetched_at")
        )
        pending_pages = dated_pages.filter(
            col("run_date").cast("string").isin(*map(str, dates))
        )
        backlog = materialize(
            prepare_pages_for_load(pending_pages, rules), "backlog", "run_date"
        )
        for run_date in dates:
            _attempt_load(
                backlog.filter(f"run_date = DATE '{run_date}'"),
                star,
                run_date,
                rules,
                should_stop,
            )
    return get_completed_runs(star)


def _filter_by_fetch_date(pages: DataFrame, first: date, last: date) -> DataFrame:
    start = datetime.combine(first, time.min, timezone.utc)
    end = datetime.combine(last, time.max, timezone.utc)
    return pages.filter(
        col("fetched_at").between(instant_literal(start), instant_literal(end))
    )


def _attempt_load(
    prepared: DataFrame,
    star: Star,
    run_date: date,
    rules: LoadRules,
    should_stop: Callable[[], bool] | None = None,
) -> LoadReport:
    loaded_at = datetime.now(timezone.utc)
    plans = star.table(LOAD_PLANS)
    run_span = DateSpan(run_date, run_date)
    is_first = not plans.read(run_span).inputFiles()
    plan = add_insert_timestamp(star.spark.range(1, numPartitions=1), loaded_at, rules)
    for table in (star.albums, star.artists):
        dimension_keys = (
            explode_accepted_items(prepared).select(*table.spec.key).distinct()
        )
        plan = plan.unionByName(table.lacking(dimension_keys), allowMissingColumns=True)
    plans.append(plan.withColumn("run_date", expr(f"DATE '{run_date}'")))

    report = load_prepared_pages(prepared, star, rules, loaded_at, should_stop)
    play_span = DateSpan(run_date - timedelta(days=rules.lookback.days + 2), date.max)
    totals = (
        report
        if is_first
        else replace(
            report, **_count_planned_inserts(plans.read(run_span), star, play_span)
        )
    )
    run_record = [run_date, *(getattr(totals, column) for column in _COUNT_COLUMNS)]
    star.table(LOAD_RUNS).append_new(
        literal_rows(star.spark, [run_record], LOAD_RUNS.schema)
    )
    return report


def _count_planned_inserts(
    plans: DataFrame, star: Star, play_span: DateSpan
) -> dict[str, int]:
    album_count = count_distinct("album_id")
    artist_count = count_distinct("artist_id")
    dimension_counts = measure(
        plans, albums_inserted=album_count, artists_inserted=artist_count
    )
    counts_by_insert_time = (
        star.plays.read(play_span).groupBy("date_time_inserted").count()
    )
    matched_counts = counts_by_insert_time.join(
        plans, "date_time_inserted", "left_semi"
    )
    return dimension_counts | measure(
        matched_counts, plays_inserted=expr("coalesce(sum(count), 0)")
    )
