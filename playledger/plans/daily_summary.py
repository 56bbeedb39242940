"""A materialized summary of plays per date and artist, refreshed incrementally for the dates a load affects."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    to_date,
    unix_date,
)

from playledger.operators.merging import filter_by_date
from playledger.operators.spans import DateSpan
from playledger.schemas import BIGINT, DATE, TEXT, build_schema
from playledger.sources.tables import DatePartitioning, TableSpec
from playledger.streaming.upserts import UpsertTable

DAILY_SUMMARY = TableSpec(
    "daily_summary",
    build_schema(
        play_date=DATE,
        artist_id=TEXT,
        plays=BIGINT,
        listeners=BIGINT,
        refreshed_on=DATE,
    ),
    ("play_date", "artist_id"),
    DatePartitioning("play_date", "play_date"),
)


class DailySummary:
    """Maintains the ``daily_summary`` table at ``location``. Null artist ids form a single group.

    A refresh writes totals rather than increments, versioned by its load date. It is therefore idempotent: rerunning
    it, even after later refreshes, does not change what readers see.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.table = UpsertTable(spark, location, DAILY_SUMMARY)

    def build(self, plays: DataFrame, before: date | None = None) -> None:
        """Create the summary if it does not exist, from plays whose load date is null or earlier than ``before``."""
        if not self.table.changes.current_folder():
            loaded = plays.filter(
                coalesce(_load_date() < _date_literal(before), lit(True))
            )
            self.table.upsert(_summarize(loaded, refreshed_on=None), batch_id=0)

    def refresh(self, plays: DataFrame, load_date: date) -> int:
        """Recompute the play dates affected by the loads on ``load_date`` and return the number of dates refreshed."""
        new_plays = plays.filter(_load_date() == _date_literal(load_date))
        days = [
            day
            for (day,) in new_plays.select(unix_date(to_date("timestamp_id")))
            .distinct()
            .collect()
        ]
        if not days:
            return 0

        def is_affected(day: Column) -> Column:
            return unix_date(day).isin(days)

        loaded = filter_by_date(plays, is_affected).filter(
            coalesce(_load_date() <= _date_literal(load_date), lit(True))
        )
        span = DateSpan.from_totals({"first_day": min(days), "last_day": max(days)})
        batch_id = load_date.toordinal()
        # Include existing keys: an artist whose plays on a date were all erased gets a zero count, deleting the row.
        existing = filter_by_date(
            self.table.read(span, before_batch=batch_id), is_affected
        )
        existing = existing.selectExpr(
            "artist_id", "CAST(play_date AS TIMESTAMP_NTZ) AS timestamp_id"
        )
        totals = _summarize(
            loaded.unionByName(existing, allowMissingColumns=True), load_date
        )
        self.table.upsert(totals.withColumn("removed", col("plays") == 0), batch_id)
        return len(days)

    def read(self) -> DataFrame:
        """Return the current summary. ``refreshed_on`` is the load date that last refreshed each play date."""
        return self.table.read()


def get_latest_load_dates(plays: DataFrame, latest: int) -> list[date]:
    """Return the ``latest`` most recent load dates, oldest first."""
    dates = plays.select(_load_date().alias("day")).dropna().distinct()
    return sorted(day for (day,) in dates.orderBy(desc("day")).take(latest))


def _summarize(plays: DataFrame, refreshed_on: date | None) -> DataFrame:
    return plays.groupBy(to_date("timestamp_id").alias("play_date"), "artist_id").agg(
        count("listener_id").alias("plays"),
        count_distinct("listener_id").alias("listeners"),
        _date_literal(refreshed_on).alias("refreshed_on"),
    )


def _load_date() -> Column:
    return to_date("date_time_inserted")


def _date_literal(day: date | None) -> Column:
    return lit(day and day.isoformat()).cast("date")
