"""Append-only streaming jobs. The output table serves as state, and each batch reads only the dates it covers."""

import logging
from dataclasses import astuple, fields
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from playledger.functions.times import utc_date
from playledger.operators.ranking import first_per_key, top_per_key
from playledger.operators.spans import DateSpan, compute_date_span
from playledger.plans.page_load import LoadReport, load_responses, run_load
from playledger.rules import DEFAULT_RULES, LoadRules
from playledger.schemas import BIGINT, DATE, FEED_PLAY_KEY, INSTANT, TEXT, build_schema
from playledger.session import run_concurrently
from playledger.sources.literals import literal_rows
from playledger.sources.star import Star
from playledger.sources.tables import DatePartitioning, Table, TableSpec
from playledger.streaming.feed import is_on_time
from playledger.streaming.runner import start_foreach_batch
from playledger.workspace import cached, measure

logger = logging.getLogger(__name__)

_CYCLE_KEY = ("listener_id", "cycle_date")
_CYCLE_DATE_LAYOUT = DatePartitioning("cycle_date", "cycle_date")

FEED_PLAYS = TableSpec(
    "feed_plays",
    build_schema(
        listener_id=BIGINT,
        played_at=INSTANT,
        log_id=BIGINT,
        received_at=INSTANT,
        track_id=TEXT,
        artist_id=TEXT,
    ),
    FEED_PLAY_KEY,
    DatePartitioning("play_date", "played_at"),
)
FEED_BATCHES = TableSpec(
    "feed_batches",
    build_schema(
        batch_id=BIGINT, rows_read=BIGINT, rows_late=BIGINT, rows_untimed=BIGINT
    ),
    ("batch_id",),
)
RESPONSE_BATCHES = TableSpec(
    "answer_batches",
    build_schema(
        batch_id=BIGINT, **{field.name: BIGINT for field in fields(LoadReport)}
    ),
    ("batch_id",),
)
CAP_ALERTS = TableSpec(
    "cap_alerts",
    build_schema(listener_id=BIGINT, cycle_date=DATE, alerted_at=INSTANT),
    _CYCLE_KEY,
    _CYCLE_DATE_LAYOUT,
)
COUNTED_PLAYS = TableSpec(
    "counted_plays",
    build_schema(
        listener_id=BIGINT, cycle_date=DATE, played_at=INSTANT, received_at=INSTANT
    ),
    FEED_PLAY_KEY,
    _CYCLE_DATE_LAYOUT,
)


def ingest_stream(
    pages: DataFrame,
    star: Star,
    checkpoint: str,
    rules: LoadRules = DEFAULT_RULES,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Run the daily load on each micro-batch of landed pages. Reprocessing a batch is idempotent."""
    return start_foreach_batch(
        pages, lambda batch_df, _: run_load(batch_df, star, rules), checkpoint, every
    )


def ingest_responses(
    responses: DataFrame,
    star: Star,
    rules: LoadRules = DEFAULT_RULES,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Load raw API responses like :func:`ingest_stream`, parsing each response once.

    ``answer_batches`` stores the job's checkpoint and the report from each micro-batch's first completed load.
    """
    reports = star.table(RESPONSE_BATCHES)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        report = load_responses(batch_df, star, rules)
        reports.append_new(
            literal_rows(
                star.spark, [(batch_id, *astuple(report))], RESPONSE_BATCHES.schema
            )
        )

    return start_foreach_batch(
        responses, load_batch, f"{reports.path}/_progress", every
    )


class FeedPlays:
    """Maintains ``feed_plays`` with the first received event per play. ``feed_batches`` tracks dropped row counts."""

    def __init__(
        self, spark: SparkSession, location: str, rules: LoadRules = DEFAULT_RULES
    ) -> None:
        self.rules = rules
        self.plays = Table(spark, location, FEED_PLAYS)
        self.batches = Table(spark, location, FEED_BATCHES)

    def start(self, feed: DataFrame, every: timedelta | None = None) -> StreamingQuery:
        """Start or resume the job."""
        return start_foreach_batch(
            feed, self.add_batch, f"{self.plays.path}/_progress", every
        )

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the earliest event for each new play. ``dropDuplicates`` would keep an arbitrary event instead."""
        with cached(batch_df):
            self._add_cached_batch(batch_df, batch_id)

    def _add_cached_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        on_time = is_on_time(self.rules)
        play_date = when(on_time, utc_date("played_at"))
        metrics = measure(
            batch_df,
            read=count("*"),
            late=count_if(~on_time),
            untimed=count_if(isnull("played_at")),
            **DateSpan.totals(play_date, play_date),
        )
        earliest_events = first_per_key(
            batch_df.filter(on_time), FEED_PLAY_KEY, ["received_at", "log_id"]
        )
        metrics_row = [batch_id, metrics["read"], metrics["late"], metrics["untimed"]]
        appended_count, _ = run_concurrently(
            batch_df.sparkSession,
            [
                lambda: self.plays.append_new(
                    earliest_events, DateSpan.from_totals(metrics)
                ),
                lambda: self.batches.append_new(
                    literal_rows(
                        batch_df.sparkSession, [metrics_row], FEED_BATCHES.schema
                    )
                ),
            ],
        )
        logger.info(
            "batch %d: %d plays appended, %d rows dropped as late",
            batch_id,
            appended_count,
            metrics["late"],
        )

    def read(self) -> DataFrame:
        """Return the plays ingested so far."""
        return self.plays.read().select(FEED_PLAYS.schema.names)


class CapAlerts:
    """Maintains ``cap_alerts``: one row per listener and UTC date, written when the play count reaches the page cap.

    ``counted_plays`` stores only the plays that count towards the cap, so it holds about one page per listener and
    date regardless of play volume.
    """

    def __init__(
        self, spark: SparkSession, location: str, rules: LoadRules = DEFAULT_RULES
    ) -> None:
        self.rules = rules
        self.alerts = Table(spark, location, CAP_ALERTS)
        self.counted = Table(spark, location, COUNTED_PLAYS)

    def start(self, feed: DataFrame, every: timedelta | None = None) -> StreamingQuery:
        """Start or resume the job."""
        return start_foreach_batch(
            feed, self.add_batch, f"{self.alerts.path}/_progress", every
        )

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add the batch's plays to each listener's daily count and write an alert when a count reaches the cap."""
        on_time_events = batch_df.filter(is_on_time(self.rules)).withColumn(
            "cycle_date", utc_date("played_at")
        )
        span = compute_date_span(on_time_events, "cycle_date")
        plays = (
            self.counted.read(span)
            .withColumn("is_held", lit(True))
            .unionByName(
                on_time_events.selectExpr(
                    *COUNTED_PLAYS.schema.names, "false AS is_held"
                )
            )
            .groupBy(*_CYCLE_KEY, "played_at")
            .agg(
                F.min("received_at").alias("received_at"),
                bool_or("is_held").alias("is_held"),
            )
        )
        with cached(
            top_per_key(plays, _CYCLE_KEY, ["received_at", "played_at"], self.rules.cap)
        ) as earliest_plays:
            alerts_df = earliest_plays.filter(
                col("rank") == self.rules.cap
            ).withColumnRenamed("received_at", "alerted_at")
            alert_count = self.alerts.append_new(alerts_df, span)
            self.counted.append(earliest_plays.filter("NOT is_held"))
        if alert_count:
            logger.warning(
                "batch %d: %d listeners have filled a page and need an extra fetch",
                batch_id,
                alert_count,
            )

    def read(self) -> DataFrame:
        """Return the alerts written so far."""
        return self.alerts.read()
