"""Streaming jobs that incrementally maintain tables from the live feed.

Spark's state store handles deduplication and running aggregates; each micro-batch upserts only the changed rows.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    transform,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from playledger.functions.times import parse_played_at, add_duration, utc_date
from playledger.operators.merging import restrict_to_plays
from playledger.operators.ranking import top_per_key
from playledger.operators.sequences import chain_spans, session_slots
from playledger.operators.spans import DateSpan, compute_date_span
from playledger.rules import DEFAULT_RULES, SESSION_GAP, LoadRules
from playledger.schemas import (
    ARTIST_KEY,
    BIGINT,
    FEED_PLAY_KEY,
    INSTANT,
    INT,
    PAGE_KEY,
    TEXT,
    build_schema,
)
from playledger.sources.tables import DatePartitioning, TableSpec
from playledger.streaming.disorder import start_stateful
from playledger.streaming.feed import dedup_stream, dedup_events, is_on_time
from playledger.streaming.upserts import COMPACTION_INTERVAL, UpsertTable
from playledger.workspace import cached, materialize_and_measure, temporary_workspace

SESSIONS = TableSpec(
    "live_sessions",
    build_schema(
        listener_id=BIGINT, started_at=INSTANT, ended_at=INSTANT, plays=BIGINT
    ),
    ("listener_id", "started_at"),
    DatePartitioning("end_date", "ended_at"),
)
TRENDING = TableSpec(
    "trending_artists",
    build_schema(window_start=INSTANT, rank=INT, artist_id=TEXT, plays=BIGINT),
    ("window_start", "rank"),
    DatePartitioning("start_date", "window_start"),
)
TOTALS = TableSpec(
    "listener_totals",
    build_schema(
        listener_id=BIGINT,
        plays=BIGINT,
        first_played_at=INSTANT,
        last_played_at=INSTANT,
        last_track_id=TEXT,
    ),
    ("listener_id",),
)
CAPTURES = TableSpec(
    "play_captures",
    build_schema(
        listener_id=BIGINT,
        played_at=INSTANT,
        capturing_pages=BIGINT,
        first_captured_at=INSTANT,
    ),
    FEED_PLAY_KEY,
    DatePartitioning("play_date", "played_at"),
)


class LiveSessions:
    """Maintains ``live_sessions``, including open sessions. An out-of-order play can extend a session or merge two.

    Spark's session windows emit a session only once it has closed, so sessions are merged here instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        rules: LoadRules = DEFAULT_RULES,
        gap: timedelta = SESSION_GAP,
        compact_every: int = COMPACTION_INTERVAL,
    ) -> None:
        self.rules = rules
        self.gap = gap
        self.table = UpsertTable(spark, location, SESSIONS, compact_every)

    def start(self, feed: DataFrame, every: timedelta | None = None) -> StreamingQuery:
        """Start or resume the job."""
        return start_stateful(
            dedup_stream(feed, rules=self.rules), self.add_plays, self.table, every
        )

    def add_plays(self, new_plays: DataFrame, batch_id: int) -> None:
        """Merge plays not seen in earlier batches with any existing sessions within the session gap."""
        earliest_end_date = utc_date(add_duration("started_at", -self.gap))
        with temporary_workspace(new_plays.sparkSession):
            slots = session_slots(new_plays, "played_at", self.gap).drop("slot")
            slots, metrics = materialize_and_measure(
                slots,
                "session-slots",
                **DateSpan.totals(earliest_end_date, earliest_end_date)
            )
            existing_sessions = self.table.read(
                DateSpan(DateSpan.from_totals(metrics).first, date.max),
                before_batch=batch_id,
            )
            existing_sessions = existing_sessions.join(
                slots.select("listener_id").distinct(), "listener_id", "left_semi"
            )
            spans = slots.withColumn("is_held", lit(False)).unionByName(
                existing_sessions.withColumn("is_held", lit(True))
            )

            # A merged session keeps the key of its first span. Its other existing rows are marked as removed.
            session_window = Window.partitionBy("listener_id", "session_number")
            merged = chain_spans(spans, self.gap).withColumns(
                {
                    "ended_at": F.max("ended_at").over(session_window),
                    "plays": F.sum("plays").over(session_window),
                    "removed": col("started_at")
                    > F.min("started_at").over(session_window),
                    "unchanged": bool_and("is_held").over(session_window),
                }
            )
            self.table.upsert(
                merged.filter("IF(removed, is_held, NOT unchanged)"), batch_id
            )


class TrendingArtists:
    """Maintains ``trending_artists``: the most played artists per sliding window, including open windows."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        rules: LoadRules = DEFAULT_RULES,
        limit: int = 10,
        compact_every: int = COMPACTION_INTERVAL,
    ) -> None:
        self.rules = rules
        self.limit = limit
        self.table = UpsertTable(spark, location, TRENDING, compact_every)

    def start(
        self,
        feed: DataFrame,
        every: timedelta | None = None,
        length: str = "24 hours",
        slide: str = "6 hours",
    ) -> StreamingQuery:
        """Start or resume the job."""
        counts = (
            dedup_stream(
                feed.dropna(subset="artist_id"),
                (*FEED_PLAY_KEY, "artist_id"),
                self.rules,
            )
            .groupBy(window("played_at", length, slide), "artist_id")
            .agg(count("*").alias("plays"))
            .selectExpr("window.start AS window_start", "artist_id", "plays")
        )
        return start_stateful(counts, self.update_charts, self.table, every)

    def update_charts(self, changed_counts: DataFrame, batch_id: int) -> None:
        """Upsert the rankings for windows whose play counts changed.

        Counts only increase, so a window's new top N comes from its previous top N and the top N changed counts.
        """
        with cached(self._chart(changed_counts).drop("rank")) as top_changed_counts:
            previous_rankings = self.table.read(
                compute_date_span(top_changed_counts, "window_start"),
                before_batch=batch_id,
            )
            counts = (
                top_changed_counts.withColumn("has_risen", lit(True))
                .unionByName(
                    previous_rankings.drop("rank").withColumn("has_risen", lit(False))
                )
                .groupBy("window_start", "artist_id")
                .agg(
                    F.max("plays").alias("plays"),
                    bool_or("has_risen").alias("has_risen"),
                )
            )
            has_changed = bool_or("has_risen").over(Window.partitionBy("window_start"))
            self.table.upsert(
                self._chart(counts)
                .withColumn("has_changed", has_changed)
                .filter("has_changed"),
                batch_id,
            )

    def read(self, artists: DataFrame) -> DataFrame:
        """Return the rankings so far, joined with the current names from ``artists``."""
        rankings = self.table.read()
        return rankings.join(
            restrict_to_plays(artists, rankings, ARTIST_KEY), "artist_id", "left"
        ).selectExpr(
            "window_start", "rank", "artist_id", "name AS artist_name", "plays"
        )

    def _chart(self, counts: DataFrame) -> DataFrame:
        return top_per_key(
            counts, ["window_start"], [desc("plays"), "artist_id"], self.limit
        )


class ListenerTotals:
    """Maintains ``listener_totals``: each listener's play count, first and last play times, and last track."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        rules: LoadRules = DEFAULT_RULES,
        compact_every: int = COMPACTION_INTERVAL,
    ) -> None:
        self.rules = rules
        self.table = UpsertTable(spark, location, TOTALS, compact_every)

    def start(self, feed: DataFrame, every: timedelta | None = None) -> StreamingQuery:
        """Start or resume the job."""
        # Count deduplicated plays, but pick the last track from all on-time events to break ties by earliest arrival.
        on_time_events = feed.filter(is_on_time(self.rules)).selectExpr(
            "listener_id",
            "struct(played_at, -unix_micros(received_at) AS earliness, ~log_id AS seniority, track_id) AS delivery",
        )
        totals = (
            dedup_stream(feed, rules=self.rules)
            .selectExpr("listener_id", "current_timestamp() AS counted_at")
            .unionByName(on_time_events, allowMissingColumns=True)
            .groupBy("listener_id")
            .agg(
                count("counted_at").alias("plays"),
                F.max("counted_at").alias("changed_at"),
                F.min("delivery.played_at").alias("first_played_at"),
                F.max("delivery").alias("last"),
            )
            .selectExpr(
                "*",
                "last.played_at AS last_played_at",
                "last.track_id AS last_track_id",
            )
        )
        # In a stream, current_timestamp() is the batch timestamp, even on a retry, so duplicates alone write nothing.
        changed_totals = totals.filter("changed_at >= current_timestamp()")
        return start_stateful(changed_totals, self.table.upsert, self.table, every)


class PlayCaptures:
    """Maintains ``play_captures``: for each feed play, the number of pages that contained it within the lookback.

    An outer stream-stream join would emit an unmatched play only after the lookback has elapsed. Grouping the union of
    both streams by play emits a row immediately and updates it later, regardless of which side arrives first.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        rules: LoadRules = DEFAULT_RULES,
        compact_every: int = COMPACTION_INTERVAL,
    ) -> None:
        self.rules = rules
        self.table = UpsertTable(spark, location, CAPTURES, compact_every)

    def start(
        self, feed: DataFrame, pages: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the job. Pages must arrive in order of ``fetched_at``."""
        items = pages.select(
            *PAGE_KEY,
            explode(transform("items.played_at", parse_played_at)).alias("played_at")
        )
        captures = items.filter(
            col("fetched_at").between(
                items.played_at, add_duration("played_at", self.rules.lookback)
            )
        )
        plays = feed.filter(is_on_time(self.rules)).select(*FEED_PLAY_KEY)
        events = captures.unionByName(plays, allowMissingColumns=True)
        matches = (
            dedup_events(
                events,
                [feed.select("received_at"), pages.select("fetched_at")],
                self.rules,
            )
            .groupBy(*FEED_PLAY_KEY)
            .agg(
                count("fetched_at").alias("capturing_pages"),
                F.min("fetched_at").alias("first_captured_at"),
                bool_or(isnull("fetched_at")).alias("in_feed"),
            )
        )
        return start_stateful(
            matches.filter("in_feed"), self.table.upsert, self.table, every
        )
