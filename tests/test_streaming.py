"""Tests for streaming jobs across stops, restarts and micro-batch replays."""

import json
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from playledger import schemas
from playledger.plans.page_load import CORRUPT_RESPONSES
from playledger.rules import LoadRules
from playledger.sources.inputs import read_input
from playledger.sources.literals import literal_rows
from playledger.sources.pages import stream_pages
from playledger.sources.responses import land_responses, stream_responses
from playledger.sources.star import Star
from playledger.sources.tables import Table
from playledger.streaming import ingest, queries_sql, views
from playledger.streaming.disorder import DISORDERED_ROWS
from playledger.streaming.runner import Arrivals, replay
from tests.builders import DAY, FETCHED_AT, HOUR, MICROSECOND, MINUTE, item
from tests.compare import assert_matches_sql, collect_sorted_rows

NOON = FETCHED_AT


class LandingZone:
    """A Parquet directory used as a streaming file source."""

    def __init__(self, spark, directory, schema):
        directory.mkdir()
        self.path = str(directory)
        self.rows = partial(literal_rows, spark, schema=schema)
        self.stream = spark.readStream.schema(schema).parquet(self.path)

    def land(self, *rows):
        self.rows(rows).write.parquet(self.path, mode="append")


@pytest.fixture
def feed(spark, tmp_path):
    return LandingZone(spark, tmp_path / "feed", schemas.FEED)


@pytest.fixture
def pages(spark, tmp_path):
    return LandingZone(spark, tmp_path / "pages", schemas.PAGES)


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "tables")


def delivery(
    log_id, played_at, received_at, track_id="t", artist_id="a", listener_id=1
):
    return log_id, listener_id, played_at, received_at, track_id, artist_id


def run(query):
    query.awaitTermination()
    return query


def delete_last_commit(location):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(
        Path(location).glob("**/_progress/commits/[0-9]*"),
        key=lambda file: int(file.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def replay_last_batch(location, start_query, *streams):
    initial_query = run(start_query(*streams))
    delete_last_commit(location)
    restarted_query = run(start_query(*streams))
    assert (
        restarted_query.lastProgress["batchId"] == initial_query.lastProgress["batchId"]
        and restarted_query.lastProgress["numInputRows"]
    )


def test_ingest_stream_resumes_from_checkpoint_and_is_idempotent_on_replay(
    spark, pages, location
):
    star = Star(spark, location)
    start_query = partial(
        ingest.ingest_stream, star=star, checkpoint=f"{location}/_progress"
    )
    pages.land((1, NOON, [item(NOON, "first")]))
    run(start_query(stream_pages(spark, pages.path)))
    pages.land(
        (
            1,
            NOON + HOUR,
            [item(NOON + HOUR, "second", album_id="alb2"), item(NOON, "changed")],
        )
    )
    replay_last_batch(location, start_query, stream_pages(spark, pages.path))

    assert collect_sorted_rows(star.plays.read(), "track_id", "fetched_at") == [
        ("first", NOON),
        ("second", NOON + HOUR),
    ]
    assert collect_sorted_rows(star.albums.read(), "album_id") == [("alb1",), ("alb2",)]


def test_responses_are_ingested_once_across_restarts_with_batch_reports(
    spark, tmp_path, location
):
    star = Star(spark, location)
    landing_path = str(tmp_path / "answers")
    start_query = partial(ingest.ingest_responses, star=star)
    page_json = json.dumps({"items": [item(NOON), item(NOON - 2 * DAY)]})
    # The second body is deliberately truncated for the test.
    valid = (1, NOON, page_json)
    truncated = (2, NOON, page_json[:-9])
    empty = (3, NOON + HOUR, '{"items": []}')

    land_responses(
        literal_rows(spark, [valid, truncated], schemas.RESPONSES), landing_path
    )
    assert (
        run(start_query(stream_responses(spark, landing_path))).lastProgress[
            "numInputRows"
        ]
        == 2
    )
    land_responses(
        literal_rows(
            spark, [truncated, empty, (4, NOON + HOUR, page_json)], schemas.RESPONSES
        ),
        landing_path,
    )
    assert (
        run(start_query(stream_responses(spark, landing_path))).lastProgress[
            "numInputRows"
        ]
        == 3
    )
    delete_last_commit(location)
    run(start_query(stream_responses(spark, landing_path)))

    assert collect_sorted_rows(star.plays.read(), "listener_id") == [(1,), (4,)]
    assert collect_sorted_rows(star.table(CORRUPT_RESPONSES).read()) == [
        (*truncated, "malformed")
    ]
    reports_df = star.table(ingest.RESPONSE_BATCHES).read()
    assert collect_sorted_rows(
        reports_df, "batch_id", "pages", "pages_empty", "items_removed"
    ) == [(0, 1, 0, 1), (1, 2, 1, 1)]


@pytest.mark.parametrize(
    ("disorder", "plays", "dropped"),
    [(HOUR, 2, [("listener_totals", 2, 1)]), (4 * HOUR, 3, [])],
)
def test_out_of_order_delivery_is_counted_or_recorded_as_dropped(
    spark, feed, location, disorder, plays, dropped
):
    job = views.ListenerTotals(spark, location, LoadRules(disorder=disorder))
    out_of_order_row = delivery(3, NOON - DAY - 3 * HOUR, NOON - 3 * HOUR)
    for row in (
        delivery(1, NOON, NOON),
        delivery(2, NOON + MINUTE, NOON + MINUTE),
        out_of_order_row,
    ):
        feed.land(row)
        run(job.start(feed.stream))

    assert collect_sorted_rows(job.table.read(), "plays") == [(plays,)]
    assert (
        collect_sorted_rows(Table(spark, location, DISORDERED_ROWS).read()) == dropped
    )


def test_date_partitioned_table_compacts_when_changes_outnumber_rows(
    spark, feed, location
):
    job = views.LiveSessions(spark, location, compact_every=2)
    for log_id in range(3):
        feed.land(delivery(log_id, NOON + log_id * MINUTE, NOON + HOUR))
        run(job.start(feed.stream))

    assert collect_sorted_rows(job.table.read()) == [(1, NOON, NOON + 2 * MINUTE, 3)]
    assert job.table.changes.read().count() == 2


def test_feed_plays_keeps_first_delivery_and_counts_late_rows(spark, feed, location):
    job = ingest.FeedPlays(spark, location)
    feed.land(
        delivery(2, NOON, NOON, "second"),
        delivery(1, NOON, NOON, None),
        delivery(3, None, NOON),
    )
    run(job.start(feed.stream))
    feed.land(
        delivery(0, NOON, NOON + DAY, "third"),
        delivery(4, NOON - MICROSECOND, NOON + DAY),
        delivery(5, NOON + HOUR, NOON + HOUR + DAY),
    )
    replay_last_batch(location, job.start, feed.stream)

    assert collect_sorted_rows(job.read(), "log_id", "track_id") == [
        (1, None),
        (5, "t"),
    ]
    assert collect_sorted_rows(job.batches.read()) == [(0, 3, 0, 1), (1, 3, 1, 0)]


def test_alert_is_written_once_when_cap_is_reached(spark, feed, location):
    job = ingest.CapAlerts(spark, location, LoadRules(cap=3))
    feed.land(
        delivery(1, NOON, NOON),
        delivery(2, NOON, NOON),
        delivery(3, NOON - MINUTE, NOON),
    )
    run(job.start(feed.stream))
    assert collect_sorted_rows(job.read()) == []

    feed.land(
        delivery(4, NOON, NOON + MINUTE),
        *(delivery(n, NOON - n * HOUR, NOON + n * MINUTE) for n in (5, 6)),
    )
    replay_last_batch(location, job.start, feed.stream)
    expected_alerts = [(1, NOON.date(), NOON + 5 * MINUTE)]
    assert collect_sorted_rows(job.read()) == expected_alerts

    feed.land(delivery(7, NOON + HOUR, NOON + HOUR))
    run(job.start(feed.stream))
    assert collect_sorted_rows(job.read()) == expected_alerts
    assert job.counted.read().count() == 3


def test_delayed_play_merges_adjacent_sessions(spark, feed, location):
    job = views.LiveSessions(spark, location)
    midnight = NOON + 12 * HOUR
    play_times = [midnight + minutes * MINUTE for minutes in (-25, 25, 55)]
    feed.land(
        *(
            delivery(log_id, played_at, played_at)
            for log_id, played_at in enumerate(play_times)
        )
    )
    run(job.start(feed.stream))
    assert collect_sorted_rows(job.table.read()) == [
        (1, played_at, played_at, 1) for played_at in play_times
    ]

    feed.land(
        delivery(8, midnight, midnight + DAY),
        delivery(9, play_times[2], midnight + DAY),
    )
    replay_last_batch(location, job.start, feed.stream)
    assert collect_sorted_rows(job.table.read()) == [
        (1, play_times[0], play_times[1], 3),
        (1, play_times[2], play_times[2], 1),
    ]


def test_artist_outside_top_n_retains_count_and_can_enter_ranking(
    spark, feed, location
):
    job = views.TrendingArtists(spark, location, limit=1)
    artists_df = literal_rows(spark, [("b", "Bo", None)], schemas.ARTISTS)
    feed.land(
        delivery(1, NOON, NOON, artist_id="a"), delivery(2, NOON, NOON, artist_id="b")
    )
    run(job.start(feed.stream))
    assert (
        collect_sorted_rows(job.read(artists_df), "artist_id", "artist_name", "plays")
        == [("a", None, 1)] * 4
    )

    feed.land(
        delivery(3, NOON, NOON + HOUR, artist_id="a"),
        delivery(4, NOON + HOUR, NOON + HOUR, artist_id="b"),
    )
    replay_last_batch(location, job.start, feed.stream)
    assert collect_sorted_rows(job.read(artists_df)) == [
        (NOON - hours * HOUR, 1, "b", "Bo", 2) for hours in (18, 12, 6, 0)
    ]


def test_listener_totals_ignore_duplicates_and_survive_compaction(
    spark, feed, location
):
    job = views.ListenerTotals(spark, location, compact_every=2)
    feed.land(delivery(1, NOON, NOON, "newest"), delivery(2, NOON, NOON, "other"))
    feed.land(delivery(3, NOON, NOON, listener_id=2))
    run(job.start(feed.stream))
    for log_id in (4, 5):
        received_at = NOON + log_id * HOUR
        feed.land(
            delivery(log_id, NOON - log_id * HOUR, received_at),
            delivery(-log_id, NOON, received_at),
        )
        replay_last_batch(location, job.start, feed.stream)

    assert collect_sorted_rows(job.table.read()) == [
        (1, 3, NOON - 5 * HOUR, NOON, "newest"),
        (2, 1, NOON, NOON, "t"),
    ]
    assert job.table.changes.read().count() == 3


def test_listener_totals_are_written_on_retry_after_write_failure(
    spark, feed, location, monkeypatch
):
    failing_job = views.ListenerTotals(spark, location)
    monkeypatch.setattr(
        failing_job.table, "upsert", lambda changes_df, _: changes_df.count() / 0
    )
    feed.land(delivery(1, NOON, NOON))
    with pytest.raises(StreamingQueryException):
        run(failing_job.start(feed.stream))

    job = views.ListenerTotals(spark, location)
    run(job.start(feed.stream))
    assert collect_sorted_rows(job.table.read()) == [(1, 1, NOON, NOON, "t")]


def test_play_captures_joins_plays_and_pages_in_either_arrival_order(
    spark, feed, pages, location
):
    job = views.PlayCaptures(spark, location)
    page_first_ts = NOON - 2 * HOUR
    play_first_ts = NOON - HOUR
    feed.land(delivery(1, play_first_ts, NOON))
    pages.land((1, NOON, [item(page_first_ts), item(page_first_ts)]))
    run(job.start(feed.stream, pages.stream))
    assert collect_sorted_rows(job.table.read()) == [(1, play_first_ts, 0, None)]

    feed.land(delivery(2, page_first_ts, NOON + HOUR))
    pages.land((1, NOON, [item(page_first_ts), item(page_first_ts)]))
    pages.land((1, play_first_ts + DAY, [item(play_first_ts), item(page_first_ts)]))
    replay_last_batch(location, job.start, feed.stream, pages.stream)
    assert collect_sorted_rows(job.table.read()) == [
        (1, page_first_ts, 1, NOON),
        (1, play_first_ts, 1, play_first_ts + DAY),
    ]


def test_state_is_evicted_by_arrival_time_not_future_play_timestamps(
    spark, feed, location
):
    job = views.LiveSessions(spark, location)
    for day in (1, 5, 6):
        received_at = NOON + day * DAY
        feed.land(
            delivery(day, received_at - DAY, received_at),
            delivery(-day, received_at + 900 * DAY, received_at, listener_id=2),
        )
        progress = run(job.start(feed.stream)).lastProgress

    assert job.table.read().count() == 6
    assert (
        datetime.fromisoformat(progress["eventTime"]["watermark"])
        == NOON + 4 * DAY - LoadRules().disorder
    )
    assert progress["numInputRows"] == 4
    assert [state["numRowsTotal"] for state in progress["stateOperators"]] == [5]


@pytest.mark.parametrize(
    "job_type", [views.LiveSessions, views.TrendingArtists, views.ListenerTotals]
)
def test_batch_with_only_late_and_duplicate_rows_writes_no_changes(
    spark, feed, location, job_type
):
    job = job_type(spark, location)
    feed.land(delivery(1, NOON, NOON))
    run(job.start(feed.stream))
    changes_before = collect_sorted_rows(job.table.changes.read())

    feed.land(
        delivery(2, NOON - 2 * DAY, NOON),
        delivery(3, None, NOON),
        *[delivery(1, NOON, NOON)] * 30_000,
    )
    progress = run(job.start(feed.stream)).lastProgress

    assert (
        changes_before
        and collect_sorted_rows(job.table.changes.read()) == changes_before
    )
    shuffled_duplicate_counts = (
        state["customMetrics"].get("numDroppedDuplicateRows", 0)
        for state in progress["stateOperators"]
    )
    assert 0 < sum(shuffled_duplicate_counts) < 100


def test_processing_time_trigger_ingests_new_rows_while_running(spark, feed, location):
    job = views.ListenerTotals(spark, location)
    query = job.start(feed.stream, every=MINUTE / 300)
    try:
        for n in (1, 2):
            feed.land(delivery(n, NOON + n * MINUTE, NOON + HOUR))
            query.processAllAvailable()
            assert collect_sorted_rows(job.table.read(), "plays") == [(n,)]
    finally:
        query.stop()


@pytest.mark.parametrize("deliveries", [1, 7])
def test_sessions_are_independent_of_batch_boundaries(
    spark, awkward_dir, location, deliveries
):
    job = views.LiveSessions(spark, location)
    replay(
        job.start,
        deliveries,
        feed=Arrivals(read_input(spark, awkward_dir, "play_log"), "received_at"),
    )

    assert len(list(Path(job.table.checkpoint, "commits").glob("[0-9]*"))) == deliveries
    assert_matches_sql(job.table.read(), awkward_dir, queries_sql.LIVE_SESSIONS_SQL)
