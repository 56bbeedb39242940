"""Tests for reports and audits on small inputs against hand-computed results."""

import json
from datetime import date, datetime, timedelta

import pytest

from playledger import schemas
from playledger.analytics import habits, listening_time
from playledger.audits import coverage, responses
from playledger.rules import LoadRules
from playledger.sources.literals import literal_rows
from tests.builders import (
    DAY,
    FETCHED_AT,
    HOUR,
    MICROSECOND,
    MINUTE,
    item,
    make_plays_df,
    to_local_time,
)
from tests.compare import collect_sorted_rows

EVENING = datetime(2024, 1, 31, 23, 50)


def make_feed_df(spark, *timestamps):
    return literal_rows(
        spark,
        [(n, 1, ts, FETCHED_AT, f"t{n}", "a") for n, ts in enumerate(timestamps)],
        schemas.FEED,
    )


@pytest.mark.parametrize(
    "fixture", ["spark", "without_broadcasts"], ids=["ordinary", "busy account"]
)
def test_sessions_split_on_exact_30_minute_gap_but_not_at_midnight(
    spark, request, fixture
):
    request.getfixturevalue(fixture)
    second_ts = EVENING + 30 * MINUTE - MICROSECOND
    third_ts = EVENING + HOUR - MICROSECOND
    plays = make_plays_df(
        spark,
        [(1, EVENING, None, "a"), (1, second_ts, "t", "a"), (1, third_ts, "u", None)],
    )
    assert collect_sorted_rows(habits.listening_sessions(plays)) == [
        (1, 1, EVENING, second_ts, 2, 1, None),
        (1, 2, third_ts, third_ts, 1, 0, "u"),
    ]


def test_tracks_on_repeat_requires_three_consecutive_plays(spark):
    plays = make_plays_df(
        spark, [(1, EVENING + n * DAY, track, "a") for n, track in enumerate("xxyxxx")]
    )
    assert collect_sorted_rows(habits.tracks_on_repeat(plays)) == [
        (1, EVENING + 3 * DAY, EVENING + 5 * DAY, "x", 3)
    ]


def test_play_ends_at_next_play_and_counts_as_skip_below_half_duration(spark):
    tracks = [
        ("t", 100_000),
        ("t", 200_000),
        ("t", 2**31),
        ("u", 9.0),
        ("u", "9"),
        ("u", 0),
    ]
    body = json.dumps(
        {
            "items": [
                {"track": {"id": track, "duration_ms": duration_ms}}
                for track, duration_ms in tracks
            ]
        }
    )
    durations = listening_time.track_durations(
        literal_rows(spark, [(9, FETCHED_AT, body)], schemas.RESPONSES)
    )
    starts = [(0, "t"), (100, "t"), (199.5, "u"), (590, "t"), (600, "t")]
    plays = make_plays_df(
        spark,
        [
            (1, EVENING + timedelta(seconds=start), track, "a")
            for start, track in starts
        ],
    )

    assert collect_sorted_rows(listening_time.time_and_skips(plays, durations)) == [
        (1, date(2024, 1, 1), 4, 3, 2, 100 + 99.5 + 10, 2 / 3),
        (1, date(2024, 2, 1), 1, 1, 0, 200, 0),
    ]


def test_coverage_counts_daily_plays_over_cap_as_lost(spark):
    feed = make_feed_df(
        spark,
        FETCHED_AT,
        FETCHED_AT,
        FETCHED_AT + MINUTE,
        FETCHED_AT + HOUR,
        FETCHED_AT + DAY,
        None,
    )
    assert collect_sorted_rows(coverage.cycle_coverage(feed, LoadRules(cap=2))) == [
        (1, date(2024, 7, 2), 3, 1, True),
        (1, date(2024, 7, 3), 1, 0, False),
    ]
    latest_df = coverage.latest_plays(feed, 4)
    assert collect_sorted_rows(latest_df, "recency", "track_id") == [
        (1, "t4"),
        (2, "t3"),
        (3, "t2"),
        (4, "t0"),
    ]


def test_reconcile_counts_missing_plays_before_latest_stored_play_as_lost(spark):
    feed = make_feed_df(spark, *(FETCHED_AT + n * MINUTE for n in (0, 1, 2, 4, 5, 6)))
    stored_df = make_plays_df(
        spark,
        [(1, to_local_time(FETCHED_AT + n * MINUTE), "t", "a") for n in (-1, 0, 3)],
    )
    assert collect_sorted_rows(
        coverage.reconcile(feed, stored_df), "matched", "lost", "pending", "unlogged"
    ) == [(1, 2, 3, 1)]


def test_responses_are_classified_by_outcome(spark):
    page = json.dumps({"items": [None, item(FETCHED_AT), item("unreadable")]})
    # The truncated response body is synthetic.
    bodies = [" ", page[:-1], page, '{"error": {}}', '{"items": 1}']
    responses_df = literal_rows(
        spark,
        [(n, FETCHED_AT, body) for n, body in enumerate(bodies)] * 2,
        schemas.RESPONSES,
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(responses.response_outcomes(responses_df))
    ] == [
        ("no_body", None, None),
        ("malformed", None, None),
        ("page", 3, FETCHED_AT),
        ("service_error", None, None),
        ("no_items", None, None),
    ]
