"""Tests for validating, loading and merging staged rows."""

from datetime import date

import pytest

from playledger import schemas
from playledger.operators import checks
from playledger.plans import dimension_upkeep, staged_load
from playledger.sources.literals import literal_rows
from playledger.sources.star import Star
from tests.builders import (
    DAY,
    FETCHED_AT,
    HOUR,
    MICROSECOND,
    make_artist_credit,
    item,
    make_pages_df,
    to_local_time,
)
from tests.compare import collect_sorted_rows

NOW = to_local_time(FETCHED_AT)


@pytest.fixture
def star(spark, tmp_path):
    return Star(spark, str(tmp_path))


def make_staged_play(
    row_id, listener_id, played_at, name="Dawn", popularity=50, fetched_at=FETCHED_AT
):
    return (
        row_id,
        listener_id,
        fetched_at,
        played_at,
        name,
        popularity,
        "trk1",
        "alb1",
        "art1",
    )


def test_strict_load_writes_nothing_until_invalid_listeners_are_excluded(spark, star):
    rows = [
        make_staged_play(2, 1, NOW, "second"),
        make_staged_play(1, 1, NOW, "first", fetched_at=FETCHED_AT + HOUR),
        make_staged_play(3, 2, NOW, popularity=40000),
        make_staged_play(4, 2, NOW, fetched_at=FETCHED_AT + 2 * DAY),
    ]
    staged_df = literal_rows(spark, rows, schemas.STAGED_PLAYS)

    with pytest.raises(staged_load.ListenerValidationError) as exc_info:
        staged_load.strict_load(staged_df, star)
    assert collect_sorted_rows(exc_info.value.faults) == [(2, "stale")]
    assert star.plays.current_folder() is None

    assert collect_sorted_rows(staged_load.strict_load_with_retry(staged_df, star)) == [
        (1, None, 2, 1),
        (2, "stale", 2, 0),
    ]
    assert collect_sorted_rows(
        staged_load.strict_load_with_retry(staged_df.filter("listener_id = 1"), star)
    ) == [(1, None, 2, 0)]
    assert collect_sorted_rows(star.plays.read(), "listener_id", "track_name") == [
        (1, "first")
    ]


def test_invalid_rows_are_quarantined_unchanged_and_only_once(spark, star):
    invalid_rows = [
        make_staged_play(1, 1, NOW, name=None),
        make_staged_play(2, 1, NOW, popularity=2**40),
        make_staged_play(3, 1, NOW - DAY - MICROSECOND),
    ]
    reasons = ["null_value", "unfit_value", "stale"]
    staged_df = literal_rows(
        spark,
        [*invalid_rows, make_staged_play(4, 1, NOW, ""), make_staged_play(5, 1, NOW)],
        schemas.STAGED_PLAYS,
    )

    def load_and_collect_outcomes():
        outcomes_df = staged_load.load_with_quarantine(
            staged_df, star, loaded_at=FETCHED_AT + HOUR
        )
        return [
            outcome
            for _, outcome in collect_sorted_rows(outcomes_df, "row_id", "outcome")
        ]

    assert load_and_collect_outcomes() == [*reasons, "inserted", "repeat"]
    assert load_and_collect_outcomes() == [*reasons, "already_stored", "already_stored"]
    assert collect_sorted_rows(
        star.plays.read(), "track_name", "date_time_inserted"
    ) == [("", NOW + HOUR)]
    quarantined_df = star.table(staged_load.QUARANTINED_PLAYS).read()
    assert collect_sorted_rows(quarantined_df) == [
        (*row, reason) for row, reason in zip(invalid_rows, reasons)
    ]


def test_upsert_albums_writes_changes_and_is_idempotent(spark, star):
    release_date = date(1999, 1, 1)
    star.albums.create(
        literal_rows(
            spark,
            [("a", None, release_date, 1), ("b", "Kept", None, 2)],
            schemas.ALBUMS,
        )
    )
    rows = [
        (1, "a", "Old", "1999", 1),
        (2, "a", "New", "1999-01", 1),
        (3, "a", "Bad", "99", 1),
        (4, "A", "", "1999", 0),
    ]
    staged_df = literal_rows(spark, rows, schemas.STAGED_ALBUMS)

    def upsert_and_collect_actions():
        return dict(
            collect_sorted_rows(
                dimension_upkeep.upsert_albums(staged_df, star.albums),
                "album_id",
                "action",
            )
        )

    assert upsert_and_collect_actions() == {
        "A": "inserted",
        "a": "updated",
        "b": "unchanged",
    }
    assert set(upsert_and_collect_actions().values()) == {"unchanged"}
    assert collect_sorted_rows(star.albums.read()) == [
        ("A", "", release_date, 0),
        ("a", "New", release_date, 1),
        ("b", "Kept", None, 2),
    ]


def test_correct_artist_names_updates_table_and_counts_duplicate_pages_once(
    spark, star
):
    star.artists.create(
        literal_rows(
            spark, [("a", "Various Artists", "url"), ("b", None, None)], schemas.ARTISTS
        )
    )

    def make_page(listener_id, artist_id, name):
        return (
            listener_id,
            FETCHED_AT,
            [
                item(
                    None,
                    artists=[
                        make_artist_credit(artist_id, name),
                        make_artist_credit("b", "Guest"),
                    ],
                )
            ],
        )

    pages_df = make_pages_df(
        spark,
        make_page(1, "a", "ava"),
        make_page(1, "a", "ava"),
        make_page(2, "a", "Ava"),
        make_page(3, "c", "Cy"),
    )
    dimension_upkeep.correct_artist_names(pages_df, star.artists)
    assert collect_sorted_rows(star.artists.read()) == [
        ("a", "Ava", "url"),
        ("b", None, None),
    ]


def test_require_passing_raises_and_lists_all_failed_checks(spark):
    artists_df = literal_rows(
        spark,
        [(None, "Ava", "url"), (None, "", None), ("a", "Bo", "url")],
        schemas.ARTISTS,
    )
    with pytest.raises(checks.ValidationError) as exc_info:
        checks.require_passing(checks.validate_artists(artists_df))
    assert str(exc_info.value).split("; ") == [
        "1 rows violate unique (artist_id)",
        "2 rows violate not_null (artist_id)",
        "1 rows violate not_null (url)",
    ]


def test_validate_plays_reports_empty_batch_without_failing(spark):
    report_df = checks.validate_plays(literal_rows(spark, [], schemas.STAGED_PLAYS))
    checks.require_passing(report_df)
    assert collect_sorted_rows(
        report_df.filter("status != 'pass'"), "check_name", "status"
    ) == [("not_empty", "empty")]
