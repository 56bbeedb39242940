"""Tests for the daily page load against hand-computed results."""

import json
import logging
from datetime import date, datetime

import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException

from playledger.operators.screening import classify_pages
from playledger.plans import catch_up, page_load, queries, queries_sql, recovery
from playledger.plans.page_load import LoadReport, LoadStopped, run_load
from playledger.rules import LoadRules
from playledger.schemas import RESPONSES
from playledger.sources.inputs import read_input
from playledger.sources.literals import literal_rows
from playledger.sources.responses import land_responses, read_responses
from playledger.sources.star import Star, ensure_tables
from tests.builders import (
    DAY,
    FETCHED_AT,
    HOUR,
    MICROSECOND,
    MINUTE,
    make_artist_credit,
    item,
    make_pages_df,
    to_local_time,
)
from tests.compare import assert_matches_sql, collect_sorted_rows

AVA = make_artist_credit("art1", "Ava")
BO = make_artist_credit("art2", "Bo")
CY = make_artist_credit("art3", "Cy")
GUEST = make_artist_credit("art9", "Guest")
ITEMS = [
    item(
        "2024-07-02T11:30:00.250Z",
        title="Mornings (Deluxe)",
        total_tracks=14,
        artists=[AVA, GUEST],
    ),
    item(
        "2024-07-02T03:15:00Z",
        "trk2",
        "Drift",
        40,
        "alb2",
        "Mixtape",
        "1999",
        20,
        [BO],
        "Various Artists",
    ),
    item("2024-07-01T20:00:00.500Z"),
    item(
        "2024-07-01T12:00:00.000Z", "trk3", "Edge", 0, "alb3", "Borders", "2005-03", 9
    ),
    item(
        "2024-07-01T11:59:59.999Z",
        "trk4",
        "Stale",
        55,
        "alb4",
        "Earlier",
        "2010-10-10",
        10,
        [CY],
        "Cy",
    ),
]
PLAYS = [
    (datetime(2024, 7, 1, 5), "trk3", "art1"),
    (datetime(2024, 7, 1, 13, 0, 0, 500_000), "trk1", "art1"),
    (datetime(2024, 7, 1, 20, 15), "trk2", "art2"),
    (datetime(2024, 7, 2, 4, 30, 0, 250_000), "trk1", "art1"),
]
ALBUMS = [
    ("alb1", "Mornings (Deluxe)", date(2019, 5, 17), 14),
    ("alb2", "Mixtape", date(1999, 1, 1), 20),
    ("alb3", "Borders", date(2005, 3, 1), 9),
]
NEWER = FETCHED_AT - HOUR
OLDER = FETCHED_AT - 2 * HOUR
STALE = FETCHED_AT - DAY - MICROSECOND


@pytest.fixture
def star(spark, tmp_path):
    return Star(spark, str(tmp_path / "star"))


def stored_plays(star):
    return collect_sorted_rows(
        star.plays.read(), "timestamp_id", "track_id", "artist_id"
    )


def make_recent_items(count):
    return [item(FETCHED_AT - i * MINUTE) for i in range(count)]


@pytest.mark.parametrize(
    "items",
    [ITEMS, ITEMS[3::-1]],
    ids=["newest first", "oldest first and nothing stale"],
)
def test_load_populates_plays_albums_and_artists(spark, star, items):
    report = run_load(
        make_pages_df(spark, (1, FETCHED_AT, items)), star, loaded_at=FETCHED_AT + HOUR
    )

    assert report == LoadReport(
        1, 0, 0, 4, 3, 2, pages_empty=0, items_removed=len(items) - 4
    )
    assert stored_plays(star) == PLAYS
    assert (
        collect_sorted_rows(star.plays.read(), "date_time_inserted")
        == [(datetime(2024, 7, 2, 6),)] * 4
    )
    assert collect_sorted_rows(star.albums.read()) == ALBUMS
    assert collect_sorted_rows(star.artists.read(), "artist_id", "name") == [
        ("art1", "Ava"),
        ("art2", "Various Artists"),
    ]


def test_rules_set_the_lookback_offset_and_artist_name(spark, star):
    rules = LoadRules(
        lookback=9 * HOUR, cap=2, utc_offset=2 * HOUR, artist_name_from="track"
    )
    report = run_load(make_pages_df(spark, (1, FETCHED_AT, ITEMS)), star, rules)

    assert report.pages_saturated == 1
    assert [played_at.hour for played_at, *_ in stored_plays(star)] == [5, 13]
    assert collect_sorted_rows(star.artists.read(), "name") == [("Ava",), ("Bo",)]


def test_classify_pages_assigns_first_matching_status(spark):
    cases = [
        ("corrupt", None),
        ("empty", []),
        ("empty", [item(STALE), item(STALE, name=None)]),
        (
            "ok",
            [
                item(FETCHED_AT - DAY),
                item(FETCHED_AT + DAY, name="", track_id="x" * 22, popularity=-32768),
            ],
        ),
        (
            "ok",
            [
                item(OLDER, title=None, total_tracks=40000, album_artist=None),
                item(NEWER),
            ],
        ),
        ("ok", make_recent_items(49) + [item(STALE)]),
        ("saturated", make_recent_items(50)),
        (
            "duplicate_key",
            [
                item("2024-07-02T11:00:00Z"),
                item("2024-07-02T04:00:00-07:00", name=None),
            ],
        ),
        ("duplicate_key", [item(None), item("unknown")]),
        ("null_value", [item("2024-07-02T11:00:00")]),
        ("null_value", [None]),
        ("null_value", [item(NEWER, artists=[])]),
        (
            "null_value",
            [item(NEWER, release_date="0000", popularity=40000), item(OLDER)],
        ),
        ("null_value", [item(NEWER), item(OLDER, album_id="alb2", title=None)]),
        ("null_value", [item(NEWER, artists=[{**AVA, "external_urls": {}}])]),
        ("unfit_value", [item(NEWER), item(OLDER, popularity=32768)]),
        ("unfit_value", [item(NEWER, total_tracks=32768)]),
        ("unfit_value", make_recent_items(50) + [item(OLDER, album_id="x" * 23)]),
    ]
    pages = make_pages_df(
        spark,
        *(
            (listener_id, FETCHED_AT, items)
            for listener_id, (_, items) in enumerate(cases)
        ),
    )
    assert collect_sorted_rows(classify_pages(pages), "listener_id", "status") == list(
        enumerate(status for status, _ in cases)
    )


def test_load_is_idempotent_for_overlapping_rejected_and_saturated_pages(
    spark, star, caplog
):
    overlapping_items = [item("2024-07-02T11:30:00.250Z", "other", title="Renamed")]
    rejected_page = (
        3,
        FETCHED_AT - MINUTE,
        [item(NEWER, album_id="alb7"), item(OLDER, name=None)],
    )
    pages = [
        (1, FETCHED_AT + MINUTE, overlapping_items),
        (1, FETCHED_AT, ITEMS),
        (2, FETCHED_AT + HOUR, make_recent_items(50)),
        rejected_page,
    ]

    with caplog.at_level(logging.WARNING):
        first_report = run_load(make_pages_df(spark, *pages, *pages), star)
    second_report = run_load(make_pages_df(spark, *pages), star)

    assert first_report == LoadReport(4, 1, 1, 54, 3, 2, pages_empty=0, items_removed=1)
    assert second_report == LoadReport(4, 1, 1, 0, 0, 0, pages_empty=0, items_removed=1)
    assert (
        collect_sorted_rows(
            star.plays.read().filter("listener_id = 1"),
            "timestamp_id",
            "track_id",
            "artist_id",
        )
        == PLAYS
    )
    assert collect_sorted_rows(star.albums.read()) == ALBUMS
    rejected_df = star.table(page_load.REJECTED_PAGES).read()
    assert collect_sorted_rows(rejected_df) == [
        (*collect_sorted_rows(make_pages_df(spark, rejected_page))[0], "null_value")
    ]
    assert collect_sorted_rows(star.table(page_load.SATURATED_PAGES).read()) == [
        (2, FETCHED_AT + HOUR, 50)
    ]
    assert "1 pages were full" in caplog.text


def test_stopped_load_writes_only_dimensions_and_completes_on_rerun(spark, star):
    pages = make_pages_df(spark, (1, FETCHED_AT, ITEMS))
    with pytest.raises(LoadStopped):
        run_load(pages, star, should_stop=lambda: True)
    assert (stored_plays(star), collect_sorted_rows(star.albums.read())) == ([], ALBUMS)

    run_load(pages, Star(spark, star.location))
    assert (stored_plays(star), collect_sorted_rows(star.albums.read())) == (
        PLAYS,
        ALBUMS,
    )


def test_unreadable_input_fails_before_any_write(spark, star, tmp_path):
    pages = make_pages_df(
        spark, (1, FETCHED_AT, ITEMS), (2, FETCHED_AT, ITEMS)
    ).repartition(2)
    failing_df = pages.selectExpr(
        "listener_id",
        "fetched_at",
        "IF(listener_id = 2, raise_error('lost'), items) AS items",
    )
    with pytest.raises(SparkRuntimeException):
        run_load(failing_df, star)
    assert not list(tmp_path.iterdir())


def test_task_retries_and_cache_loss_do_not_change_rows_or_counts(spark, star):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    pages = make_pages_df(spark, (1, FETCHED_AT, ITEMS), (1, FETCHED_AT, ITEMS))
    report = run_load(
        pages.mapInArrow(fail_first_attempt, pages.schema),
        star,
        should_stop=spark.catalog.clearCache,
    )

    assert report == LoadReport(1, 0, 0, 4, 3, 2, pages_empty=0, items_removed=1)
    assert (stored_plays(star), collect_sorted_rows(star.albums.read())) == (
        PLAYS,
        ALBUMS,
    )


def test_plays_at_max_date_are_not_inserted_twice(spark, star):
    pages = make_pages_df(
        spark,
        (
            1,
            FETCHED_AT,
            [item("9999-12-31T23:59:59Z"), item("9999-12-31T23:59:59-12:00")],
        ),
    )
    assert [run_load(pages, star).plays_inserted for _ in range(2)] == [2, 0]


def test_catch_up_resumes_at_the_first_unfinished_date(spark, star):
    pages = make_pages_df(
        spark,
        *((1, FETCHED_AT + day * DAY, [item(NEWER + day * DAY)]) for day in range(3)),
    )
    stop_signals = iter([False, True])
    with pytest.raises(LoadStopped):
        catch_up.catch_up(pages, star, should_stop=lambda: next(stop_signals))
    assert catch_up.find_pending_dates(pages, star) == [
        date(2024, 7, 3),
        date(2024, 7, 4),
    ]

    catch_up.catch_up(pages, star, through=date(2024, 7, 3))
    rerun = catch_up.load_date(pages, star, date(2024, 7, 2))

    assert rerun.plays_inserted == 0
    runs = star.table(catch_up.LOAD_RUNS).read()
    assert collect_sorted_rows(runs) == [
        (date(2024, 7, 2), 1, 0, 1, 1, 1),
        (date(2024, 7, 3), 1, 0, 1, 0, 0),
    ]


def test_catch_up_sums_inserts_across_attempts_and_reprocesses_dates_with_late_pages(
    spark, star
):
    pages = [(1, FETCHED_AT, ITEMS)]
    with pytest.raises(LoadStopped):
        catch_up.catch_up(make_pages_df(spark, *pages), star, should_stop=lambda: True)
    assert collect_sorted_rows(
        catch_up.catch_up(make_pages_df(spark, *pages), star)
    ) == [(date(2024, 7, 2), 1, 0, 4, 3, 2)]

    pages.append((2, FETCHED_AT + HOUR, [item(NEWER, album_id="late")]))
    assert catch_up.find_pending_dates(make_pages_df(spark, *pages), star) == [
        date(2024, 7, 2)
    ]
    assert collect_sorted_rows(
        catch_up.catch_up(make_pages_df(spark, *pages), star)
    ) == [(date(2024, 7, 2), 2, 0, 5, 4, 2)]
    assert catch_up.find_pending_dates(make_pages_df(spark, *pages, *pages), star) == []


def test_jobs_sharing_a_star_schema_return_only_their_own_inserts(
    spark, small_dir, tmp_path
):
    def run(job):
        return job(spark, small_dir, str(tmp_path))

    assert [run(queries.daily_load).filter("is_new").count() for _ in range(2)] == [
        1419,
        0,
    ]
    assert [run(queries.backfill_missed_plays).count() for _ in range(2)] == [249, 0]
    for job in (queries.daily_load_from_json, queries.salvage_rejected_pages):
        count_before = Star(spark, str(tmp_path)).plays.read().count()
        assert (
            run(job).count()
            == Star(spark, str(tmp_path)).plays.read().count() - count_before
        )


def test_incremental_load_by_date_matches_single_load(spark, awkward_dir, tmp_path):
    queries.scheduled_catch_up(spark, awkward_dir, str(tmp_path))

    star = Star(spark, str(tmp_path))
    assert_matches_sql(star.loaded_plays(), awkward_dir, queries_sql.INSERTED_PLAYS_SQL)
    dimensions = {
        star.albums: queries_sql.ALBUMS_AFTER_LOAD_SQL,
        star.artists: queries_sql.ARTISTS_AFTER_LOAD_SQL,
    }
    for table, sql in dimensions.items():
        assert_matches_sql(
            table.read(), awkward_dir, f"SELECT * EXCLUDE (is_new) FROM ({sql})"
        )


def test_corrupt_responses_are_quarantined_with_raw_body(spark, star, tmp_path):
    # The corrupt response bodies are synthetic.
    corrupt = [
        (2, FETCHED_AT + MICROSECOND, '{"items": [\n"cut'),
        (3, FETCHED_AT, None),
        (4, FETCHED_AT, '{"error": 1}'),
        (6, FETCHED_AT, '{"junk": "é🙂' + "x" * 21_000_000),
    ]
    valid = [
        (1, FETCHED_AT, json.dumps({"items": ITEMS}, indent=2)),
        (5, FETCHED_AT, '{"items": []}'),
    ]
    landing_dir = str(tmp_path / "answers")
    land_responses(literal_rows(spark, (corrupt + valid) * 2, RESPONSES), landing_dir)

    reports = [
        page_load.load_responses(read_responses(spark, landing_dir), star)
        for _ in range(2)
    ]

    assert reports == [
        LoadReport(2, 0, 0, *counts, pages_empty=1, items_removed=1)
        for counts in [(4, 3, 2), (0, 0, 0)]
    ]
    assert stored_plays(star) == PLAYS
    reasons = ["malformed", "no_body", "service_error", "malformed"]
    quarantined_df = star.table(page_load.CORRUPT_RESPONSES).read()
    assert collect_sorted_rows(quarantined_df) == [
        (*row, reason) for row, reason in zip(corrupt, reasons)
    ]


def test_backfill_and_dimension_repair_are_idempotent(spark, tmp_path):
    star = ensure_tables(spark, str(tmp_path))
    pages = make_pages_df(
        spark, (1, FETCHED_AT, ITEMS + [item(STALE - HOUR, name=None)])
    )

    assert [
        recovery.backfill_plays(pages, star, loaded_at=FETCHED_AT) for _ in range(2)
    ] == [1, 0]
    assert collect_sorted_rows(
        star.plays.read(), "track_id", "play_date", "date_time_inserted"
    ) == [("trk4", date(2024, 7, 1), to_local_time(FETCHED_AT))]
    repairs = [
        collect_sorted_rows(recovery.repair_dimensions(pages, star.plays.read(), star))
        for _ in range(2)
    ]
    assert repairs == [
        [("album", "alb4", 1, True, "Earlier"), ("artist", "art3", 1, True, "Cy")],
        [],
    ]
    assert collect_sorted_rows(star.albums.read()) == [
        ("alb4", "Earlier", date(2010, 10, 10), 10)
    ]


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
@pytest.mark.usefixtures("daylight_saving_zone")
def test_daily_load_matches_sql_and_sets_insert_time_only_on_new_plays(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    started_at = to_local_time(datetime.now().astimezone())
    plays = queries.daily_load(spark, data_dir)

    assert_matches_sql(
        plays.drop("date_time_inserted"), data_dir, queries_sql.PLAYS_AFTER_LOAD_SQL
    )
    assert collect_sorted_rows(
        plays.filter("NOT is_new").drop("is_new")
    ) == collect_sorted_rows(read_input(spark, data_dir, "stored_plays"))
    ((inserted_at,),) = set(
        collect_sorted_rows(plays.filter("is_new"), "date_time_inserted")
    )
    assert started_at <= inserted_at <= to_local_time(datetime.now().astimezone())


@pytest.mark.parametrize(
    "load", [queries.load_album_dimension, queries.load_artist_dimension]
)
def test_dimension_load_is_idempotent(spark, awkward_dir, tmp_path, load):
    first_rows = collect_sorted_rows(load(spark, awkward_dir, str(tmp_path)))
    assert any(is_new for *_, is_new in first_rows)
    assert collect_sorted_rows(load(spark, awkward_dir, str(tmp_path))) == [
        (*values, False) for *values, _ in first_rows
    ]
