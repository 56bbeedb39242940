"""Tests for catalog schemas, feed recovery, the daily summary and erasure, using hand-computed expected results."""

from datetime import date, datetime
from pathlib import Path

import pytest

from playledger import schemas
from playledger.cli import main
from playledger.plans import queries
from playledger.plans.daily_summary import DailySummary
from playledger.plans.erasure import erase
from playledger.plans.feed_recovery import recover_from_feed
from playledger.plans.page_load import load_and_reconcile
from playledger.sources.catalog import ensure_catalog_tables
from playledger.sources.inputs import read_input
from playledger.sources.literals import literal_rows
from playledger.sources.star import Star, ensure_tables
from tests.builders import (
    DAY,
    FETCHED_AT,
    HOUR,
    MINUTE,
    item,
    make_pages_df,
    make_plays_df,
    to_local_time,
)
from tests.compare import collect_sorted_rows

NOW = to_local_time(FETCHED_AT)


def test_catalog_load_reconciles_all_items_without_modifying_other_schemas(
    spark, tmp_path
):
    history = {
        "plays": make_plays_df(spark, [(1, NOW - HOUR, "t", "a")]),
        "albums": None,
        "artists": None,
    }
    ensure_catalog_tables(spark, "other", history, f"{tmp_path}/other")
    pages_df = make_pages_df(
        spark,
        *[
            (
                1,
                FETCHED_AT,
                [item(FETCHED_AT), item(FETCHED_AT - HOUR), item(FETCHED_AT - 2 * DAY)],
            )
        ]
        * 2,
        (1, FETCHED_AT + HOUR, []),
        (2, FETCHED_AT, [item(FETCHED_AT, name=None)]),
    )

    def load():
        return collect_sorted_rows(
            load_and_reconcile(
                pages_df,
                ensure_catalog_tables(spark, "mine", history, f"{tmp_path}/it's mine"),
            )
        )

    assert load() == [(1, 2, 0, 1, 3, 1, 0, 1, 1, 2), (2, 1, 1, 0, 1, 0, 1, 0, 0, 0)]
    assert load() == [(1, 2, 0, 1, 3, 1, 0, 2, 0, 2), (2, 1, 1, 0, 1, 0, 1, 0, 0, 0)]
    table_names = "mine.plays", "mine.albums", "other.plays", "other.albums"
    assert [spark.sql(f"SELECT * FROM {name}").count() for name in table_names] == [
        2,
        1,
        1,
        0,
    ]


def test_missing_plays_are_backfilled_once_from_nearest_valid_play(spark, tmp_path):
    def make_play(listener_id, played_at, track_name, track_id="t"):
        return listener_id, played_at, track_name, 50, track_id, "album", "a", played_at

    history = [
        make_play(1, NOW + 10 * DAY, "last", "other"),
        make_play(3, NOW - DAY, "earlier, larger id"),
        make_play(2, NOW - DAY, "earlier"),
        make_play(2, NOW, None),
        make_play(2, NOW + DAY, "later"),
    ]
    star = ensure_tables(
        spark, str(tmp_path), {"plays": literal_rows(spark, history, schemas.PLAYS)}
    )
    logged_plays = [
        (0 * DAY, "t"),
        (MINUTE, "t"),
        (2 * MINUTE, "unheard"),
        (10 * DAY, "t"),
        (11 * DAY, "t"),
    ]
    feed_rows = [
        (log_id, 1, FETCHED_AT + offset, FETCHED_AT, track_id, "a")
        for log_id, (offset, track_id) in enumerate(logged_plays)
    ]

    def recover():
        missing_plays_df = recover_from_feed(
            literal_rows(spark, feed_rows, schemas.FEED), star
        )
        return [
            row[1:]
            for row in collect_sorted_rows(
                missing_plays_df, "timestamp_id", "track_name", "recovered"
            )
        ]

    assert recover() == [("earlier", True), ("later", True), (None, False)]
    assert recover() == [(None, False)]
    assert star.plays.read().count() == 7


def test_summary_refresh_overwrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path
):
    def make_play(listener_id, play_day, artist_id, load_day):
        return (
            listener_id,
            datetime(2024, 1, play_day),
            "n",
            1,
            "t",
            "b",
            artist_id,
            load_day and datetime(2024, 1, load_day),
        )

    rows = [
        make_play(1, 1, "a", 2),
        make_play(2, 1, None, None),
        make_play(1, 2, "a", 3),
        make_play(3, 1, "a", 9),
    ]
    plays_df = literal_rows(spark, rows, schemas.PLAYS)
    summary = DailySummary(spark, str(tmp_path))
    jan_1, jan_2, jan_9 = (date(2024, 1, day) for day in (1, 2, 9))
    summary.build(plays_df, before=jan_9)
    unaffected_files = sorted(tmp_path.rglob("play_date=2024-01-02/*"))

    assert [
        summary.refresh(plays_df, load_date) for load_date in (jan_9, jan_9, jan_2)
    ] == [1, 1, 1]

    assert collect_sorted_rows(summary.read()) == [
        (jan_1, None, 1, 1, jan_9),
        (jan_1, "a", 2, 2, jan_9),
        (jan_2, "a", 1, 1, None),
    ]
    assert sorted(tmp_path.rglob("play_date=2024-01-02/*")) == unaffected_files


def test_erasure_removes_rows_from_all_files_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    queries.erase_listeners(spark, awkward_dir, str(tmp_path))
    files_before_rerun = sorted(tmp_path.rglob("*.parquet"))

    for table_dir in tmp_path.iterdir():
        input_df = read_input(spark, awkward_dir, table_dir.name)
        all_files_df = spark.read.schema(input_df.schema).parquet(
            str(table_dir), recursiveFileLookup=True
        )
        assert sorted(all_files_df.toJSON().collect()) == sorted(
            input_df.filter("listener_id % 7 != 0").toJSON().collect()
        )
    assert (
        queries.erase_listeners(spark, awkward_dir, str(tmp_path))
        .filter("erased")
        .isEmpty()
    )
    assert sorted(tmp_path.rglob("*.parquet")) == files_before_rerun


def test_interrupted_erasure_preserves_rows_and_rerun_lists_old_versions_without_deleting(
    spark, tmp_path
):
    ensure_tables(
        spark,
        str(tmp_path),
        {"plays": make_plays_df(spark, [(1, NOW, "t", "a"), (2, NOW, "t", "a")])},
    )
    requests_df = spark.range(1, 2).toDF("listener_id")
    erase([Star(spark, str(tmp_path)).plays], requests_df)
    Path(Star(spark, str(tmp_path)).plays.current_folder(), "_SUCCESS").unlink()
    assert collect_sorted_rows(
        Star(spark, str(tmp_path)).plays.read(), "listener_id"
    ) == [(1,), (2,)]

    rerun_result = erase([Star(spark, str(tmp_path)).plays], requests_df)

    assert collect_sorted_rows(rerun_result.counts) == [
        ("plays", 1, True, 1, 0),
        ("plays", 2, False, 1, 1),
    ]
    assert [
        Path(version_dir).name
        for version_dir in rerun_result.superseded
        if Path(version_dir).exists()
    ] == ["v00000", "v00001"]


@pytest.mark.usefixtures("daylight_saving_zone")
def test_maintenance_commands_share_star_schema_tables(spark, tmp_path):
    table_args = ["--tables", str(tmp_path)]
    star = ensure_tables(
        spark,
        str(tmp_path),
        {"plays": make_plays_df(spark, [(1, NOW, "t", "a"), (2, NOW, "t", "a")])},
    )
    feed_df = literal_rows(
        spark, [(1, 1, FETCHED_AT - HOUR, FETCHED_AT, "t", "a")], schemas.FEED
    )
    feed_df.write.parquet(f"{tmp_path}/feed")
    (tmp_path / "requests").write_text("2\n")

    main(["erase", "--listeners", f"{tmp_path}/requests", *table_args])
    main(["summarize", "--date", "2024-07-02", *table_args])
    main(["recover-feed", "--feed", f"{tmp_path}/feed", *table_args])

    assert collect_sorted_rows(star.plays.read(), "listener_id") == [(1,), (1,)]
    assert collect_sorted_rows(DailySummary(spark, str(tmp_path)).read()) == [
        (NOW.date(), "a", 1, 1, NOW.date())
    ]
