"""Test the command-line interface."""

import json
from pathlib import Path

import pytest

from playledger.cli import main, discover_queries
from playledger.plans.staged_load import ListenerValidationError
from playledger.schemas import FEED, RESPONSES
from playledger.sources.inputs import input_path
from playledger.sources.literals import literal_rows
from playledger.sources.responses import land_responses
from playledger.sources.star import Star
from playledger.streaming.ingest import CapAlerts
from playledger.streaming.views import PlayCaptures
from tests.builders import DAY, FETCHED_AT, HOUR, item, make_pages_df
from tests.compare import collect_sorted_rows


def test_load_commands_write_to_same_star_schema(spark, tmp_path, capsys):
    pages_dir, responses_dir, tables_dir = (
        str(tmp_path / name) for name in ("pages", "answers", "star")
    )
    pages = [
        (1, FETCHED_AT + day * DAY, [item(FETCHED_AT + day * DAY, f"day {day}")])
        for day in range(3)
    ]
    make_pages_df(
        spark,
        *pages,
        (2, FETCHED_AT, [item(FETCHED_AT - 30 * HOUR, "old", album_id="alb2")]),
    ).write.json(pages_dir)
    response = (
        3,
        FETCHED_AT,
        json.dumps({"items": [item(FETCHED_AT - 30 * HOUR, "raw")]}),
    )
    land_responses(literal_rows(spark, [response], RESPONSES), responses_dir)

    def run_and_get_track_ids(*command):
        source_args = (
            ["--answers", responses_dir]
            if command[0] == "load-json"
            else ["--pages", pages_dir, "--format", "json"]
        )
        main([*command, *source_args, "--tables", tables_dir])
        return [
            track_id
            for (track_id,) in collect_sorted_rows(
                Star(spark, tables_dir).plays.read(), "track_id"
            )
        ]

    assert run_and_get_track_ids("load", "--date", "2024-07-02") == ["day 0"]
    assert json.loads(capsys.readouterr().out)["plays_inserted"] == 1
    assert run_and_get_track_ids("catch-up", "--through", "2024-07-03") == [
        "day 0",
        "day 1",
    ]
    assert run_and_get_track_ids("ingest") == ["day 0", "day 1", "day 2"]
    assert run_and_get_track_ids("load-json", "--lookback-hours", "30") == [
        "day 0",
        "day 1",
        "day 2",
        "raw",
    ]
    assert run_and_get_track_ids("recover") == ["day 0", "day 1", "day 2", "old", "raw"]
    assert json.loads(capsys.readouterr().out.splitlines()[-1]) == {
        "plays_inserted": 1,
        "members_repaired": 1,
    }


def test_staged_load_fails_on_invalid_rows_by_default_and_compaction_preserves_rows(
    spark, awkward_dir, tmp_path
):
    command = [
        "load-staged",
        "--staged",
        input_path(awkward_dir, "staged_plays"),
        "--tables",
        str(tmp_path),
    ]
    with pytest.raises(ListenerValidationError):
        main([*command, "--history", awkward_dir])
    main([*command, "--bad-rows", "quarantine"])
    before_df = Star(spark, str(tmp_path)).plays.read()

    main(["compact", "--tables", str(tmp_path)])

    after_df = Star(spark, str(tmp_path)).plays.read()
    assert collect_sorted_rows(after_df) == collect_sorted_rows(before_df)
    assert len(after_df.inputFiles()) < len(before_df.inputFiles())


def test_follow_command_updates_alerts_table(spark, tmp_path):
    feed_dir = str(tmp_path / "feed")
    tables_dir = str(tmp_path / "live")
    literal_rows(spark, [(1, 1, FETCHED_AT, FETCHED_AT, "t", "a")], FEED).write.parquet(
        feed_dir
    )
    main(
        [
            "follow",
            "alerts",
            "--feed",
            feed_dir,
            "--tables",
            tables_dir,
            "--cap",
            "1",
            "--files-per-batch",
            "5",
        ]
    )
    assert collect_sorted_rows(CapAlerts(spark, tables_dir).read()) == [
        (1, FETCHED_AT.date(), FETCHED_AT)
    ]


def test_match_command_reads_both_landing_directories(spark, tmp_path):
    feed_dir, pages_dir, tables_dir = (
        str(tmp_path / name) for name in ("feed", "pages", "live")
    )
    literal_rows(spark, [(1, 1, FETCHED_AT, FETCHED_AT, "t", "a")], FEED).write.parquet(
        feed_dir
    )
    make_pages_df(spark, (1, FETCHED_AT + HOUR, [item(FETCHED_AT)])).write.parquet(
        pages_dir
    )
    main(["match", "--feed", feed_dir, "--pages", pages_dir, "--tables", tables_dir])
    assert collect_sorted_rows(PlayCaptures(spark, tables_dir).table.read()) == [
        (1, FETCHED_AT, 1, FETCHED_AT + HOUR)
    ]


def test_query_command_writes_parquet(spark, tiny_dir, tmp_path):
    main(
        [
            "query",
            "listening_clock",
            "--data",
            tiny_dir,
            "--output",
            str(tmp_path / "clock"),
        ]
    )
    expected_df = discover_queries()["listening_clock"](spark, tiny_dir)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "clock"))
    ) == collect_sorted_rows(expected_df)


def test_all_queries_are_described_in_list_output_and_readme(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(discover_queries())
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in discover_queries() if f"- `{name}`: " not in readme] == []


def test_unknown_query_exits_with_usage_error(tiny_dir):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data", tiny_dir])
