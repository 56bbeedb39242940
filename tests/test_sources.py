"""Tests for reading pages and raw responses, and for the Parquet and database tables."""

import json
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from playledger import schemas
from playledger.operators.spans import DateSpan
from playledger.plans.page_load import run_load
from playledger.session import session_settings
from playledger.sources.inputs import read_stored
from playledger.sources.literals import literal_rows
from playledger.sources.pages import read_pages
from playledger.sources.responses import decode_pages
from playledger.sources.star import ARTISTS, PLAYS, Star, ensure_tables
from playledger.sources.tables import Table
from tests.builders import DAY, FETCHED_AT, item, make_pages_df, make_plays_df
from tests.compare import collect_sorted_rows

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def make_artists_df(spark, *artist_ids):
    return literal_rows(
        spark, [(artist_id, "Ava", "url") for artist_id in artist_ids], schemas.ARTISTS
    )


def test_read_pages_parses_json_and_raises_on_corrupt_input(spark, tmp_path):
    page = {
        "listener_id": 1,
        "fetched_at": FETCHED_AT.isoformat(),
        "items": [item(FETCHED_AT)],
        "unused": 1,
    }
    (tmp_path / "sound.json").write_text(json.dumps(page))
    assert collect_sorted_rows(
        read_pages(spark, str(tmp_path), "json")
    ) == collect_sorted_rows(make_pages_df(spark, (1, FETCHED_AT, page["items"])))

    # This line is deliberately corrupted for the test.
    (tmp_path / "damaged.json").write_text("{bad")
    with pytest.raises(SPARK_ERRORS):
        read_pages(spark, str(tmp_path), "json").collect()


def test_decode_pages_accepts_only_json_integers_as_numbers_and_isolates_invalid_fields(
    spark,
):
    # These synthetic bodies deliberately contain type mismatches and duplicate keys.
    popularity_values = [
        "47",
        "-0",
        '"47"',
        "47.5",
        "4.7e1",
        "true",
        "[47]",
        "null",
        "3000000000",
    ]
    template = (
        '{"track": {"x": 1, "x": 2, "artists": 5, "popularity": %s, "id": "\\u0074"}}'
    )
    tracks = [template % value for value in popularity_values]
    responses_df = literal_rows(
        spark,
        [(1, FETCHED_AT, f'{{"items": [3, {", ".join(tracks)}]}}')],
        schemas.RESPONSES,
    )

    decoded_rows = collect_sorted_rows(
        decode_pages(responses_df),
        "outcome",
        "items.track.popularity",
        "items.track.id",
    )
    assert decoded_rows == [
        ("page", [None, 47, 0] + [None] * 6 + [2**31 - 1], [None] + ["t"] * 9)
    ]


def test_decode_pages_accepts_only_json_strings_for_string_fields(spark):
    # These synthetic IDs deliberately include non-string types.
    items = [
        {"track": {"id": track_id}} for track_id in ("7", 7, True, {"x": 1}, ["t"])
    ]
    responses_df = literal_rows(
        spark, [(1, FETCHED_AT, json.dumps({"items": items}))], schemas.RESPONSES
    )
    assert collect_sorted_rows(decode_pages(responses_df), "items.track.id") == [
        (["7", None, None, None, None],)
    ]


def test_decode_pages_ignores_unknown_fields_exceeding_parser_limits(spark):
    track_name = '[[{" ' + "1" * 200
    nested_json = '[{"]\\"": ' * 1500 + "1" + "}]" * 1500
    items_json = json.dumps([{"track": {"name": track_name}}])
    # The last two bodies are deliberately corrupted for the test.
    field_values = [
        nested_json,
        "9" * 1500,
        f"[{nested_json}, 0.{'1' * 1500}, {nested_json}]",
        nested_json[:-1],
        f"{nested_json} 1",
    ]
    responses = [
        (i, FETCHED_AT, f'{{"x": {value}, "items": {items_json}}}')
        for i, value in enumerate(field_values)
    ]

    decoded_rows = collect_sorted_rows(
        decode_pages(literal_rows(spark, responses, schemas.RESPONSES)),
        "outcome",
        "items.track.name",
    )
    assert decoded_rows == [("malformed", None)] * 2 + [("page", [track_name])] * 3


def test_date_range_read_prunes_partitions(spark, tmp_path):
    history_df = make_plays_df(
        spark,
        [(1, datetime(2024, 1, 30, 23) + day * DAY, "t", "a") for day in range(6)],
    )
    ensure_tables(spark, str(tmp_path), {"plays": history_df})

    plays_table = Star(spark, str(tmp_path)).plays
    pruned_df = plays_table.read(DateSpan(date(2024, 2, 2), date(2024, 2, 3)))
    assert {Path(file).parent.name for file in pruned_df.inputFiles()} == {
        "play_date=2024-02-02",
        "play_date=2024-02-03",
    }
    assert {2, 3} <= {
        timestamp.day for (timestamp,) in collect_sorted_rows(pruned_df, "timestamp_id")
    }
    assert plays_table.append_new(history_df) == 0


def test_append_new_skips_existing_keys_when_table_exceeds_broadcast_threshold(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), ARTISTS)
    table.create(make_artists_df(spark, *map(str, range(5000))))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert table.append_new(make_artists_df(spark, "4999", "5000")) == 1


def test_ensure_tables_does_not_modify_existing_tables(spark, awkward_dir, tmp_path):
    history = read_stored(spark, awkward_dir)
    ensure_tables(spark, str(tmp_path), history)
    files_before = sorted(tmp_path.rglob("*"))

    star = ensure_tables(
        spark, str(tmp_path), {name: df.limit(1) for name, df in history.items()}
    )

    assert sorted(tmp_path.rglob("*")) == files_before
    for name, df in history.items():
        assert collect_sorted_rows(
            star.tables[name].read(), *df.columns
        ) == collect_sorted_rows(df)


def test_interrupted_replace_preserves_existing_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), ARTISTS)
    table.create(make_artists_df(spark, "a", "b"))

    with pytest.raises(SPARK_ERRORS):
        table.replace(
            table.read().withColumn(
                "name", expr("IF(artist_id = 'b', raise_error('stop'), 'New')")
            )
        )
    table.replace(make_artists_df(spark, "a"))
    Path(table.current_folder(), "_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        make_artists_df(spark, "a", "b")
    )

    table.replace(table.read().filter("artist_id = 'b'"))
    table.append_new(make_artists_df(spark, "b", "c"))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        make_artists_df(spark, "b", "c")
    )


def test_append_new_ignores_orphaned_task_output(spark, tmp_path):
    table = Table(spark, str(tmp_path), ARTISTS)
    table.create(make_artists_df(spark, "a"))
    make_artists_df(spark, "b").write.parquet(
        f"{table.current_folder()}/_temporary/0/task_killed_m_000000"
    )

    assert table.append_new(make_artists_df(spark, "b")) == 1
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        make_artists_df(spark, "a", "b")
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("column", "value"), [("popularity", 32768), ("track_id", "x" * 23)]
)
def test_append_rejects_oversized_values_instead_of_truncating(
    spark, tmp_path, column, value, ansi
):
    table = Table(spark, str(tmp_path), PLAYS)
    invalid_df = make_plays_df(spark, [(1, datetime(2024, 1, 1), "t", "a")]).withColumn(
        column, lit(value)
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        SPARK_ERRORS, match="does not fit"
    ):
        table.append(invalid_df)
    assert collect_sorted_rows(table.read()) == []
