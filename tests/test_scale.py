"""Tests for scalability properties that results on small inputs cannot reveal: scans, shuffles and skew."""

import re
from collections import Counter
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from playledger.analytics import queries as analytics
from playledger.audits import coverage
from playledger.audits import queries as audits
from playledger.cli import discover_queries
from playledger.operators import lookup, merging
from playledger.operators import queries as operators
from playledger.operators.screening import explode_accepted_items, classify_pages
from playledger.plans import derived_tables, preview
from playledger.plans import queries as plans
from playledger.schemas import FEED
from playledger.session import run_concurrently, session_settings
from playledger.sources import folders
from playledger.sources.inputs import read_input
from playledger.sources.literals import literal_rows
from playledger.sources.star import ensure_tables
from playledger.workspace import materialize, get_shared_dir, temporary_workspace
from tests.builders import (
    DAY,
    FETCHED_AT,
    item,
    make_pages_df,
    make_play_row,
    make_plays_df,
    to_local_time,
    write_inputs,
)
from tests.compare import collect_sorted_rows


def get_physical_plan(df):
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(df):
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        sizes = Counter(collect_sorted_rows(df.select(spark_partition_id()))).values()
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.usefixtures("without_broadcasts")
def test_join_dimension_avoids_skew_on_hot_and_null_keys_and_matches_plain_join(
    spark, how
):
    facts = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 8 WHEN 1 THEN NULL ELSE id END AS key"
    )
    dimension = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")

    joined_df = lookup.join_dimension(facts, dimension, ["key"], how)
    plain_join_df = facts.join(dimension, "key", how)

    assert collect_sorted_rows(joined_df) == collect_sorted_rows(plain_join_df)
    assert (
        largest_partition_share(joined_df)
        < 0.3
        < 1 / 3
        <= largest_partition_share(plain_join_df)
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_hot_key_salt_count_scales_with_row_share(spark):
    facts = spark.range(1000).selectExpr(
        "CASE WHEN id < 600 THEN 0 WHEN id < 750 THEN 1 ELSE id END AS key"
    )
    assert sorted(lookup.find_hot_keys(facts, ["key"]).values()) == [128, 512]


def test_lookup_broadcasts_only_within_threshold(spark, tiny_dir):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        analytics.listening_history(spark, tiny_dir)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in get_physical_plan(
            analytics.listening_history(spark, tiny_dir)
        )


def test_page_validation_avoids_shuffle_and_parses_timestamps_once(spark, tiny_dir):
    plan = get_physical_plan(
        explode_accepted_items(
            classify_pages(read_input(spark, tiny_dir, "play_pages"))
        )
    )
    assert "Exchange" not in plan
    assert len(re.findall(r"played_at as timestamp", plan)) == 1


def test_new_plays_uses_anti_join_and_reads_only_stored_key_columns(spark, tiny_dir):
    plan = get_physical_plan(plans.new_plays_last_day(spark, tiny_dir))
    assert "LeftAnti" in plan
    assert "ReadSchema: struct<listener_id:bigint,timestamp_id:timestamp_ntz>" in plan


def test_comparisons_with_stored_plays_prune_date_partitions(spark, tmp_path):
    today = to_local_time(FETCHED_AT)
    history_df = make_plays_df(
        spark, [(1, today - day * DAY, "t", "a") for day in range(0, 366, 5)]
    )
    stored_df = ensure_tables(spark, str(tmp_path), {"plays": history_df}).plays.read()
    pages = make_pages_df(spark, (2, FETCHED_AT, [item(FETCHED_AT)]))
    comparisons = [
        preview.find_new_recent_plays(pages, stored_df),
        preview.build_page_report(pages, stored_df),
        merging.new_plays(make_plays_df(spark, [(2, today, "t", "a")]), stored_df),
        coverage.reconcile(
            literal_rows(spark, [(1, 2, FETCHED_AT, FETCHED_AT, "t", "a")], FEED),
            stored_df,
        ),
    ]

    def get_scanned_file_counts(df):
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            assert df.collect()
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
        scans = (leaves.apply(i) for i in range(leaves.size()))
        return {
            scan.metrics().apply("numFiles").value()
            for scan in scans
            if "play_date" in scan.schema().toDDL()
        }

    assert len(stored_df.inputFiles()) == 74
    assert [get_scanned_file_counts(df) for df in comparisons] == [{1}] * 4


@pytest.mark.parametrize(
    "name",
    "daily_load daily_load_from_json load_restart_after_stop scheduled_catch_up strict_load_with_retry "
    "load_with_row_quarantine backfill_missed_plays salvage_rejected_pages stream_ingest_pages".split(),
)
def test_every_load_partitions_plays_by_date_even_with_small_history(
    spark, tmp_path, name
):
    data_dir = write_inputs(
        tmp_path, {"stored_plays": [make_play_row(1, datetime(2024, 3, 9), "t", "a")]}
    )
    with session_settings(spark, {"playledger.workspace": str(tmp_path)}):
        discover_queries()[name](spark, data_dir)
    assert [
        partition_dir.name for partition_dir in tmp_path.glob("star-*/plays/v00000/*=*")
    ] == ["play_date=2024-03-09"]


def test_sessionization_uses_one_scan_and_one_shuffle_without_skew(spark, tiny_dir):
    plan = get_physical_plan(analytics.listening_sessions(spark, tiny_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_unused_nested_item_fields_are_pruned(spark, tiny_dir):
    assert "items:array<struct<played_at:string>>>" in get_physical_plan(
        audits.polling_gaps(spark, tiny_dir)
    )
    assert "items:array<struct<played_at:string>>>" in get_physical_plan(
        operators.window_counts(spark, tiny_dir)
    )
    assert "album" not in get_physical_plan(
        derived_tables.track_credits(read_input(spark, tiny_dir, "play_pages"))
    )


@pytest.mark.parametrize(
    "query",
    [
        audits.latest_plays,
        analytics.top_artists_per_listener,
        analytics.top_albums_by_month,
        analytics.weekly_track_chart,
        analytics.forgotten_favourites,
    ],
)
@pytest.mark.usefixtures("without_broadcasts")
def test_rankings_apply_window_group_limit_before_shuffle(spark, tiny_dir, query):
    plan = get_physical_plan(query(spark, tiny_dir))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan)
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_temporary_workspace_removes_only_its_own_tables(spark):
    external_files = materialize(spark.range(3), "numbers").inputFiles()
    with temporary_workspace(spark):
        (workspace_files,) = run_concurrently(
            spark, [lambda: materialize(spark.range(3), "numbers").inputFiles()]
        )

    assert all(folders.exists(spark, file) for file in external_files)
    assert workspace_files and not any(
        folders.exists(spark, file) for file in workspace_files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
