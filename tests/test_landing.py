"""Test writing stored rows to landing directories as streaming input."""

import uuid

import pytest

from playledger.streaming import queries
from playledger.streaming.runner import Arrivals
from tests.builders import FETCHED_AT, item, write_inputs
from tests.compare import collect_sorted_rows

PAGE = (1, FETCHED_AT, [item(FETCHED_AT)])


@pytest.fixture
def landing_plans(spark, monkeypatch):
    """Capture the physical plan for the partitioned write at the time of each `Arrivals.land` call."""
    original_land, plans = Arrivals.land, []

    def land_spy(arrivals, df, path, partition_by):
        table_name = f"landing_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {table_name} ({df.schema.toDDL()}) USING parquet PARTITIONED BY ({partition_by})"
        )
        plans.append(
            spark.sql(
                f"EXPLAIN INSERT INTO {table_name} SELECT * FROM {{rows}}", rows=df
            )
            .first()
            .plan
        )
        spark.sql(f"DROP TABLE {table_name}")
        original_land(arrivals, df, path, partition_by)

    monkeypatch.setattr(Arrivals, "land", land_spy)
    return plans


def test_pages_are_written_without_sorting(spark, tmp_path, landing_plans):
    loaded_df = queries.stream_ingest_pages(
        spark, write_inputs(tmp_path, {"play_pages": [PAGE]})
    )

    assert collect_sorted_rows(loaded_df, "listener_id", "track_id") == [(1, "trk1")]
    assert [("WriteFiles" in plan, "Sort" in plan) for plan in landing_plans] == [
        (True, False)
    ]


def test_feed_and_pages_are_both_written_without_sorting(
    spark, tmp_path, landing_plans
):
    tables = {
        "play_pages": [PAGE],
        "play_log": [(1, 1, FETCHED_AT, FETCHED_AT, "trk1", "art1")],
    }

    matches_df = queries.stream_match_plays_to_pages(
        spark, write_inputs(tmp_path, tables)
    )

    assert collect_sorted_rows(matches_df, "listener_id", "capturing_pages") == [(1, 1)]
    assert [("WriteFiles" in plan, "Sort" in plan) for plan in landing_plans] == [
        (True, False)
    ] * 2
