"""Tests for reading the current rows of an upsert table while limiting the sort size per task."""

import re

import pytest

from playledger.operators import sizing
from playledger.schemas import BIGINT, build_schema
from playledger.sources.tables import TableSpec
from playledger.streaming.upserts import UpsertTable
from tests.compare import collect_sorted_rows

COUNTS = TableSpec(
    "counts", build_schema(listener_id=BIGINT, plays=BIGINT), ("listener_id",)
)


@pytest.fixture(autouse=True)
def small_sorts(monkeypatch):
    """Lower the per-task sort size so that a table with a few thousand rows is treated as large."""
    monkeypatch.setattr(sizing, "_STORED_BYTES_PER_SORT", 4096)


def counts(spark, num_rows, plays_expr):
    return spark.range(num_rows, numPartitions=1).selectExpr(
        "nullif(id, 0) AS listener_id", f"{plays_expr} AS plays"
    )


def test_read_scales_partitions_with_change_volume_and_sorts_only_after_shuffle(
    spark, tmp_path
):
    def count_shuffle_partitions(num_rows):
        table = UpsertTable(spark, str(tmp_path / str(num_rows)), COUNTS)
        table.upsert(counts(spark, num_rows, "xxhash64(id)"), 0)
        plan = table.read()._jdf.queryExecution().executedPlan().toString()
        assert "Sort" not in plan.partition("Exchange")[2]
        return int(re.search(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)[1])

    num_rows = 1000 * spark.sparkContext.defaultParallelism
    assert count_shuffle_partitions(4 * num_rows) > 3 * count_shuffle_partitions(
        num_rows
    )


def test_large_table_read_returns_latest_row_per_key_and_excludes_deleted_keys(
    spark, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), COUNTS)
    table.upsert(counts(spark, 3000, "1L"), 0)
    for _ in range(2):
        table.upsert(
            counts(spark, 1000, "2L").selectExpr("*", "listener_id <=> 7 AS removed"), 1
        )

    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        counts(spark, 3000, "if(id < 1000, 2L, 1L)").filter("NOT listener_id <=> 7")
    )
    assert collect_sorted_rows(table.read(before_batch=1)) == collect_sorted_rows(
        counts(spark, 3000, "1L")
    )
