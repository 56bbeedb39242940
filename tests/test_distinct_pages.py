"""Test that redelivered pages are deduplicated while keeping each task's sort small."""

import re

import pytest

from playledger.operators.items import dedup_pages
from tests.compare import collect_sorted_rows


def pages(spark, num_pages, listener_expr="id"):
    keys_df = spark.range(num_pages).selectExpr(f"{listener_expr} AS listener_id")
    return keys_df.selectExpr(
        "*",
        "timestamp_seconds(listener_id) AS fetched_at",
        "array(string(listener_id)) AS items",
    )


def test_dedup_scales_partitions_with_input_and_sorts_only_after_shuffle(spark):
    def get_shuffle_partition_count(num_pages):
        plan = (
            dedup_pages(pages(spark, num_pages))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        assert "Sort" not in plan.partition("Exchange")[2]
        return int(re.search(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)[1])

    num_pages = 2**19 * spark.sparkContext.defaultParallelism
    assert get_shuffle_partition_count(
        3 * num_pages
    ) == 3 * get_shuffle_partition_count(num_pages)


@pytest.mark.usefixtures("without_broadcasts")
def test_deduplicates_redelivered_pages_with_skewed_keys(spark):
    pages_df = pages(
        spark, 600_000, "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 100 END"
    )
    assert collect_sorted_rows(dedup_pages(pages_df)) == collect_sorted_rows(
        pages_df.distinct()
    )
