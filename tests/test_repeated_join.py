"""Tests for joining a fact table repeatedly without reshuffling it."""

import pytest

from playledger.operators.lookup import repeated_join
from tests.compare import collect_sorted_rows


@pytest.mark.parametrize(
    "key", ["id % 500", "if(id % 3 = 0, 7, id % 500)"], ids=["even", "hot"]
)
@pytest.mark.usefixtures("without_broadcasts")
def test_repeated_join_matches_plain_join_and_shuffles_only_dimension(spark, key):
    facts = spark.range(3000).selectExpr(f"{key} AS key", "id AS fact")
    with repeated_join(facts, ["key"]) as join:
        for size in (10, 600):
            dimension = spark.range(size).selectExpr("id AS key", "-id AS value")
            joined_df = join(dimension)
            assert (
                joined_df._jdf.queryExecution()
                .executedPlan()
                .toString()
                .count("ENSURE_REQUIREMENTS")
                == 1
            )
            assert collect_sorted_rows(joined_df) == collect_sorted_rows(
                facts.join(dimension, "key")
            )
