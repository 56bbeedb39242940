"""Test anti-joining a batch against a table's existing keys without collecting either side to the driver."""

import pytest

from playledger.session import session_settings
from playledger.sources.star import ARTISTS
from playledger.sources.tables import Table
from playledger.workspace import materialize
from tests.compare import collect_sorted_rows


@pytest.mark.parametrize(
    "threshold", ["10m", "400k"], ids=["table fits", "only the batch fits"]
)
def test_anti_join_of_large_batch_and_table_avoids_broadcast(
    spark, tmp_path, threshold
):
    def make_artists_df(start, end):
        return spark.range(start, end).selectExpr(
            "left(md5(string(id)), 22) AS artist_id", "'' AS name", "'' AS url"
        )

    table = Table(spark, str(tmp_path), ARTISTS)
    table.create(make_artists_df(0, 100_000))
    batch_df = materialize(make_artists_df(90_000, 100_005), "batch")

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        unmatched_df = table.lacking(batch_df)
        assert sorted(map(tuple, unmatched_df.collect())) == collect_sorted_rows(
            make_artists_df(100_000, 100_005)
        )
    assert (
        "Broadcast" not in unmatched_df._jdf.queryExecution().executedPlan().toString()
    )
