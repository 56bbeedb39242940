"""Tests for sketch estimates against exact results, using enough synthetic plays to exceed sketch capacity."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from playledger.schemas import PLAYS
from playledger.sketches import estimates, queries
from playledger.sources.inputs import input_path, read_input
from tests.compare import collect_sorted_rows, fetch_sql_rows

MONTH_SQL = "date_trunc('month', timestamp_id)::DATE"


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("crowded"))
    plays = spark.range(0, 300_000, numPartitions=5).selectExpr(
        "pmod(xxhash64(id), 150000) AS listener_id",
        "timestampadd(SECOND, id * 20 + IF(id > 200000, 3000000, 0), TIMESTAMP_NTZ '2024-01-01') AS timestamp_id",
        "'Dawn' AS track_name",
        "50S AS popularity",
        "nullif(string(floor(pow(1e7, rand(1)))), '2') AS track_id",
        "'alb1' AS album_id",
        "nullif(string(floor(pow(200, rand(2)))), '2') AS artist_id",
        "timestampadd(MILLISECOND, floor(pow(1e9, rand(3))) - 99, timestamp_id) AS date_time_inserted",
    )
    pq.write_table(
        plays.to(PLAYS).toArrow(),
        input_path(input_dir, "stored_plays"),
        row_group_size=50_000,
    )
    return input_dir


@pytest.fixture(params=["crowded_dir", "awkward_dir"])
def data_dir(request, daylight_saving_zone):
    return request.getfixturevalue(request.param)


def assert_close(actual, expected, num_approx_cols):
    assert [row[:-num_approx_cols] for row in actual] == [
        row[:-num_approx_cols] for row in expected
    ]
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row[-num_approx_cols:] == pytest.approx(
            expected_row[-num_approx_cols:], rel=0.04
        )


def test_monthly_and_merged_artist_reach_are_within_tolerance(
    spark, data_dir, tmp_path
):
    exact_sql = f"""
        SELECT artist_id, {MONTH_SQL} AS month, count(*), count(DISTINCT listener_id)
        FROM stored_plays WHERE artist_id IS NOT NULL GROUP BY artist_id, ROLLUP (month)"""
    assert_close(
        collect_sorted_rows(
            queries.approx_artist_reach(spark, data_dir, str(tmp_path))
        ),
        fetch_sql_rows(data_dir, exact_sql),
        1,
    )

    sketches_df = spark.read.parquet(str(tmp_path / "artist_reach_sketches" / "v00000"))
    assert sketches_df.agg(F.max(length("listeners"))).first()[0] < 17_000


def test_rolling_audience_is_within_tolerance_on_every_date(spark, data_dir):
    exact_sql = """
        SELECT day, count(*), count(DISTINCT listener_id), count(DISTINCT track_id)
        FROM (SELECT DISTINCT timestamp_id::DATE AS day FROM stored_plays)
        JOIN stored_plays ON timestamp_id::DATE BETWEEN day - 27 AND day GROUP BY day"""
    assert_close(
        collect_sorted_rows(queries.approx_rolling_audience(spark, data_dir)),
        fetch_sql_rows(data_dir, exact_sql),
        2,
    )


def test_delay_quantiles_are_within_rank_error_bound(spark, data_dir):
    exact_sql = f"""
        SELECT {MONTH_SQL}, list_sort(list((epoch_us(date_time_inserted) - epoch_us(timestamp_id)) / 1e6))
        FROM stored_plays WHERE date_time_inserted IS NOT NULL GROUP BY ALL"""
    actual = collect_sorted_rows(queries.approx_load_delay_quantiles(spark, data_dir))
    for (month, play_count, *quantiles), (exact_month, delays) in zip(
        actual, fetch_sql_rows(data_dir, exact_sql), strict=True
    ):
        assert (month, play_count) == (exact_month, len(delays))
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.001) * play_count), 1)
            max_rank = math.ceil((probability + 0.001) * play_count)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


@pytest.mark.parametrize("order", ["timestamp_id", "track_id"])
def test_heavy_hitter_error_bounds_hold_regardless_of_input_order(
    spark, data_dir, order
):
    counts = dict(
        fetch_sql_rows(
            data_dir,
            "SELECT track_id, count(*) FROM stored_plays WHERE track_id NOTNULL GROUP BY ALL",
        )
    )
    total = sum(counts.values())
    heavy_hitters = collect_sorted_rows(
        estimates.find_heavy_hitter_tracks(
            read_input(spark, data_dir, "stored_plays").repartitionByRange(3, order)
        )
    )

    assert {
        track for track, play_count in counts.items() if play_count >= total / 1000
    } <= {track for track, *_ in heavy_hitters}
    for track, estimate, reported_total in heavy_hitters:
        assert reported_total == total
        assert counts[track] >= total / 2000
        assert abs(estimate - counts[track]) <= total / 4000
