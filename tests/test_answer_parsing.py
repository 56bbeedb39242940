"""Test that loads read raw responses only once and clean up intermediate parsed data."""

import json

from playledger.plans.page_load import CORRUPT_RESPONSES, load_responses
from playledger.schemas import RESPONSES
from playledger.session import session_settings
from playledger.sources.literals import literal_rows
from playledger.sources.responses import land_responses, stream_responses
from playledger.sources.star import ensure_tables
from playledger.streaming.ingest import ingest_responses
from tests.builders import FETCHED_AT, item
from tests.compare import collect_sorted_rows

# The second body is deliberately corrupted for the test.
ANSWERS = [
    (1, FETCHED_AT, json.dumps({"items": [item(FETCHED_AT)]})),
    (2, FETCHED_AT, "{bad"),
]


def test_stream_reads_each_response_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    star = ensure_tables(spark, str(tmp_path / "star"))
    landing_dir = str(tmp_path / "landing")
    land_responses(literal_rows(spark, ANSWERS, RESPONSES), landing_dir)

    ingest_responses(
        stream_responses(spark, landing_dir).mapInArrow(count_rows, RESPONSES), star
    ).awaitTermination()

    assert rows_read.value == len(ANSWERS)
    assert collect_sorted_rows(star.plays.read(), "listener_id") == [(1,)]
    assert collect_sorted_rows(
        star.table(CORRUPT_RESPONSES).read(), "listener_id", "body"
    ) == [(2, "{bad")]


def test_load_cleans_up_parsed_responses(spark, tmp_path):
    star = ensure_tables(spark, str(tmp_path / "star"))
    with session_settings(spark, {"playledger.workspace": str(tmp_path / "scratch")}):
        assert (
            load_responses(literal_rows(spark, ANSWERS, RESPONSES), star).plays_inserted
            == 1
        )
    assert not list(tmp_path.glob("scratch/*"))
