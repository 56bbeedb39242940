"""Tests for parsing and converting timestamps and dates."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from playledger.functions import times
from playledger.rules import LoadRules
from playledger.session import session_settings
from playledger.sources.literals import literal_rows
from tests.builders import DAY, HOUR, to_local_time
from tests.compare import collect_sorted_rows

NOON = datetime(2024, 7, 2, 12, tzinfo=timezone.utc)


def parse_all(spark, parse_fn, values):
    df = literal_rows(spark, [[value] for value in values], "text STRING")
    return dict(collect_sorted_rows(df.withColumn("parsed", parse_fn(col("text")))))


def test_parse_played_at_requires_valid_timestamp_with_time_zone(spark):
    valid_cases = {
        "2024-07-02T12:00:00Z": NOON,
        "2024-07-02T12:00:00.5Z": NOON.replace(microsecond=500_000),
        "2024-07-02T17:30:00.000001+05:30": NOON.replace(microsecond=1),
        "2024-07-02T05:00:00-07:00": NOON,
    }
    invalid_inputs = [
        None,
        "",
        "2024-07-02",
        "2024-07-02T12:00:00",
        "2024-07-02 12:00:00Z",
        "2024-07-02T12:00:00.Z",
        "2024-07-02T12:00:00.1234567Z",
        "2024-07-02T12:00:00+0530",
        "2024-07-02T12:00:00Z\n",
        "2024-07-02T24:00:00Z",
        "2023-02-29T12:00:00Z",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert parse_all(spark, times.parse_played_at, expected) == expected


def test_parse_release_date_defaults_missing_month_and_day(spark):
    valid_cases = {
        "1999": date(1999, 1, 1),
        "2005-03": date(2005, 3, 1),
        "2024-02-29": date(2024, 2, 29),
        "0001": date.min,
    }
    expected = valid_cases | dict.fromkeys(
        [None, "", "0000", "999", "1999-13", "1999-5", "2023-02-29", "1999 ", "1999\n"]
    )
    assert parse_all(spark, times.parse_release_date, expected) == expected


@pytest.mark.parametrize(
    "zone", ["UTC", "America/Denver", "Asia/Kathmandu", "Australia/Lord_Howe"]
)
def test_conversions_ignore_session_time_zone(spark, zone):
    dst_transition_days = [
        datetime(2024, month, day, tzinfo=timezone.utc)
        for month, day in [(3, 10), (4, 6), (11, 3)]
    ]
    instants = [
        start + hours * HOUR + timedelta(microseconds=7)
        for start in dst_transition_days
        for hours in range(40)
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        converted_df = literal_rows(
            spark, [[instant] for instant in instants], "at TIMESTAMP"
        ).select(
            times.to_local_time("at", -7 * HOUR),
            times.utc_date("at"),
            times.add_duration("at", -DAY),
        )
        assert collect_sorted_rows(converted_df) == [
            (to_local_time(instant), instant.date(), instant - DAY)
            for instant in instants
        ]


@pytest.mark.parametrize(
    "setting", [{"cap": 0}, {"lookback": timedelta(0)}, {"artist_name_from": "label"}]
)
def test_load_rules_reject_invalid_settings(setting):
    with pytest.raises(ValueError):
        LoadRules(**setting)
