"""Audits of staged rows, and of the primary and foreign key constraints that Parquet tables do not enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, when

from playledger.functions.fitness import fetch_cutoff, has_null
from playledger.operators import checks
from playledger.operators.lookup import join_dimension
from playledger.rules import DEFAULT_RULES, LoadRules
from playledger.schemas import ALBUM_KEY, ARTIST_KEY, PAGE_KEY, PLAY_COLUMNS, PLAY_KEY


def play_batch_report(staged: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Count check violations per staged batch of plays, and report the first failing check as ``status``."""
    violation_counts = staged.groupBy(*PAGE_KEY).agg(
        count("*").alias("row_count"),
        checks.check_unique(["timestamp_id"]).violations.alias("duplicate_keys"),
        checks.check_no_nulls(PLAY_COLUMNS).violations.alias("null_rows"),
        checks.check_freshness("timestamp_id", fetch_cutoff(rules)).violations.alias(
            "stale_rows"
        ),
        checks.check_saturation(rules.cap).violations.alias("saturated"),
    )
    status = (
        when(col("duplicate_keys") > 0, "duplicate_key")
        .when(col("null_rows") > 0, "null_value")
        .when(col("stale_rows") > 0, "stale")
        .when(col("saturated") > 0, "saturated")
        .otherwise("ok")
    )
    return violation_counts.withColumn("status", status).drop("saturated")


def key_violations(
    stored: Mapping[str, DataFrame], staged: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the play, album and artist keys that would be null or duplicated if staged rows were appended as is."""

    def find_violations(table: str, key_cols: Sequence[str]) -> DataFrame:
        combined = (
            stored[table]
            .selectExpr(*key_cols, "true AS stored")
            .union(staged[table].selectExpr(*key_cols, "false"))
        )
        key_counts = combined.groupBy(*key_cols).agg(
            expr("count_if(stored) AS stored_rows"),
            expr("count_if(NOT stored) AS staged_rows"),
        )
        violation_type = when(has_null(key_cols), "null_key").when(
            expr("stored_rows + staged_rows > 1"), "repeated_key"
        )
        violations = key_counts.withColumn("problem", violation_type).dropna(
            subset="problem"
        )
        return violations.withColumnsRenamed(
            {"album_id": "member_id", "artist_id": "member_id"}
        )

    table_keys = {"plays": PLAY_KEY, "albums": ALBUM_KEY, "artists": ARTIST_KEY}
    report = checks.combine_reports(
        {table: find_violations(table, key) for table, key in table_keys.items()}
    )
    return report.select(
        "table_name", *PLAY_KEY, "member_id", "problem", "stored_rows", "staged_rows"
    )


def orphan_plays(plays: DataFrame, albums: DataFrame, artists: DataFrame) -> DataFrame:
    """Count plays per load date whose album and artist foreign keys are orphaned, null or both matched."""
    play_keys = plays.selectExpr(
        "to_date(date_time_inserted) AS load_date", *PLAY_KEY, "album_id", "artist_id"
    )
    with_album = join_dimension(
        play_keys, albums.selectExpr("album_id", "true AS has_album"), ALBUM_KEY
    )
    with_dimensions = join_dimension(
        with_album,
        artists.selectExpr("artist_id", "true AS has_artist"),
        ARTIST_KEY,
        skew_of=play_keys,
    )
    return with_dimensions.groupBy("load_date").agg(
        count("*").alias("plays"),
        expr("count_if(album_id IS NOT NULL AND has_album IS NULL) AS album_orphans"),
        expr(
            "count_if(artist_id IS NOT NULL AND has_artist IS NULL) AS artist_orphans"
        ),
        expr("count_if(album_id IS NULL OR artist_id IS NULL) AS null_references"),
        expr("count_if(has_album AND has_artist) AS fully_joined"),
    )
