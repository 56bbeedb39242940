"""Named audit queries over the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from playledger.audits import coverage, health, integrity, responses
from playledger.operators import checks
from playledger.sources.inputs import read_input, read_staged, read_stored


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify raw responses, so that malformed JSON or an API error is not mistaken for a day with no plays."""
    return responses.response_outcomes(read_input(spark, data_dir, "raw_responses"))


def response_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the track fields in raw responses, including their JSON types and when they first appeared."""
    return responses.profile_track_fields(read_input(spark, data_dir, "raw_responses"))


def validate_play_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every staged batch of plays for duplicate keys, nulls, stale plays and a full page."""
    return integrity.play_batch_report(read_input(spark, data_dir, "staged_plays"))


def validate_dimension_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the staged albums and artists for duplicate keys and for nulls in each column."""
    return checks.combine_reports(
        {
            "staged_albums": checks.validate_albums(
                read_input(spark, data_dir, "staged_albums")
            ),
            "staged_artists": checks.validate_artists(
                read_input(spark, data_dir, "staged_artists")
            ),
        }
    )


def key_violation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that would be null or duplicated if staged rows were appended without validation."""
    return integrity.key_violations(
        read_stored(spark, data_dir), read_staged(spark, data_dir)
    )


def orphan_play_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored plays with no matching album or artist row, per load date."""
    return integrity.orphan_plays(**read_stored(spark, data_dir))


def latest_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's 50 latest plays in the feed, matching the page the API would return."""
    return coverage.latest_plays(read_input(spark, data_dir, "play_log"))


def cycle_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per listener and daily cycle, and how many exceed the 50-play fetch limit."""
    return coverage.cycle_coverage(read_input(spark, data_dir, "play_log"))


def reconcile_lost_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's stored, lost and pending plays per listener and date."""
    return coverage.reconcile(
        read_input(spark, data_dir, "play_log"),
        read_input(spark, data_dir, "stored_plays"),
    )


def polling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fetches that may have missed plays because they ran too late or hit the page size limit."""
    return coverage.polling_gaps(read_input(spark, data_dir, "play_pages"))


def polling_period_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a polling period for each listener that avoids data loss from the 50-play limit."""
    return coverage.recommend_polling_period(read_input(spark, data_dir, "play_log"))


def item_flaw_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable or invalid values in recent items, and affected pages, per fetch date and field."""
    return health.profile_item_errors(read_input(spark, data_dir, "play_pages"))


def feed_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's resent, conflicting, late and early plays per date."""
    return health.feed_health(read_input(spark, data_dir, "play_log"))


def shared_account_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's share of plays too close together for one person, which risk fact table key collisions."""
    return health.crowded_plays(read_input(spark, data_dir, "stored_plays"))
