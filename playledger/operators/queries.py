"""Queries that run individual load steps on a data directory's input tables, for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from playledger import schemas
from playledger.functions.fitness import fetch_cutoff, is_storable
from playledger.operators import checks, items, merging
from playledger.operators.ranking import first_per_key
from playledger.rules import DEFAULT_RULES
from playledger.schemas import ALBUM_KEY, ARTIST_KEY, PAGE_KEY, PLAY_KEY
from playledger.sources.inputs import read_input, read_stored
from playledger.sources.responses import decode_pages


def flatten_page_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten deduplicated pages into one typed row per item, before any filtering or validation."""
    return items.flatten_items(
        items.dedup_pages(read_input(spark, data_dir, "play_pages"))
    )


def flatten_response_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode pages from the raw JSON responses and flatten them as in :func:`flatten_page_items`."""
    pages = decode_pages(read_input(spark, data_dir, "raw_responses")).select(
        schemas.PAGES.names
    )
    return items.flatten_items(items.dedup_pages(pages))


def keep_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened items that pass the 24-hour lookback filter for their fetch."""
    flattened = items.flatten_items(read_input(spark, data_dir, "play_pages"))
    return items.keep_recent(flattened, fetch_cutoff(DEFAULT_RULES)).distinct()


def window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items read, removed and kept by the 24-hour lookback filter, per listener."""
    return items.count_lookback_items(
        read_input(spark, data_dir, "play_pages"), ["listener_id"]
    )


def dedup_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per album from recent items with a valid timestamp, even if their pages would not load."""
    return items.dedup_albums(
        items.project_albums(_read_recent_timed_items(spark, data_dir))
    )


def dedup_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per primary artist from recent items with a valid timestamp, even if their pages would not load."""
    return items.dedup_artists(
        items.project_artists(_read_recent_timed_items(spark, data_dir))
    )


def restrict_to_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored albums referenced by at least one stored play."""
    stored = read_stored(spark, data_dir, "albums", "plays")
    return merging.restrict_to_plays(stored["albums"], stored["plays"], ALBUM_KEY)


def new_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged plays that are not yet stored, checking only the stored keys for the staged dates."""
    staged, stored = (
        read_input(spark, data_dir, name) for name in ("staged_plays", "stored_plays")
    )
    return merging.new_plays(staged, stored)


def merge_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist dimension after inserting the first valid staged row for each new artist."""
    valid_artists = read_input(spark, data_dir, "staged_artists").filter(
        is_storable(schemas.ARTISTS.names)
    )
    batch = first_per_key(valid_artists, ARTIST_KEY, ["row_id"]).drop("row_id")
    return merging.merge_insert_only(
        read_input(spark, data_dir, "stored_artists"), batch, ARTIST_KEY
    )


def validate_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the staged plays and return a report with one row per batch and check."""
    return checks.validate_plays(
        read_input(spark, data_dir, "staged_plays"), by=PAGE_KEY
    ).drop("column_name")


def audit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the primary keys of the three stored tables are unique and non-null."""
    stored = read_stored(spark, data_dir)
    keys = {"plays": PLAY_KEY, "albums": ALBUM_KEY, "artists": ARTIST_KEY}
    return checks.combine_reports(
        {f"stored_{name}": checks.audit_keys(stored[name], keys[name]) for name in keys}
    )


def _read_recent_timed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    flattened = items.flatten_items(read_input(spark, data_dir, "play_pages")).dropna(
        subset="timestamp_id"
    )
    return items.keep_recent(flattened, fetch_cutoff(DEFAULT_RULES))
