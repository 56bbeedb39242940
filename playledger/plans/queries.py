"""End-to-end load jobs that run on the input tables in a data directory.

Jobs that write store their tables in ``location``, which defaults to a new directory under ``spark.checkpoint.dir``.
Missing tables are first created from the stored history; existing tables are reused.
"""

from contextlib import suppress
from datetime import datetime, timezone
from functools import partial, reduce
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit

from playledger import schemas
from playledger.functions.fitness import has_null
from playledger.operators.checks import audit_keys, combine_reports
from playledger.operators.conforming import is_inserted_by_load
from playledger.plans import (
    derived_tables,
    dimension_upkeep,
    page_load,
    preview,
    recovery,
    staged_load,
)
from playledger.plans.catch_up import catch_up
from playledger.plans.daily_summary import DailySummary, get_latest_load_dates
from playledger.plans.erasure import erase
from playledger.plans.feed_recovery import recover_from_feed
from playledger.session import run_concurrently
from playledger.sources.catalog import ensure_catalog_tables
from playledger.sources.inputs import (
    INPUT_SCHEMAS,
    input_path,
    read_input,
    read_staged,
    read_stored,
)
from playledger.sources.literals import literal_rows
from playledger.sources.pages import read_pages
from playledger.sources.responses import land_responses, read_responses
from playledger.sources.star import ALBUMS, ARTISTS, Star, ensure_tables
from playledger.sources.tables import Table, TableSpec, publish
from playledger.workspace import make_unique_path


def create_star_tables(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Initialize the star schema twice to check idempotency, then count total and complete rows per table and date."""
    location = location or make_unique_path(spark, "star")
    ensure_tables(spark, location, read_stored(spark, data_dir))
    star = ensure_tables(spark, location, read_stored(spark, data_dir))

    def count_rows(table: Table, columns: list[str], *group_cols: str) -> DataFrame:
        complete_count = count_if(~has_null(columns))
        return (
            table.read()
            .groupBy(*group_cols)
            .agg(F.count("*").alias("row_count"), complete_count.alias("complete_rows"))
        )

    return combine_reports(
        {
            "plays": count_rows(star.plays, schemas.PLAYS.names, "play_date"),
            "albums": count_rows(star.albums, schemas.ALBUMS.names),
            "artists": count_rows(star.artists, schemas.ARTISTS.names),
        }
    )


def daily_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load all landed pages and return the fact table; ``is_new`` marks the plays that this load inserted."""
    star = _ensure_star(spark, data_dir, location)
    now = datetime.now(timezone.utc)
    page_load.run_load(_read_input_pages(spark, data_dir), star, loaded_at=now)
    return star.plays.read().select(
        *schemas.PLAYS.names, is_inserted_by_load(now).alias("is_new")
    )


def daily_load_from_json(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the raw responses to a landing directory as JSON, load them and return the inserted plays."""
    responses = read_input(spark, data_dir, "raw_responses")
    landing_dir = make_unique_path(spark, "answers")
    star, _ = run_concurrently(
        spark,
        [
            lambda: _ensure_star(spark, data_dir, location),
            lambda: land_responses(responses, landing_dir),
        ],
    )
    now = datetime.now(timezone.utc)
    page_load.load_responses(read_responses(spark, landing_dir), star, loaded_at=now)
    return star.loaded_plays(now)


def load_into_named_schema(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Load all landed pages into a SQL catalog schema and return the per-listener reconciliation report.

    Defaults to a new schema named ``listening``, with a numeric suffix if that name is taken.
    """
    candidate_names = chain(
        ["listening"], (f"listening_{suffix}" for suffix in count(2))
    )
    schema = schema or next(
        name for name in candidate_names if not spark.catalog.databaseExists(name)
    )
    star = ensure_catalog_tables(
        spark, schema, read_stored(spark, data_dir), make_unique_path(spark, "schema")
    )
    return page_load.load_and_reconcile(_read_input_pages(spark, data_dir), star)


def load_album_dimension(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load albums from the landed pages and return the dimension with an ``is_new`` flag."""
    albums = _ensure_dimension(spark, data_dir, location, ALBUMS)
    existing_albums = albums.read()
    page_load.load_albums(_read_input_pages(spark, data_dir), albums)
    return _flag_new_rows(albums, existing_albums)


def load_artist_dimension(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load artists from the landed pages and return the dimension with an ``is_new`` flag."""
    artists = _ensure_dimension(spark, data_dir, location, ARTISTS)
    existing_artists = artists.read()
    page_load.load_artists(_read_input_pages(spark, data_dir), artists)
    return _flag_new_rows(artists, existing_artists)


def load_restart_after_stop(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Test recovery: stop a load before it writes plays, restart it, rerun it, and report row counts at each step."""
    location = _ensure_star(spark, data_dir, location).location

    def attempt_load(stop: bool) -> None:
        with suppress(page_load.LoadStopped):
            page_load.run_load(
                _read_input_pages(spark, data_dir),
                Star(spark, location),
                should_stop=lambda: stop,
            )

    def count_rows() -> list[int]:
        return run_concurrently(
            spark,
            (table.read().count for table in Star(spark, location).tables.values()),
        )

    counts_before = count_rows()
    attempt_load(stop=True)
    counts_at_stop = count_rows()
    attempt_load(stop=False)
    counts_after_restart = count_rows()
    attempt_load(stop=False)

    tables = Star(spark, location).tables
    schema = "table_name STRING, rows_before BIGINT, rows_at_stop BIGINT, rows_after_restart BIGINT"
    step_counts = literal_rows(
        spark, zip(tables, counts_before, counts_at_stop, counts_after_restart), schema
    )
    audit = combine_reports(
        {
            name: audit_keys(table.read(), table.spec.key)
            for name, table in tables.items()
        }
    )
    return step_counts.join(
        audit.filter("check_name = 'unique'"), "table_name"
    ).selectExpr(
        *step_counts.columns,
        "rows_checked AS rows_after_repeat",
        "rows_checked - violations AS distinct_keys",
    )


def scheduled_catch_up(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run one load per UTC date of the landed pages, oldest first, and return the insert counts per date."""
    return catch_up(
        _read_input_pages(spark, data_dir), _ensure_star(spark, data_dir, location)
    )


def load_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dry-run report with the item counts, insert count and validation status of each landed page."""
    return preview.build_page_report(
        _read_input_pages(spark, data_dir), read_input(spark, data_dir, "stored_plays")
    )


def new_plays_last_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays from the 24 hours before the latest fetch that are not stored yet."""
    return preview.find_new_recent_plays(
        _read_input_pages(spark, data_dir), read_input(spark, data_dir, "stored_plays")
    )


def strict_load_with_retry(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load staged plays all-or-nothing, retry without the listeners that failed validation, and report per listener."""
    star = _ensure_star(spark, data_dir, location, "plays")
    return staged_load.strict_load_with_retry(
        read_input(spark, data_dir, "staged_plays"), star
    )


def load_with_row_quarantine(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load valid staged plays, quarantine invalid ones, and return each row's outcome."""
    star = _ensure_star(spark, data_dir, location, "plays")
    outcomes = staged_load.load_with_quarantine(
        read_input(spark, data_dir, "staged_plays"), star
    )
    return outcomes.select("row_id", *schemas.PLAY_KEY, "outcome")


def backfill_missed_plays(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Backfill missing plays from items older than the daily load's lookback window, and return them."""
    star = _ensure_star(spark, data_dir, location, "plays")
    now = datetime.now(timezone.utc)
    recovery.backfill_plays(_read_input_pages(spark, data_dir), star, loaded_at=now)
    return star.loaded_plays(now)


def recover_plays_from_feed(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Recover missing plays from the feed using stored track attributes, and return each with its recovery status."""
    return recover_from_feed(
        read_input(spark, data_dir, "play_log"),
        _ensure_star(spark, data_dir, location, "plays"),
    )


def salvage_rejected_pages(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the landed pages, reprocess valid items from the rejected ones, and return the recovered plays."""
    star = _ensure_star(spark, data_dir, location)
    page_load.run_load(_read_input_pages(spark, data_dir), star)
    now = datetime.now(timezone.utc)
    recovery.salvage_rejected(star, loaded_at=now)
    return star.loaded_plays(now)


def repair_missing_dimensions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Backfill missing albums and artists referenced by stored plays, and return one row per missing ID."""
    star = _ensure_star(spark, data_dir, location, "albums", "artists")
    return recovery.repair_dimensions(
        _read_input_pages(spark, data_dir),
        read_input(spark, data_dir, "stored_plays"),
        star,
    )


def merge_staged_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the album dimension after an insert-only merge of the staged albums."""
    staged, stored = (
        read_input(spark, data_dir, name) for name in ("staged_albums", "stored_albums")
    )
    return dimension_upkeep.merge_albums(staged, stored)


def upsert_album_details(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert the staged albums and return the album table with the action applied to each row."""
    albums = _ensure_dimension(spark, data_dir, location, ALBUMS)
    return dimension_upkeep.upsert_albums(
        read_input(spark, data_dir, "staged_albums"), albums
    )


def correct_artist_names(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Correct stored artist names from their track credits and return the old and new names."""
    return dimension_upkeep.correct_artist_names(
        _read_input_pages(spark, data_dir),
        _ensure_dimension(spark, data_dir, location, ARTISTS),
    )


def album_version_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return ``album_versions``: the SCD Type 2 history of album titles, release dates and track counts."""
    versions = derived_tables.album_versions(_read_input_pages(spark, data_dir))
    return publish(
        versions, location or make_unique_path(spark, "star"), "album_versions"
    )


def build_track_dimension(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return ``tracks``: one row per track in the stored plays."""
    tracks = derived_tables.track_dimension(read_input(spark, data_dir, "stored_plays"))
    return publish(tracks, location or make_unique_path(spark, "star"), "tracks")


def build_track_credits(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return ``track_credits``: one row per track and artist, including featured artists."""
    credits = derived_tables.track_credits(_read_input_pages(spark, data_dir))
    return publish(
        credits, location or make_unique_path(spark, "star"), "track_credits"
    )


def refresh_daily_summary(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build and return the play summary by date and artist, replaying the last seven load dates incrementally."""
    plays = read_input(spark, data_dir, "stored_plays")
    summary = DailySummary(spark, location or make_unique_path(spark, "star"))
    replay_dates = get_latest_load_dates(plays, latest=7)
    summary.build(plays, before=min(replay_dates, default=None))
    for load_date in replay_dates:
        summary.refresh(plays, load_date)
    return summary.read()


def erase_listeners(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Erase listeners with IDs divisible by 7 from copies of the five tables with listener data; return row counts."""
    location = location or make_unique_path(spark, "copies")
    table_names = [
        name for name, schema in INPUT_SCHEMAS.items() if "listener_id" in schema.names
    ]
    tables = [
        Table(spark, location, TableSpec(name, INPUT_SCHEMAS[name], key=()))
        for name in table_names
    ]
    run_concurrently(
        spark,
        [
            partial(table.create, read_input(spark, data_dir, table.spec.name))
            for table in tables
        ],
    )
    listener_ids = reduce(
        DataFrame.union, (table.read().select("listener_id") for table in tables)
    )
    return erase(tables, listener_ids.filter("listener_id % 7 = 0")).counts


def _read_input_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pages(spark, input_path(data_dir, "play_pages"))


def _ensure_star(
    spark: SparkSession, data_dir: str, location: str | None, *table_names: str
) -> Star:
    return ensure_tables(
        spark,
        location or make_unique_path(spark, "star"),
        read_stored(spark, data_dir, *table_names),
    )


def _ensure_dimension(
    spark: SparkSession, data_dir: str, location: str | None, spec: TableSpec
) -> Table:
    return _ensure_star(spark, data_dir, location, spec.name).table(spec)


def _flag_new_rows(table: Table, existing_rows: DataFrame) -> DataFrame:
    existing_keys = existing_rows.select(*table.spec.key, lit(False).alias("is_new"))
    return (
        table.read()
        .join(existing_keys, list(table.spec.key), "left")
        .fillna(True, "is_new")
    )
