"""The star schema: a plays fact table with album and artist dimensions, stored as Parquet in one directory."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playledger import schemas
from playledger.operators.conforming import is_inserted_by_load
from playledger.rules import DEFAULT_RULES, LoadRules
from playledger.session import run_concurrently
from playledger.sources.tables import DatePartitioning, KeyedTable, Table, TableSpec

# Loaded plays record their source fetch in fetched_at. Plays migrated from a legacy system lack this column.
PLAYS = TableSpec(
    "plays",
    schemas.extend_schema(schemas.PLAYS, fetched_at=schemas.INSTANT),
    schemas.PLAY_KEY,
    DatePartitioning(schemas.PLAY_DATE, "timestamp_id"),
    optional=("fetched_at",),
    enforce_limits=True,
)
ALBUMS = TableSpec("albums", schemas.ALBUMS, schemas.ALBUM_KEY, enforce_limits=True)
ARTISTS = TableSpec("artists", schemas.ARTISTS, schemas.ARTIST_KEY, enforce_limits=True)


class Star:
    """The three star schema tables at ``location``. Plays are partitioned by date."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location
        self.plays = self.table(PLAYS)
        self.albums = self.table(ALBUMS)
        self.artists = self.table(ARTISTS)

    @property
    def tables(self) -> dict[str, KeyedTable]:
        """The fact table and both dimension tables, keyed by name."""
        return {
            table.spec.name: table for table in (self.plays, self.albums, self.artists)
        }

    def table(self, spec: TableSpec) -> Table:
        """Return a table in the star schema's directory, such as the rejected pages table."""
        return Table(self.spark, self.location, spec)

    def loaded_plays(
        self, loaded_at: datetime | None = None, rules: LoadRules = DEFAULT_RULES
    ) -> DataFrame:
        """Return plays loaded from pages, with ``fetched_at``, optionally filtered to the load at ``loaded_at``."""
        plays = self.plays.read().filter("fetched_at IS NOT NULL")
        filtered_plays = (
            plays.filter(is_inserted_by_load(loaded_at, rules)) if loaded_at else plays
        )
        return filtered_plays.select(*schemas.PLAY_COLUMNS, "fetched_at")

    def create_absent(self, history: Mapping[str, DataFrame] | None = None) -> None:
        """Create and seed the tables in ``history``, or by default create all three empty. Skips existing tables."""
        seed_data = history or dict.fromkeys(self.tables)
        run_concurrently(
            self.spark,
            [
                partial(self.tables[name].create, rows)
                for name, rows in seed_data.items()
            ],
        )


def ensure_tables(
    spark: SparkSession, location: str, history: Mapping[str, DataFrame] | None = None
) -> Star:
    """Return the star schema at ``location``, creating missing tables with :meth:`Star.create_absent`."""
    star = Star(spark, location)
    star.create_absent(history)
    return star
