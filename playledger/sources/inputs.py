"""Input tables in a data directory, each stored as ``<name>.parquet`` and read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from playledger import schemas

INPUT_SCHEMAS = {
    "play_pages": schemas.PAGES,
    "raw_responses": schemas.RESPONSES,
    "play_log": schemas.FEED,
    "staged_plays": schemas.STAGED_PLAYS,
    "staged_albums": schemas.STAGED_ALBUMS,
    "staged_artists": schemas.STAGED_ARTISTS,
    "stored_plays": schemas.PLAYS,
    "stored_albums": schemas.ALBUMS,
    "stored_artists": schemas.ARTISTS,
}
STAR_TABLES = ("plays", "albums", "artists")


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_stored(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, DataFrame]:
    """Read the previously loaded rows of the given star schema tables (all three by default)."""
    return {
        table: read_input(spark, data_dir, f"stored_{table}")
        for table in tables or STAR_TABLES
    }


def read_staged(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the flat staging tables, keyed by target table name."""
    return {
        table: read_input(spark, data_dir, f"staged_{table}") for table in STAR_TABLES
    }
