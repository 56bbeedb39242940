"""Merges and corrections for the album and artist dimensions, whose existing rows the daily load never updates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    inline,
    negative,
    transform,
)

from playledger.functions.fitness import is_storable
from playledger.functions.items import primary_artist
from playledger.functions.times import parse_release_date
from playledger.operators.items import dedup_pages
from playledger.operators.merging import merge_insert_only, merge_upsert
from playledger.operators.ranking import first_per_key
from playledger.schemas import ALBUM_KEY, ALBUMS, ARTIST_KEY, PAGE_KEY
from playledger.sources.tables import Table
from playledger.workspace import materialize


def merge_albums(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Return all albums after an insert-only merge, with an ``is_new`` flag.

    Only the first staged row for each id is considered. If it is invalid, the album is not inserted.
    """
    first_rows = first_per_key(staged, ALBUM_KEY, ["row_id"])
    return merge_insert_only(
        stored, _parse_valid_albums(first_rows).to(ALBUMS), ALBUM_KEY
    )


def upsert_albums(staged: DataFrame, albums: Table) -> DataFrame:
    """Upsert the last valid staged row for each album and return all albums with their ``action``."""
    incoming = first_per_key(
        _parse_valid_albums(staged), ALBUM_KEY, [bitwise_not("row_id")]
    ).to(ALBUMS)
    merged = materialize(
        merge_upsert(albums.read(), incoming, ALBUM_KEY), "merged-albums"
    )
    albums.replace(merged)
    return merged


def get_credited_names(pages: DataFrame) -> DataFrame:
    """Return the most frequent ``credited_name`` per ``artist_id``, counting only each track's primary artist."""
    credits = transform(
        "items.track.artists",
        lambda artists: primary_artist(artists).dropFields("external_urls"),
    )
    name_counts = (
        dedup_pages(pages.select(*PAGE_KEY, credits.alias("credits")))
        .select(inline("credits").alias("artist_id", "credited_name"))
        .dropna()
        .groupBy("artist_id", "credited_name")
        .agg(count("*").alias("votes"))
    )
    return first_per_key(
        name_counts, ARTIST_KEY, [negative("votes"), "credited_name"]
    ).drop("votes")


def correct_artist_names(pages: DataFrame, artists: Table) -> DataFrame:
    """Update stored names from :func:`get_credited_names` and return all artists with ``old_name`` and ``changed``.

    The load takes an artist's name from the album credit, which names a different artist on a compilation.
    """
    joined = (
        artists.read()
        .withColumnRenamed("name", "old_name")
        .join(get_credited_names(pages), "artist_id", "left")
    )
    corrected = joined.withColumn(
        "name", coalesce("credited_name", "old_name")
    ).selectExpr(
        "artist_id",
        "old_name",
        "name",
        "url",
        "name IS DISTINCT FROM old_name AS changed",
    )
    corrected = materialize(corrected, "corrected-artists")
    artists.replace(corrected)
    return corrected


def _parse_valid_albums(staged: DataFrame) -> DataFrame:
    parsed = staged.withColumn("release_date", parse_release_date(col("release_date")))
    return parsed.filter(is_storable(ALBUMS.names))
