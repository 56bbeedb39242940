"""Column expressions that flatten a page item into play, album and artist fields."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, try_element_at

from playledger.functions.times import (
    parse_played_at,
    parse_release_date,
    to_local_time,
)
from playledger.rules import LoadRules

PLAY_FIELDS = (
    "timestamp_id",
    "track_name",
    "popularity",
    "track_id",
    "album_id",
    "artist_id",
)
ALBUM_FIELDS = ("album_id", "title", "release_date", "track_count")
ARTIST_FIELDS = ("artist_id", "artist_name", "artist_url")


def primary_artist(artists: Column) -> Column:
    """Return the first credited artist, or null if the array is null or empty."""
    return get(artists, 0)


def play_time(played_at: Column, rules: LoadRules) -> Column:
    """Parse ``played_at`` into the local timestamp used in the play key, or null if unparseable."""
    return to_local_time(parse_played_at(played_at), rules.utc_offset)


def is_recent(timestamp: Column, cutoff: Column) -> Column:
    """Return true unless ``timestamp`` is before the cutoff. Nulls count as recent so that they reach validation."""
    return coalesce(timestamp >= cutoff, lit(True))


def track_fields(track: Column, rules: LoadRules) -> list[Column]:
    """Flatten an item's ``track`` struct into aliased columns. Missing nested values yield null."""
    album = track["album"]
    artist = primary_artist(track["artists"])
    artist_name_source = (
        primary_artist(album["artists"])
        if rules.artist_name_from == "album"
        else artist
    )
    return [
        track["name"].alias("track_name"),
        track["popularity"].alias("popularity"),
        track["id"].alias("track_id"),
        album["id"].alias("album_id"),
        album["name"].alias("title"),
        parse_release_date(album["release_date"]).alias("release_date"),
        album["total_tracks"].alias("track_count"),
        artist["id"].alias("artist_id"),
        artist_name_source["name"].alias("artist_name"),
        try_element_at(artist["external_urls"], lit(rules.url_key)).alias("artist_url"),
    ]
