"""Helpers for building small test inputs. All IDs, names and URLs are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from playledger import schemas
from playledger.sources.inputs import INPUT_SCHEMAS, input_path
from playledger.sources.literals import literal_rows

FETCHED_AT = datetime(2024, 7, 2, 12, tzinfo=timezone.utc)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)


def to_local_time(timestamp: datetime) -> datetime:
    """Convert a timezone-aware timestamp to naive local time at UTC-7."""
    return timestamp.astimezone(timezone(-7 * HOUR)).replace(tzinfo=None)


def make_artist_credit(artist_id: str | None, name: str | None) -> dict:
    """Build one entry of a track's ``artists`` array."""
    return {
        "id": artist_id,
        "name": name,
        "external_urls": {"web": f"https://example.invalid/{artist_id}"},
    }


def item(
    played_at: datetime | str | None,
    track_id: str | None = "trk1",
    name: str | None = "Dawn",
    popularity: int | None = 50,
    album_id: str | None = "alb1",
    title: str | None = "Mornings",
    release_date: str | None = "2019-05-17",
    total_tracks: int | None = 12,
    artists: Sequence[dict | None] | None = (make_artist_credit("art1", "Ava"),),
    album_artist: str | None = "Ava",
) -> dict:
    """Build one entry of a page's ``items`` array, with valid default values."""
    album = {
        "id": album_id,
        "name": title,
        "release_date": release_date,
        "total_tracks": total_tracks,
        "artists": [{"name": album_artist}],
    }
    return {
        "played_at": (
            played_at.isoformat() if isinstance(played_at, datetime) else played_at
        ),
        "track": {
            "id": track_id,
            "name": name,
            "popularity": popularity,
            "artists": artists,
            "album": album,
        },
    }


def make_pages_df(
    spark: SparkSession, *pages: tuple[int, datetime, list | None]
) -> DataFrame:
    """Build a DataFrame of pages from ``(listener_id, fetched_at, items)`` tuples."""
    return literal_rows(spark, pages, schemas.PAGES)


def make_play_row(
    listener_id: int, played_at: datetime, track_id: str | None, artist_id: str | None
) -> tuple:
    """Build a stored play row whose album ID is derived from its artist ID."""
    return (
        listener_id,
        played_at,
        "Dawn",
        50,
        track_id,
        artist_id and f"album of {artist_id}",
        artist_id,
        played_at + HOUR,
    )


def make_plays_df(
    spark: SparkSession, plays: Iterable[tuple[int, datetime, str | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of stored plays from ``(listener_id, timestamp_id, track_id, artist_id)`` tuples."""
    return literal_rows(spark, (make_play_row(*play) for play in plays), schemas.PLAYS)


def write_inputs(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            input_path(str(data_dir), name),
        )
    return str(data_dir)
