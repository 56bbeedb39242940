"""Explicit schemas and keys for the input and star schema tables. The library never uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
INSTANT = TimestampType()
WALL_TIME = TimestampNTZType()


def build_schema(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with ``fields`` appended."""
    return StructType([*schema.fields, *build_schema(**fields).fields])


PAGE_KEY = ("listener_id", "fetched_at")
PLAY_KEY = ("listener_id", "timestamp_id")
FEED_PLAY_KEY = ("listener_id", "played_at")
ALBUM_KEY = ("album_id",)
ARTIST_KEY = ("artist_id",)

# Partition column of the fact table: the date of timestamp_id.
PLAY_DATE = "play_date"


def build_page_items_type(
    number_type: DataType = INT, text_type: DataType = TEXT
) -> ArrayType:
    """Build the type of a page's ``items``, using ``number_type`` for numeric values and ``text_type`` for the rest."""
    artist = build_schema(
        id=text_type, name=text_type, external_urls=MapType(TEXT, text_type)
    )
    album = build_schema(
        id=text_type,
        name=text_type,
        release_date=text_type,
        total_tracks=number_type,
        artists=ArrayType(build_schema(name=text_type)),
    )
    track = build_schema(
        id=text_type,
        name=text_type,
        popularity=number_type,
        artists=ArrayType(artist),
        album=album,
    )
    return ArrayType(build_schema(played_at=text_type, track=track))


PAGES = build_schema(
    listener_id=BIGINT, fetched_at=INSTANT, items=build_page_items_type()
)
RESPONSES = build_schema(listener_id=BIGINT, fetched_at=INSTANT, body=TEXT)
FEED = build_schema(
    log_id=BIGINT,
    listener_id=BIGINT,
    played_at=INSTANT,
    received_at=INSTANT,
    track_id=TEXT,
    artist_id=TEXT,
)

PLAYS = build_schema(
    listener_id=BIGINT,
    timestamp_id=WALL_TIME,
    track_name=TEXT,
    popularity=SMALLINT,
    track_id=TEXT,
    album_id=TEXT,
    artist_id=TEXT,
    date_time_inserted=WALL_TIME,
)
ALBUMS = build_schema(
    album_id=TEXT, title=TEXT, release_date=DATE, track_count=SMALLINT
)
ARTISTS = build_schema(artist_id=TEXT, name=TEXT, url=TEXT)

# Play columns provided by the source; date_time_inserted is added at load time.
PLAY_COLUMNS = tuple(name for name in PLAYS.names if name != "date_time_inserted")

STAGED_PLAYS = build_schema(
    row_id=BIGINT,
    listener_id=BIGINT,
    fetched_at=INSTANT,
    timestamp_id=WALL_TIME,
    track_name=TEXT,
    popularity=BIGINT,
    track_id=TEXT,
    album_id=TEXT,
    artist_id=TEXT,
)
STAGED_ALBUMS = build_schema(
    row_id=BIGINT, album_id=TEXT, title=TEXT, release_date=TEXT, track_count=BIGINT
)
STAGED_ARTISTS = build_schema(row_id=BIGINT, artist_id=TEXT, name=TEXT, url=TEXT)
