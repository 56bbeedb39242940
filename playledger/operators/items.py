"""Operators that flatten nested pages into items and extract play, album and artist rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    expr,
    posexplode,
    transform,
    xxhash64,
)

from playledger.functions.fitness import fetch_cutoff
from playledger.functions.items import (
    ALBUM_FIELDS,
    ARTIST_FIELDS,
    is_recent,
    play_time,
    track_fields,
)
from playledger.functions.times import interval_since_calendar_start
from playledger.operators.lookup import find_hot_keys
from playledger.operators.ranking import first_per_key
from playledger.operators.sizing import repartition_for_sort
from playledger.rules import DEFAULT_RULES, LoadRules
from playledger.schemas import ALBUM_KEY, ARTIST_KEY, PAGE_KEY, PLAY_COLUMNS, PLAY_KEY

# These columns identify an item's source and determine which row is kept during deduplication.
LINEAGE_COLUMNS = ("fetched_at", "timestamp_id", "listener_id", "pos")


def dedup_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate redelivered pages. This shuffles and sorts the pages, so select only the required columns first.

    Repartitioning comes first, otherwise every task would sort all the pages it reads. Only hot keys, whose
    duplicates would overload a single task, are deduplicated map-side.
    """

    def repartition_and_dedup(df: DataFrame) -> DataFrame:
        return repartition_for_sort(df, PAGE_KEY).dropDuplicates(list(PAGE_KEY))

    if not (hot_keys := find_hot_keys(pages.select(*PAGE_KEY), PAGE_KEY)):
        return repartition_and_dedup(pages)
    is_hot = xxhash64(*PAGE_KEY).isin(*hot_keys)
    return repartition_and_dedup(pages.filter(~is_hot)).union(
        pages.filter(is_hot).dropDuplicates(list(PAGE_KEY))
    )


def explode_items(pages: DataFrame, **fields: Column) -> DataFrame:
    """Return one row per item, including null items, with the page key, ``pos`` and the given fields.

    Each field is an array with one entry per item, such as ``album=F.col("items.track.album")``. Selecting fields
    before the explode lets Spark prune the others from the Parquet scan. Redelivered pages produce duplicate rows.
    """
    zipped = arrays_zip(*(field.alias(name) for name, field in fields.items()))
    return pages.select(*PAGE_KEY, posexplode(zipped).alias("pos", "item")).select(
        *PAGE_KEY, "pos", "item.*"
    )


def flatten_items(pages: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Flatten pages into one typed row per item, without filtering. Unparseable and missing values become null."""
    # Parse timestamps before the explode, otherwise every downstream filter on them would parse them again.
    timestamps = transform("items.played_at", lambda text: play_time(text, rules))
    items = explode_items(pages, timestamp_id=timestamps, track=col("items.track"))
    return items.select(
        *PAGE_KEY, "pos", "timestamp_id", *track_fields(col("track"), rules)
    )


def keep_recent(
    df: DataFrame, cutoff: Column, time_col: str = "timestamp_id"
) -> DataFrame:
    """Drop rows before ``cutoff``. Rows at the cutoff, in the future or with a null timestamp are kept."""
    return df.filter(is_recent(col(time_col), cutoff))


def count_lookback_items(
    pages: DataFrame, by: Sequence[str], rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Count the items in distinct pages that :func:`keep_recent` reads, removes and keeps, by page key columns.

    Items are counted without exploding, so only their timestamps are read and only two counts per page are shuffled.
    """
    played_at = col("items.played_at")
    cutoff = fetch_cutoff(rules)
    recent = F.filter(played_at, lambda text: is_recent(play_time(text, rules), cutoff))
    counts = pages.select(
        *PAGE_KEY, array_size(played_at).alias("read"), array_size(recent).alias("kept")
    ).distinct()
    totals = counts.groupBy(*by).agg(
        expr("sum(read) AS rows_read"),
        expr("sum(read - kept) AS rows_removed"),
        expr("sum(kept) AS rows_kept"),
    )
    return totals.filter("rows_read > 0")


def project_plays(items: DataFrame) -> DataFrame:
    """Select a candidate play row from each flattened item."""
    return items.select(*PLAY_COLUMNS, "fetched_at", "pos")


def project_albums(items: DataFrame) -> DataFrame:
    """Select a candidate album row from each flattened item, with its lineage columns."""
    return items.select(*ALBUM_FIELDS, *LINEAGE_COLUMNS)


def project_artists(items: DataFrame) -> DataFrame:
    """Select a candidate artist row from each flattened item, with its lineage columns."""
    return items.select(*ARTIST_FIELDS, *LINEAGE_COLUMNS).withColumnsRenamed(
        {"artist_name": "name", "artist_url": "url"}
    )


def dedup_plays(candidates: DataFrame) -> DataFrame:
    """Deduplicate plays, keeping the row from the earliest fetch and breaking ties by lowest page position."""
    return first_per_key(candidates, PLAY_KEY, ["fetched_at", "pos"]).drop("pos")


def dedup_albums(candidates: DataFrame) -> DataFrame:
    """Deduplicate albums, keeping the whole row of the earliest fetch's latest item, as a page-by-page load would."""
    return _get_first_occurrence(candidates, ALBUM_KEY)


def dedup_artists(candidates: DataFrame) -> DataFrame:
    """Deduplicate artists using the same ordering as :func:`dedup_albums`."""
    return _get_first_occurrence(candidates, ARTIST_KEY)


def _get_first_occurrence(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest_play_first = -interval_since_calendar_start(col("timestamp_id"))
    return first_per_key(
        candidates, keys, ["fetched_at", latest_play_first, "listener_id", "pos"]
    ).drop(*LINEAGE_COLUMNS)
