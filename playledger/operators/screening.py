"""Page-level validation: filter each page to its recent items and accept or reject the page.

A page is a single row, so validation runs map-side with array functions and needs no shuffle. Most items are stale
and are dropped before their remaining fields are parsed.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_size,
    col,
    equal_null,
    exists,
    expr,
    isnull,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from playledger.functions.fitness import fetch_cutoff, has_null, has_unfit_value
from playledger.functions.items import (
    ALBUM_FIELDS,
    ARTIST_FIELDS,
    PLAY_FIELDS,
    is_recent,
    play_time,
    track_fields,
)
from playledger.rules import DEFAULT_RULES, LoadRules
from playledger.schemas import PAGE_KEY

ACCEPTED_STATUSES = ("saturated", "ok")
REJECTED_STATUSES = ("corrupt", "duplicate_key", "null_value", "unfit_value")

ViolationPredicate = Callable[[Sequence[str], Column], Column]


def classify_pages(pages: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Add each page's flattened recent items as ``kept`` and its validation result as ``status``.

    The status is the first of these that applies:

    * ``corrupt``: the page has no items array;
    * ``empty``: no item is recent;
    * ``duplicate_key``: two recent items have the same play time, or both have a null one;
    * ``null_value``: a play, album or artist row would contain a missing or unparsable value;
    * ``unfit_value``: such a row would contain an id that is too long or an out-of-range number;
    * ``saturated``: the page is accepted but reached the item cap, so the service may have truncated older plays;
    * ``ok``.
    """
    return pages.withColumn("kept", _flatten_recent_items(rules)).withColumn(
        "status", _derive_page_status(rules)
    )


def explode_accepted_items(classified: DataFrame) -> DataFrame:
    """Explode the accepted pages into one flat row per recent item."""
    items = when(col("status").isin(*ACCEPTED_STATUSES), col("kept"))
    return classified.select(*PAGE_KEY, posexplode(items).alias("pos", "item")).select(
        *PAGE_KEY, "pos", "item.*"
    )


@cache
def _flatten_recent_items(rules: LoadRules) -> Column:
    cutoff = fetch_cutoff(rules)
    timestamped = transform(
        "items",
        lambda item: struct(
            play_time(item["played_at"], rules).alias("time"),
            item["track"].alias("track"),
        ),
    )
    recent = F.filter(timestamped, lambda item: is_recent(item["time"], cutoff))
    return transform(
        recent,
        lambda item: struct(
            item["time"].alias("timestamp_id"), *track_fields(item["track"], rules)
        ),
    )


@cache
def _derive_page_status(rules: LoadRules) -> Column:
    items = col("kept")
    item_count = array_size(items)
    return (
        when(isnull(items), "corrupt")
        .when(item_count == 0, "empty")
        .when(
            array_size(array_distinct(items["timestamp_id"])) < item_count,
            "duplicate_key",
        )
        .when(_any_row_invalid(items, has_null), "null_value")
        .when(_any_row_invalid(items, has_unfit_value), "unfit_value")
        .when(item_count >= rules.cap, "saturated")
        .otherwise("ok")
    )


def _any_row_invalid(items: Column, is_invalid: ViolationPredicate) -> Column:
    """Check whether any play, album or artist row derived from ``items`` is invalid."""
    return (
        exists(items, lambda item: is_invalid(PLAY_FIELDS, item))
        | _any_latest_item_invalid(
            items, "album_id", lambda item: is_invalid(ALBUM_FIELDS, item)
        )
        | _any_latest_item_invalid(
            items, "artist_id", lambda item: is_invalid(ARTIST_FIELDS, item)
        )
    )


def _any_latest_item_invalid(
    items: Column, id_field: str, is_invalid: Callable[[Column], Column]
) -> Column:
    """Check whether the latest item for any id is invalid. Older items produce no dimension row and are ignored."""

    def to_sort_entry(item: Column) -> Column:
        return struct(
            item[id_field].alias("id"),
            item["timestamp_id"],
            is_invalid(item).alias("flawed"),
        )

    def merge(acc: Column, item: Column) -> Column:
        latest_is_invalid = item["flawed"] & ~equal_null(item["id"], acc["id"])
        return struct(
            item["id"].alias("id"), (acc["found"] | latest_is_invalid).alias("found")
        )

    latest_first = sort_array(transform(items, to_sort_entry), asc=False)
    initial_value = expr("named_struct('id', CAST(NULL AS STRING), 'found', false)")
    return (
        exists(items, is_invalid)
        & aggregate(latest_first, initial_value, merge)["found"]
    )
