"""Backfill and repair the star schema from landed pages after missed or failed loads."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull

from playledger.functions.fitness import fetch_cutoff, is_storable
from playledger.operators import items
from playledger.operators.conforming import add_insert_timestamp
from playledger.operators.merging import filter_new_rows
from playledger.operators.spans import compute_date_span
from playledger.plans.page_load import REJECTED_PAGES
from playledger.rules import DEFAULT_RULES, LoadRules
from playledger.schemas import PLAY_COLUMNS
from playledger.session import run_concurrently
from playledger.sources.star import Star
from playledger.sources.tables import Table
from playledger.workspace import cached, materialize


def backfill_plays(
    pages: DataFrame,
    star: Star,
    rules: LoadRules = DEFAULT_RULES,
    loaded_at: datetime | None = None,
) -> int:
    """Insert missing plays from items older than the daily load's lookback window, and return the number inserted.

    Invalid items are skipped individually. Run :func:`repair_dimensions` afterwards to add missing albums and artists.
    """
    stale_items = items.flatten_items(pages, rules).filter(
        col("timestamp_id") < fetch_cutoff(rules)
    )
    with cached(
        items.dedup_plays(
            items.project_plays(stale_items).filter(is_storable(PLAY_COLUMNS))
        )
    ) as plays:
        return star.plays.append_new(add_insert_timestamp(plays, loaded_at, rules))


def salvage_rejected(
    star: Star, rules: LoadRules = DEFAULT_RULES, loaded_at: datetime | None = None
) -> int:
    """Load valid, recent items from ``rejected_pages`` and return the number of plays inserted.

    The daily load rejects a whole page for one invalid item. Here an item is loaded if its own play, album and artist
    rows are valid. Plays with the same listener and timestamp are deduplicated, keeping the first.
    """
    flat_items = items.flatten_items(star.table(REJECTED_PAGES).read(), rules)
    with cached(
        items.keep_recent(flat_items, fetch_cutoff(rules)).filter(
            is_storable(flat_items.columns)
        )
    ) as valid_items:
        run_concurrently(
            star.spark,
            [
                lambda: star.albums.append_new(
                    items.dedup_albums(items.project_albums(valid_items))
                ),
                lambda: star.artists.append_new(
                    items.dedup_artists(items.project_artists(valid_items))
                ),
            ],
        )
        plays = add_insert_timestamp(
            items.dedup_plays(items.project_plays(valid_items)), loaded_at, rules
        )
        return star.plays.append_new(
            plays, compute_date_span(valid_items, "timestamp_id")
        )


def repair_dimensions(
    pages: DataFrame, plays: DataFrame, star: Star, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Insert missing albums and artists referenced by ``plays``, using valid items of any age.

    Returns one row per missing ID: ``dimension``, ``member_id``, ``plays``, ``repaired`` and its new ``name``.
    """
    timestamped_items = items.flatten_items(pages, rules).dropna(subset="timestamp_id")

    def repair_table(
        table: Table,
        candidates: DataFrame,
        dedup: Callable[[DataFrame], DataFrame],
        dimension: str,
        name_col: str,
    ) -> DataFrame:
        (key,) = table.spec.key
        play_counts = (
            plays.dropna(subset=key).groupBy(key).agg(count("*").alias("plays"))
        )
        deduped_candidates = dedup(
            candidates.filter(is_storable(table.spec.schema.names))
        )
        missing_members = filter_new_rows(play_counts, table.read(), [key]).join(
            deduped_candidates, key, "left"
        )
        missing_members = materialize(
            missing_members.withColumn("repaired", isnotnull(name_col)),
            f"missing-{table.spec.name}",
        )
        table.append(missing_members.filter("repaired"))
        return missing_members.selectExpr(
            f"'{dimension}' AS dimension",
            f"{key} AS member_id",
            "plays",
            "repaired",
            f"{name_col} AS name",
        )

    album_report, artist_report = run_concurrently(
        star.spark,
        [
            lambda: repair_table(
                star.albums,
                items.project_albums(timestamped_items),
                items.dedup_albums,
                "album",
                "title",
            ),
            lambda: repair_table(
                star.artists,
                items.project_artists(timestamped_items),
                items.dedup_artists,
                "artist",
                "name",
            ),
        ],
    )
    return album_report.unionByName(artist_report)
