"""Operators that merge a batch with a target table by key, without writing the result."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, equal_null, isnull, lit, struct, when

from playledger.operators.spans import DateSpan, date_of, compute_date_span
from playledger.schemas import PLAY_DATE, PLAY_KEY


def filter_by_date(
    df: DataFrame, predicate: Callable[[Column], Column], time_col: str = "timestamp_id"
) -> DataFrame:
    """Keep rows whose ``time_col`` date satisfies ``predicate``, using partition pruning on stored fact tables."""
    return df.filter(
        predicate(col(PLAY_DATE) if PLAY_DATE in df.columns else date_of(df, time_col))
    )


def get_existing_keys(
    target: DataFrame,
    keys: Sequence[str],
    span: DateSpan | None = None,
    time_col: str = "timestamp_id",
) -> DataFrame:
    """Return the keys in ``target``, optionally limited to rows whose ``time_col`` date is within ``span``."""
    filtered = filter_by_date(target, span.covers, time_col) if span else target
    return filtered.select(*keys)


def filter_new_rows(
    batch: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``batch`` rows whose key is not in ``target``. Null and duplicate keys pass through, so validate first."""
    return batch.join(get_existing_keys(target, keys), list(keys), "left_anti").select(
        batch.columns
    )


def new_plays(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the plays in ``batch`` that are not yet stored, checking only the stored keys for the batch's dates."""
    return filter_new_rows(
        batch,
        get_existing_keys(stored, PLAY_KEY, compute_date_span(batch, "timestamp_id")),
        PLAY_KEY,
    )


def restrict_to_plays(
    dimension: DataFrame, plays: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``dimension`` rows referenced by any play. The plays' join keys are deduplicated before the join."""
    return dimension.join(
        plays.select(*keys).distinct(), list(keys), "left_semi"
    ).select(dimension.columns)


def merge_insert_only(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append the ``batch`` rows with new keys to ``target``, flagged by ``is_new``. Existing rows are unchanged."""
    inserted = filter_new_rows(batch, target, keys).withColumn("is_new", lit(True))
    return target.withColumn("is_new", lit(False)).unionByName(inserted)


def merge_upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``batch`` into ``target``, setting ``action`` to ``inserted``, ``updated`` or ``unchanged``."""
    values = struct(*(name for name in target.columns if name not in keys))
    joined = target.select(*keys, values.alias("stored")).join(
        batch.select(*keys, values.alias("incoming")), list(keys), "full"
    )
    action = (
        when(isnull("stored"), "inserted")
        .when(isnull("incoming") | equal_null("stored", "incoming"), "unchanged")
        .otherwise("updated")
    )
    merged = joined.select(
        *keys, coalesce("incoming", "stored").alias("merged"), action.alias("action")
    )
    return merged.select(*keys, "merged.*", "action")
