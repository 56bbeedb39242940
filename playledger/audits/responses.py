"""Audits of raw API responses: outcome classification and schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_size,
    coalesce,
    count,
    expr,
    flatten,
    inline,
    lit,
    map_entries,
    schema_of_variant,
    substring_index,
    transform,
    transform_values,
    try_element_at,
)

from playledger.functions.times import parse_played_at
from playledger.schemas import PAGE_KEY
from playledger.sources.responses import classify_responses


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Return each distinct response's ``outcome`` and, for pages, the item count and latest parseable play time.

    Redeliveries are deduplicated after parsing, so only these few columns are shuffled, not the response bodies.
    """
    classified = classify_responses(responses, "ARRAY<STRUCT<played_at: STRING>>")
    return classified.select(
        *PAGE_KEY,
        "outcome",
        array_size("items").alias("item_count"),
        array_max(transform("items.played_at", parse_played_at)).alias(
            "newest_played_at"
        ),
    ).distinct()


def profile_track_fields(responses: DataFrame) -> DataFrame:
    """Return the occurrence count, response count and first and last seen times per track field and JSON type."""

    def get_field_types(track: Column) -> Column:
        return map_entries(transform_values(track, lambda _, value: _json_type(value)))

    classified = classify_responses(
        responses, "ARRAY<STRUCT<track: MAP<STRING, VARIANT>>>"
    )
    field_types = flatten(transform(array_compact("items.track"), get_field_types))
    counts_per_response = (
        classified.select(*PAGE_KEY, field_types.alias("members"))
        .dropDuplicates(list(PAGE_KEY))
        .select(*PAGE_KEY, inline("members").alias("member", "json_type"))
        .groupBy(*PAGE_KEY, "member", "json_type")
        .agg(count("*").alias("occurrences"))
    )
    return counts_per_response.groupBy("member", "json_type").agg(
        F.sum("occurrences").alias("occurrences"),
        count("*").alias("responses"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def _json_type(value: Column) -> Column:
    # Map Spark type names to JSON types. Every other type that parsed JSON can have is numeric.
    type_map_sql = "map('STRING', 'string', 'BOOLEAN', 'boolean', 'OBJECT', 'object', 'ARRAY', 'array', 'VOID', 'null')"
    outer_type = substring_index(schema_of_variant(value), "<", 1)
    return coalesce(try_element_at(expr(type_map_sql), outer_type), lit("number"))
