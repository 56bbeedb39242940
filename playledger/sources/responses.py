"""Raw API responses from the music service: JSON text that may or may not be a valid page.

Bodies are parsed as VARIANT. Unlike ``from_json`` with a schema, this preserves the original JSON types and
confines a type mismatch to the affected field.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    equal_null,
    expr,
    isnotnull,
    isnull,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    right,
    schema_of_variant,
    signum,
    struct,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from playledger.schemas import (
    PAGE_KEY,
    RESPONSES,
    TEXT,
    extend_schema,
    build_page_items_type,
)

# Spark's default JSON timestamp format has only millisecond precision.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_BLANK_PATTERN = r"\A[ \t\r\n]*+\z"
_OBJECT_START_PATTERN = r"\A[ \t\r\n]*+\{"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.?)*+"?'

# Spark's JSON reader limits strings to 20 million characters, so long bodies are written in chunks.
_LANDING_SCHEMA = extend_schema(RESPONSES, body_parts=ArrayType(TEXT))
_PART_CHARS = 4_000_000

# Spark's JSON parser rejects 1,000 levels of nesting and 1,000-digit numbers.
_MAX_NESTING_DEPTH = 900
_MAX_NUMBER_DIGITS = 100


def land_responses(
    responses: DataFrame, path: str, partition_by: str | None = None
) -> None:
    """Append responses to a landing directory as JSON Lines, each with its listener, fetch time and full raw body."""
    is_oversized = octet_length("body") > _PART_CHARS
    parts = expr(
        f"transform(sequence(1, length(body), {_PART_CHARS}), at -> substring(body, at, {_PART_CHARS}))"
    )
    records = responses.withColumns(
        {
            "body": when(~is_oversized, col("body")),
            "body_parts": when(is_oversized, parts),
        }
    )
    partition_columns = [partition_by] if partition_by else []
    writer = records.select(
        *_LANDING_SCHEMA.names, *partition_columns
    ).write.partitionBy(partition_columns)
    writer.json(path, mode="append", timestampFormat=_TIME_FORMAT)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read a landing directory. Malformed bodies are kept as data, but a malformed enclosing record fails the read."""
    return _reassemble_bodies(
        spark.read.json(path, schema=_LANDING_SCHEMA, mode="FAILFAST")
    )


def stream_responses(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream responses from a landing directory, processing each file once, oldest first."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return _reassemble_bodies(
        spark.readStream.options(**rate_limit).json(
            path, schema=_LANDING_SCHEMA, mode="FAILFAST"
        )
    )


def classify_responses(responses: DataFrame, items_type: str) -> DataFrame:
    """Add each response's ``outcome`` and, if it is a page, its ``items`` cast to the array type ``items_type``.

    Outcomes in order of precedence: ``no_body``, ``malformed`` (not exactly one complete JSON object),
    ``page`` (``items`` is an array), ``service_error`` (``error`` is not null) and ``no_items``.

    JSON allows duplicate object keys, which Spark accepts only with a session setting. This function enables it.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = col("body")

    # The parser ignores trailing content after the first value. In "[body, sentinel]" the sentinel is the second
    # element only if the body is a single value. Using the body's own hash prevents it from spoofing the sentinel.
    sentinel = xxhash64(body)

    def parse_with_sentinel(text: Column) -> Column:
        return try_parse_json(
            concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
        )

    parsed = when(
        body.rlike(_OBJECT_START_PATTERN),
        coalesce(
            parse_with_sentinel(body),
            parse_with_sentinel(_truncate_body_to_parser_limits()),
        ),
    )
    is_object = equal_null(try_variant_get("sealed", "$[1]", "bigint"), sentinel)
    outcome = (
        when(isnull(body) | body.rlike(_BLANK_PATTERN), "no_body")
        .when(~is_object, "malformed")
        .when(isnotnull("items"), "page")
        .when(
            isnotnull(try_variant_get("sealed", "$[0].error", "string")),
            "service_error",
        )
        .otherwise("no_items")
    )
    return (
        responses.withColumn("sealed", parsed)
        .withColumn(
            "items",
            when(is_object, try_variant_get("sealed", "$[0].items", items_type)),
        )
        .withColumn("outcome", outcome)
        .drop("sealed")
    )


def decode_pages(responses: DataFrame) -> DataFrame:
    """Run :func:`classify_responses` and cast ``items`` to the page schema.

    Missing and mistyped fields become null. Integers that overflow INT are clamped, so they still fail range checks.
    """
    classified = classify_responses(
        responses, build_page_items_type(VariantType(), VariantType()).simpleString()
    )
    return classified.withColumn("items", _cast_items())


def json_string(value: Column) -> Column:
    """Extract a JSON string, or null otherwise. A plain cast would also stringify numbers, objects and arrays."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_integer(value: Column) -> Column:
    """Extract a JSON integer as BIGINT, or null. A plain cast would also coerce ``"47"``, ``4.7`` and ``true``."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("long"))


@cache
def _cast_items() -> Column:
    return _cast_variant_leaves(col("items"), build_page_items_type())


def _cast_variant_leaves(value: Column, target_type: DataType) -> Column:
    """Recursively cast the VARIANT leaves of a nested value to match ``target_type``."""
    if isinstance(target_type, StructType):
        fields = (
            _cast_variant_leaves(value[field.name], field.dataType).alias(field.name)
            for field in target_type
        )
        return when(value.isNotNull(), struct(*fields))
    if isinstance(target_type, ArrayType):
        return transform(
            value,
            lambda element: _cast_variant_leaves(element, target_type.elementType),
        )
    if isinstance(target_type, MapType):
        return transform_values(
            value,
            lambda _, map_value: _cast_variant_leaves(map_value, target_type.valueType),
        )
    if target_type == TEXT:
        return json_string(value)
    number = json_integer(value)
    return coalesce(number.try_cast("int"), (signum(number) * (2**31 - 1)).cast("int"))


def _reassemble_bodies(records: DataFrame) -> DataFrame:
    return records.select(
        *PAGE_KEY, expr("coalesce(body, array_join(body_parts, '')) AS body")
    )


@cache
def _truncate_body_to_parser_limits() -> Column:
    """Truncate overlong numbers in ``body`` and empty containers beyond the depth limit without parsing them.

    No page depends on the removed content.
    """
    truncated = regexp_replace(
        "body", rf"({_STRING_PATTERN})|(\d{{{_MAX_NUMBER_DIGITS}}})\d++", "$1$2"
    )
    segment_pattern = rf'(?:[^"\[\]{{}}]++|{_STRING_PATTERN})*+(?:[\[\]{{}}]|\z)'
    segments = regexp_extract_all(truncated, lit(segment_pattern), 0)

    def track_depth(state: Column, segment: Column) -> Column:
        """Update the nesting depth and record the segment's index if the depth crosses the limit."""
        delta = when(segment.endswith("[") | segment.endswith("{"), 1).when(
            segment.endswith("]") | segment.endswith("}"), -1
        )
        depth = state["depth"] + delta.otherwise(0)
        crosses_limit = (depth > _MAX_NESTING_DEPTH) != (
            state["depth"] > _MAX_NESTING_DEPTH
        )
        crossings = when(
            crosses_limit, array_append(state["crossings"], state["place"])
        ).otherwise(state["crossings"])
        return struct(
            depth.alias("depth"),
            (state["place"] + 1).alias("place"),
            crossings.alias("crossings"),
        )

    def prune_deep_nesting(crossings: Column) -> Column:
        def prune_segment(segment: Column, index: Column) -> Column:
            is_within_limit = (
                array_size(F.filter(crossings, lambda crossing: crossing < index)) % 2
                == 0
            )
            return when(is_within_limit, segment).when(
                array_contains(crossings, index), right(segment, lit(1))
            )

        return array_join(transform(segments, prune_segment), "")

    initial_state = expr(
        "named_struct('depth', 0, 'place', 0, 'crossings', CAST(array() AS ARRAY<INT>))"
    )
    return aggregate(
        segments,
        initial_state,
        track_depth,
        lambda state: prune_deep_nesting(state["crossings"]),
    )
