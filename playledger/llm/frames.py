"""DataFrame helpers shared by the text operators."""

from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    contains,
    count,
    lit,
    replace,
    split,
    struct,
    when,
    xxhash64,
)

from playledger.session import session_settings
from playledger.sources.inputs import input_path
from playledger.workspace import materialize_and_measure

# Identifies a document even when its id is null or reused for a different text. Duplicate rows share the same key.
DOCUMENT_KEY = ["id_hash", "text_hash"]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the table ``name`` from a data directory."""
    return spark.read.parquet(input_path(data_dir, name))


def words(text: Column) -> Column:
    """Split a text into an array of words. Null text yields an empty array."""
    return array_remove(split(normalize_whitespace(text), " "), "")


def normalize_whitespace(text: Column, chars: str = "\t\n\v\f\r") -> Column:
    """Replace each of ``chars`` with a space. Splitting on one character is much faster than on a character class."""
    normalized = reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")), chars, text
    )
    # Spark searches binary values faster than strings.
    contains_checks = (
        contains(text.cast("binary"), lit(char.encode())) for char in chars
    )
    return when(reduce(or_, contains_checks), normalized).otherwise(
        coalesce(text, lit(""))
    )


def document_key(id_column: str, text_column: str) -> list[Column]:
    """Return the column expressions for ``DOCUMENT_KEY``."""
    return [
        xxhash64(id_column).alias("id_hash"),
        xxhash64(text_column).alias("text_hash"),
    ]


def join_on_document_key(
    docs: DataFrame,
    results: DataFrame,
    id_column: str,
    text_column: str,
    how: str = "left",
) -> DataFrame:
    """Join ``docs`` to ``results`` on ``DOCUMENT_KEY``, nesting each document's columns in the struct ``document``.

    The struct prevents column name collisions.
    """
    keyed_docs = docs.select(
        *document_key(id_column, text_column), struct("*").alias("document")
    )
    return keyed_docs.join(results, DOCUMENT_KEY, how)


def settle(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in the shared directory and read them back, releasing the upstream shuffle files."""
    return materialize_with_metrics(rows, label)[0]


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize like :func:`settle`, also returning the aggregates in ``metrics`` and the row count as ``count``."""
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_and_measure(rows, label, count=count("*"), **metrics)
