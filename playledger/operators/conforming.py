"""Operators that conform a batch to the schema of its target table."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, equal_null, raise_error, when
from pyspark.sql.types import StructType

from playledger.functions.fitness import ID_COLUMNS, SMALLINT_COLUMNS, has_unfit_value
from playledger.functions.times import instant_literal, to_local_time
from playledger.rules import DEFAULT_RULES, LoadRules


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` by name.

    An id that is too long or a number that is out of range fails the job, regardless of the session's ANSI mode.
    Values are never truncated, padded or allowed to overflow.
    """
    checked_columns = {
        name: when(
            has_unfit_value([name]), raise_error(f"{name} does not fit its column")
        ).otherwise(col(name))
        for name in schema.names
        if name in ID_COLUMNS + SMALLINT_COLUMNS
    }
    return df.select(schema.names).withColumns(checked_columns).to(schema)


def add_insert_timestamp(
    df: DataFrame, loaded_at: datetime | None = None, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``date_time_inserted``: the wall time of ``loaded_at``, by default now. Retried tasks get the same value."""
    load_timestamp = instant_literal(loaded_at or datetime.now(timezone.utc))
    return df.withColumn(
        "date_time_inserted", to_local_time(load_timestamp, rules.utc_offset)
    )


def is_inserted_by_load(
    loaded_at: datetime, rules: LoadRules = DEFAULT_RULES
) -> Column:
    """Return whether a stored play was inserted by the load that ran at ``loaded_at``. The result is never null."""
    return equal_null(
        "date_time_inserted",
        to_local_time(instant_literal(loaded_at), rules.utc_offset),
    )
