"""Load flat staged plays with either strict (all-or-nothing) validation or row-level quarantine."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from playledger.functions.fitness import fetch_cutoff, has_null, has_unfit_value
from playledger.operators import checks
from playledger.operators.conforming import add_insert_timestamp
from playledger.operators.items import keep_recent
from playledger.operators.lookup import join_dimension
from playledger.operators.merging import get_existing_keys, filter_new_rows
from playledger.operators.ranking import first_per_key
from playledger.operators.spans import compute_date_span
from playledger.rules import DEFAULT_RULES, LoadRules
from playledger.schemas import (
    PAGE_KEY,
    PLAY_COLUMNS,
    PLAY_KEY,
    STAGED_PLAYS,
    TEXT,
    extend_schema,
)
from playledger.session import run_concurrently
from playledger.sources.star import Star
from playledger.sources.tables import TableSpec
from playledger.workspace import materialize, materialize_and_measure

logger = logging.getLogger(__name__)

QUARANTINED_PLAYS = TableSpec(
    "quarantined_plays", extend_schema(STAGED_PLAYS, reason=TEXT), (*PAGE_KEY, "row_id")
)


class ListenerValidationError(checks.ValidationError):
    """Raised when a strict load fails. ``faults`` has ``listener_id`` and ``failed_check`` per failing listener."""

    def __init__(self, faults: DataFrame, count: int) -> None:
        super().__init__(
            f"the batches of {count} listeners failed validation; nothing was written"
        )
        self.faults = faults


def find_listener_failures(
    staged: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return each listener with an invalid batch, along with the first check that any of their batches fails."""
    batch_checks = {
        "duplicate_key": checks.check_unique(["timestamp_id"]),
        "null_value": checks.check_no_nulls(PLAY_COLUMNS),
        "stale": checks.check_freshness("timestamp_id", fetch_cutoff(rules)),
        "unfit_value": checks.check_type_limits(PLAY_COLUMNS),
    }
    batches = staged.groupBy(*PAGE_KEY).agg(
        *(check.violations.alias(name) for name, check in batch_checks.items())
    )
    failed_check = coalesce(*(when(F.max(name) > 0, name) for name in batch_checks))
    return (
        batches.groupBy("listener_id").agg(failed_check.alias("failed_check")).dropna()
    )


def strict_load(
    staged: DataFrame,
    star: Star,
    rules: LoadRules = DEFAULT_RULES,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Insert the first staged row for each new play key and return the inserted rows.

    If any batch fails validation, raise :class:`ListenerValidationError` and write nothing.
    """
    failures, metrics = materialize_and_measure(
        find_listener_failures(staged, rules), "faults", listeners=F.count("*")
    )
    if metrics["listeners"]:
        raise ListenerValidationError(failures, metrics["listeners"])
    deduplicated = first_per_key(staged, PLAY_KEY, ["row_id"])
    inserted = materialize(
        filter_new_rows(deduplicated, _held_keys(staged, star, rules), PLAY_KEY),
        "inserted-plays",
    )
    star.plays.append(add_insert_timestamp(inserted, loaded_at, rules))
    return inserted


def strict_load_with_retry(
    staged: DataFrame,
    star: Star,
    rules: LoadRules = DEFAULT_RULES,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Run :func:`strict_load` and, if validation fails, retry once without the failing listeners.

    Returns one row per staged listener with ``failed_check``, ``rows_staged`` and ``plays_inserted``.
    """
    report = staged.groupBy("listener_id").agg(F.count("*").alias("rows_staged"))
    try:
        inserted = strict_load(staged, star, rules, loaded_at)
        report = report.withColumn("failed_check", lit(None).cast(TEXT))
    except ListenerValidationError as error:
        logger.warning("%s; loading the other listeners", error)
        inserted = strict_load(
            join_dimension(staged, error.faults, ["listener_id"], "left_anti"),
            star,
            rules,
            loaded_at,
        )
        report = report.join(error.faults, "listener_id", "left")
    insert_counts = inserted.groupBy("listener_id").agg(F.count("*").alias("inserted"))
    return report.join(insert_counts, "listener_id", "left").selectExpr(
        "listener_id",
        "failed_check",
        "rows_staged",
        "coalesce(inserted, 0) AS plays_inserted",
    )


def row_outcomes(
    staged: DataFrame, existing_keys: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Add an ``outcome`` to each staged play by validating it and checking it against ``existing_keys``.

    Outcomes in order of precedence: ``null_value``, ``unfit_value`` and ``stale``, which also populate
    ``reason``, then ``already_stored``, ``repeat`` (an earlier row inserts the same key) and ``inserted``.
    """
    reason = (
        when(has_null(PLAY_COLUMNS), "null_value")
        .when(has_unfit_value(PLAY_COLUMNS), "unfit_value")
        .when(col("timestamp_id") < fetch_cutoff(rules), "stale")
    )
    validated = staged.withColumn("reason", reason)
    first_row_ids = (
        validated.filter("reason IS NULL")
        .groupBy(*PLAY_KEY)
        .agg(F.min("row_id").alias("inserting_row"))
    )
    outcome = (
        when(isnotnull("reason"), col("reason"))
        .when(isnull("inserting_row"), "already_stored")
        .when(col("row_id") == col("inserting_row"), "inserted")
        .otherwise("repeat")
    )
    with_inserting_row = join_dimension(
        validated, filter_new_rows(first_row_ids, existing_keys, PLAY_KEY), PLAY_KEY
    )
    return with_inserting_row.select(
        *staged.columns, "reason", outcome.alias("outcome")
    )


def load_with_quarantine(
    staged: DataFrame,
    star: Star,
    rules: LoadRules = DEFAULT_RULES,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Insert valid new plays, write invalid rows to ``quarantined_plays`` and return the :func:`row_outcomes`.

    The append conforms valid rows to the fact table's schema by column name; invalid rows keep their staged values.
    """
    outcomes = materialize(
        row_outcomes(staged, _held_keys(staged, star, rules), rules), "row-outcomes"
    )
    run_concurrently(
        star.spark,
        [
            lambda: star.table(QUARANTINED_PLAYS).append_new(
                outcomes.filter("reason IS NOT NULL")
            ),
            lambda: star.plays.append(
                add_insert_timestamp(
                    outcomes.filter("outcome = 'inserted'"), loaded_at, rules
                )
            ),
        ],
    )
    return outcomes


def _held_keys(staged: DataFrame, star: Star, rules: LoadRules) -> DataFrame:
    """Return existing keys in the staged plays' date span, ignoring stale rows to avoid scanning old partitions."""
    span = compute_date_span(keep_recent(staged, fetch_cutoff(rules)), "timestamp_id")
    return get_existing_keys(star.plays.read(span), PLAY_KEY, span)
