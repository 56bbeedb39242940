"""Data quality checks that run together over a DataFrame in a single aggregation."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from playledger.functions.fitness import fetch_cutoff, has_null, has_unfit_value
from playledger.rules import DEFAULT_RULES, LoadRules
from playledger.schemas import (
    ALBUM_KEY,
    ALBUMS,
    ARTIST_KEY,
    ARTISTS,
    PLAY_COLUMNS,
    PLAY_KEY,
)


class ValidationError(Exception):
    """Raised when a batch fails validation. None of its rows are written."""


@dataclass(frozen=True)
class Check:
    """An aggregate that counts ``violations`` in ``columns``, and the status to report when there are any."""

    name: str
    columns: Sequence[str]
    violations: Column
    severity: str = "fail"


def check_not_empty() -> Check:
    """Report a batch with no rows as ``empty``. This does not fail the load."""
    return Check("not_empty", (), (count("*") == 0).cast("bigint"), severity="empty")


def check_unique(keys: Sequence[str]) -> Check:
    """Count duplicate rows, excluding the first row for each key. Nulls are treated as equal."""
    return Check("unique", keys, count("*") - count_distinct(struct(*keys)))


def check_no_nulls(columns: Sequence[str]) -> Check:
    """Count the rows with a null in any of ``columns``."""
    return Check("not_null", columns, count_if(has_null(columns)))


def check_type_limits(columns: Sequence[str]) -> Check:
    """Count the rows with a value that exceeds the limits of its storage type."""
    return Check("fit", columns, count_if(has_unfit_value(columns)))


def check_freshness(time_col: str, cutoff: Column) -> Check:
    """Count the rows whose ``time_col`` is before ``cutoff``."""
    return Check("fresh", [time_col], count_if(col(time_col) < cutoff))


def check_saturation(cap: int) -> Check:
    """Warn when a fetch has ``cap`` rows or more, since the service may have truncated older plays."""
    return Check("below_cap", (), (count("*") >= cap).cast("bigint"), severity="warn")


def run_checks(
    df: DataFrame, checks: Iterable[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return one report row per group and check: check_name, column_name, rows_checked, violations and status."""
    results = [
        struct(
            lit(check.name).alias("check_name"),
            lit(", ".join(check.columns)).alias("column_name"),
            check.violations.alias("violations"),
            lit(check.severity).alias("severity"),
        )
        for check in checks
    ]
    aggregated = df.groupBy(*by).agg(
        count("*").alias("rows_checked"), array(*results).alias("results")
    )
    return aggregated.select("*", inline("results")).selectExpr(
        *by,
        "check_name",
        "column_name",
        "rows_checked",
        "violations",
        "IF(violations > 0, severity, 'pass') AS status",
    )


def validate_plays(
    plays: DataFrame, rules: LoadRules = DEFAULT_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Check plays for duplicate keys, nulls and staleness relative to ``fetched_at``.

    Ungrouped batches are also checked for emptiness. The row cap applies per fetch, so it is only checked when ``by``
    includes ``fetched_at``.
    """
    checks = [
        check_unique(PLAY_KEY),
        check_no_nulls(PLAY_COLUMNS),
        check_freshness("timestamp_id", fetch_cutoff(rules)),
    ]
    if not by:
        checks.insert(0, check_not_empty())
    if "fetched_at" in by:
        checks.append(check_saturation(rules.cap))
    return run_checks(plays, checks, by)


def validate_albums(albums: DataFrame) -> DataFrame:
    """Check albums for duplicate keys and nulls in any column. An empty batch passes."""
    return _validate_unique_and_not_null(albums, ALBUM_KEY, ALBUMS.names)


def validate_artists(artists: DataFrame) -> DataFrame:
    """Check artists for duplicate keys and nulls in any column. An empty batch passes."""
    return _validate_unique_and_not_null(artists, ARTIST_KEY, ARTISTS.names)


def audit_keys(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Check that ``keys`` is a valid primary key of a stored table, since Parquet does not enforce this."""
    return _validate_unique_and_not_null(table, keys, keys)


def combine_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table reports with ``table_name`` as the first column. Missing columns are filled with nulls."""
    labelled = (
        report.select(lit(name).alias("table_name"), "*")
        for name, report in reports.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), labelled
    )


def require_passing(report: DataFrame) -> None:
    """Collect an ungrouped report (one row per check) and raise :class:`ValidationError` if any check fails."""
    failures = [
        f"{row.violations} rows violate {row.check_name} ({row.column_name})"
        for row in report.collect()
        if row.status == "fail"
    ]
    if failures:
        raise ValidationError("; ".join(failures))


def _validate_unique_and_not_null(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return run_checks(
        df, [check_unique(keys), *(check_no_nulls([name]) for name in columns)]
    )
