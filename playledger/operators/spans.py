"""The date range of a batch, used to limit how much history a load scans."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, to_date, unix_date

from playledger.functions.times import utc_date
from playledger.schemas import INSTANT
from playledger.workspace import measure

_EPOCH_ORDINAL = date(1970, 1, 1).toordinal()


@dataclass(frozen=True)
class DateSpan:
    """An inclusive date range from ``first`` to ``last``. An empty span has ``first`` after ``last``."""

    first: date
    last: date

    @staticmethod
    def totals(start_date: Column, end_date: Column) -> dict[str, Column]:
        """Return the min start date and max end date aggregates, to compute a span alongside other metrics."""
        return {
            "first_day": unix_date(F.min(start_date)),
            "last_day": unix_date(F.max(end_date)),
        }

    @classmethod
    def from_totals(cls, totals: Mapping[str, int | None]) -> "DateSpan":
        """Build a span from the evaluated :meth:`totals` aggregates."""
        if totals["first_day"] is None:
            return cls(date.max, date.min)
        return cls(
            _to_clamped_date(totals["first_day"]), _to_clamped_date(totals["last_day"])
        )

    def covers(self, day: Column) -> Column:
        """Check whether ``day`` is in the span. A start of ``date.min`` or an end of ``date.max`` is unbounded."""
        meets_lower_bound = lit(self.first == date.min) | (
            day >= expr(f"DATE '{self.first}'")
        )
        return meets_lower_bound & (
            lit(self.last == date.max) | (day <= expr(f"DATE '{self.last}'"))
        )


def date_of(df: DataFrame, column: str) -> Column:
    """Return the date of a timestamp column: in UTC for an instant, without conversion for a wall-clock time."""
    return (
        utc_date(column) if df.schema[column].dataType == INSTANT else to_date(column)
    )


def compute_date_span(df: DataFrame, column: str) -> DateSpan:
    """Compute the date range of a timestamp column."""
    day = date_of(df, column)
    return DateSpan.from_totals(measure(df, **DateSpan.totals(day, day)))


def _to_clamped_date(unix_day: int) -> date:
    """Convert a Unix day to a date clamped to Python's years 1-9999, as a UTC offset can push a play outside them."""
    return date.fromordinal(
        min(max(unix_day + _EPOCH_ORDINAL, 1), date.max.toordinal())
    )
