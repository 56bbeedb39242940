"""Row-level validation predicates for data loaded into the star schema."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnull, length, lit

from playledger.functions.times import to_local_time
from playledger.rules import LoadRules

# Target column type limits: IDs are at most 22 characters and numbers are SMALLINT.
ID_COLUMNS = ("track_id", "album_id", "artist_id")
ID_LENGTH = 22
SMALLINT_COLUMNS = ("popularity", "track_count")
SMALLINT_RANGE = (-32768, 32767)


def has_null(names: Iterable[str], within: Column | None = None) -> Column:
    """Return true if any named column, or field of the struct ``within``, is null. Empty strings are not null."""
    return reduce(or_, (isnull(_field(name, within)) for name in names))


def has_unfit_value(names: Iterable[str], within: Column | None = None) -> Column:
    """Return true if an ID among ``names`` is too long or a number is out of range. The result is never null."""
    conditions = [lit(False)]
    for name in names:
        if name in ID_COLUMNS:
            conditions.append(length(_field(name, within)) > ID_LENGTH)
        elif name in SMALLINT_COLUMNS:
            conditions.append(~_field(name, within).between(*SMALLINT_RANGE))
    return coalesce(reduce(or_, conditions), lit(False))


def is_storable(names: Iterable[str]) -> Column:
    """Return true if all named columns are non-null and within their target type limits."""
    names = list(names)
    return ~(has_null(names) | has_unfit_value(names))


def fetch_cutoff(rules: LoadRules) -> Column:
    """Return the row's ``fetched_at`` minus the lookback, in local time. Plays before this cutoff are stale."""
    return to_local_time("fetched_at", rules.utc_offset - rules.lookback)


def _field(name: str, within: Column | None) -> Column:
    return col(name) if within is None else within[name]
