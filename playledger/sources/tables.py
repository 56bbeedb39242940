"""Keyed Parquet tables that support appends and atomic overwrites.

A table is a directory of numbered versions (``v00000``, ``v00001``, ...). The current version is the highest committed
one. Appends write to it; an overwrite creates the next version and leaves the old files intact. Parquet does not
enforce key uniqueness, so a table must have only one writer at a time.
"""

import re
import secrets
from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from playledger.operators.conforming import conform_to_schema
from playledger.operators.merging import get_existing_keys, filter_new_rows
from playledger.operators.sizing import (
    ITERATIVE_BROADCAST_BYTES,
    estimate_size_bytes,
    fits_broadcast,
)
from playledger.operators.spans import DateSpan, date_of, compute_date_span
from playledger.schemas import DATE, extend_schema
from playledger.sources import folders
from playledger.sources.literals import literal_rows

_VERSION_PATTERN = re.compile(r"v(\d+)")

# Broadcasting a batch via the driver only pays off when the table is at least this many times larger.
_SKEW_FACTOR = 10


@dataclass(frozen=True)
class DatePartitioning:
    """Daily partitioning by ``column``, derived from the timestamp column ``source``."""

    column: str
    source: str

    def value(self, rows: DataFrame) -> Column:
        """Return the partition value expression for ``rows``."""
        return date_of(rows, self.source)

    def may_overlap(self, dir_name: str, span: DateSpan) -> bool:
        """Return whether the partition directory ``dir_name`` may contain rows dated within ``span``."""
        column, _, value = dir_name.partition("=")
        if column != self.column:
            return False
        try:
            return span.first <= date.fromisoformat(value) <= span.last
        except ValueError:
            return True


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, key and partitioning.

    ``optional`` columns may be omitted on write and are then read as null. With ``enforce_limits``, appending an
    overlong id or an out-of-range number fails.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    layout: DatePartitioning | None = None
    optional: tuple[str, ...] = ()
    enforce_limits: bool = False

    def schema_for(self, rows: DataFrame) -> StructType:
        """Return the write schema, excluding optional columns that are missing from ``rows``."""
        missing_columns = set(self.optional) - set(rows.columns)
        return StructType(
            [field for field in self.schema if field.name not in missing_columns]
        )


class KeyedTable(ABC):
    """Storage-agnostic table interface for insert-only loads."""

    spec: TableSpec

    @abstractmethod
    def create(self, rows: DataFrame | None = None) -> bool:
        """Create the table with ``rows`` if it does not exist. Returns whether it was created."""

    @abstractmethod
    def read(self, span: DateSpan | None = None) -> DataFrame:
        """Read the current rows. If ``span`` is given, a date-partitioned table reads only those dates."""

    @abstractmethod
    def append(self, rows: DataFrame) -> int:
        """Append rows that are known to be new, matching columns by name, and return the row count."""

    def append_new(self, rows: DataFrame, span: DateSpan | None = None) -> int:
        """Idempotently append the rows whose key is not in the table and return the number appended.

        ``rows`` must have unique keys. A date-partitioned table is checked only on the dates they cover, which is
        safe because the timestamp is part of its key; pass ``span`` if those dates are already known.
        """
        return self.append(self.lacking(rows, span))

    def lacking(self, rows: DataFrame, span: DateSpan | None = None) -> DataFrame:
        """Return the rows that :meth:`append_new` would append."""
        return filter_new_rows(rows, self._held_keys(rows, span), self.spec.key)

    def _held_keys(self, rows: DataFrame, span: DateSpan | None) -> DataFrame:
        key = self.spec.key
        partitioning = self.spec.layout
        if partitioning:
            span = span or compute_date_span(rows, partitioning.source)
            existing_keys = get_existing_keys(
                self.read(span), key, span, partitioning.source
            )
        else:
            existing_keys = get_existing_keys(self.read(), key)
        # Without a join hint, Spark would collect all of the table's keys to the driver to broadcast on every append.
        existing_bytes = estimate_size_bytes(existing_keys)
        if fits_broadcast(existing_keys):
            return (
                existing_keys
                if existing_bytes <= ITERATIVE_BROADCAST_BYTES
                else existing_keys.hint("shuffle_hash")
            )
        # An anti join cannot broadcast the batch. A semi join can, which avoids shuffling the large table.
        if (
            fits_broadcast(rows)
            and _SKEW_FACTOR * estimate_size_bytes(rows) <= existing_bytes
        ):
            existing_keys = existing_keys.join(rows, list(key), "left_semi")
        return existing_keys.hint("merge")

    def _checked(self, rows: DataFrame) -> DataFrame:
        return (
            conform_to_schema(rows, self.spec.schema_for(rows))
            if self.spec.enforce_limits
            else rows
        )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        partitioning = self.spec.layout
        # Rebalancing writes a small date partition as one file and splits a large one across many tasks.
        return (
            rows.withColumn(partitioning.column, partitioning.value(rows)).hint(
                "rebalance", partitioning.column
            )
            if partitioning
            else rows
        )


class Table(KeyedTable):
    """A versioned Parquet table defined by ``spec`` under ``location``. It reads as empty until the first write."""

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self.path = f"{location}/{spec.name}"
        self._own_versions: set[str] = set()

    def current_folder(self) -> str | None:
        """Return the directory of the latest committed version, if any."""
        candidates = (
            self._version_folder(version)
            for version in reversed(self._version_numbers())
        )
        return next(
            (
                path
                for path in candidates
                if folders.exists(self.spark, f"{path}/_SUCCESS")
            ),
            None,
        )

    def create(self, rows: DataFrame | None = None) -> bool:
        """Create the table with ``rows`` if it does not exist. Returns whether it was created."""
        if self.current_folder():
            return False
        self.replace(
            literal_rows(self.spark, [], self.spec.schema) if rows is None else rows
        )
        return True

    def read(self, span: DateSpan | None = None) -> DataFrame:
        """Read the current rows. If ``span`` is given, only overlapping partitions are listed and read."""
        partitioning = self.spec.layout
        version_dir = self.current_folder()
        schema = self.spec.schema
        paths = [version_dir] if version_dir else []
        if partitioning and partitioning.column not in schema.names:
            schema = extend_schema(schema, **{partitioning.column: DATE})
        if version_dir and partitioning and span:
            child_names = folders.list_child_names(self.spark, version_dir)
            paths = [
                f"{version_dir}/{name}"
                for name in child_names
                if partitioning.may_overlap(name, span)
            ]
        if not paths:
            return literal_rows(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", version_dir)
            .parquet(*paths)
            .select(schema.names)
        )

    def append(self, rows: DataFrame) -> int:
        """Append all ``rows``, matching columns by name, and return the row count."""
        rows = self._checked(rows)
        version_dir = self.current_folder()
        return self._write(rows, version_dir) if version_dir else self.replace(rows)

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows``, which may be derived from it. An interrupted write leaves it unchanged."""
        version_dir = self._version_folder(max(self._version_numbers(), default=-1) + 1)
        self._own_versions.add(version_dir)
        return self._write(rows, version_dir)

    def drop_own_superseded(self) -> list[str]:
        """Delete superseded versions written by this instance and return the remaining non-current version paths."""
        current_dir = self.current_folder()
        for version_dir in self._own_versions - {current_dir}:
            file_system, hadoop_path = folders.resolve(self.spark, version_dir)
            file_system.delete(hadoop_path, True)
        self._own_versions &= {current_dir}
        return [
            version_dir
            for version_dir in map(self._version_folder, self._version_numbers())
            if version_dir != current_dir
        ]

    def compact(self) -> int:
        """Rewrite the table as a new version to compact the small files left by repeated appends."""
        return self.replace(
            self.read()
            if self.spec.layout
            else self.read().hint("rebalance", *self.spec.key)
        )

    def _write(self, rows: DataFrame, version_dir: str) -> int:
        partitioning = self.spec.layout
        output_rows = self._laid_out(rows.to(self.spec.schema_for(rows)))
        observation = Observation()
        writer = output_rows.observe(
            observation, count("*").alias("rows")
        ).write.options(**_commit_options())
        writer.parquet(
            version_dir,
            mode="append",
            partitionBy=partitioning.column if partitioning else None,
        )
        return observation.get["rows"]

    def _version_numbers(self) -> list[int]:
        matches = (
            _VERSION_PATTERN.fullmatch(name)
            for name in folders.list_child_names(self.spark, self.path)
        )
        return sorted(int(match[1]) for match in matches if match)

    def _version_folder(self, version: int) -> str:
        return f"{self.path}/v{version:05d}"


def publish(rows: DataFrame, location: str, name: str) -> DataFrame:
    """Write a derived table as the next version of ``name`` under ``location``, then read it back."""
    table = Table(rows.sparkSession, location, TableSpec(name, rows.schema, key=()))
    table.replace(rows)
    return table.read()


def _commit_options() -> dict[str, str]:
    """Return the Hadoop output committer options for a single write.

    By default, all writes to a directory share a staging path, so a commit picks up files left by a killed
    write and duplicates those rows. A unique attempt id gives each write its own staging directory.
    """
    return {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        "mapreduce.job.application.attempt.id": str(1 + secrets.randbelow(2**31 - 1)),
    }
