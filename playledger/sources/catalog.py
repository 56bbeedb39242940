"""Star schema tables registered in Spark's SQL catalog, so any SQL client can query them by qualified name."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from playledger.operators.spans import DateSpan
from playledger.sources.literals import literal_rows
from playledger.sources.star import ALBUMS, ARTISTS, PLAYS, Star
from playledger.sources.tables import KeyedTable, TableSpec


class CatalogTable(KeyedTable):
    """A catalog-managed Parquet table. Like any such table, it does not support concurrent writers."""

    def __init__(self, spark: SparkSession, schema: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self.name = f"{_quote_identifier(schema)}.{spec.name}"

    def create(self, rows: DataFrame | None = None) -> bool:
        """Create the table if it does not exist. It becomes visible only after all ``rows`` are written."""
        if self.spark.catalog.tableExists(self.name):
            return False
        rows = literal_rows(self.spark, [], self.spec.schema) if rows is None else rows
        partition_column = self.spec.layout.column if self.spec.layout else None
        self._complete(rows).write.saveAsTable(
            self.name, format="parquet", partitionBy=partition_column
        )
        return True

    def read(self, span: DateSpan | None = None) -> DataFrame:
        """Read the current rows, pruning partitions outside ``span`` if it is given."""
        rows = self.spark.table(self.name)
        partitioning = self.spec.layout
        return (
            rows.filter(span.covers(col(partitioning.column)))
            if span and partitioning
            else rows
        )

    def append(self, rows: DataFrame) -> int:
        """Append all ``rows``, matching columns by name, and return the row count."""
        observation = Observation()
        self._complete(self._checked(rows)).observe(
            observation, count("*").alias("rows")
        ).write.insertInto(self.name)
        # Streaming micro-batches run in a separate session, whose writes are not visible here without a refresh.
        self.spark.catalog.refreshTable(self.name)
        return observation.get["rows"]

    def _complete(self, rows: DataFrame) -> DataFrame:
        missing_columns = {
            name: lit(None) for name in self.spec.optional if name not in rows.columns
        }
        return self._laid_out(rows.withColumns(missing_columns).to(self.spec.schema))


class CatalogStar(Star):
    """A catalog-backed star schema that supports all insert-only loads.

    Auxiliary tables, such as rejected pages, are stored as files in the schema's directory.
    """

    def __init__(self, spark: SparkSession, schema: str) -> None:
        super().__init__(
            spark, spark.catalog.getDatabase(_quote_identifier(schema)).locationUri
        )
        self.plays, self.albums, self.artists = (
            CatalogTable(spark, schema, spec) for spec in (PLAYS, ALBUMS, ARTISTS)
        )


def ensure_catalog_tables(
    spark: SparkSession,
    schema: str,
    history: Mapping[str, DataFrame] | None = None,
    location: str | None = None,
) -> CatalogStar:
    """Create the schema (at ``location`` or in the warehouse) and its tables (seeded from ``history``) if missing."""
    escaped_location = (location or "").replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)}"
        + (f" LOCATION '{escaped_location}'" if location else "")
    )
    star = CatalogStar(spark, schema)
    star.create_absent(history)
    return star


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
