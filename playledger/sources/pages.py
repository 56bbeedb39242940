"""Readers for landed pages: one row per fetch of a listener's most recent plays."""

from pyspark.sql import DataFrame, SparkSession

from playledger.schemas import PAGES

# Fail on malformed JSON lines. By default, Spark would turn them into rows of nulls.
READ_OPTIONS = {"parquet": {}, "json": {"mode": "FAILFAST"}}


def read_pages(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read pages from Parquet or JSON Lines files. Fields that the load does not use are never decoded."""
    return spark.read.load(
        path, format=file_format, schema=PAGES, **READ_OPTIONS[file_format]
    )


def stream_pages(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream pages from a landing directory, processing each file once, oldest first."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.load(
        path,
        format=file_format,
        schema=PAGES,
        **READ_OPTIONS[file_format],
        **rate_limit
    )
