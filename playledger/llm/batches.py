"""Helpers for running vectorized code on the executors in size-bounded batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, struct

from playledger.sources import folders
from playledger.workspace import get_shared_dir

# Vectorized code uses tens of bytes of memory per byte of text, and is fastest when a batch fits in the CPU cache.
BATCH_BYTES = 2**20

_PACKAGE = Path(__file__).resolve().parents[1]
_ARCHIVE = f"{_PACKAGE.name}-code.zip"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it without installing it."""
    if not _PACKAGE.is_dir() or any(
        name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(_PACKAGE.rglob("*.py")):
            archive.write(source, source.relative_to(_PACKAGE.parent))
    # Executors that start later still fetch the archive, so it stays outside any temporary workspace.
    file_system, archive_path = folders.resolve(
        spark, f"{get_shared_dir(spark)}/code-{uuid.uuid4().hex}/{_ARCHIVE}"
    )
    stream = file_system.create(archive_path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(file_system.makeQualified(archive_path).toString())


def map_text_batches(
    spark: SparkSession,
    batch_fn: Callable[..., pa.Array],
    return_type: str,
    *text_columns: Column | str,
    beside: Sequence[Column | str] = (),
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF, passing it one array per column in ``text_columns`` and ``beside``.

    The texts it receives are non-null, valid UTF-8, and a batch holds at most ``BATCH_BYTES`` of text plus one row.
    """
    num_text_columns = len(text_columns)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            row_sizes = sum(
                pc.binary_length(column).to_numpy() + 1
                for column in batch.flatten()[:num_text_columns]
            )
            for start, stop in size_bounded_ranges(row_sizes, BATCH_BYTES):
                yield batch_fn(*batch[start:stop].flatten())

    ship_package(spark)
    sanitized_texts = [
        make_valid_utf8(coalesce(text, lit(""))) for text in text_columns
    ]
    return arrow_udf(process_batches, return_type)(struct(*sanitized_texts, *beside))


def size_bounded_ranges(
    row_sizes: np.ndarray, max_size: int
) -> Iterator[tuple[int, int]]:
    """Split rows into consecutive index ranges whose total size is at most ``max_size`` plus one row."""
    range_ids = (np.cumsum(row_sizes, dtype=np.int64) - row_sizes) // max_size
    return pairwise(
        [*np.flatnonzero(np.diff(range_ids, prepend=-1)).tolist(), len(row_sizes)]
    )


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
