"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playledger.sources.literals import literal_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two words",
    "no break here \x1c\x85 \x00 nul",
    "ÉCOLE école 漢字かな 🙂🙂 é",
    "line\r\n\nline\r\nline\n",
]

# Column names that the operators use internally, plus names that are reserved or need quoting.
CONFLICTING_COLUMN_NAMES = (
    "id row document text_hash id_hash count kept line place words signals scan content page original file number "
    "target piece pool n_words n_lines secrets _salt _metadata a.b"
).split()


def split(text: str | None) -> list[str]:
    """Split ``text`` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of random alphabetic words, deterministic for the given arguments."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeiostnrlm")
    return " ".join(
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with unique tokens."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame with ``doc_id`` and ``text`` columns."""
    return literal_rows(spark, rows, "doc_id long, text string").repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of ``CONFLICTING_COLUMN_NAMES``, with the column name as its literal value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def read_sample_table(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table without using Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Rows sorted as ``tests.compare.rows_of`` sorts them."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
