"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve the document schema and
keep ``n_chars`` up to date. The first stage filters out null and empty texts; if passed directly to a later stage,
they are retained and packed as a single EOS token. Nulls in other columns and extra columns of any name are passed
through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from playledger.llm.frames import read_table, settle
from playledger.llm.line_dedup import dedup_lines
from playledger.llm.near_dedup import drop_near_duplicates
from playledger.llm.packing import tokenize_and_split_examples, pack_pieces
from playledger.llm.quality import filter_quality
from playledger.llm.secret_examples import generate_synthetic_findings
from playledger.llm.secret_scan import train_scanner


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules."""
    return filter_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents whose lines were all removed."""
    deduplicated = dedup_lines(_wrap_original_row(docs))
    return _unwrap_with_updated_text(
        deduplicated.filter("n_removed_lines = 0 OR n_removed_lines < n_lines")
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical rows and documents sharing 80% of their five-word shingles, keeping the smallest id."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker. No documents are dropped."""
    scanner = train_scanner(generate_synthetic_findings(spark))
    return _unwrap_with_updated_text(
        scanner.redact(_wrap_original_row(docs), path_column="original.source")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then assign each chunk a position in a 4,096-token sequence."""
    return pack_pieces(tokenize_and_split_examples(docs))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_original_row(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting the full row in ``original`` so operators cannot overwrite its columns."""
    return docs.select("doc_id", "text", struct("*").alias("original"))


def _unwrap_with_updated_text(wrapped_docs: DataFrame) -> DataFrame:
    updated = (
        col("original")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    return wrapped_docs.select(updated.alias("updated")).select("updated.*")
