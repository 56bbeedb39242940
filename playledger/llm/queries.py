"""Queries that apply the text operators to the tables in a data directory, using the training corpus settings."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr, lit, sha2

from playledger.llm.frames import read_table
from playledger.llm.html_extraction import extract_main_text
from playledger.llm.line_dedup import dedup_lines
from playledger.llm.near_dedup import CirculantMinHash, near_duplicate_groups
from playledger.llm.packing import tokenize_and_split_examples, pack_pieces
from playledger.llm.piece_codec import decode_pieces, encode_pieces
from playledger.llm.quality import SIGNALS, score_quality
from playledger.llm.resharding import Shards, reshard, text_size
from playledger.llm.secret_examples import generate_synthetic_findings
from playledger.llm.secret_scan import train_scanner
from playledger.llm.substring_dedup import dedup_substrings
from playledger.sources.inputs import input_path
from playledger.workspace import make_unique_path


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, token count, and whether decoding reproduces its text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = decode_pieces(encode_pieces(docs), text_column="decoded")
    return decoded.selectExpr(
        "doc_id",
        "bigint(array_size(ids)) AS n_tokens",
        "ids",
        "decoded = coalesce(text, '') AS round_trip",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard >= 0.85 on three-word shingles) and whether it is kept."""
    minhash = CirculantMinHash(
        shingle_words=3, min_jaccard=Fraction(85, 100), bands=36, rows=6
    )
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), minhash)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic signals, quality filter flags, and probability of being good."""
    scores = score_quality(read_table(spark, data_dir, "documents"))
    return scores.select("doc_id", *SIGNALS[:5], "base_failed", "kept", "quality")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 35-word passages and return each document's word counts and a hash of the remaining text."""
    deduplicated = dedup_substrings(read_table(spark, data_dir, "documents"), window=35)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the document files into 16 shards balanced by byte size and return each document's shard and slot."""
    source_shards = Shards.of_table(spark, input_path(data_dir, "documents"))
    shards = reshard(source_shards, [1] * 16, make_unique_path(spark, "shards")).shards
    return shards.read().select(
        "doc_id",
        text_size().alias("size"),
        expr("crc32(coalesce(text, '')) AS text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def redacted_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate and secret counts, detected secret spans, and redacted text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    redacted = train_scanner(generate_synthetic_findings(spark)).redact(
        docs, path_column="source"
    )
    return redacted.selectExpr(
        "doc_id",
        "n_candidates",
        "bigint(array_size(secrets)) AS n_secrets",
        "secrets",
        "text",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return texts.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and return each document's line counts and remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_removed_lines", "text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_and_split_examples(read_table(spark, data_dir, "documents"))
    packed = pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
    return packed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )
