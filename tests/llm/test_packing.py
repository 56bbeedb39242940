"""Test tokenized pieces against the reference tokenizer and packed sequences against their limits."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from playledger.llm import queries
from playledger.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    tokenize_and_split_examples,
    pack_pieces,
    place_by_dot_product,
)
from playledger.sources.literals import literal_rows
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    prose,
    read_sample_table,
    with_conflicting_columns,
)


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows, name="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(ids), 4096):
            yield doc_id, start, len(ids), ids[start : start + 4096].tobytes()


def get_sequence_stats(packed_df):
    """Return token, segment and loss token counts per sequence, asserting that offsets are contiguous."""
    stats = defaultdict(lambda: np.zeros(3, int))
    for sequence_id, offset, length, loss_tokens in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length", "loss_tokens"
    ):
        assert offset == stats[sequence_id][0]
        stats[sequence_id] += [length, 1, loss_tokens]
    return np.array(list(stats.values()))


def test_query_packs_every_token_once_with_low_padding(spark, small_dir):
    packed_df = queries.packed_pieces(spark, small_dir)

    pieces = expected_pieces(
        read_sample_table(small_dir, "documents", "doc_id", "text")
    )
    checksums = sort_rows((*metadata, zlib.crc32(ids)) for *metadata, ids in pieces)
    assert (
        collect_sorted_rows(packed_df, "doc_id", "start", "doc_tokens", "ids_crc32")
        == checksums
    )
    token_counts = get_sequence_stats(packed_df)[:, 0]
    assert token_counts.max() <= 4096 and token_counts.mean() > 0.99 * 4096


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_token_ids_match_tokenizer(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "it 's a<|endoftext|>b ́ ΟΔΟΣ  ",
        "x" * 5000,
        prose(0, 200_000),
    ]
    rows = [*enumerate(texts), *[(None, "twice")] * 2]
    pieces_df = tokenize_and_split_examples(
        with_conflicting_columns(documents(spark, rows)),
        tokenizer_path=tokenizer_path(name),
    )
    assert collect_sorted_rows(
        pieces_df, "doc_id", "start", "doc_tokens", "ids"
    ) == sort_rows(expected_pieces(rows, name))


def test_instruction_packing_respects_token_segment_and_loss_limits(spark):
    # Synthetic prompts and responses: some prompt-heavy, some response-heavy, many very short.
    sizes = [(90, 3), (2, 50), (1, 1), (0, 2), (20, 10)]
    rows = [
        (seed, *(prose(seed, size + seed % 4) for size in sizes[seed % 5]))
        for seed in range(600)
    ]
    limits = SequenceLimits(tokens=256, segments=5, loss_tokens=96)
    examples_df = literal_rows(spark, rows, "doc_id long, prompt string, text string")

    packed_df = pack_pieces(
        tokenize_and_split_examples(examples_df, limits, prompt_column="prompt"),
        limits,
        pool_pieces=300,
    )

    stats = get_sequence_stats(packed_df)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    assert (stats <= [256, 5, 96]).all()
    assert stats[:, 2].sum() == sum(
        len(tokenizer.encode(text).ids) + 1 for _, _, text in rows
    )
    # A piece at the loss token limit needs its own sequence; estimate the rest from their total token count.
    piece_sizes = np.array(collect_sorted_rows(packed_df, "length", "loss_tokens"))
    assert len(stats) < 1.05 * (
        sum(piece_sizes[:, 1] == 96)
        + piece_sizes[piece_sizes[:, 1] < 96, 0].sum() / 256
    )

    ids_by_sequence = defaultdict(bytes)
    for sequence_id, _, ids in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        ids_by_sequence[sequence_id] += ids
    assert (
        dict(collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids"))
        == ids_by_sequence
    )


def test_dot_product_placement_pairs_complementary_demands():
    bins, offsets = place_by_dot_product(
        np.array([[5.0, 1], [5, 1], [5, 9], [5, 9]]), np.array([10.0, 10])
    )
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 0, 1], [5, 5, 0, 0])


def test_oversized_and_null_sized_pieces_are_left_unassigned(spark):
    rows = [(None, 1), (3, None), (4, 4), (4, 4), (5000, 1)]
    pieces_df = with_conflicting_columns(
        literal_rows(spark, rows, "length long, loss_tokens long")
    )

    packed_df = pack_pieces(pieces_df.withColumn("offset", lit("stale")))

    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    expected = [
        (None, None, None),
        (3, None, None),
        (4, 0, 0),
        (4, 0, 4),
        (5000, None, None),
    ]
    assert collect_sorted_rows(packed_df, "length", "sequence_id", "offset") == expected
    assert assemble_sequences(
        pack_pieces(tokenize_and_split_examples(documents(spark, [])))
    ).isEmpty()
