"""Test suffix-array encoding against the SentencePiece library."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from playledger.llm import queries
from playledger.llm.lattice import PieceTable, suffix_array
from playledger.llm.piece_codec import PieceCodec, decode_pieces, encode_pieces
from playledger.sources.literals import literal_rows
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec(model)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


def make_tokenizer_model(model_type, piece_scores):
    """Build a SentencePiece model with the given piece scores and no byte fallback."""
    model = ModelProto(
        trainer_spec={"model_type": model_type}, normalizer_spec={"name": "identity"}
    )
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece, score in piece_scores.items():
        model.pieces.add(piece=piece, score=score)
    return model


@given(st.text("ab\x00é", min_size=1, max_size=60), st.integers(1, 40))
@settings(deadline=None, database=None)
def test_suffix_array_sorts_suffixes_and_finds_all_occurrences(text, depth):
    code_points = np.array(list(map(ord, text)), np.uint32)
    pieces = ["a", "ab", "aa", "bé", "aba\x00b"]
    prefixes = [
        text[start : start + depth] for start in suffix_array(code_points, depth)
    ]
    matches = zip(
        *PieceTable.of(
            {piece: piece_id for piece_id, piece in enumerate(pieces)}
        ).occurrences(code_points)
    )

    assert prefixes == sorted(prefixes)
    assert sorted(
        (start, pieces[piece_id]) for start, _, piece_id in matches
    ) == sorted(
        (start, piece)
        for piece in pieces
        for start in range(len(text))
        if text.startswith(piece, start)
    )


@given(
    st.lists(
        st.text() | st.text("the ing▁\n=-.") | st.text(" a"), min_size=1, max_size=30
    )
)
@settings(deadline=None, database=None, max_examples=30)
def test_arbitrary_text_matches_sentencepiece_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_vocabulary_and_random_piece_sequences_match_sentencepiece(codec, library):
    pieces = [library.id_to_piece(piece_id) for piece_id in range(library.vocab_size())]
    rng = random.Random(0)
    texts = (
        pieces
        + ["".join(rng.choices(pieces, k=8)) for _ in range(5000)]
        + [" " * n + "x" for n in range(70)]
    )
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("kind", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
@pytest.mark.parametrize("alphabet", ["abc", "abc▁"])
def test_small_models_with_tied_scores_match_sentencepiece(kind, alphabet):
    rng = random.Random(1)
    extra_pieces = [
        rng.choice(["", "▁"]) + "".join(rng.choices(alphabet, k=rng.randint(1, 4)))
        for _ in range(80)
    ]
    model = make_tokenizer_model(
        kind, {piece: -rng.randint(1, 9) for piece in [*"▁abc", *extra_pieces]}
    ).SerializeToString()
    texts = [
        "".join(rng.choices("aaabbbccc xy", k=rng.randint(0, 40))) for _ in range(2000)
    ]

    expected = SentencePieceProcessor(model_proto=model).encode(texts)
    assert PieceCodec(model).encode(pa.array(texts)).to_pylist() == expected


def test_edge_case_rows_round_trip_and_preserve_columns(spark, library):
    texts = [*EDGE_CASE_TEXTS, prose(0, 400_000), "z" * 20_000, "again", "again"]
    encoded_df = encode_pieces(
        with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    )

    assert encoded_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES, "ids"]
    rows = collect_sorted_rows(
        decode_pieces(encoded_df, text_column="decoded"), "text", "ids", "decoded"
    )
    assert len(rows) == len(texts)
    assert all(
        ids == library.encode(text or "") and decoded == (text or "")
        for text, ids, decoded in rows
    )
    assert decode_pieces(encode_pieces(documents(spark, []))).count() == 0


def test_decode_handles_null_control_and_invalid_ids(spark, library):
    word_ids = library.encode("word")
    partial_utf8_ids = [library.piece_to_id(piece) for piece in ("<0xE2>", "<0x96>")]
    id_arrays = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, None, 99_999],
        [*word_ids, *partial_utf8_ids],
    ]
    decoded_df = decode_pieces(
        literal_rows(spark, enumerate(id_arrays), "number long, ids array<int>")
    )
    texts = [text for _, text in collect_sorted_rows(decoded_df, "number", "text")]
    assert texts == ["", "", "word", "word ⁇  ⁇ ", "word��"]


def test_rejects_model_with_user_defined_pieces(spark, tmp_path):
    model = make_tokenizer_model(TrainerSpec.BPE, {"a": 0})
    model.pieces.add(piece="<sep>", type=ModelProto.SentencePiece.USER_DEFINED)
    (tmp_path / "model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="user-defined"):
        encode_pieces(documents(spark, []), str(tmp_path / "model"))


def test_query_matches_sentencepiece_for_all_documents(spark, small_dir, library):
    docs = sorted(read_sample_table(small_dir, "documents", "doc_id", "text"))
    expected = [
        (doc_id, len(ids := library.encode(text)), ids, True) for doc_id, text in docs
    ]
    assert collect_sorted_rows(queries.piece_round_trips(spark, small_dir)) == expected
