"""SentencePiece encoding and decoding for DataFrames, using suffix-array matching.

The distinct words of a batch are concatenated and indexed. A binary search finds each vocabulary piece's range of
occurrences, and the resulting edges are sorted by position and relaxed. This yields the highest-scoring path for a
unigram model, and the path implied by the merge rules for a BPE model. The SentencePiece library is only used to
read the model file and normalize the text. No shuffle is required.
"""

import os
from collections.abc import Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from playledger.llm.arrays import build_list_array, lengths_to_offsets
from playledger.llm.batches import (
    BATCH_BYTES,
    map_text_batches,
    ship_package,
    size_bounded_ranges,
)
from playledger.llm.lattice import Lattice, PieceTable
from playledger.llm.merge_rules import MergeRules
from playledger.llm.word_memo import WordTokenCache

_SPACE = "▁"
_PIECE_TYPE = ModelProto.SentencePiece

# Python's surrogateescape handler decodes each invalid UTF-8 byte to one of these surrogates.
_SURROGATE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    text_column: str = "text",
    ids_column: str = "ids",
) -> DataFrame:
    """Add a column to ``docs`` with the piece ids of each text, without BOS or EOS tokens.

    All rows are retained, and a null or empty text yields no ids. Out-of-vocabulary characters fall back to bytes if
    the model has byte pieces, and to the unknown piece otherwise. The default model is ``piece_bpe_32k.model`` in
    ``$TOKENIZER_DIR``. Models with user-defined or unused pieces raise ``ValueError``.
    """
    model = _read_model(model_path)

    def encode(texts: pa.Array) -> pa.ListArray:
        return _get_codec(model).encode(texts)

    return docs.withColumn(
        ids_column,
        map_text_batches(docs.sparkSession, encode, "array<int>", text_column),
    )


def decode_pieces(
    encoded_docs: DataFrame,
    model_path: str | None = None,
    ids_column: str = "ids",
    text_column: str = "text",
) -> DataFrame:
    """Add a column to ``encoded_docs`` with the text decoded from each array of piece ids.

    Null arrays and control pieces decode to an empty string. A null or out-of-vocabulary id is treated as the
    unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    model = _read_model(model_path)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
            for start, stop in size_bounded_ranges(lengths, BATCH_BYTES):
                yield _get_codec(model).decode(batch[start:stop])

    ship_package(encoded_docs.sparkSession)
    return encoded_docs.withColumn(text_column, arrow_udf(decode, "string")(ids_column))


class PieceCodec:
    """Batch encoder and decoder for a serialized SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        self._model = _parse_model(model)
        self._processor = SentencePieceProcessor(model_proto=model)
        self._unknown_id = self._processor.unk_id()
        vocab = self._model.pieces
        self._pieces = {
            entry.piece: piece_id
            for piece_id, entry in enumerate(vocab)
            if entry.type == _PIECE_TYPE.NORMAL
        }
        self._byte_ids = np.array(
            [self._processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)],
            np.int32,
        )
        self._scores = np.array([entry.score for entry in vocab], np.float32)
        # Match SentencePiece, which scores an unknown character 10 below its lowest-scoring piece.
        self._scores[self._unknown_id] = (
            self._scores[list(self._pieces.values())].min() - 10
        )
        self._memo = WordTokenCache(self._encode_words, capacity=2**18)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        normalized = self._processor.normalize(
            texts.to_numpy(zero_copy_only=False).tolist()
        )
        return self._memo.encode(self._split(pa.array(normalized, pa.string())))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._scores)), flat_ids, self._unknown_id
        )
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        byte_strings = pc.binary_join(
            build_list_array(self._spellings.take(flat_ids), lengths), b""
        ).to_pylist()
        dummy_prefix = b" " if self._model.normalizer_spec.add_dummy_prefix else b""
        return pa.array(
            [
                _decode_utf8(content.removeprefix(dummy_prefix))
                for content in byte_strings
            ],
            pa.string(),
        )

    @cached_property
    def _merge_rules(self) -> MergeRules | None:
        is_bpe = self._model.trainer_spec.model_type == TrainerSpec.BPE
        return MergeRules.of(self._pieces, self._scores) if is_bpe else None

    @cached_property
    def _table(self) -> PieceTable:
        return PieceTable.of(
            self._merge_rules.reachable if self._merge_rules else self._pieces
        )

    @cached_property
    def _pieces_span_words(self) -> bool:
        return _SPACE not in self._pieces or any(
            _SPACE in piece.lstrip(_SPACE) for piece in self._pieces
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        def piece_to_bytes(entry: _PIECE_TYPE) -> bytes:
            if entry.type == _PIECE_TYPE.BYTE:
                return bytes.fromhex(entry.piece[3:5])
            special_surfaces = {
                _PIECE_TYPE.CONTROL: "",
                _PIECE_TYPE.UNKNOWN: self._model.trainer_spec.unk_surface,
            }
            return special_surfaces.get(
                entry.type, entry.piece.replace(_SPACE, " ")
            ).encode()

        return pa.array(map(piece_to_bytes, self._model.pieces), pa.binary())

    def _split(self, texts: pa.Array) -> pa.ListArray:
        """Split normalized texts before each run of spaces (zero-copy), unless a piece could span such a boundary."""
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        is_boundary = np.zeros(text_offsets[-1] + 1, bool)
        if not self._pieces_span_words:
            content, (first, second, third) = (
                np.frombuffer(texts.buffers()[2], np.uint8, text_offsets[-1]),
                _SPACE.encode(),
            )
            spaces = np.flatnonzero(content == first)
            spaces = spaces[
                (content[spaces + 1] == second) & (content[spaces + 2] == third)
            ]
            is_boundary[spaces[np.diff(spaces, prepend=0) > 3]] = True
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), texts.buffers()[2]
        )
        return build_list_array(
            words, np.diff(np.searchsorted(word_offsets, text_offsets))
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        code_points = np.frombuffer(
            "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le"), np.uint32
        )
        lengths = pc.utf8_length(words).to_numpy()
        lattice = Lattice.of(code_points, lengths, self._table, self._unknown_id)
        rules = self._merge_rules
        path = (
            lattice.compatible_path(rules.may_follow)
            if rules
            else lattice.best_path(self._scores)
        )
        ids = lattice.ids[path]
        starts = lattice.starts[path]

        is_unknown = ids == self._unknown_id
        if self._model.trainer_spec.byte_fallback:
            unknown_code_points = code_points[starts[is_unknown]]
            repeats = np.ones(len(ids), np.int64)
            repeats[is_unknown] += np.searchsorted(
                [0x80, 0x800, 0x10000], unknown_code_points, side="right"
            )
            ids = np.repeat(ids, repeats)
            starts = np.repeat(starts, repeats)
            utf8_bytes = np.frombuffer(
                unknown_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            ids[np.repeat(is_unknown, repeats)] = self._byte_ids[utf8_bytes]
        else:
            is_repeated_unknown = (
                is_unknown
                & np.roll(is_unknown, 1)
                & ~np.isin(starts, lengths_to_offsets(lengths))
            )
            ids = ids[~is_repeated_unknown]
            starts = starts[~is_repeated_unknown]
        return build_list_array(
            ids, np.diff(np.searchsorted(starts, lengths_to_offsets(lengths)))
        )


@lru_cache(maxsize=2)
def _get_codec(model: bytes) -> PieceCodec:
    """Return one codec per model and worker process, so that its tables and word cache are reused across tasks."""
    return PieceCodec(model)


def _read_model(path: str | None) -> bytes:
    model = Path(
        path or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ).read_bytes()
    _parse_model(model)
    return model


def _parse_model(serialized: bytes) -> ModelProto:
    model = ModelProto.FromString(serialized)
    if model.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("only unigram and BPE models are supported")
    if any(
        entry.type in (_PIECE_TYPE.USER_DEFINED, _PIECE_TYPE.UNUSED)
        for entry in model.pieces
    ):
        raise ValueError("models with user-defined or unused pieces are not supported")
    return model


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(
            _SURROGATE_REPLACEMENTS
        )
