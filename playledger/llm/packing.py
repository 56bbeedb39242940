"""Sequence packing for training examples, subject to limits on tokens, segments and loss tokens.

Examples are tokenized and split into pieces that fit a sequence. The pieces are hash-partitioned into bounded-size
pools, and each pool is packed with the dot-product heuristic for vector bin packing (Panigrahy et al., 2011): the
current sequence takes the piece whose demand vector best aligns with its remaining capacity.
"""

import math
import os
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from playledger.llm.arrays import build_list_array, split_words
from playledger.llm.batches import map_text_batches, ship_package
from playledger.llm.frames import materialize_with_metrics
from playledger.llm.word_memo import WordTokenCache

_PIECE_NUMERIC_FIELDS = ("start", "length", "loss_tokens", "doc_tokens")
_PIECES_DDL = f"array<struct<{', '.join(f'{name} long' for name in _PIECE_NUMERIC_FIELDS)}, ids binary>>"
_PIECES_ARROW_TYPE = pa.list_(
    pa.struct(
        [*((name, pa.int64()) for name in _PIECE_NUMERIC_FIELDS), ("ids", pa.binary())]
    )
)

_WORDS_PER_CALL = 256


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def tokenize_and_split_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    tokenizer_path: str | None = None,
    eos_id: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt_column: str | None = None,
) -> DataFrame:
    """Tokenize the examples and split them into the fewest pieces that each fit a sequence.

    An example consists of its prompt, which is masked from the loss, then its text and ``eos_id``, which are not. A
    null or empty text therefore yields one token. Each piece has its example's id, ``start``, ``length``,
    ``loss_tokens`` (always its trailing tokens), ``doc_tokens`` (the example's length) and ``ids``, encoded as
    little-endian uint32. Null ids are passed through, and duplicate rows are split independently. The default
    tokenizer is ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    """
    path = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    definition = path.read_text(encoding="utf-8")

    def tokenize_and_split(prompts: pa.Array, texts: pa.Array) -> pa.ListArray:
        encoded_pairs = zip(*map(_get_encoder(definition).encode, (prompts, texts)))
        tokenized = (
            (np.concatenate([prompt, text, [eos_id]]), len(prompt))
            for prompt, text in encoded_pairs
        )
        return pa.array(
            [list(_pieces(ids, loss_start, limits)) for ids, loss_start in tokenized],
            _PIECES_ARROW_TYPE,
        )

    pieces = map_text_batches(
        examples.sparkSession,
        tokenize_and_split,
        _PIECES_DDL,
        prompt_column or lit(""),
        text_column,
    )
    return examples.select(id_column, inline(pieces))


def pack_pieces(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_pieces: int = 2048,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, packed contiguously from 0.

    Reads ``length`` and ``loss_tokens`` and passes all other columns through; a piece that is null in either, or
    exceeds the limits, gets nulls. A task holds about ``pool_pieces`` pieces at a time, and each pool leaves one
    sequence partially filled. Ties are broken by input order. Sequence ids are unique but not consecutive.
    """
    rows = pieces.drop("sequence_id", "offset").selectExpr(
        "length", "loss_tokens", "struct(*) AS piece"
    )
    rows, metrics = materialize_with_metrics(
        rows.withColumn("serial", monotonically_increasing_id()), "pieces"
    )
    num_pools = max(1, math.ceil(metrics["count"] / pool_pieces))
    pooled = rows.withColumn("pool", pmod(xxhash64("serial"), lit(num_pools)))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("serial")
        demands = np.column_stack(
            [
                pool["length"].to_numpy(),
                np.ones(len(pool)),
                pool["loss_tokens"].to_numpy(),
            ]
        )
        bins, offsets = place_by_dot_product(demands, np.array(astuple(limits), float))
        sequence_ids = pa.array(
            bins * num_pools + pool["pool"][0].as_py(), mask=bins < 0
        )
        return pa.table(
            [pool["piece"], sequence_ids, pa.array(offsets, mask=bins < 0)],
            output_schema.names,
        )

    ship_package(pieces.sparkSession)
    output_schema = (
        StructType([pooled.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        pooled.groupBy("pool")
        .applyInArrow(pack_pool, output_schema)
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated ``ids`` and per-segment ``lengths`` and ``loss_tokens``."""
    segments = sort_array(
        collect_list(struct("offset", "length", "loss_tokens", "ids"))
    ).alias("segments")
    return (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(segments)
        .selectExpr(
            "sequence_id",
            "aggregate(segments.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "segments.length AS lengths",
            "segments.loss_tokens AS loss_tokens",
        )
    )


def place_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin of each row of ``demands`` (-1 if it fits none) and its offset along the bin's first dimension.

    Dimensions are normalized by capacity and weighted by total demand, so the most constrained one counts most.
    """
    bins = np.full(len(demands), -1)
    offsets = np.zeros(len(demands), np.int64)
    items = np.flatnonzero((demands <= capacity).all(axis=1))
    pending_demands = np.ascontiguousarray(demands[items].T)
    weighted_demands = (
        pending_demands * (pending_demands.sum(axis=1) / capacity**3)[:, None]
    )
    bin_id, remaining_capacity = 0, capacity.copy()
    for _ in items:
        while not (
            fits := (pending_demands <= remaining_capacity[:, None]).all(axis=0)
        ).any():
            bin_id = bin_id + 1
            remaining_capacity = capacity.copy()
        best = np.where(fits, remaining_capacity @ weighted_demands, -np.inf).argmax()
        bins[items[best]], offsets[items[best]] = (
            bin_id,
            capacity[0] - remaining_capacity[0],
        )
        remaining_capacity -= pending_demands[:, best]
        pending_demands[0, best] = np.inf
    return bins, offsets


def _pieces(
    ids: np.ndarray, loss_start: int, limits: SequenceLimits
) -> Iterator[tuple]:
    start = 0
    while start < len(ids):
        piece_loss_start = max(start, loss_start)
        stop = min(
            len(ids), start + limits.tokens, piece_loss_start + limits.loss_tokens
        )
        yield start, stop - start, max(0, stop - piece_loss_start), len(ids), ids[
            start:stop
        ].astype("<u4").tobytes()
        start = stop


class _Encoder:
    """Tokenizer wrapper that caches tokens per word to avoid repeated work, if the tokenizer ignores whitespace."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = " One  two,\n\tthree 4 "
        full_text_ids = self._encode_whole(pa.array([probe]))
        per_word_ids = self._encode_words(pa.array(probe.split()))
        self._memo = (
            WordTokenCache(self._encode_words)
            if full_text_ids.flatten() == per_word_ids.flatten()
            else None
        )

    def encode(self, texts: pa.Array) -> np.ndarray:
        ids = (
            self._memo.encode(split_words(texts))
            if self._memo
            else self._encode_whole(texts)
        )
        return ids.to_numpy(zero_copy_only=False)

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        ids, lengths = [], []
        for start in range(0, len(word_list), _WORDS_PER_CALL):
            chunk = word_list[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(chunk))
            )
        return build_list_array(np.array(ids, np.int32), np.concatenate(lengths))


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return one encoder per worker process, so that its word cache is reused across tasks."""
    return _Encoder(definition)
