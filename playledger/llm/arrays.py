"""Flat-array representations of words, n-grams and variable-length lists, for executor-side code."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd 64-bit multiplier: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def build_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def factorize_values(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode each distinct value as a zero-based integer code, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def factorize_tuples(*columns: np.ndarray) -> np.ndarray:
    """Apply :func:`factorize_values` to the rows of several columns of non-negative 32-bit integers."""
    combined = np.zeros(len(columns[0]), np.int64)
    upper_bound = 1
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if upper_bound * radix >= 2**63:
            combined, upper_bound = factorize_values(combined), len(combined)
        combined = combined * radix + column
        upper_bound = upper_bound * radix
    return factorize_values(combined)


def hash_tuples(*columns: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash per row of several unsigned integer columns. Hashes are stable across processes."""
    state = np.zeros(columns[0].shape, np.uint64)
    for column in columns:
        state += column
        state *= _HASH_MULTIPLIER
        state ^= state >> np.uint64(29)
    return state


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words. A text without words yields null."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, dictionary-encoded with a per-batch vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, word_lists: pa.ListArray) -> "Words":
        """Dictionary-encode one list of words per text."""
        encoded = pc.dictionary_encode(word_lists.flatten())
        counts = (
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start offset of each text in ``codes``, followed by the final end offset."""
        return lengths_to_offsets(self.counts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike codes, hashes are stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word integer ``values`` for each text."""
        return np.diff(lengths_to_offsets(values)[self.offsets])
