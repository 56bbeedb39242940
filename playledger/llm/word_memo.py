"""Per-word caching of token ids, for tokenizers whose tokens never cross word boundaries."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playledger.llm.arrays import Words, build_list_array, lengths_to_offsets

_ID_BYTES = 4


class WordTokenCache:
    """Caches the token ids of the first ``capacity`` distinct words seen, which tend to include the frequent ones."""

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.ListArray],
        capacity: int = 2**19,
        max_word_bytes: int = 32,
    ) -> None:
        self._encode = encode
        self._capacity = capacity
        self._longest = max_word_bytes
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the token ids of each text, given as a list of words."""
        words = Words.of(texts)
        joined = pc.binary_join(
            build_list_array(
                self._packed_ids(words.vocabulary).take(words.codes), words.counts
            ),
            b"",
        )
        lengths = pc.binary_length(joined).to_numpy() // _ID_BYTES
        return build_list_array(
            np.frombuffer(joined.buffers()[2], np.int32, lengths.sum()), lengths
        )

    def _packed_ids(self, words: pa.Array) -> pa.BinaryArray:
        cache_keys = words.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._known.get, cache_keys))
        if miss_indices := [index for index, ids in enumerate(packed) if ids is None]:
            encoded = self._encode(words.take(miss_indices))
            id_bytes = encoded.flatten().to_numpy().tobytes()
            byte_offsets = (
                lengths_to_offsets(pc.list_value_length(encoded).to_numpy()) * _ID_BYTES
            ).tolist()
            for index, start, stop in zip(miss_indices, byte_offsets, byte_offsets[1:]):
                packed[index] = id_bytes[start:stop]
                if (
                    len(self._known) < self._capacity
                    and len(cache_keys[index]) <= self._longest
                ):
                    self._known[cache_keys[index]] = packed[index]
        return pa.array(packed, pa.binary())
