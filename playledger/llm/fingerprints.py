"""Compact document fingerprints using one-permutation MinHash, as column expressions that need no shuffle.

Each shingle is hashed once. The high bits of the hash select a bin, which keeps its minimum value (Li, Owen and Zhang,
2012). Empty bins are filled by optimal densification: each follows its own random probe sequence to the first
non-empty bin (Shrivastava, 2017). Only the low bits of each bin are stored, and the similarity estimate corrects for
the resulting random collisions (Li and König, 2010).
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_size,
    bit_count,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from playledger.llm.frames import words

# A hash holds its value in this many low bits, with the bin index above. The maximum value is the empty-bin sentinel.
_VALUE_BITS = 48
_EMPTY = 2**_VALUE_BITS - 1

# Number of bins to probe directly. Ranking the non-empty bins by hash replaces the rest of the unbounded sequence.
_DIRECT_PROBES = 8


@dataclass(frozen=True)
class Fingerprinter:
    """Builds and compares fingerprints of ``bins * bits`` bits. Only those with identical settings are comparable."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bins not in [2**power for power in range(6, 15)] or self.bits not in (
            1,
            2,
            4,
            8,
            16,
        ):
            raise ValueError(
                "bins must be a power of two from 64 to 16384, and bits one from 1 to 16"
            )
        if self.shingle_words < 1:
            raise ValueError("a shingle needs at least one word")

    def fingerprint(self, text: Column) -> Column:
        """Compute the text's fingerprint, packed into an array of longs.

        A text shorter than a shingle is one shingle. So are null texts and texts without words, which all hash equally.
        """
        return _bind_once(
            _bind_once(
                self._bin_minima(_bind_once(words(text), self._shingle_hashes)),
                self._densify,
            ),
            self._pack,
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity, from 0 to 1, of two shingle sets from their fingerprints."""
        low_bit_mask = (
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_differing_bins(diff: Column) -> Column:
            any_bit_set = reduce(
                Column.bitwiseOR,
                (shiftrightunsigned(diff, shift) for shift in range(self.bits)),
            )
            return bit_count(any_bit_set.bitwiseAND(low_bit_mask))

        diffs = zip_with(left, right, lambda x, y: x.bitwiseXOR(y))
        match_rate = (
            1
            - aggregate(
                diffs, lit(0), lambda acc, diff: acc + count_differing_bins(diff)
            )
            / self.bins
        )
        collision_prob = 0.5**self.bits
        return when(match_rate < collision_prob, 0.0).otherwise(
            (match_rate - collision_prob) / (1 - collision_prob)
        )

    def _shingle_hashes(self, tokens: Column) -> Column:
        starts = sequence(
            lit(0), greatest(array_size(tokens) - self.shingle_words, lit(0))
        )
        mask = (self.bins << _VALUE_BITS) - 1

        def hash_shingle(start: Column) -> Column:
            shingle = (
                get(tokens, start + offset) for offset in range(self.shingle_words)
            )
            return xxhash64(lit(self.seed), *shingle).bitwiseAND(mask)

        return transform(starts, hash_shingle)

    def _bin_minima(self, hashes: Column) -> Column:
        """Return each bin's minimum, or null if empty: its first value after sorting with one sentinel per bin."""
        sentinels = sequence(
            lit(_EMPTY), lit((self.bins << _VALUE_BITS) - 1), lit(_EMPTY + 1)
        )

        def take_first_per_bin(sorted_hashes: Column) -> Column:
            def is_first_in_bin(value: Column, index: Column) -> Column:
                return (index == 0) | (
                    value.bitwiseXOR(get(sorted_hashes, index - 1)) > _EMPTY
                )

            return F.filter(sorted_hashes, is_first_in_bin)

        minima = _bind_once(sort_array(concat(hashes, sentinels)), take_first_per_bin)
        return transform(
            minima, lambda value: when(value.bitwiseAND(_EMPTY) != _EMPTY, value)
        )

    def _densify(self, minima: Column) -> Column:
        def fill_empty_bins(non_empty_bins: Column) -> Column:
            def fill_bin(bin_value: Column, bin_index: Column) -> Column:
                def with_rank(value: Column) -> Column:
                    rank = xxhash64(
                        lit(self.seed), bin_index, shiftright(value, _VALUE_BITS)
                    )
                    return struct(rank.alias("rank"), value.alias("value"))

                probes = (
                    F.hash(lit(self.seed + attempt), bin_index)
                    for attempt in range(_DIRECT_PROBES)
                )
                probed_values = (
                    get(minima, probe.bitwiseAND(self.bins - 1)) for probe in probes
                )
                fill_value = coalesce(
                    *probed_values,
                    array_min(transform(non_empty_bins, with_rank))["value"]
                )
                # Rehash with the bin index so that bins filled from the same value do not have correlated collisions.
                return coalesce(bin_value, xxhash64(bin_index, fill_value))

            return transform(minima, fill_bin)

        return _bind_once(
            F.filter(minima, lambda value: value.isNotNull()), fill_empty_bins
        )

    def _pack(self, values: Column) -> Column:
        bins_per_long = 64 // self.bits

        def pack_long(start: Column) -> Column:
            def append_bits(acc: Column, value: Column) -> Column:
                return shiftleft(acc, self.bits).bitwiseOR(
                    value.bitwiseAND(2**self.bits - 1)
                )

            return aggregate(
                F.slice(values, start, bins_per_long), lit(0).cast("long"), append_bits
            )

        return transform(
            sequence(lit(1), lit(self.bins), lit(bins_per_long)), pack_long
        )


def with_fingerprints(
    docs: DataFrame,
    fingerprinter: Fingerprinter = Fingerprinter(),
    text_column: str = "text",
) -> DataFrame:
    """Add a ``fingerprint`` column to ``docs``, keeping every row. Equal word sequences get equal fingerprints."""
    return docs.withColumn("fingerprint", fingerprinter.fingerprint(col(text_column)))


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a fixed-length lowercase hex string."""
    return lower(
        array_join(transform(fingerprint, lambda bits: lpad(F.hex(bits), 16, "0")), "")
    )


def _bind_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once even if ``fn`` references it for every element of an array."""
    return transform(array(value), lambda bound: fn(bound))[0]
