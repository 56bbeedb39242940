"""Build the lattice of all vocabulary pieces in a text batch with a suffix array, and decode it by edge relaxation.

Text is an array of code points. An edge is one occurrence of a piece, from its start position to its end position.
Positions that no edge crosses split the text into independent segments, which are relaxed together in vectorised steps.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from playledger.llm.arrays import lengths_to_offsets, concat_ranges

_LAST_CODE_POINT = "\U0010ffff"


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions of ``text`` sorted by the first ``depth`` symbols of their suffixes (prefix doubling)."""
    ranks = np.cumsum(np.bincount(text) > 0)[text]
    prefix_len = 1
    while True:
        bits = int(ranks.max()).bit_length()
        n_parts = min(63 // bits, -(-depth // prefix_len))
        padded = np.concatenate([ranks, np.zeros(n_parts * prefix_len, np.int64)])
        keys = np.zeros(len(text), np.int64)
        for part in range(n_parts):
            keys <<= bits
            keys |= padded[part * prefix_len : part * prefix_len + len(text)]
        order = keys.argsort()
        prefix_len = n_parts * prefix_len
        if prefix_len >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=0) > 0)


@dataclass(frozen=True)
class PieceTable:
    """Sorted vocabulary pieces, each with the lexicographic upper bound of the strings that start with it."""

    ids: np.ndarray
    lengths: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    @classmethod
    def of(cls, pieces: dict[str, int]) -> "PieceTable":
        """Build the table from a piece-to-id mapping."""
        sorted_pieces = sorted(pieces)
        depth = max(map(len, pieces))
        return cls(
            np.array([pieces[piece] for piece in sorted_pieces], np.int32),
            np.array([len(piece) for piece in sorted_pieces], np.int32),
            np.array(sorted_pieces, f"U{depth}"),
            np.array([piece.ljust(depth, _LAST_CODE_POINT) for piece in sorted_pieces]),
        )

    def occurrences(
        self, text: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of every occurrence of every piece, using two binary searches per piece."""
        depth = int(self.lengths.max())
        order = suffix_array(text, depth).astype(np.int32)
        suffixes = sliding_window_view(
            np.concatenate([text, np.zeros(depth, np.uint32)]), depth
        )

        def get_suffixes(indices: np.ndarray) -> np.ndarray:
            return (
                suffixes[order[np.minimum(indices, len(order) - 1)]]
                .view(f"U{depth}")
                .ravel()
            )

        def binary_search(
            indices: np.ndarray, precedes: Callable[[np.ndarray], np.ndarray]
        ) -> np.ndarray:
            for power in reversed(range(len(order).bit_length())):
                probes = indices + 2**power
                indices = np.where(
                    (probes <= len(order)) & precedes(get_suffixes(probes - 1)),
                    probes,
                    indices,
                )
            return indices

        lower_bounds = binary_search(
            np.zeros(len(self.ids), np.int64), lambda suffix: suffix < self.least
        )
        matched = np.flatnonzero(get_suffixes(lower_bounds) <= self.greatest)
        max_suffixes = self.greatest[matched]
        counts = (
            binary_search(lower_bounds[matched], lambda suffix: suffix <= max_suffixes)
            - lower_bounds[matched]
        )
        starts = order[concat_ranges(lower_bounds[matched], counts)]
        return (
            starts,
            starts + np.repeat(self.lengths[matched], counts),
            np.repeat(self.ids[matched], counts),
        )


@dataclass(frozen=True)
class Lattice:
    """The edges of a text, sorted by their end offset within their segment."""

    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray
    is_cut: np.ndarray
    step_offsets: np.ndarray

    @classmethod
    def of(
        cls,
        text: np.ndarray,
        word_lengths: np.ndarray,
        table: PieceTable,
        unknown_id: int,
    ) -> "Lattice":
        """Build the lattice for concatenated words.

        Edges never cross word boundaries. Out-of-vocabulary characters get ``unknown_id``.
        """
        starts, ends, ids = table.occurrences(text)
        in_word = (
            ends
            <= np.repeat(np.cumsum(word_lengths, dtype=np.int32), word_lengths)[starts]
        )
        is_known = np.zeros(len(text), bool)
        is_known[starts[ends - starts == 1]] = True
        unknown = np.flatnonzero(~is_known).astype(np.int32)
        starts = np.concatenate([starts[in_word], unknown])
        ends = np.concatenate([ends[in_word], unknown + 1])
        ids = np.concatenate(
            [ids[in_word], np.full(len(unknown), unknown_id, np.int32)]
        )

        positions = np.arange(len(text) + 1)
        is_cut = np.cumsum(np.bincount(starts + 1) - np.bincount(ends)) == 0
        offset_in_segment = positions - np.maximum.accumulate(positions * is_cut)
        steps = offset_in_segment.astype(np.min_scalar_type(offset_in_segment.max()))[
            ends - 1
        ]
        order = steps.argsort(kind="stable")
        return cls(
            starts[order],
            ends[order],
            ids[order],
            is_cut,
            lengths_to_offsets(np.bincount(steps)),
        )

    def best_path(self, scores: np.ndarray) -> np.ndarray:
        """Return the edges of the highest-scoring path (Viterbi) in text order. Ties go to the longer last piece."""
        best_scores = np.full(len(self.is_cut), -np.inf, np.float32)
        backpointers = np.zeros(len(self.is_cut), np.int32)
        min_starts = np.full(len(self.is_cut), len(self.is_cut), np.int32)
        for offset, starts, ends, ids in self._steps():
            path_scores = (
                np.where(self.is_cut[starts], 0, best_scores[starts]) + scores[ids]
            )
            np.maximum.at(best_scores, ends, path_scores)
            is_best = path_scores == best_scores[ends]
            np.minimum.at(min_starts, ends[is_best], starts[is_best])
            selected = np.flatnonzero(starts == min_starts[ends])
            backpointers[ends[selected]] = offset + selected
        return self._trace_back(backpointers)

    def compatible_path(
        self, can_follow: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return the edges, in text order, of the unique path whose adjacent pieces all satisfy ``can_follow``."""
        backpointers = np.zeros(len(self.is_cut), np.int32)
        last_ids = np.zeros(len(self.is_cut), np.int32)
        for offset, starts, ends, ids in self._steps():
            is_compatible = self.is_cut[starts]
            interior = np.flatnonzero(~is_compatible)
            is_compatible[interior] = can_follow(
                last_ids[starts[interior]], ids[interior]
            )
            selected = np.flatnonzero(is_compatible)
            backpointers[ends[selected]], last_ids[ends[selected]] = (
                offset + selected,
                ids[selected],
            )
        return self._trace_back(backpointers)

    def _steps(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        for start, stop in pairwise(self.step_offsets.tolist()):
            yield start, self.starts[start:stop], self.ends[start:stop], self.ids[
                start:stop
            ]

    def _trace_back(self, backpointers: np.ndarray) -> np.ndarray:
        is_piece_end = np.zeros(len(backpointers), bool)
        positions = np.flatnonzero(self.is_cut)[1:]
        while len(positions):
            is_piece_end[positions] = True
            positions = self.starts[backpointers[positions]]
            positions = positions[~self.is_cut[positions]]
        return backpointers[is_piece_end]
