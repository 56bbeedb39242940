"""Token adjacency rules for byte-pair encoding (BPE).

Applying merges in priority order yields the unique sequence of pieces in which every adjacent pair is unchanged when
encoded on its own (Berglund and van der Merwe, 2023). This reduces encoding to a path search in the piece lattice.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

_NO_MERGE_RANK = np.iinfo(np.int32).max

# A prime size distributes id pairs evenly across the cache slots.
_PAIR_CACHE_SIZE = 1_048_573


@dataclass(frozen=True)
class MergeRules:
    """The merge history of each piece, starting from its characters, and the merge rank of each pair.

    ``histories[id, step]`` holds the piece's first and last part after ``step`` merges, and the next merge's rank.
    """

    reachable: dict[str, int]
    histories: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def of(cls, pieces: dict[str, int], scores: np.ndarray) -> "MergeRules":
        """Build the rules from a piece-to-id mapping. Higher scores merge first, and ties go to the leftmost pair."""
        rank_by_id = np.unique(-scores, return_inverse=True)[1].tolist()
        ranks = {piece: rank_by_id[piece_id] for piece, piece_id in pieces.items()}
        histories = np.full(
            (len(scores), max(map(len, pieces)), 3), _NO_MERGE_RANK, np.int32
        )
        reachable = {}
        merges = {np.iinfo(np.int64).max: _NO_MERGE_RANK}
        for piece, piece_id in pieces.items():
            if not pieces.keys() >= set(piece):
                raise ValueError(
                    f"the piece {piece!r} holds a character that is no piece"
                )
            parts, history = list(piece), []
            while True:
                candidates = (
                    (ranks.get(left + right, _NO_MERGE_RANK), pos)
                    for pos, (left, right) in enumerate(pairwise(parts))
                )
                rank, pos = min(candidates, default=(_NO_MERGE_RANK, 0))
                history.append((pieces[parts[0]], pieces[parts[-1]], rank))
                if rank == _NO_MERGE_RANK:
                    break
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            if len(parts) == 1:
                reachable[piece], histories[piece_id, : len(history)] = (
                    piece_id,
                    history,
                )
                for left, right, rank in history[-2:-1]:
                    merges[left * len(scores) + right] = rank
        return cls(reachable, histories, *np.array(sorted(merges.items())).T.copy())

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of piece ids, when concatenated, encodes back to exactly those two pieces."""
        pair_keys = left.astype(np.int64) * len(self.histories) + right
        slots = pair_keys % _PAIR_CACHE_SIZE
        entries = self._remembered[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            unique_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            entries[misses] = (
                unique_keys << 1
                | self._stay_apart(*np.divmod(unique_keys, len(self.histories)))
            )[inverse]
            self._remembered[slots[misses]] = entries[misses]
        return entries & 1 == 1

    @cached_property
    def _remembered(self) -> np.ndarray:
        return np.full(_PAIR_CACHE_SIZE, -1, np.int64)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in priority order and return True where no merge crosses their boundary."""
        is_separate = np.zeros(len(left), bool)
        pending = np.arange(len(left))
        left_steps, right_steps = np.zeros((2, len(left)), np.int64)
        while len(pending):
            _, last_part, left_rank = self.histories[
                left[pending], left_steps[pending]
            ].T
            first_part, _, right_rank = self.histories[
                right[pending], right_steps[pending]
            ].T
            boundary_key = last_part.astype(np.int64) * len(self.histories) + first_part
            pair_index = np.searchsorted(self.pairs, boundary_key)
            rank = np.where(
                self.pairs[pair_index] == boundary_key,
                self.pair_ranks[pair_index],
                _NO_MERGE_RANK,
            )
            merged = (rank < left_rank) & (rank <= right_rank)
            finished = np.minimum(left_rank, right_rank) == _NO_MERGE_RANK
            is_separate[pending] = finished & ~merged
            left_steps[pending] += left_rank <= right_rank
            right_steps[pending] += left_rank > right_rank
            pending = pending[~(merged | finished)]
        return is_separate
