"""A subtree of a word-level suffix tree, stored as a suffix array and a longest common prefix (LCP) array."""

from dataclasses import dataclass

import numpy as np

END = -1


@dataclass(frozen=True)
class Subtree:
    """A compacted trie over a set of suffixes.

    ``leaves`` holds the suffix indices in sorted order. ``branching[i]`` is the LCP length of leaf ``i`` and the
    previous leaf, i.e. the string depth of their lowest common ancestor. Together they determine the whole tree
    (Mansour et al., 2011).
    """

    leaves: np.ndarray
    branching: np.ndarray

    @classmethod
    def of(cls, suffixes: np.ndarray) -> "Subtree":
        """Build the tree from a matrix of word codes, one suffix per row. ``END`` is padding and never matches."""
        sort_keys = (
            np.ascontiguousarray(suffixes, ">u4")
            .view(f"S{4 * suffixes.shape[1]}")
            .ravel()
        )
        leaves = sort_keys.argsort()
        sorted_suffixes = suffixes[leaves]
        prefix_matches = np.logical_and.accumulate(
            (sorted_suffixes[1:] == sorted_suffixes[:-1])
            & (sorted_suffixes[1:] != END),
            axis=1,
        )
        return cls(leaves, np.concatenate([[0], prefix_matches.sum(axis=1)]))

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of each suffix's highest ancestor with string depth >= ``depth``, or of its leaf if none.

        An id shared by several suffixes identifies an internal node, whose label is a right-maximal repeat.
        """
        node_ids = np.empty(len(self.leaves), np.int64)
        node_ids[self.leaves] = np.cumsum(self.branching < depth)
        return node_ids
