"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) of one partition of a corpus.

Suffixes are bucketed by their first two bytes, then sorted to a shallow depth with multikey quicksort, which
resolves most of them. The remaining ties share long prefixes, where quicksort is slow, so they are sorted
with blind tries. Both steps are vectorized across all groups.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kerbwatt.llm.arrays import sliding_uint64_view, run_starts

SHALLOW_BYTES = 16
# Number of suffix pairs compared per batch.
COMPARE_BATCH_SIZE = 2048
# Position of the highest set bit of each non-zero byte, counted from the left.
FIRST_BIT = np.array([8 - value.bit_length() for value in range(256)])


def suffix_ranks(
    data: bytes, suffixes: np.ndarray, depth: int, buckets: np.ndarray
) -> np.ndarray:
    """Rank suffixes by their first ``depth`` bytes. Ties share the lowest rank.

    The suffixes are sorted within ``buckets``, which are numbered from 0. ``depth`` must be at least
    ``SHALLOW_BYTES``, and every suffix must be at least ``depth`` bytes long.
    """
    # Each group uses its last element as the pivot, so a random tiebreaker in the low bits randomizes the pivots.
    tiebreakers = np.random.default_rng(0).integers(0, 2**16, len(suffixes))
    prefix_keys = buckets << 16 | (
        sliding_uint64_view(data, ">")[suffixes] >> 48
    ).astype(np.int64)
    order = np.argsort(prefix_keys << 16 | tiebreakers)
    group_starts = run_starts(prefix_keys[order])
    group_sizes = np.diff(group_starts, append=len(order))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.repeat(group_starts, group_sizes)
    tied = _multikey_quicksort(
        data, suffixes, ranks, order[np.repeat(group_sizes > 1, group_sizes)]
    )
    if len(tied):
        ranks[tied] += BlindTries(
            data, suffixes[tied], ranks[tied], depth
        ).smaller_counts()
    return ranks


def _multikey_quicksort(
    data: bytes, suffixes: np.ndarray, ranks: np.ndarray, active: np.ndarray
) -> np.ndarray:
    """Refine ``ranks`` in place to the shallow depth using 8-byte keys, and return the indices still tied."""
    keys = sliding_uint64_view(data, ">")
    pivots = np.empty(len(ranks), np.uint64)
    rank = ranks[active]
    depth = np.zeros(len(active), np.int64)
    while len(active):
        key = keys[suffixes[active] + depth].astype(np.uint64)
        pivots[rank] = key
        pivot = pivots[rank]
        equal, greater = key == pivot, key > pivot
        n_smaller = np.bincount(rank[key < pivot], minlength=len(ranks))[rank]
        rank += (
            n_smaller * (equal | greater)
            + np.bincount(rank[equal], minlength=len(ranks))[rank] * greater
        )
        ranks[active] = rank
        depth += 8 * equal
        unresolved = np.flatnonzero(
            (np.bincount(rank)[rank] > 1) & (depth < SHALLOW_BYTES)
        )
        active = active[unresolved]
        rank = rank[unresolved]
        depth = depth[unresolved]
    return np.flatnonzero(np.bincount(ranks)[ranks] > 1)


class BlindTries:
    """One compacted binary trie per group of suffixes. Each node stores only the position of the bit it tests.

    Inserting suffix ``i`` creates node ``i``, with its children in ``links[2 * i]`` and ``links[2 * i + 1]``. Root
    links are stored after the child links. A link holds a node index, or ``~i`` for the leaf of suffix ``i``.
    """

    def __init__(
        self, data: bytes, suffixes: np.ndarray, groups: np.ndarray, depth: int
    ) -> None:
        self.data = np.frombuffer(data, np.uint8)
        self.suffixes = suffixes
        self.depth = depth
        _, first_indices, trie_ids = np.unique(
            groups, return_index=True, return_inverse=True
        )
        self.roots = 2 * len(suffixes) + trie_ids
        self.links = np.concatenate(
            [np.empty(2 * len(suffixes), np.int64), ~first_indices]
        )
        self.tested_bit = np.zeros(len(suffixes), np.int64)
        pending = np.delete(np.arange(len(suffixes)), first_indices)
        while len(pending):
            pending = self._insert(pending)

    def smaller_counts(self) -> np.ndarray:
        """Count, for each suffix, the strictly smaller suffixes in its group."""
        counts = np.zeros(len(self.suffixes), np.int64)
        active = np.arange(len(counts))
        node = self.links[self.roots]
        while (is_internal := node >= 0).any():
            active = active[is_internal]
            node = node[is_internal]
            branch = self._bits(active, self.tested_bit[node])
            counts[active] += (
                branch * np.bincount(node[branch == 0], minlength=len(counts))[node]
            )
            node = self.links[2 * node + branch]
        return counts

    def _insert(self, indices: np.ndarray) -> np.ndarray:
        """Insert at most one suffix per link and return those still pending. Duplicates share the existing leaf."""
        leaves = ~self.links[
            self._descend(indices, np.full(len(indices), 8 * self.depth))
        ]
        diff_bit = self._first_difference(indices, leaves)
        indices = indices[diff_bit >= 0]
        diff_bit = diff_bit[diff_bit >= 0]
        links, selected = np.unique(self._descend(indices, diff_bit), return_index=True)
        new_nodes = indices[selected]
        branch = self._bits(indices[selected], diff_bit[selected])
        self.tested_bit[new_nodes] = diff_bit[selected]
        self.links[2 * new_nodes + branch] = ~new_nodes
        self.links[2 * new_nodes + 1 - branch] = self.links[links]
        self.links[links] = new_nodes
        return np.delete(indices, selected)

    def _descend(self, indices: np.ndarray, bit_limit: np.ndarray) -> np.ndarray:
        """Return the link each suffix reaches by traversing the nodes that test a bit before its ``bit_limit``."""
        links = self.roots[indices]
        active = np.arange(len(indices))
        while len(active):
            node = self.links[links[active]]
            can_descend = (node >= 0) & (self.tested_bit[node] < bit_limit[active])
            active = active[can_descend]
            node = node[can_descend]
            links[active] = 2 * node + self._bits(
                indices[active], self.tested_bit[node]
            )
        return links

    def _bits(self, indices: np.ndarray, bit_positions: np.ndarray) -> np.ndarray:
        return (
            self.data[self.suffixes[indices] + (bit_positions >> 3)]
            >> (7 - (bit_positions & 7))
        ) & 1

    def _first_difference(
        self, indices: np.ndarray, other_indices: np.ndarray
    ) -> np.ndarray:
        """Return the first differing bit position of each suffix pair, or -1 if they match to the full depth."""
        prefixes = sliding_window_view(self.data, self.depth)
        left = self.suffixes[indices]
        right = self.suffixes[other_indices]
        batches = (
            slice(start, start + COMPARE_BATCH_SIZE)
            for start in range(0, len(left), COMPARE_BATCH_SIZE)
        )
        offset = np.concatenate(
            [
                (prefixes[left[batch]] != prefixes[right[batch]]).argmax(axis=1)
                for batch in batches
            ]
        )
        difference = self.data[left + offset] ^ self.data[right + offset]
        return np.where(difference > 0, 8 * offset + FIRST_BIT[difference], -1)
