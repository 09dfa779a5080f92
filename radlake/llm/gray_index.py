"""A hierarchical index of 64-bit fingerprints in Gray order (Tang et al., 2015).

Neighbours in Gray order share many bits. Each node stores, as a mask and a pattern, the bits common
to all fingerprints in its subtree that its ancestors do not already cover. A search accumulates the
Hamming distance as it descends and prunes a subtree once the distance exceeds the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from radlake.llm import arrays

_BITS_PER_LEVEL = 2
_VISITS_PER_BATCH = 50_000


class _Level(NamedTuple):
    """The nodes at one depth. A node covers the sorted fingerprints up to ``end``; a leaf covers exactly one."""

    end: np.ndarray
    mask: np.ndarray
    pattern: np.ndarray
    first_child: np.ndarray
    children: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each code in the reflected Gray sequence."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


class GrayIndex:
    """An index of one or more distinct fingerprints. ``visits`` counts node visits across all searches."""

    def __init__(self, fingerprints: np.ndarray):
        ranks = gray_rank(fingerprints)
        self._order = np.argsort(ranks)
        self._sorted = fingerprints[self._order]
        self._levels = list(self._build(ranks[self._order]))
        self.visits = 0

    def pairs_within(
        self, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of all index pairs whose fingerprints are within Hamming distance ``max_distance``."""
        count = len(self._sorted)
        stack = [
            (0, np.arange(count), np.zeros(count, np.int64), np.zeros(count, np.uint8))
        ]
        while stack:
            depth, queries, nodes, distances = stack.pop()
            level = self._levels[depth]
            self.visits += len(nodes)
            differing_bits = (
                self._sorted[queries] ^ level.pattern[nodes]
            ) & level.mask[nodes]
            distances = distances + np.bitwise_count(differing_bits)
            # Search only later fingerprints so that each pair is emitted once.
            active = np.flatnonzero(
                (distances <= max_distance) & (level.end[nodes] > queries + 1)
            )
            queries, nodes, distances = (
                queries[active],
                nodes[active],
                distances[active],
            )
            child_counts = level.children[nodes]
            if len(leaves := np.flatnonzero(child_counts == 0)):
                yield self._order[queries[leaves]], self._order[
                    level.end[nodes[leaves]] - 1
                ]
            for batch in arrays.slice_by_weight(child_counts, _VISITS_PER_BATCH):
                if len(
                    child_nodes := arrays.concat_ranges(
                        level.first_child[nodes[batch]], child_counts[batch]
                    )
                ):
                    child_queries, child_distances = (
                        np.repeat(column[batch], child_counts[batch])
                        for column in (queries, distances)
                    )
                    stack.append(
                        (depth + 1, child_queries, child_nodes, child_distances)
                    )

    def _build(self, ranks: np.ndarray) -> Iterator[_Level]:
        """Yield the tree levels, splitting each node on the most significant bits in which its ranks differ."""
        members = np.arange(len(ranks))
        starts = np.zeros(1, np.int64)
        inherited_mask = np.zeros(1, np.uint64)
        while len(members):
            sizes = np.diff(starts, append=len(members))
            codes = self._sorted[members]
            varying_mask = np.bitwise_and.reduceat(
                codes, starts
            ) ^ np.bitwise_or.reduceat(codes, starts)
            shifts = np.maximum(_bit_lengths(varying_mask) - _BITS_PER_LEVEL, 0).astype(
                np.uint64
            )
            ends = members[starts] + sizes
            node_ids = arrays.segment_ids(sizes)
            is_internal = sizes[node_ids] > 1
            members = members[is_internal]
            node_ids = node_ids[is_internal]
            child_starts = np.flatnonzero(
                arrays.run_start_mask(node_ids, ranks[members] >> shifts[node_ids])
            )
            child_counts = np.bincount(node_ids[child_starts], minlength=len(starts))
            yield _Level(
                ends,
                ~varying_mask & ~inherited_mask,
                codes[starts],
                arrays.lengths_to_offsets(child_counts),
                child_counts,
            )
            starts = child_starts
            inherited_mask = np.repeat(~varying_mask, child_counts)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.searchsorted(
        np.uint64(1) << np.arange(64, dtype=np.uint64), values, "right"
    )
