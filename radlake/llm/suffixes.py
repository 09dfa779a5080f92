"""In-memory suffix arrays, longest common prefix (LCP) arrays and longest previous factors within a task."""

from __future__ import annotations

import numpy as np

from radlake.llm import arrays

_BYTE_STEPS = np.uint64(256) ** np.arange(8, dtype=np.uint64)


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and LCP array by prefix doubling. ``symbols`` must end in a unique sentinel.

    Returns the start positions in suffix order, and each suffix's LCP length with its
    predecessor. Each pass sorts only the suffixes that are still tied.
    """
    order = np.argsort(symbols)
    lcp = np.zeros(len(symbols), np.int64)
    tied = np.arange(len(symbols))
    run_starts = arrays.run_start_mask(symbols[order])
    ranks = np.zeros(len(symbols), np.int32)
    level_ranks = []
    while (still_tied := arrays.duplicate_run_mask(run_starts)).any():
        ranks = ranks.copy()
        ranks[order[tied]] = np.maximum.accumulate(np.where(run_starts, tied, 0))
        tied = tied[still_tied]
        prev_run_starts = run_starts[still_tied]
        prefix_len = 1 << len(level_ranks)
        keys = arrays.pack_pair(ranks[order[tied]], ranks[order[tied] + prefix_len])
        key_order = np.argsort(keys)
        order[tied], run_starts = order[tied[key_order]], arrays.run_start_mask(
            keys[key_order]
        )

        # Neighbours split in this pass have an LCP below 2 * prefix_len; earlier ranks give the exact length.
        splits = tied[run_starts & ~prev_run_starts]
        left = order[splits - 1]
        right = order[splits]
        length = np.full(len(splits), prefix_len)
        for level in reversed(range(len(level_ranks))):
            length += (
                level_ranks[level][left + length] == level_ranks[level][right + length]
            ) << level
        lcp[splits] = length
        level_ranks.append(ranks)
    return order, lcp


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by their first ``depth`` bytes.

    Every suffix must be at least ``depth`` bytes long. Returns the start positions in suffix order,
    and each suffix's LCP length with its predecessor. Ties are resolved a few bytes at a time.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data), ">u8", padded, strides=(1,))
    suffixes = starts.copy()
    lcp = np.full(len(starts), depth)
    lcp[:1] = 0
    tied = np.arange(len(starts))
    group_ids = np.zeros(len(starts), np.uint64)
    prefix_len = 0
    while len(tied) and prefix_len < depth:
        step = min(depth - prefix_len, (63 - int(group_ids[-1]).bit_length()) // 8)
        keys = group_ids << np.uint64(8 * step) | uint64_windows[
            suffixes[tied] + prefix_len
        ] >> np.uint64(64 - 8 * step)
        if (keys[1:] < keys[:-1]).any():
            order = np.argsort(keys, kind="stable" if prefix_len else None)
            keys, suffixes[tied] = keys[order], suffixes[tied[order]]
        run_starts = arrays.run_start_mask(keys)
        splits = np.flatnonzero(run_starts & ~arrays.run_start_mask(group_ids))
        unmatched_bytes = np.searchsorted(
            _BYTE_STEPS, keys[splits] ^ keys[splits - 1], "right"
        )
        prefix_len += step
        lcp[tied[splits]] = prefix_len - unmatched_bytes
        still_tied = arrays.duplicate_run_mask(run_starts)
        tied = tied[still_tied]
        group_ids = np.cumsum(run_starts[still_tied], dtype=np.uint64)
    return suffixes, lcp


def longest_previous_factors(suffixes: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return, in suffix order, the length of each suffix's longest prefix that also starts earlier.

    The longest earlier match is with the nearest preceding or following suffix in that order
    that has a smaller start position (Crochemore and Ilie, 2008).
    """
    prev_lcp = _lcp_with_previous_smaller(suffixes, lcp)
    next_lcp = _lcp_with_previous_smaller(suffixes[::-1].copy(), np.roll(lcp, -1)[::-1])
    return np.maximum(prev_lcp, next_lcp[::-1])


def _lcp_with_previous_smaller(suffixes: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Compute each suffix's LCP with the nearest preceding suffix that starts earlier, by pointer jumping."""
    pointers = np.arange(len(suffixes)) - 1
    lengths = lcp.copy()
    active = np.flatnonzero((lengths > 0) & (np.roll(suffixes, 1) > suffixes))
    while len(active):
        targets = pointers[active]
        lengths[active] = new_lengths = np.minimum(lengths[active], lengths[targets])
        pointers[active] = new_targets = pointers[targets]
        active = active[(new_lengths > 0) & (suffixes[new_targets] > suffixes[active])]
    return lengths
