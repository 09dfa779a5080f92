"""Small NumPy helpers for hashes, runs and ragged arrays."""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MIX_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def extend_hashes(hashes: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Combine existing row hashes with an additional integer column."""
    return mix(hashes + column.astype(np.uint64) + GOLDEN)


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash for each row of the given integer columns."""
    return functools.reduce(
        extend_hashes, columns, np.zeros(len(columns[0]), np.uint64)
    )


def pack_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pack two integers below 2 ** 31 into one int64 that sorts by ``first``, then ``second``."""
    return first.astype(np.int64, copy=False) << 32 | second


def unpack_pair(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the two integers encoded by ``pack_pair``."""
    return pairs >> 32, pairs & 0xFFFFFFFF


def sort_with_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort unsigned 64-bit keys in ascending order and return them with their original indices.

    Sorting values is several times faster than ``argsort``, so each index is packed into the low
    bits of its key. That leaves the keys nearly sorted, which a merge sort then finishes cheaply.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    nearly_sorted = keys.take(order)
    fixup_order = np.argsort(nearly_sorted, kind="stable")
    return nearly_sorted.take(fixup_order), order.take(fixup_order)


def narrowed(counts: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest signed dtype that holds them, to save cache and file space."""
    return counts.astype(
        np.min_scalar_type(-int(counts.max(initial=0)) - 1), copy=False
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def duplicate_run_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Given the output of ``run_start_mask``, mark every row in a run of two or more rows."""
    is_duplicate = ~is_run_start
    is_duplicate[:-1] |= ~is_run_start[1:]
    return is_duplicate


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def run_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum integer values over the runs that begin at ``starts``."""
    return np.diff(lengths_to_offsets(values)[np.append(starts, len(values))])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight up to ``max_weight``; an oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


class SpanHasher:
    """Polynomial rolling hash over a sequence of 64-bit hashes, with constant-time hashing of any span."""

    _INVERSE = np.uint64(pow(int(GOLDEN), -1, 2**64))

    def __init__(self, hashes: np.ndarray):
        self._powers = np.cumprod(np.full(len(hashes) + 1, GOLDEN))
        self._inverse_powers = np.cumprod(np.full(len(hashes) + 1, self._INVERSE))
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * self._powers[:-1], out=self._sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Hash each half-open span. Equal contents give equal hashes regardless of position."""
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]

    def joined(
        self,
        prefix_hashes: np.ndarray,
        prefix_lengths: np.ndarray,
        suffix_hashes: np.ndarray,
    ) -> np.ndarray:
        """Compute the hash of two concatenated spans from their individual hashes."""
        return (
            prefix_hashes + suffix_hashes * self._powers[prefix_lengths] * self._INVERSE
        )
