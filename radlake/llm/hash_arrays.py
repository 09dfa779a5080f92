"""A read-only map from hashes to rows of counts, stored as one sorted array per bucket.

The leading bits of a hash select the bucket file and a slot of about four entries within it, so
an entry stores only the trailing bits. Rows of counts are highly repetitive, so they are
dictionary-encoded (Pauls and Klein, 2011). This takes about six bytes per n-gram. With
32 trailing bits, about one lookup in a billion is a false positive.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from radlake.llm import arrays, shared_files
from radlake.llm.buckets import Buckets, group_indices

_SLOT_ENTRIES = 4


@dataclass(frozen=True)
class HashArrays:
    """A hash map backed by the files ``<folder>/<bucket>.arrow``, with ``width`` counts per row."""

    folder: str
    buckets: Buckets
    width: int
    tail_type: str = "uint32"

    def write(self, bucket: int, hashes: np.ndarray, counts: list[np.ndarray]) -> None:
        """Write one bucket, given its distinct hashes in ascending order and their count columns."""
        slot_count = len(hashes) // _SLOT_ENTRIES + 1
        sizes = np.bincount(self._slots(hashes, slot_count), minlength=slot_count)
        # Slot offsets stay close to those of evenly filled slots, so the deltas fit in a narrow type.
        offset_deltas = arrays.lengths_to_offsets(sizes - _SLOT_ENTRIES)
        encoded = pa.array(arrays.hash_rows(counts)).dictionary_encode()
        row_ids = encoded.indices.to_numpy()
        unique_indices = np.zeros(len(encoded.dictionary), np.int64)
        unique_indices[row_ids] = np.arange(len(row_ids))
        rows = np.column_stack([column[unique_indices] for column in counts]).ravel()
        columns = {
            "drifts": offset_deltas.astype(
                np.min_scalar_type(-np.abs(offset_deltas).max() - 1)
            ),
            "tails": hashes.astype(self.tail_type),
            "numbers": row_ids.astype(np.min_scalar_type(len(unique_indices))),
            "rows": arrays.narrowed(rows),
        }
        batch = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(v)], v)
                for name, v in columns.items()
            }
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write_batch(batch)
        shared_files.write(self._path(bucket), [sink.getvalue()])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a table of counts and each hash's row index in it. Missing hashes map to a row of zeros."""
        tables = [np.zeros((1, self.width), np.int64)]
        result_indices = np.zeros(len(hashes), np.int64)
        row_offset = 1
        for bucket, query_indices in group_indices(self.buckets.of(hashes)):
            offset_deltas, tails, row_ids, rows = _memory_map_arrays(self._path(bucket))
            found, entries = self._search(
                hashes.take(query_indices), offset_deltas, tails
            )
            rows = rows.reshape(-1, self.width)
            row_ids = row_ids.take(entries).astype(np.int64)
            if len(rows) > len(row_ids):
                rows = rows.take(row_ids, axis=0)
                row_ids = np.arange(len(row_ids))
            result_indices[query_indices[found]] = row_offset + row_ids
            tables.append(rows)
            row_offset += len(rows)
        return np.concatenate(tables), result_indices

    def rows_in(self, bucket: int, hashes: np.ndarray) -> np.ndarray:
        """Return the counts for hashes that all belong to ``bucket``, with zeros for missing hashes."""
        offset_deltas, tails, row_ids, rows = _read_arrays(
            shared_files.read(self._path(bucket))
        )
        found, entries = self._search(hashes, offset_deltas, tails)
        counts = np.zeros((len(hashes), self.width), np.int64)
        counts[found] = rows.reshape(-1, self.width)[row_ids[entries]]
        return counts

    def histogram(self, bucket: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct rows of counts in a bucket and their frequencies."""
        _, _, row_ids, rows = _read_arrays(shared_files.read(self._path(bucket)))
        return rows.reshape(-1, self.width).astype(np.int64), np.bincount(row_ids)

    def _search(
        self, hashes: np.ndarray, offset_deltas: np.ndarray, tails: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hashes found and the indices of their matching entries."""
        slots = self._slots(hashes, len(offset_deltas) - 1)
        starts = slots * _SLOT_ENTRIES + offset_deltas.take(slots)
        sizes = (slots + 1) * _SLOT_ENTRIES + offset_deltas[1:].take(slots) - starts
        query_indices = arrays.segment_ids(sizes)
        entries = (starts - arrays.lengths_to_offsets(sizes)[:-1]).take(query_indices)
        entries += np.arange(len(entries))
        hits = np.flatnonzero(
            tails.take(entries) == hashes.astype(self.tail_type).take(query_indices)
        )
        return query_indices.take(hits), entries.take(hits)

    def _slots(self, hashes: np.ndarray, slot_count: int) -> np.ndarray:
        within_bucket = hashes * np.uint64(self.buckets.count) >> np.uint64(32)
        return (within_bucket * np.uint64(slot_count) >> np.uint64(32)).view(np.int64)

    def _path(self, bucket: int) -> str:
        return f"{self.folder}/{bucket:06d}.arrow"


# ``HashArrays.find``, or a function that returns the same results without opening all files.
LookupFn = Callable[[HashArrays, np.ndarray], tuple[np.ndarray, np.ndarray]]


@functools.lru_cache(maxsize=16_384)
def _memory_map_arrays(path: str) -> list[np.ndarray]:
    return _read_arrays(shared_files.memory_map(path))


def _read_arrays(buffer: pa.Buffer) -> list[np.ndarray]:
    batch = pa.ipc.open_file(buffer).get_batch(0)
    return [column.values.to_numpy() for column in batch.columns]
