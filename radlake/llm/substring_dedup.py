"""Exact substring deduplication with suffix arrays, keeping the first occurrence of each passage.

A *window* is the ``length``-byte substring at a given position. It is a duplicate if its longest
previous factor, the longest prefix that also starts earlier in the corpus, is the whole window.

A single suffix array would be many times the size of the corpus, so suffixes are partitioned by content.
Each window's *anchor* is its minimizer, the short substring with the smallest hash (Schleimer et al.,
2003), so equal windows have equal anchors. Consecutive windows that share an anchor form a *chunk*.

1. Count the anchors. A window whose anchor occurs only once cannot have a duplicate.
2. Shuffle the remaining chunks into buckets by anchor. Sort the suffixes in each bucket and use the
   longest previous factors to find duplicate windows. This compares bytes, not hashes.
3. Join the duplicate spans back to their documents and remove them.

To avoid skew from frequent passages, each batch sends each anchor and each chunk once, and the
windows of a hot anchor are partitioned by their own hashes.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radlake.llm import arrays, corpus, suffixes
from radlake.llm.buckets import BLOCK_SCHEMA, Buckets, Records, group_indices, take
from radlake.llm.words import document_batches, hash_strings, utf8_bytes

_BATCH_BYTES = 8 << 20
_HASH_BATCH_SIZE = 1 << 15
_SORT_BATCH_SIZE = 200_000
_CHUNKS_PER_BATCH = 150_000

# Hot anchors are hashed into this many slots, which caps the broadcast at 64 MB for any corpus.
_HOT_SLOTS = np.uint64(1 << 24)

_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


class _Chunks(NamedTuple):
    """The chunks of a batch, in order. ``start`` is the byte offset within the chunk's document."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    def take(self, indices: np.ndarray) -> _Chunks:
        return _Chunks(*take(self, indices))


def remove_repeats(
    documents: DataFrame, length: int = 100, chunks_per_bucket: int = 40_000
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also starts earlier in the corpus.

    Texts are UTF-8. Earlier means a smaller ``doc_id``, or a smaller offset in the same document.
    Matches may overlap, never cross documents, and are evaluated on the original input. Each output row has
    ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, half-open), ``kept`` (the remaining
    bytes) and ``text`` (``kept`` decoded, with U+FFFD where a removal split a character).

    Null texts are treated as empty. For duplicate ids, the row with the greatest text is used. Rows
    with a null id cannot be ordered, so their text is returned intact. Other columns are dropped.
    ``chunks_per_bucket`` is roughly how many chunks a task sorts at a time and does not affect the result.
    """
    if length < 1:
        raise ValueError("The length must be 1 or more")
    texts = corpus.deduplicate_by_id(corpus.select_id_and_text(documents))
    repeated_anchors = _find_repeated_anchors(texts, length, chunks_per_bucket)
    hot_slots = (
        repeated_anchors.filter(F.col("doc_id").isNull())
        .select("value")
        .distinct()
        .toArrow()["value"]
    )
    hot_slots_broadcast = texts.sparkSession.sparkContext.broadcast(
        hot_slots.to_numpy().astype(np.int32)
    )
    buckets = Buckets.holding(repeated_anchors.count(), chunks_per_bucket)

    starts = (
        repeated_anchors.dropna()
        .groupBy("doc_id")
        .agg(F.collect_list("value").alias("starts"))
    )
    partition_fn = functools.partial(
        _partition_chunks, buckets, hot_slots_broadcast, length
    )
    blocks = corpus.map_batches(
        texts.join(starts, "doc_id", "left"), partition_fn, BLOCK_SCHEMA
    )
    spans = buckets.apply(
        blocks, functools.partial(_find_repeats, length), "doc_id long, span long"
    )

    spans = spans.groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    deduplicated = corpus.map_batches(
        texts.join(spans, "doc_id", "left"), _remove_spans, _RESULT_SCHEMA
    )
    return deduplicated.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )


def _split_into_chunks(data: np.ndarray, offsets: np.ndarray, length: int) -> _Chunks:
    """Split each text into chunks of consecutive windows that share an anchor."""
    window_ends = offsets[1:] - length + 1
    start_parts = [np.zeros(0, np.int64)]
    anchor_parts = [np.zeros(0, np.uint64)]
    for batch_start in range(0, len(data) - length + 1, _HASH_BATCH_SIZE):
        # Overlap the previous hash batch by one window to detect whether its last chunk continues.
        overlap = min(batch_start, 1)
        hashes, minimizers = _compute_anchors(
            data[batch_start - overlap : batch_start + _HASH_BATCH_SIZE + length - 1],
            length,
        )
        is_start = arrays.run_start_mask(minimizers)[overlap:]
        minimizers = minimizers[overlap:]
        is_start[
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [batch_start, batch_start + len(is_start)]
                    )
                )
            ]
            - batch_start
        ] = True
        positions = np.flatnonzero(is_start)
        start_parts.append(batch_start + positions)
        anchor_parts.append(hashes[minimizers[positions].astype(np.uint32)])
    starts = np.concatenate(start_parts)
    anchors = np.concatenate(anchor_parts)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    n_windows = (
        np.minimum(np.append(starts[1:], len(data)), window_ends[text_indices]) - starts
    )
    return _Chunks(
        text_indices, starts - offsets[text_indices], n_windows, arrays.mix(anchors)
    ).take(np.flatnonzero(n_windows > 0))


def _compute_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash at every position and each window's minimizer, packed as 32 hash bits and its position."""
    hashes = data.astype(np.uint64) * arrays.GOLDEN
    width = 1
    factor = int(arrays.GOLDEN)
    while 2 * width <= length // 3:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        width, factor = 2 * width, factor**2 % 2**64
    minimizers = hashes & np.uint64(0xFFFFFFFF << 32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    n_covered, n_candidates = 1, length - width + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered = n_covered + step
    return hashes, minimizers


def _batches_with_ids(
    batches: corpus.Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield batches of rows with a non-null id, each sorted by id, with their text bytes and offsets."""
    for rows, _ in document_batches(batches, _BATCH_BYTES):
        rows = rows.filter(rows["doc_id"].is_valid()).sort_by("doc_id")
        yield rows, *utf8_bytes(rows["text"].fill_null(""))


def _find_repeated_anchors(
    texts: DataFrame, length: int, hot_threshold: int
) -> DataFrame:
    """Return the ``doc_id`` and start of each chunk with a repeated anchor, plus the hot slots as null-id rows."""
    buckets = Buckets.holding(
        corpus.total_text_bytes(texts), 8 * length * hot_threshold
    )

    def compute_partial_counts(batches: corpus.Batches) -> corpus.Batches:
        for rows, data, offsets in _batches_with_ids(batches):
            chunks = _split_into_chunks(data, offsets, length)
            doc_ids = rows["doc_id"].to_numpy()[chunks.row]
            anchors, doc_ids, starts = take(
                [chunks.anchor, doc_ids, chunks.start], np.argsort(chunks.anchor)
            )
            is_run_start = arrays.run_start_mask(anchors)
            counts = np.zeros(len(anchors), np.int64)
            counts[is_run_start] = np.diff(
                np.flatnonzero(is_run_start), append=len(is_run_start)
            )
            # One record per anchor carries the batch's count. The rest are known duplicates and can go to any bucket.
            partition_keys = np.where(
                is_run_start, anchors, _balanced_partition_hashes(doc_ids, starts)
            )
            yield buckets.deal(partition_keys, [anchors, counts, doc_ids, starts])

    def merge_counts(_: int, records: Records) -> pa.RecordBatch:
        anchors, counts, doc_ids, starts = take(records, np.argsort(records[0]))
        is_run_start = arrays.run_start_mask(anchors)
        totals = arrays.run_sums(counts, np.flatnonzero(is_run_start))
        repeat_indices = np.flatnonzero(
            (counts == 0) | (totals[np.cumsum(is_run_start) - 1] > 1)
        )
        repeat_indices = repeat_indices[np.argsort(doc_ids[repeat_indices])]
        hot_slots = (anchors[is_run_start][totals > hot_threshold] % _HOT_SLOTS).view(
            np.int64
        )
        output_ids = pa.concat_arrays(
            [pa.array(doc_ids[repeat_indices]), pa.nulls(len(hot_slots), pa.int64())]
        )
        return pa.record_batch(
            {
                "doc_id": output_ids,
                "value": np.concatenate([starts[repeat_indices], hot_slots]),
            }
        )

    blocks = corpus.map_batches(texts, compute_partial_counts, BLOCK_SCHEMA)
    return corpus.store(
        buckets.apply(blocks, merge_counts, "doc_id long, value long"), "anchors"
    )


def _partition_chunks(
    buckets: Buckets, hot: Broadcast, length: int, batches: corpus.Batches
) -> corpus.Batches:
    """Partition the chunks listed in each row's ``starts`` into buckets as (doc_id, start, size, bytes) records."""
    for rows, data, offsets in _batches_with_ids(batches):
        chunks, raw = _split_into_chunks(data, offsets, length), data.tobytes()
        candidate_starts = (
            offsets[pc.list_parent_indices(rows["starts"]).to_numpy()]
            + rows["starts"].flatten().to_numpy()
        )
        chunks = chunks.take(
            np.searchsorted(
                offsets[chunks.row] + chunks.start, np.sort(candidate_starts)
            )
        )
        for chunk_batch, is_hot in _split_hot_chunks(chunks, hot.value):
            doc_ids, sizes = (
                rows["doc_id"].to_numpy()[chunk_batch.row],
                chunk_batch.windows + length - 1,
            )
            starts = offsets[chunk_batch.row] + chunk_batch.start
            content = pa.array(
                [
                    raw[start:end]
                    for start, end in zip(starts.tolist(), (starts + sizes).tolist())
                ],
                pa.binary(),
            )
            partition_keys = chunk_batch.anchor
            is_first = _first_occurrence_mask(content)
            partition_keys[is_hot & is_first] = hash_strings(
                content.filter(is_hot & is_first)
            )
            # Later copies of a whole chunk are known duplicates, so they omit their bytes and can go to any bucket.
            partition_keys = np.where(
                is_first,
                partition_keys,
                _balanced_partition_hashes(doc_ids, chunk_batch.start),
            )
            yield buckets.deal(
                partition_keys,
                [doc_ids, chunk_batch.start, sizes, pc.if_else(is_first, content, b"")],
            )


def _split_hot_chunks(
    chunks: _Chunks, hot_slots: np.ndarray
) -> Iterator[tuple[_Chunks, np.ndarray]]:
    """Split chunks with a hot anchor into one chunk per window, and yield batches with their hot-chunk masks."""
    is_hot = np.isin((chunks.anchor % _HOT_SLOTS).astype(np.int32), hot_slots)
    n_splits = np.where(is_hot, chunks.windows, 1)
    for batch in arrays.slice_by_weight(n_splits, _CHUNKS_PER_BATCH):
        indices = batch.start + arrays.segment_ids(n_splits[batch])
        starts = arrays.concat_ranges(chunks.start[batch], n_splits[batch])
        n_windows = chunks.windows[indices] // n_splits[indices]
        yield chunks.take(indices)._replace(start=starts, windows=n_windows), is_hot[
            indices
        ]


def _balanced_partition_hashes(doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return hashes that balance records across partitions, even for one long document, and co-locate nearby ones."""
    return arrays.hash_rows([doc_ids, starts >> 16])


def _first_occurrence_mask(content: pa.Array) -> np.ndarray:
    """Return a mask that is True at the first occurrence of each distinct string."""
    codes = content.dictionary_encode().indices.to_numpy()
    return arrays.run_start_mask(np.maximum.accumulate(codes))


def _find_repeats(length: int, _: int, records: Records) -> pa.RecordBatch:
    """Return the spans covered by one bucket's duplicate windows, with start and end packed into one integer."""
    doc_ids, starts, sizes, content = take(
        records, np.lexsort([records[1], records[0]])
    )
    is_original = _first_occurrence_mask(content) & (
        pc.binary_length(content).to_numpy() > 0
    )
    originals = np.flatnonzero(is_original)
    duplicates = np.flatnonzero(~is_original)
    data, offsets = utf8_bytes(content.take(originals))
    repeats = _find_repeated_windows(
        data, arrays.concat_ranges(offsets[:-1], sizes[originals] - length + 1), length
    )
    run_starts, run_ends = (
        arrays.merge_spans(repeats, repeats + 1)
        if length > 1
        else (repeats, repeats + 1)
    )
    parent_indices = np.searchsorted(offsets, run_starts, "right") - 1

    chunk_indices = np.concatenate([duplicates, originals[parent_indices]])
    span_starts = starts[chunk_indices] + np.concatenate(
        [np.zeros_like(duplicates), run_starts - offsets[parent_indices]]
    )
    span_ends = span_starts + np.concatenate(
        [sizes[duplicates], run_ends - run_starts + length - 1]
    )
    unique_doc_ids, text_indices = np.unique(
        doc_ids[chunk_indices], return_inverse=True
    )
    text_indices, span_starts, span_ends = _merge_spans_by_text(
        text_indices, span_starts, span_ends
    )
    return pa.record_batch(
        {
            "doc_id": unique_doc_ids[text_indices],
            "span": arrays.pack_pair(span_starts, span_ends),
        }
    )


def _merge_spans_by_text(
    text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each text and return (text indices, starts, ends)."""
    starts, ends = arrays.merge_spans(
        arrays.pack_pair(text_indices, starts), arrays.pack_pair(text_indices, ends)
    )
    return *arrays.unpack_pair(starts), arrays.unpack_pair(ends)[1]


def _find_repeated_windows(
    data: np.ndarray, window_starts: np.ndarray, length: int
) -> np.ndarray:
    """Return the ``window_starts`` whose longest previous factor covers the whole window.

    Chunks are in corpus order, so a smaller position in ``data`` is earlier in the corpus.
    Suffixes that start with different bytes cannot match, so they can be sorted in separate batches.
    """
    prefix_keys = (
        data[window_starts].astype(np.int64) * 257
        + data[window_starts + min(1, length - 1)]
    )
    repeats = [window_starts[:0]]
    for _, indices in group_indices(
        prefix_keys % (len(window_starts) // _SORT_BATCH_SIZE + 1)
    ):
        suffix_order, lcp = suffixes.sort_suffixes(data, window_starts[indices], length)
        repeats.append(
            suffix_order[suffixes.longest_previous_factors(suffix_order, lcp) >= length]
        )
    return np.concatenate(repeats)


def _remove_spans(batches: corpus.Batches) -> corpus.Batches:
    """Merge each text's ``spans`` from all buckets and remove the bytes they cover."""
    for rows, texts in document_batches(batches):
        data, offsets = utf8_bytes(texts)
        text_indices = pc.list_parent_indices(rows["spans"]).to_numpy()
        text_indices, starts, ends = _merge_spans_by_text(
            text_indices, *arrays.unpack_pair(rows["spans"].flatten().to_numpy())
        )

        bounds = np.column_stack(
            [offsets[text_indices] + starts, offsets[text_indices] + ends]
        ).ravel()
        keep_mask = np.repeat(
            np.arange(len(bounds) + 1) % 2 == 0,
            np.diff(bounds, prepend=0, append=len(data)),
        )
        span_offsets = np.searchsorted(text_indices, np.arange(len(offsets)))
        kept_offsets = (
            offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets]
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(kept_offsets), pa.py_buffer(data[keep_mask])]
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(
                    span_offsets,
                    pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
                ),
                "kept": pa.Array.from_buffers(pa.binary(), len(texts), buffers),
            }
        )
