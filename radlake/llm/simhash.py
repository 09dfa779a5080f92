"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and a Gray-order index.

Fingerprints are deduplicated first, so any number of exact copies counts once. The distinct ones
are partitioned into cells of a few thousand, each searched with its own ``GrayIndex``. Two
fingerprints within Hamming distance d match on at least one of d + 1 bit blocks, so replicating each
to one cell per block misses no edge. A block value too frequent for one cell is split recursively
on the remaining bits. Each cell returns a spanning forest rather than all matching pairs.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radlake.frames import join_salted
from radlake.llm import arrays, components, corpus
from radlake.llm.gray_index import GrayIndex
from radlake.llm.words import utf8_bytes

_SEED = 42
_SHINGLES_PER_BATCH = 200_000

# Split a block value further once its fingerprints exceed the capacity of this many cells.
_MAX_OVERFILL = 16


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` for each row.

    A bit is set if it is set in over half of the XXH64 hashes of the text's shingles: sequences of
    ``shingle_words`` words, ASCII-lowercased and joined by spaces, including duplicates. A shorter
    text is a single shingle. Texts that are null or have no words get fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs 1 word or more")
    fingerprint_fn = functools.partial(_fingerprint_texts, shingle_words)
    result_col = corpus.apply_text_udf(
        documents.sparkSession, fingerprint_fn, "fingerprint long"
    )
    return corpus.select_id_and_text(documents).select(
        "doc_id", result_col["fingerprint"].alias("fingerprint")
    )


def find_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_size: int = 4096,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits; 0 is not a special case.
    For duplicate ids, the row with the greatest text is used. Rows with a null id match nothing
    and get a null component. Other columns are dropped. ``cell_size`` is the approximate number
    of fingerprints per index and does not affect the result.
    """
    if not 0 <= max_distance < math.log2(cell_size):
        raise ValueError(
            "The distance must be 0 or more, and a cell must hold over 2 ** distance fingerprints"
        )
    deduplicated = corpus.deduplicate_by_id(corpus.select_id_and_text(documents))
    simhashes = corpus.store(fingerprints(deduplicated, shingle_words), "fingerprints")
    nodes = corpus.store(
        simhashes.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "nodes",
    )

    def find_edges(cell):
        cell = (
            cell.group_by(["node", "fingerprint"], use_threads=False)
            .aggregate([])
            .sort_by("node")
        )
        ids = cell["node"].to_numpy()
        index = GrayIndex(cell["fingerprint"].to_numpy().view(np.uint64))
        parents = ids[
            components.local_connected_components(
                len(ids), index.pairs_within(max_distance)
            )
        ]
        return pa.table(
            {"node": ids[parents != ids], "parent": parents[parents != ids]}
        )

    edges = (
        _assign_cells(nodes, max_distance, cell_size)
        .groupBy("cell")
        .applyInArrow(find_edges, "node long, parent long")
    )
    labelled = nodes.join(components.connected_components(edges), "node", "left")
    labels = corpus.store(
        labelled.select("fingerprint", F.coalesce("parent", "node").alias("label")),
        "labels",
    )
    component = F.when(F.col("doc_id").isNotNull(), F.col("label")).alias(
        "component_id"
    )
    return join_salted(simhashes, labels, ["fingerprint"], ["doc_id"], "left").select(
        "doc_id", "fingerprint", component
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_duplicate_groups``, plus rows with a null id.

    All columns are preserved.
    """
    documents = corpus.deduplicate_by_id(documents)
    groups = find_duplicate_groups(documents, shingle_words, max_distance)
    return corpus.exclude_keys(
        documents,
        F.col("doc_id"),
        groups.filter("doc_id != component_id").select("doc_id"),
    )


def _build_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalised bytes (one space after each word), shingle start and end offsets, and counts per text."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    data, offsets = utf8_bytes(
        pc.binary_join_element_wise(pc.binary_join(words, " "), "", " ")
    )
    word_starts = np.append(0, np.flatnonzero(data == ord(" ")) + 1)
    text_word_offsets = np.searchsorted(word_starts, offsets)
    word_counts = np.where(np.diff(offsets) > 1, np.diff(text_word_offsets), 0)
    widths = np.clip(word_counts, 1, shingle_words)
    counts = word_counts - widths + 1
    first_words = arrays.concat_ranges(text_word_offsets[:-1], counts)
    return (
        data.tobytes(),
        word_starts[first_words],
        word_starts[first_words + np.repeat(widths, counts)] - 1,
        counts,
    )


def _fingerprint_texts(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    raw, starts, ends, shingle_counts = _build_shingles(texts, shingle_words)
    text_indices = arrays.segment_ids(shingle_counts)
    hash_fn = xxhash.xxh64_intdigest
    votes = np.zeros((len(texts), 64), np.int64)
    for batch_start in range(0, len(starts), _SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        hashes = [
            hash_fn(raw[start:end], _SEED)
            for start, end in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        _add_votes(votes, text_indices[batch], np.array(hashes, "<u8"))
    return [
        np.packbits(2 * votes > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    ]


def _add_votes(votes: np.ndarray, text_indices: np.ndarray, hashes: np.ndarray) -> None:
    """Add set-bit counts to ``votes`` using eight byte lanes per integer, capping runs at 255 to avoid overflow."""
    is_run_start = arrays.run_start_mask(text_indices)
    is_run_start[::255] = True
    starts = np.flatnonzero(is_run_start)
    for bit in range(8):
        lanes = np.add.reduceat(
            hashes >> np.uint64(bit) & np.uint64(0x0101010101010101), starts
        )
        np.add.at(
            votes[:, bit::8], text_indices[starts], lanes.view(np.uint8).reshape(-1, 8)
        )


def _assign_cells(nodes: DataFrame, max_distance: int, cell_size: int) -> DataFrame:
    """Replicate ``nodes`` across cells so that every pair within ``max_distance`` shares a ``cell``.

    A replica's blocking key is a ``mask`` and its fingerprint's ``bits`` under that mask. Each pass
    assigns cells to replicas with infrequent keys and extends the masks of those with hot keys.
    The loop terminates because few distinct fingerprints can match on nearly all bits.
    """
    cell_count = max(8, math.ceil((max_distance + 1) * nodes.count() / cell_size))
    pending, masks, assigned = nodes.withColumn("mask", F.lit(0).cast("long")), [0], []
    while masks:
        extended_masks = F.map_from_arrays(
            F.lit(np.array(masks)),
            F.array([F.lit(_extend_mask(m, max_distance)) for m in masks]),
        )
        keyed = pending.withColumn("mask", F.explode(extended_masks[F.col("mask")]))
        keyed = keyed.withColumn("bits", F.expr("fingerprint & mask"))
        key_counts = keyed.groupBy("mask", "bits").count()
        hot_keys = corpus.store(
            key_counts.filter(F.col("count") > _MAX_OVERFILL * cell_size), "hot-blocks"
        )
        masks = (
            []
            if hot_keys.isEmpty()
            else [row.mask for row in hot_keys.select("mask").distinct().collect()]
        )
        if masks:
            flagged = corpus.store(
                keyed.join(hot_keys, ["mask", "bits"], "left"), "blocks"
            )
            keyed = flagged.filter(F.col("count").isNull())
            pending = flagged.filter(F.col("count").isNotNull()).select(
                "fingerprint", "node", "mask"
            )
        cell = F.pmod(F.xxhash64("mask", "bits"), F.lit(cell_count))
        assigned.append(keyed.select(cell.alias("cell"), "fingerprint", "node"))
        cell_count *= max_distance + 1
    return functools.reduce(DataFrame.union, assigned)


def _extend_mask(mask: int, max_distance: int) -> np.ndarray:
    """Split the bits outside ``mask`` into ``max_distance + 1`` blocks and return each one ORed with ``mask``."""
    free_bits = np.int64(1) << np.array(
        [bit for bit in range(64) if not mask >> bit & 1], np.int64
    )
    return np.array(
        [
            np.bitwise_or.reduce(block) | mask
            for block in np.array_split(free_bits, max_distance + 1)
        ]
    )
