"""Near-duplicate line removal by word-level edit distance, using a deletion-neighbourhood join.

Two lines are within k edits only if deleting at most k words from each makes them equal. Every
line emits all such variants as hashed join keys, each with its deletion positions (*gaps*). A gap
shared by both lines is one substitution, and any other gap is one insertion, so matching variants
bound the distance between their lines (Bocek et al., 2007). A line therefore needs only the
earliest match per key, and groups are never expanded into all pairs. The edit distance is then
verified on the actual text, so a hash collision cannot remove a line.
"""

from __future__ import annotations

import dataclasses
import functools
import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radlake.frames import evaluate_once, join_salted
from radlake.llm import arrays, corpus
from radlake.llm.buckets import BLOCK_SCHEMA, Buckets, Records, coalesce_batches, take
from radlake.llm.words import Words, document_batches, hash_strings

_VARIANTS_PER_BATCH = 600_000
_BYTES_PER_WORD = 6

# The variants are larger than the corpus, so small blocks use less disk than a second shuffle would.
_VARIANT_FAN_OUT = 2048

_LINK_COLUMNS = ["doc_id", "line", "earlier_id", "earlier_line"]


def remove_repeated_lines(
    documents: DataFrame,
    max_edits: int = 1,
    min_words: int = 5,
    variants_per_bucket: int = 1_500_000,
) -> DataFrame:
    """Drop lines within ``max_edits`` word insertions, deletions or substitutions of an earlier line.

    Texts are split on line feeds. Lines are ordered by ``doc_id``, then line number, and compared
    against the original input. Edits are allowed only if both lines have at least ``min_words`` words;
    a shorter line is dropped only if an earlier one has exactly the same words. Lines without words are
    kept. Returns ``doc_id``, ``removed_lines`` (0-based) and the remaining ``text`` for each document.

    Null and empty texts are preserved. For duplicate ids, the row with the greatest text is used.
    Rows with a null id cannot be ordered and keep their full text. Other columns are dropped.
    A line of n words has about n ** max_edits variants; ``variants_per_bucket`` is roughly how many
    one task holds, and does not affect the result.
    """
    if not 0 <= max_edits < min_words:
        raise ValueError(
            "The edit bound must be 0 or more, and less than the least number of words"
        )
    texts = corpus.deduplicate_by_id(corpus.select_id_and_text(documents))
    keyed_df = texts.filter(F.col("doc_id").isNotNull())
    links = _candidates(
        keyed_df,
        max_edits,
        min_words,
        Buckets.holding(
            _estimate_variant_count(keyed_df, max_edits), variants_per_bucket
        ),
    )
    duplicates_df = _verify_links(links, keyed_df, max_edits, min_words)
    removed_df = duplicates_df.groupBy("doc_id").agg(
        F.collect_list("line").alias("lines")
    )
    joined_df = keyed_df.join(removed_df, "doc_id", "left").unionByName(
        texts.filter(F.col("doc_id").isNull()), True
    )
    joined_df = joined_df.withColumn(
        "parts", F.when(F.col("lines").isNotNull(), F.split("text", "\n"))
    )
    remaining_lines_sql = "transform(array_except(sequence(0L, size(parts) - 1), lines), line -> parts[int(line)])"
    return joined_df.selectExpr(
        "doc_id",
        "coalesce(sort_array(lines), array()) AS removed_lines",
        f"if(lines IS NULL, text, array_join({remaining_lines_sql}, '\\n')) AS text",
    )


def within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether the edit distance between two sequences is at most ``max_edits``."""
    if abs(len(left) - len(right)) > max_edits or max_edits == 0:
        return left == right
    first_mismatch = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    return first_mismatch is None or any(
        within_edit_distance(
            left[first_mismatch + a :], right[first_mismatch + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def _estimate_variant_count(texts: DataFrame, max_edits: int) -> int:
    """Estimate the number of deletion variants from the line lengths."""
    if max_edits <= 1:
        return corpus.total_text_bytes(texts) // _BYTES_PER_WORD
    word_count = F.octet_length("line") / _BYTES_PER_WORD + 1
    total = (
        texts.select(F.explode(F.split("text", "\n")).alias("line"))
        .agg(F.sum(F.pow(word_count, max_edits)))
        .first()[0]
    )
    return int(total or 0) // math.factorial(max_edits)


def _candidates(
    texts: DataFrame, max_edits: int, min_words: int, buckets: Buckets
) -> DataFrame:
    """Return one candidate link for each line whose variants match those of an earlier line."""
    variant_buckets = dataclasses.replace(buckets, fan_out=_VARIANT_FAN_OUT)

    def iter_variants(batches: corpus.Batches) -> Iterator[Records]:
        for rows, batch in document_batches(batches):
            for records in _generate_variants(
                rows["doc_id"].to_numpy(), batch, max_edits, min_words
            ):
                yield from _salt_duplicate_keys(records)

    def partition_variants(batches: corpus.Batches) -> corpus.Batches:
        for records in coalesce_batches(iter_variants(batches)):
            yield variant_buckets.deal(records[0], records)

    def join_bucket(_: int, records: Records) -> pa.RecordBatch:
        links = _join_variants(records, max_edits)
        return buckets.deal(arrays.hash_rows(links[:1]), links)

    def deduplicate_by_line(_: int, links: Records) -> pa.RecordBatch:
        _, first_indices = np.unique(arrays.hash_rows(links[:2]), return_index=True)
        return pa.record_batch(take(links, np.sort(first_indices)), _LINK_COLUMNS)

    links = variant_buckets.apply(
        corpus.map_batches(texts, partition_variants, BLOCK_SCHEMA),
        join_bucket,
        BLOCK_SCHEMA,
    )
    schema = ", ".join(f"{name} long" for name in _LINK_COLUMNS)
    return corpus.store(buckets.apply(links, deduplicate_by_line, schema), "line-links")


def _generate_variants(
    doc_ids: np.ndarray, texts: pa.Array, max_edits: int, min_words: int
) -> Iterator[Records]:
    """Yield batches of variant hash, document id, line number and gaps (1-based positions, or 0 if unused)."""
    lines = pc.split_pattern(texts, "\n")
    words = Words.of(lines.flatten())
    line_counts = pc.list_value_length(lines).to_numpy()
    line_doc_ids = np.repeat(doc_ids, line_counts)
    line_numbers = arrays.concat_ranges(np.zeros(len(texts), np.int64), line_counts)
    hasher = arrays.SpanHasher(hash_strings(words.vocabulary)[words.ids])

    def expand_variants(
        line_idx: np.ndarray,
        suffix_start: np.ndarray,
        prefix_hash: np.ndarray,
        gaps: list,
    ) -> Iterator[Records]:
        """Yield variants recursively, deleting from ``suffix_start`` on. ``prefix_hash`` covers the words kept before it."""
        prefix_len = suffix_start - words.offsets[line_idx] - len(gaps)
        ends = words.offsets[line_idx + 1]
        variant = arrays.mix(
            hasher.joined(prefix_hash, prefix_len, hasher.of(suffix_start, ends))
        )
        yield [
            variant,
            line_doc_ids[line_idx],
            line_numbers[line_idx],
            *gaps,
            *[np.zeros_like(line_idx)] * (max_edits - len(gaps)),
        ]
        for chunk in (
            arrays.slice_by_weight(ends - suffix_start, _VARIANTS_PER_BATCH)
            if len(gaps) < max_edits
            else ()
        ):
            suffix_len = (ends - suffix_start)[chunk]
            deleted_idx = arrays.concat_ranges(suffix_start[chunk], suffix_len)
            parent_line, start, parent_hash, parent_len, *parent_gaps = (
                np.repeat(c[chunk], suffix_len)
                for c in (line_idx, suffix_start, prefix_hash, prefix_len, *gaps)
            )
            extended_hash = hasher.joined(
                parent_hash, parent_len, hasher.of(start, deleted_idx)
            )
            yield from expand_variants(
                parent_line,
                deleted_idx + 1,
                extended_hash,
                [*parent_gaps, parent_len + deleted_idx - start + 1],
            )

    long_lines = np.flatnonzero(words.counts >= min_words)
    yield from expand_variants(
        long_lines, words.offsets[long_lines], np.zeros(len(long_lines), np.uint64), []
    )

    # A short line's key includes its length so that it cannot match a deletion variant of a long line.
    short_lines = np.flatnonzero((words.counts > 0) & (words.counts < min_words))
    exact_keys = arrays.extend_hashes(
        hasher.of(words.offsets[short_lines], words.offsets[short_lines + 1]),
        words.counts[short_lines],
    )
    yield [
        exact_keys,
        line_doc_ids[short_lines],
        line_numbers[short_lines],
        *[np.zeros_like(short_lines)] * max_edits,
    ]


def _line_ranks(
    doc_ids: np.ndarray, line_numbers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return packed ranks that sort lines in corpus order, and the document ids that their high bits index."""
    ids = np.sort(pc.unique(doc_ids).to_numpy())
    return (
        arrays.pack_pair(pc.index_in(doc_ids, pa.array(ids)).to_numpy(), line_numbers),
        ids,
    )


def _decode_line_ranks(
    ranks: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``_line_ranks`` into document ids and line numbers."""
    doc_indices, line_numbers = arrays.unpack_pair(ranks)
    return ids[doc_indices], line_numbers


def _min_by_key(keys: np.ndarray, values: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return the per-key minimum of each column in ``values``, aligned with the input rows."""
    encoded = pa.array(keys).dictionary_encode()
    group_ids = encoded.indices.to_numpy().astype(np.int64)
    columns = []
    for column in values:
        group_min = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(group_min, group_ids, column)
        columns.append(group_min[group_ids])
    return columns


def _salt_duplicate_keys(records: Records) -> Iterator[Records]:
    """Salt duplicate keys to avoid skew, so a batch emits each key once however many lines share it.

    The earliest line keeps the original key. Each later line is paired with it under a separate salted key.
    """
    order = np.argsort(records[0])
    duplicate_positions = np.flatnonzero(
        arrays.duplicate_run_mask(arrays.run_start_mask(records[0][order]))
    )
    variants, doc_ids, line_numbers, *gaps = take(records, order[duplicate_positions])
    ranks, ids = _line_ranks(doc_ids, line_numbers)
    [min_ranks] = _min_by_key(
        functools.reduce(arrays.extend_hashes, gaps, variants), [ranks]
    )
    later_rows = np.flatnonzero(min_ranks < ranks)
    yield take(records, np.delete(order, duplicate_positions[later_rows]))

    later_rows = later_rows[np.unique(ranks[later_rows], return_index=True)[1]]
    salted_keys = np.tile(
        arrays.hash_rows([doc_ids[later_rows], line_numbers[later_rows]]), 2
    )
    pair_ranks = np.concatenate([ranks[later_rows], min_ranks[later_rows]])
    yield [
        salted_keys,
        *_decode_line_ranks(pair_ranks, ids),
        *[np.zeros_like(pair_ranks)] * len(gaps),
    ]


def _join_variants(records: Records, max_edits: int) -> Records:
    """Link each line in a bucket to the earliest line with a matching variant within ``max_edits``."""
    order = np.argsort(records[0])
    variants, doc_ids, line_numbers, *gaps = take(
        records,
        order[arrays.duplicate_run_mask(arrays.run_start_mask(records[0][order]))],
    )
    ranks, ids = _line_ranks(doc_ids, line_numbers)
    deletions = sum((gap > 0 for gap in gaps), np.zeros_like(line_numbers))

    # Build one entry per subset of gaps that the matching line must share.
    entries = []
    for num_shared in range(max_edits + 1):
        for shared_gaps in itertools.combinations(gaps, num_shared):
            rows = (
                np.flatnonzero(shared_gaps[-1])
                if shared_gaps
                else np.arange(len(line_numbers))
            )
            join_keys = functools.reduce(
                arrays.extend_hashes, take(shared_gaps, rows), variants[rows]
            )
            entries.append(
                (
                    join_keys,
                    ranks[rows],
                    deletions[rows] - num_shared,
                    max_edits - deletions[rows],
                )
            )
    join_keys, ranks, num_unshared, remaining_edits = map(np.concatenate, zip(*entries))
    eligible_ranks = [
        np.where(num_unshared <= budget, ranks, np.iinfo(np.int64).max)
        for budget in range(max_edits + 1)
    ]
    match_ranks = np.choose(remaining_edits, _min_by_key(join_keys, eligible_ranks))

    matched_rows = np.flatnonzero(match_ranks < ranks)
    matched_rows = matched_rows[np.argsort(ranks[matched_rows])]
    ranks, match_ranks = take(
        [ranks, match_ranks], matched_rows[arrays.run_start_mask(ranks[matched_rows])]
    )
    return [*_decode_line_ranks(ranks, ids), *_decode_line_ranks(match_ranks, ids)]


def _verify_links(
    links: DataFrame, texts: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Return ``doc_id`` and ``line`` for candidate links whose actual edit distance is within the limit."""

    def fetch_line_text(
        id_column: str, line_column: str, output_column: str
    ) -> DataFrame:
        requested_df = links.groupBy(F.col(id_column).alias("doc_id")).agg(
            F.collect_set(line_column).alias("lines")
        )
        split_df = evaluate_once(
            texts.join(requested_df, "doc_id"), "parts", F.split("text", "\n")
        )
        lines_df = split_df.selectExpr(
            "doc_id", "inline(transform(lines, line -> struct(line, parts[int(line)])))"
        )
        return lines_df.toDF(id_column, line_column, output_column)

    def is_near_duplicate(left: list[bytes], right: list[bytes]) -> bool:
        return within_edit_distance(
            left, right, max_edits if min(len(left), len(right)) >= min_words else 0
        )

    def filter_matches(batches: corpus.Batches) -> corpus.Batches:
        for batch in batches:
            pairs = zip(batch["own"].to_pylist(), batch["other"].to_pylist())
            is_match = [
                left is None or is_near_duplicate(left.split(), right.split())
                for left, right in pairs
            ]
            yield batch.select(["doc_id", "line"]).filter(
                pa.array(is_match, pa.bool_())
            )

    # Salt the join to avoid skew: most links may point to the same earlier line.
    pairs = join_salted(
        links,
        fetch_line_text("earlier_id", "earlier_line", "other"),
        _LINK_COLUMNS[2:],
        _LINK_COLUMNS[:2],
    )
    pairs = pairs.join(fetch_line_text("doc_id", "line", "own"), _LINK_COLUMNS[:2])
    # Most pairs are byte-identical, so null out their text to avoid serializing it to Python.
    text_columns = [
        F.when(pairs["own"] != pairs["other"], pairs[n].cast("binary")).alias(n)
        for n in ("own", "other")
    ]
    return corpus.map_batches(
        pairs.select("doc_id", "line", *text_columns),
        filter_matches,
        "doc_id long, line long",
    )
