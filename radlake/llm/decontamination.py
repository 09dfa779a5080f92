"""Detect benchmark items in a corpus, even where their numbers, names or units were changed.

A text's *template* replaces each such word with a typed placeholder; the replaced word is a *slot*.
Template windows are joined by hash. The windows that match one item at one offset form an
*alignment*, which is accepted only if its slots are replaced consistently: where the item repeats a
name, the document must repeat one too. Texts are also matched literally, so a copy is found even if
a change of case prevents its names from being recognized.

A Bloom filter of the benchmark's windows removes nearly all non-matches before the join.
The join is salted, because a single item may have leaked into a large part of the corpus. Items
with the same text are aligned once, then mapped back to all their ids through a lookup table.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radlake.frames import broadcast_if_small, join_salted
from radlake.llm import arrays, corpus, word_lists
from radlake.llm.words import (
    BATCH_BYTES,
    Words,
    document_batches,
    hash_strings,
    regex_mask,
)

_WORD, _NUMBER, _UNIT, _NAME, _PRONOUN = range(5)

# The Bloom filter uses 256 bits per window, capped at 64 MB. Hitting the cap only adds false positives.
_FILTER_WORDS_PER_WINDOW = 4
_MAX_FILTER_WORDS = 1 << 23

_WINDOW_SCHEMA = (
    "key long, position long, size long, template long, head long, slots array<long>"
)


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    They must share ``window`` consecutive words, or the whole of a shorter item. A window needs
    ``min_fixed`` *fixed* (non-placeholder) words and is widened until it has them. An item with
    fewer must match in full. An item with none must match literally, or it would match any sequence
    of numbers. Items with fewer than ``min_fixed`` words in total never match.

    An alignment's consistency is the smaller of its two sides' distinct slot value counts, divided by
    the number of distinct value pairs; it is 1 if the replacement is one-to-one.
    """

    window: int = 8
    min_fixed: int = 5
    min_consistency: float = 0.8


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per input row, listing the ``benchmark`` items (``item_id``, ``text``) it contains.

    The columns are ``doc_id``, ``contaminated``, ``item_ids``, ``matched_windows`` (of the best
    alignment) and ``reparameterised`` (whether a slot value changed in any matched item). Case and
    punctuation around words are ignored. Items are evaluated independently, even if they overlap.

    Null and empty texts never match, on either side. Null and duplicate ids pass through, and each
    row is evaluated on its own text. Other columns are dropped.
    """
    joined = documents.select("doc_id", _row_key().alias("key")).join(
        _find_alignments(documents, benchmark, rules), "key", "left"
    )
    return joined.selectExpr(
        "doc_id",
        "item_ids IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(matched_windows, 0L) AS matched_windows",
        "coalesce(reparameterised, false) AS reparameterised",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated, preserving all columns."""
    return corpus.exclude_keys(
        documents,
        _row_key(),
        _find_alignments(documents, benchmark, rules).select("key"),
    )


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _item_key() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


def _matches(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    """Join each document window to the item windows with the same template."""
    item_windows = _item_windows(benchmark, rules)
    size_counts = dict(item_windows.groupBy("size").count().collect())
    num_filter_words = min(
        _MAX_FILTER_WORDS,
        1 << (_FILTER_WORDS_PER_WINDOW * sum(size_counts.values())).bit_length(),
    )
    bloom_broadcast = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, num_filter_words)
    )
    texts = documents.select(_row_key().alias("key"), F.col("text").cast("string"))
    windows = corpus.map_batches(
        texts,
        functools.partial(
            _extract_windows, rules, sorted(size_counts), bloom_broadcast
        ),
        _WINDOW_SCHEMA,
    )
    windows = corpus.store(windows.drop("head"), "windows")
    return join_salted(
        windows, item_windows.drop("head"), ["template", "size"], ["key", "position"]
    )


def _find_alignments(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    """Aggregate the alignments that pass the slot consistency check by row key.

    An alignment never has more windows than its item.
    """
    matches = _matches(documents, benchmark, rules)
    match = F.struct("position", F.arrays_zip("slots", "item_slots").alias("pairs"))
    offset = F.col("position") - F.col("item_position")
    alignments = matches.groupBy("key", "item_key", offset).agg(
        F.collect_set(match).alias("windows")
    )
    alignments = alignments.withColumn(
        "pairs", F.array_distinct(F.flatten("windows.pairs"))
    )
    distinct_count = F.least(
        *(F.size(F.array_distinct(f"pairs.{side}")) for side in ("slots", "item_slots"))
    )
    is_consistent = distinct_count >= rules.min_consistency * F.size("pairs")
    has_literal_window = F.exists("windows.pairs", lambda pairs: F.size(pairs) == 0)
    has_changed_slot = F.exists(
        "pairs", lambda pair: pair["slots"] != pair["item_slots"]
    )
    match_count = F.size(F.array_distinct("windows.position"))
    item_lookup = benchmark.select(
        _item_key().alias("item_key"), F.col("item_id").cast("long")
    ).distinct()
    return (
        alignments.filter(is_consistent | has_literal_window)
        .select(
            "key",
            "item_key",
            match_count.alias("matched"),
            has_changed_slot.alias("changed"),
        )
        .join(broadcast_if_small(item_lookup), "item_key")
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("matched").alias("matched_windows"),
            F.max("changed").alias("reparameterised"),
        )
    )


def _item_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Extract all windows of each distinct benchmark text."""
    texts = benchmark.select(_item_key().alias("key"), F.col("text").cast("string"))
    windows = corpus.map_batches(
        texts, functools.partial(_extract_windows, rules, (), None), _WINDOW_SCHEMA
    )
    renames = {"key": "item_key", "position": "item_position", "slots": "item_slots"}
    return corpus.store(windows.distinct().withColumnsRenamed(renames), "item-windows")


def _build_bloom_filter(item_windows: DataFrame, num_filter_words: int) -> np.ndarray:
    """Build a Bloom filter in which each template and each widened window's prefix sets two bits of a 64-bit word."""
    bit_masks = item_windows.selectExpr(
        "explode(array(template, head)) AS template"
    ).selectExpr(
        f"shiftrightunsigned(template, 40) & {num_filter_words - 1} AS word",
        "shiftleft(1L, int(shiftrightunsigned(template, 34) & 63)) "
        "| shiftleft(1L, int(shiftrightunsigned(template, 28) & 63)) AS bits",
    )
    word_masks = bit_masks.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(num_filter_words, np.int64)
    bits[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return bits


def _probe_bloom_filter(bloom_filter: np.ndarray, templates: np.ndarray) -> np.ndarray:
    """Return the indices of the templates that pass the Bloom filter."""
    bits = bloom_filter.take(templates >> 40 & len(bloom_filter) - 1)
    candidates = np.flatnonzero(bits >> (templates >> 34 & 63) & 1)
    return candidates[bits[candidates] >> (templates[candidates] >> 28 & 63) & 1 > 0]


def _normalize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes, word types and per-text offsets, skipping punctuation-only words."""
    words = Words.of(texts)
    stripped = words.without_punctuation()
    lowercased = pc.utf8_lower(stripped)

    def is_in(word_list: pa.Array) -> np.ndarray:
        return pc.is_in(lowercased, word_list).to_numpy(zero_copy_only=False)

    conditions = {
        _NUMBER: regex_mask(stripped, r"^\d") | is_in(word_lists.NUMBER_WORDS),
        _UNIT: is_in(word_lists.UNITS),
        _PRONOUN: is_in(word_lists.PRONOUNS),
        _NAME: regex_mask(stripped, r"^\p{Lu}\p{Ll}")
        & ~is_in(word_lists.FUNCTION_WORDS),
    }
    types = np.select(list(conditions.values()), list(conditions), _WORD).astype(
        np.uint8
    )
    is_nonempty = (pc.binary_length(stripped).to_numpy() > 0)[words.ids]
    ids = words.ids[is_nonempty]
    return (
        hash_strings(lowercased)[ids],
        types[ids],
        arrays.lengths_to_offsets(words.sum_by_text(is_nonempty)),
    )


def _item_spans(rules: MatchRules, is_fixed: np.ndarray) -> list[tuple[int, int]]:
    """Return the start and end of each window of one item."""
    length = len(is_fixed)
    fixed_positions = np.flatnonzero(is_fixed).tolist()
    if length < rules.min_fixed or not fixed_positions:
        return []
    if length <= rules.window or len(fixed_positions) < rules.min_fixed:
        return [(0, length)]
    fixed_cumsum = arrays.lengths_to_offsets(is_fixed)
    regular_starts = np.flatnonzero(
        fixed_cumsum[rules.window :] - fixed_cumsum[: -rules.window] >= rules.min_fixed
    )
    minimal_spans = [
        (first, last + 1)
        for first, last in zip(fixed_positions, fixed_positions[rules.min_fixed - 1 :])
    ]
    # Include the slots before the first fixed word and after the last one in the consistency check.
    boundary_spans = [(0, minimal_spans[0][1]), (minimal_spans[-1][0], length)]
    widened = [
        (start, end)
        for start, end in sorted({*minimal_spans, *boundary_spans})
        if end - start > rules.window
    ]
    return [
        (start, start + rules.window) for start in regular_starts.tolist()
    ] + widened


def _candidate_spans(
    rules: MatchRules,
    sizes: Sequence[int],
    bloom_filter: np.ndarray,
    hasher: arrays.SpanHasher,
    length: int,
) -> np.ndarray:
    """Return the start and end of each span that passes the Bloom filter.

    A widened span is probed only if its prefix passes.
    """
    prefix_hits = {}
    spans = [np.zeros((0, 2), np.int64)]
    for size in (size for size in sizes if size <= length):
        prefix_size = min(size, rules.window)
        if prefix_size not in prefix_hits:
            prefix_hits[prefix_size] = _probe_bloom_filter(
                bloom_filter,
                hasher.of(slice(0, -prefix_size), slice(prefix_size, None)).view(
                    np.int64
                ),
            )
        starts = prefix_hits[prefix_size][prefix_hits[prefix_size] + size <= length]
        starts = starts[
            _probe_bloom_filter(
                bloom_filter, hasher.of(starts, starts + size).view(np.int64)
            )
        ]
        spans.append(np.column_stack([starts, starts + size]))
    return np.concatenate(spans)


def _extract_windows(
    rules: MatchRules,
    sizes: Sequence[int],
    bloom_broadcast: Broadcast | None,
    batches: corpus.Batches,
) -> corpus.Batches:
    """Yield the document windows of the given ``sizes`` that pass the Bloom filter.

    If ``bloom_broadcast`` is None, treat the texts as benchmark items and yield their windows instead.
    A window's ``head`` is the hash of its first ``rules.window`` words.
    """
    placeholders = arrays.hash_rows([np.arange(_PRONOUN + 1)])
    for batch, texts in document_batches(batches, 2 * BATCH_BYTES):
        hashes, types, offsets = _normalize_words(texts)
        literal_mask = np.zeros(len(types), bool)
        template_mask = types != _WORD
        for is_placeholder in (literal_mask, template_mask):
            hasher = arrays.SpanHasher(
                np.where(is_placeholder, placeholders[types], hashes)
            )
            if bloom_broadcast:
                spans = _candidate_spans(
                    rules, sizes, bloom_broadcast.value, hasher, len(hashes)
                )
            else:
                spans = [
                    (text_start + start, text_start + end)
                    for text_start, text_end in itertools.pairwise(offsets.tolist())
                    for start, end in _item_spans(
                        rules, ~is_placeholder[text_start:text_end]
                    )
                ]
            starts, ends = np.asarray(spans, np.int64).reshape(-1, 2).T
            row_ids = np.searchsorted(offsets, starts, "right") - 1
            fixed_cumsum = arrays.lengths_to_offsets(~is_placeholder)
            is_valid = (ends <= offsets[row_ids + 1]) & (
                fixed_cumsum[ends] > fixed_cumsum[starts]
            )
            starts = starts[is_valid]
            ends = ends[is_valid]
            row_ids = row_ids[is_valid]
            word_indices = arrays.concat_ranges(starts, ends - starts)
            # Pronouns are not slots: they change with the names and need not map one-to-one.
            is_slot = is_placeholder[word_indices] & (types[word_indices] != _PRONOUN)
            slot_offsets = arrays.lengths_to_offsets(is_slot)[
                arrays.lengths_to_offsets(ends - starts)
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_ids),
                    "position": starts - offsets[row_ids],
                    "size": ends - starts,
                    "template": hasher.of(starts, ends).view(np.int64),
                    "head": hasher.of(
                        starts, np.minimum(ends, starts + rules.window)
                    ).view(np.int64),
                    "slots": pa.ListArray.from_arrays(
                        slot_offsets, hashes[word_indices[is_slot]].view(np.int64)
                    ),
                }
            )
