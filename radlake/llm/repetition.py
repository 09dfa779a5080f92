"""Quality rules for within-document repetition, computed from a word-level suffix array.

Suffixes that share a prefix form an interval in suffix order. The deepest such interval around a
suffix gives the longest repeated substring that starts there. Repeats not contained in a longer one
are the maximal repeats. The rules limit their total coverage and maximum length, so two thresholds
replace a separate rule for each n-gram size.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radlake.llm import arrays, corpus, suffixes
from radlake.llm.words import Words, regex_mask

_WINDOW_WORDS = 3

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_maximal_repeats long, covered_words long, longest_repeat long"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Repetition thresholds, measured in words. A text exactly at a threshold passes.

    The first two fields are the base rules. Maximal repeats need at least ``min_repeat`` words to count.
    The longest may span ``max_longest_share`` of the text or ``free_repeat`` words, whichever is greater.
    """

    min_words: int = 50
    max_window_percent: int = 50
    min_repeat: int = 5
    max_covered_share: float = 0.4
    max_longest_share: float = 0.2
    free_repeat: int = 50


def evaluate_repetition(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return ``doc_id``, metrics over the full text, ``base_failed`` and ``kept`` for each input row.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>``, and
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the
    words in three-word windows that occur at least twice. ``n_maximal_repeats`` counts occurrences of
    maximal repeats, including first and overlapping ones, and ``covered_words`` the words in their union.

    A null text has no words and fails the base rules. Null and duplicate ids pass through, and
    other columns are dropped. No shuffle is required.
    """
    metrics = corpus.apply_text_udf(
        documents.sparkSession,
        functools.partial(_compute_metrics, rules.min_repeat),
        _METRICS_SCHEMA,
    )
    metrics_df = documents.select("doc_id", metrics.alias("measures"))
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_window_percent * n_words
    )
    within_limits = (F.col("covered_words") <= rules.max_covered_share * n_words) & (
        F.col("longest_repeat")
        <= F.greatest(rules.max_longest_share * n_words, F.lit(rules.free_repeat))
    )
    flag_columns = {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    return metrics_df.select("doc_id", "measures.*").withColumns(flag_columns)


def _compute_metrics(min_repeat: int, texts: pa.Array) -> list[np.ndarray]:
    words = Words.of(texts)
    repeat_lengths = _longest_repeats(words)
    positions = np.arange(len(words.ids))
    is_maximal = repeat_lengths >= np.append(0, repeat_lengths[:-1])

    def count_covered_words(start_mask: np.ndarray) -> np.ndarray:
        return words.sum_by_text(
            np.maximum.accumulate(np.where(start_mask, positions + repeat_lengths, 0))
            > positions
        )

    longest_per_text = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_per_text, words.owners, repeat_lengths)
    return [
        words.counts,
        words.sum_by_text(pc.utf8_length(words.vocabulary).to_numpy()[words.ids]),
        words.sum_by_text(
            pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]").to_numpy()[
                words.ids
            ]
        ),
        _count_duplicate_lines(texts),
        count_covered_words(is_maximal & (repeat_lengths >= _WINDOW_WORDS)),
        words.sum_by_text(is_maximal & (repeat_lengths >= min_repeat)),
        count_covered_words(is_maximal & (repeat_lengths >= min_repeat)),
        longest_per_text,
    ]


def _longest_repeats(words: Words) -> np.ndarray:
    """Return the length of the longest sequence starting at each word that also occurs elsewhere in its text.

    Each text gets a disjoint symbol range and a unique sentinel, so one suffix array covers the batch.
    """
    alphabet_size = len(words.vocabulary) + 1
    sentinels = np.arange(1, len(words.counts) + 1) * alphabet_size - 1
    symbols = np.insert(
        words.owners * alphabet_size + words.ids, words.offsets[1:], sentinels
    )
    suffix_order, lcp = suffixes.suffix_array(symbols)
    repeat_lengths = np.empty(len(symbols), np.int64)
    repeat_lengths[suffix_order] = np.maximum(lcp, np.roll(lcp, -1))
    return repeat_lengths[np.arange(len(words.ids)) + words.owners]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    text_indices = pc.list_parent_indices(lines).to_numpy()
    line_ids = encoded.indices.to_numpy()
    keys = np.sort(
        arrays.pack_pair(text_indices, line_ids)[
            regex_mask(encoded.dictionary, r"[^\x20\x09-\x0D]")[line_ids]
        ]
    )
    return np.bincount(
        arrays.unpack_pair(keys[~arrays.run_start_mask(keys)])[0], minlength=len(texts)
    )
