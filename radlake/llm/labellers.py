"""Heuristic labelling functions that vote on a text's quality or abstain. They overlap, and each is noisy."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from radlake.llm import arrays
from radlake.llm.word_lists import FUNCTION_WORDS
from radlake.llm.words import Words, regex_mask

BAD, ABSTAIN, GOOD = 0, 1, 2

_EMPTY_RANGE = (math.inf, math.inf)


@dataclass(frozen=True)
class Labeller:
    """Votes good or bad when the fraction of a text's words with ``trait`` is in the corresponding closed range."""

    trait: str
    good: tuple[float, float] = _EMPTY_RANGE
    bad: tuple[float, float] = _EMPTY_RANGE
    min_words: int = 1

    def vote(self, words: Words, traits: dict[str, np.ndarray]) -> np.ndarray:
        """Return ``BAD``, ``ABSTAIN`` or ``GOOD`` for each text."""
        fraction = words.mean_by_text(traits[self.trait])
        has_min_words = words.counts >= self.min_words
        is_good, is_bad = (
            has_min_words & (low <= fraction) & (fraction <= high)
            for low, high in (self.good, self.bad)
        )
        return np.select([is_bad, is_good], [BAD, GOOD], ABSTAIN)


DEFAULT_LABELLERS = (
    Labeller("function_word", good=(0.12, 0.7), bad=(0, 0.04), min_words=20),
    Labeller("plain", good=(0.9, 1), bad=(0, 0.65)),
    Labeller("symbols", good=(0, 0.01), bad=(0.25, 1)),
    Labeller("capitals", bad=(0.5, 1), min_words=4),
    Labeller("ends_sentence", good=(0.03, 0.25), bad=(0.5, 1), min_words=10),
    Labeller("same_as_previous", bad=(0.3, 1), min_words=4),
    Labeller("seen_before", good=(0, 0.55), bad=(0.85, 1)),
    Labeller("pair_seen_before", good=(0, 0.2), bad=(0.6, 1)),
)


def word_traits(words: Words) -> dict[str, np.ndarray]:
    """Return a boolean mask over all words of the texts for each trait."""
    stripped = pc.ascii_trim(words.vocabulary, "\"'(),.:;?")
    is_all_caps = _to_numpy_mask(
        pc.and_(pc.utf8_is_upper(stripped), pc.greater(pc.utf8_length(stripped), 1))
    )
    vocabulary_traits = {
        "function_word": _to_numpy_mask(
            pc.is_in(pc.ascii_lower(stripped), FUNCTION_WORDS)
        ),
        "plain": _to_numpy_mask(pc.utf8_is_alpha(stripped)) & ~is_all_caps,
        "symbols": regex_mask(words.vocabulary, r"[#$%&*<=>\\^{|}~]|!!"),
        "capitals": is_all_caps,
        "ends_sentence": regex_mask(words.vocabulary, r"[.!?]$"),
    }
    previous_ids = np.roll(words.ids, 1)
    previous_ids[words.offsets[:-1][words.counts > 0]] = len(words.vocabulary)
    text_word_keys = words.owners * len(words.vocabulary) + words.ids
    return {
        **{name: mask[words.ids] for name, mask in vocabulary_traits.items()},
        "same_as_previous": previous_ids == words.ids,
        "seen_before": _duplicate_mask(text_word_keys),
        "pair_seen_before": _duplicate_mask(
            text_word_keys * (len(words.vocabulary) + 1) + previous_ids
        ),
    }


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[
        np.minimum.reduceat(order, np.flatnonzero(arrays.run_start_mask(keys[order])))
    ] = False
    return is_duplicate
