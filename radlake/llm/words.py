"""Batches of texts inside a task, and their words."""

from __future__ import annotations

import functools
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from radlake.llm import arrays

# A task works on about this much text at a time, which bounds its memory. Texts are never cut.
BATCH_BYTES = 3 << 20


def text_batches(
    texts: pa.Array, limit: int = BATCH_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Consecutive batches of whole texts, each with its rows; null becomes the empty text."""
    for rows in arrays.slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit
    ):
        yield rows, texts[rows].fill_null("")


def document_batches(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """``text_batches`` over the column ``text`` of a partition: the rows, and their texts."""
    for batch in batches:
        for rows, texts in text_batches(batch["text"], limit):
            yield batch[rows], texts


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts as one array, and the offsets of the texts in it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def regex_mask(strings: pa.Array, pattern: str) -> np.ndarray:
    """True for each string in which the regular expression is found."""
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts: runs of anything but ASCII white space.

    Each distinct word is held once, so that costly work on words is done once for each.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split non-null texts."""
        trimmed = pc.ascii_trim_whitespace(texts)
        lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = lists.flatten().dictionary_encode()
        counts = pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), counts
        )

    @functools.cached_property
    def offsets(self) -> np.ndarray:
        """Where each text's words start in ``ids``, and where the last text's end."""
        return arrays.lengths_to_offsets(self.counts)

    @functools.cached_property
    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return arrays.segment_ids(self.counts)

    def without_punctuation(self) -> pa.Array:
        """The vocabulary without the punctuation and currency signs around its words."""
        return pc.utf8_trim(self.vocabulary, string.punctuation + "¡£¥«»¿–—‘’“”„…€")

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Add up one value per word for each text; 0 for a text without words."""
        sums = np.zeros(
            len(self.counts), np.float64 if values.dtype.kind == "f" else np.int64
        )
        filled = self.counts > 0
        sums[filled] = np.add.reduceat(
            values, self.offsets[:-1][filled], dtype=sums.dtype
        )
        return sums

    def mean_by_text(self, values: np.ndarray) -> np.ndarray:
        """Average one value per word for each text; 0 for a text without words."""
        return self.sum_by_text(values) / np.maximum(self.counts, 1)
