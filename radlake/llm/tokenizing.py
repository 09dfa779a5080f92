"""Encode batches of texts as token ids with the ``tokenizers`` library."""

from __future__ import annotations

import functools
import itertools
import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from radlake.llm import arrays
from radlake.llm.words import Words, text_batches

_REMEMBERED_BYTES = 48 << 20
_ENCODE_BATCH_SIZE = 50_000

# Sample words separated by every kind of ASCII whitespace.
_PROBE_TEXT = " One, two\tthree's\n\n4 5\rsix\x0bseven\x0c(eight)  nine "


class Encoder:
    """A tokenizer wrapper that adds no special tokens, never truncates, and caches ids per word if possible.

    A tokenizer that splits on whitespace and discards it encodes a word the same way in any context.
    In that case only cache misses are tokenized, which is several times faster. Other tokenizers
    encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.by_word = self._ignores_white_space(json.loads(tokenizer_json))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null texts, and the token count of each text."""
        if not self.by_word:
            return self._encode_each(texts)
        words = Words.of(texts)
        cache_indices = self._entries(words.vocabulary)
        starts = self._offsets[cache_indices]
        lengths = self._offsets[cache_indices + 1] - self._offsets[cache_indices]
        vocab_tokens = pa.LargeListArray.from_arrays(
            arrays.lengths_to_offsets(lengths),
            self._ids[arrays.concat_ranges(starts, lengths)],
        )
        word_tokens = vocab_tokens.take(words.ids)
        return word_tokens.values.to_numpy(), np.diff(
            word_tokens.offsets.to_numpy()[words.offsets]
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        ids, lengths = self._encode_each(words.take(misses))
        self._words, self._ids, self._offsets = (
            pa.concat_arrays([self._words, words.take(misses).cast(pa.string())]),
            np.concatenate([self._ids, ids]),
            np.concatenate([self._offsets, len(self._ids) + np.cumsum(lengths)]),
        )
        return cache_indices

    def _forget(self) -> None:
        self._words, self._ids, self._offsets = (
            pa.array([], pa.string()),
            np.zeros(0, np.uint32),
            np.zeros(1, int),
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.zeros(0, np.uint32)], []
        for _, batch in text_batches(texts, _ENCODE_BATCH_SIZE):
            encodings = self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(itertools.chain.from_iterable(id_lists), np.uint32))
            lengths += map(len, id_lists)
        return np.concatenate(ids), np.array(lengths, np.int64)

    def _ignores_white_space(self, config: dict) -> bool:
        if any(
            token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        ):
            return False
        full_text_ids, per_word_ids = (
            self._encode_each(pa.array(texts))[0]
            for texts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        return np.array_equal(full_text_ids, per_word_ids)


@functools.lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON, cached per worker and reused across tasks."""
    return Encoder(tokenizer_json)
