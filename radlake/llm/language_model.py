"""Text scoring with an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Spark counts the words, then the highest-order n-grams, and derives each lower order from the one
above. Counts are keyed by the hash of the full n-gram and pre-aggregated before the shuffle, so
frequent words and contexts do not cause skew. Nothing is pruned. Each bucket is written by its
task as a sorted hash array, and scoring memory-maps those files.

The arrays grow with the corpus, so their size is checked before use. If they fit on one machine,
every worker memory-maps all of them. Otherwise, each task maps one bucket and the lookups are
shuffled to it (``routing``). Both strategies produce the same results.
"""

from __future__ import annotations

import dataclasses
import functools
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radlake.llm import arrays, corpus, shared_files
from radlake.llm.buckets import BLOCK_SCHEMA, Buckets, Records, take
from radlake.llm.hash_arrays import LookupFn, HashArrays
from radlake.llm.routing import RoutedTexts
from radlake.llm.words import BATCH_BYTES, Words, document_batches, hash_strings
from radlake.sources import files, scratch

# Maximum page cache per machine for the arrays that every worker memory-maps.
MAX_MAPPED_BYTES = 32 << 30

# Id 0 is reserved for out-of-vocabulary words.
_BEGIN, _FIRST_WORD = 1, 2

# The end-of-text token is counted like a word. It cannot collide, as no real word is empty.
_END_TOKEN = ""

# Fallback discounts for counts of 1, 2 and 3+, used when the counts of counts are too sparse.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)

_BASELINE_PSEUDO_COUNT = 0.1

_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class LanguageModel:
    """The storage location and metadata of a trained n-gram model.

    ``tag`` distinguishes its arrays from those of other models that a worker has memory-mapped.
    ``discounts[n - 1]`` holds the discounts for n-grams with counts of 1, 2 and 3+.
    """

    folder: str
    tag: str
    order: int
    bucket_count: int
    train_tokens: int = 0
    vocabulary_size: int = 0
    discounts: tuple[tuple[float, float, float], ...] = ()
    empty_context: tuple[int, int, int, int] = (0, 0, 0, 0)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load the model that ``train`` wrote to ``folder``."""
        folder = files.qualify_path(spark, folder)
        metadata = json.loads(spark.read.text(f"{folder}/model.json").first().value)
        tuple_fields = {
            "discounts": tuple(map(tuple, metadata["discounts"])),
            "empty_context": tuple(metadata["empty_context"]),
        }
        return cls(**{**metadata, **tuple_fields, "folder": folder})

    @property
    def buckets(self) -> Buckets:
        """The hash ranges that partition all of the model's arrays."""
        return Buckets(self.bucket_count)

    @property
    def vocabulary(self) -> HashArrays:
        """The lookup table from word hash to word id and count."""
        return HashArrays(f"{self.folder}/words-{self.tag}", self.buckets, 2, "uint64")

    def ngrams(self, n: int) -> HashArrays:
        """Return the lookup table from n-gram hash to count and, below the top order, context statistics.

        Lower orders store continuation counts: the number of distinct words preceding the n-gram. Context
        statistics are the sum of its successors' counts, and how many of them have counts of 1, 2 and 3+.
        """
        return HashArrays(
            f"{self.folder}/{n}-grams-{self.tag}",
            self.buckets,
            1 if n == self.order else 5,
        )


def train(
    documents: DataFrame,
    folder: str | None = None,
    order: int = 3,
    bucket_bytes: int = 8 << 20,
    max_mapped_bytes: int = MAX_MAPPED_BYTES,
) -> LanguageModel:
    """Train a model on the ``text`` column and write it to ``folder``, by default a scratch folder.

    Tokens are the words of a text, with A-Z lowercased, followed by one end token. Null texts are
    treated as empty, duplicate rows count each time, and other columns are ignored. Empty input
    gives an empty vocabulary. ``bucket_bytes`` is the amount of text whose n-grams one task holds
    at a time. Word lookups use a shuffle if the vocabulary exceeds ``max_mapped_bytes``.
    """
    if order < 1:
        raise ValueError("The order must be 1 or more")
    spark = documents.sparkSession
    texts = documents.select(F.col("text").cast("string"))
    folder = shared_files.create_output_folder(
        spark, folder or scratch.new_scratch_path(spark, "language-model")
    )
    buckets = Buckets.holding(corpus.total_text_bytes(texts), bucket_bytes)
    model = LanguageModel(folder, uuid.uuid4().hex[:12], order, buckets.count)

    with corpus.eager_shuffle_cleanup(spark):
        model = _fit_vocabulary(model, texts)
        blocks = _count_top_order_ngrams(model, texts, max_mapped_bytes)
        for n in range(order, 0, -1):
            empty_records = [np.zeros(0, np.int64)] * (n + model.ngrams(n).width)
            blocks = model.buckets.apply(
                blocks,
                functools.partial(_store_ngrams, model, n),
                BLOCK_SCHEMA,
                empty_records,
            )
        blocks.count()
        model = _fit_discounts(model, spark)
    metadata_json = F.lit(json.dumps(dataclasses.asdict(model)))
    spark.range(1, numPartitions=1).select(metadata_json).write.text(
        f"{folder}/model.json"
    )
    return model


def score(
    documents: DataFrame, model: LanguageModel, max_mapped_bytes: int = MAX_MAPPED_BYTES
) -> DataFrame:
    """Return ``doc_id`` and the likelihood scores of the full text for each input row.

    ``n_tokens`` includes the end token, and ``n_known`` counts the tokens seen in training.
    ``score`` is the model's log10 probability and ``perplexity`` the per-token perplexity.
    ``base_score`` is the score of a unigram model with add-0.1 smoothing. Null texts are scored
    as empty. Null and duplicate ids pass through, and other columns are dropped.
    Nothing is shuffled unless the model exceeds ``max_mapped_bytes``.
    """
    spark = documents.sparkSession
    texts = corpus.select_id_and_text(documents)
    ngram_tables = [model.ngrams(n) for n in range(1, model.order + 1)]
    if shared_files.distribute_if_small(
        spark,
        [table.folder for table in (model.vocabulary, *ngram_tables)],
        max_mapped_bytes,
    ):
        scores = corpus.apply_text_udf(
            spark,
            lambda batch: _score_texts(model, batch, HashArrays.find).columns,
            _SCORE_SCHEMA,
        )
        scored_df = texts.select("doc_id", scores.alias("scores")).select(
            "doc_id", "scores.*"
        )
    else:
        routed = _lookup_word_ids(model, texts).ask(
            ngram_tables,
            lambda batch, lookup: list(
                _TokenSequence.of(model, batch, lookup).ngram_hashes(model.order)
            ),
        )
        scored_df = routed.map(
            functools.partial(_score_rows, model), f"doc_id long, {_SCORE_SCHEMA}"
        )
    return scored_df.withColumn(
        "perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
    )


def _fit_vocabulary(model: LanguageModel, texts: DataFrame) -> LanguageModel:
    blocks = corpus.map_batches(
        texts, functools.partial(_count_words, model), BLOCK_SCHEMA
    )
    empty_records = [np.zeros(0, np.uint64), np.zeros(0, np.int64)]
    bucket_stats = model.buckets.apply(
        blocks,
        functools.partial(_store_words, model),
        "words long, tokens long",
        empty_records,
    )
    vocabulary_size, token_count = bucket_stats.agg(
        F.sum("words"), F.sum("tokens")
    ).first()
    return dataclasses.replace(
        model, vocabulary_size=vocabulary_size, train_tokens=token_count
    )


def _tokenize(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the tokenized texts and the distinct word hashes, with the end token's hash appended."""
    words = Words.of(pc.ascii_lower(texts))
    return words, np.append(
        hash_strings(words.vocabulary), hash_strings(pa.array([_END_TOKEN]))
    )


def _count_words(model: LanguageModel, batches: corpus.Batches) -> corpus.Batches:
    for _, texts in document_batches(batches, 3 * BATCH_BYTES):
        words, hashes = _tokenize(texts)
        counts = np.append(np.bincount(words.ids), len(texts))
        records = take([hashes, counts], np.argsort(hashes))
        yield model.buckets.deal(records[0], records)


def _store_words(model: LanguageModel, bucket: int, records: Records) -> pa.RecordBatch:
    """Assign ids to a bucket's words and write them. Frequent words get small ids so n-grams compress well."""
    hashes, counts = take(records, np.argsort(records[0]))
    starts = np.flatnonzero(arrays.run_start_mask(hashes))
    counts = np.add.reduceat(counts, starts)
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    model.vocabulary.write(
        bucket,
        hashes[starts],
        [_FIRST_WORD + ranks * model.bucket_count + bucket, counts],
    )
    return pa.record_batch({"words": [len(counts)], "tokens": [int(counts.sum())]})


def _lookup_word_ids(model: LanguageModel, texts: DataFrame) -> RoutedTexts:
    routed = RoutedTexts.of(
        texts, max(model.vocabulary.width, model.ngrams(1).width), BATCH_BYTES
    )
    return routed.ask([model.vocabulary], lambda batch, _: [_tokenize(batch)[1]])


@dataclass(frozen=True)
class _TokenSequence:
    """The token ids of a batch of texts, each left-padded with ``order - 1`` begin tokens.

    ``word_ids`` has one id per distinct token, and ``words`` indexes into it for each element of ``ids``.
    """

    ids: np.ndarray
    word_ids: np.ndarray
    words: np.ndarray
    places: np.ndarray
    train_counts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(
        cls, model: LanguageModel, texts: pa.Array, lookup: LookupFn
    ) -> _TokenSequence:
        words, hashes = _tokenize(texts)
        rows, row_indices = lookup(model.vocabulary, hashes)
        vocab_ids, vocab_counts = rows.take(row_indices, axis=0).T
        tokens = np.insert(words.ids, words.offsets[1:], len(hashes) - 1)
        lengths = words.counts + 1
        positions = np.arange(len(tokens)) + (arrays.segment_ids(lengths) + 1) * (
            model.order - 1
        )
        word_ids = np.append(vocab_ids, _BEGIN)
        padded_tokens = np.full(positions[-1] + 1, len(vocab_ids))
        padded_tokens[positions] = tokens
        return cls(
            word_ids.take(padded_tokens),
            word_ids,
            padded_tokens,
            positions,
            vocab_counts.take(tokens),
            lengths,
        )

    def ngram_hashes(self, order: int) -> Iterator[np.ndarray]:
        """Yield the hashes of ``word_ids``, then of the n-grams ending at each position, for n from 2 to ``order``."""
        unigrams = arrays.hash_rows([self.word_ids])
        yield unigrams
        hashes = unigrams.take(self.words)
        for _ in range(1, order):
            hashes = arrays.extend_hashes(np.roll(hashes, 1), self.ids)
            yield hashes


def _count_top_order_ngrams(
    model: LanguageModel, texts: DataFrame, max_mapped_bytes: int
) -> DataFrame:
    """Return partial counts of the top-order n-grams as blocks ready to shuffle by bucket."""

    def count_batch(batch: pa.Array, lookup: LookupFn) -> pa.RecordBatch:
        sequence = _TokenSequence.of(model, batch, lookup)
        ngrams = [
            sequence.ids[sequence.places - lag] for lag in reversed(range(model.order))
        ]
        return _partition_counts(
            model, ngrams, [np.ones(len(sequence.places), np.int64)]
        )

    def count_with_local_lookup(batches: corpus.Batches) -> corpus.Batches:
        return (
            count_batch(batch, HashArrays.find)
            for _, batch in document_batches(batches, 2 * BATCH_BYTES)
        )

    if shared_files.distribute_if_small(
        texts.sparkSession, [model.vocabulary.folder], max_mapped_bytes
    ):
        return corpus.map_batches(texts, count_with_local_lookup, BLOCK_SCHEMA)
    return _lookup_word_ids(model, texts).map(
        lambda _, batch, lookup: count_batch(batch, lookup), BLOCK_SCHEMA
    )


def _sum_ngram_counts(
    hashes: np.ndarray, order: np.ndarray, ngrams: Records, counts: Records
) -> tuple:
    """Return the hash, word ids and summed counts of each distinct n-gram.

    ``order`` is a permutation that makes equal n-grams adjacent. ``hashes`` must already be in that order.
    """
    starts = np.flatnonzero(arrays.run_start_mask(hashes))
    sums = [
        (
            arrays.run_sums(column.take(order), starts)
            if column.any()
            else np.zeros(len(starts), np.int64)
        )
        for column in map(arrays.narrowed, counts)
    ]
    return hashes.take(starts), take(ngrams, order.take(starts)), sums


def _partition_counts(
    model: LanguageModel, ngrams: Records, counts: Records
) -> pa.RecordBatch:
    """Pre-aggregate counts and partition them by bucket, roughly sorted by word id to compress well."""
    hashes = sort_key = arrays.hash_rows(ngrams)
    first_word_bits = min(28, int(ngrams[0].max(initial=1)).bit_length())
    for ids, bits in reversed(list(zip(ngrams, (first_word_bits, 14)))):
        sort_key = np.minimum(ids, (1 << bits) - 1).view(np.uint64) << np.uint64(
            64 - bits
        ) | sort_key >> np.uint64(bits)
    _, order = arrays.sort_with_order(sort_key)
    hashes, ngrams, counts = _sum_ngram_counts(
        hashes.take(order), order, ngrams, counts
    )
    return model.buckets.deal(hashes, [*ngrams, *counts])


def _store_ngrams(
    model: LanguageModel, n: int, bucket: int, records: Records
) -> pa.RecordBatch:
    """Write a bucket of n-grams and return their partial counts for the next lower order."""
    hashes, order = arrays.sort_with_order(arrays.hash_rows(records[:n]))
    hashes, ngrams, counts = _sum_ngram_counts(hashes, order, records[:n], records[n:])
    model.ngrams(n).write(bucket, hashes, counts)
    if n == 1:
        return model.buckets.deal(hashes[:0], [])
    *ngrams, count = take([*ngrams, counts[0]], np.flatnonzero(counts[0]))
    zeros = np.zeros_like(count)
    continuation_counts = _partition_counts(
        model, ngrams[1:], [zeros + 1, zeros, zeros, zeros, zeros]
    )
    context_counts = _partition_counts(
        model, ngrams[:-1], [zeros, count, count == 1, count == 2, count > 2]
    )
    return pa.concat_batches([continuation_counts, context_counts])


def _fit_discounts(model: LanguageModel, spark: SparkSession) -> LanguageModel:
    def read_histograms(batches: corpus.Batches) -> corpus.Batches:
        for bucket in (
            bucket for batch in batches for bucket in batch["id"].to_pylist()
        ):
            for n in range(1, model.order + 1):
                rows, frequencies = model.ngrams(n).histogram(bucket)
                yield pa.record_batch(
                    {
                        "n": np.full(len(rows), n),
                        "seen": rows[:, 0],
                        "ngrams": frequencies,
                    }
                )

    histogram = corpus.map_batches(
        spark.range(model.bucket_count),
        read_histograms,
        "n long, seen long, ngrams long",
    )
    grouped = histogram.groupBy("n", F.least("seen", F.lit(5)))
    counts_of_counts, count_sums = np.zeros((2, model.order, 6), np.int64)
    for n, count_bin, num_ngrams, total in grouped.agg(
        F.sum("ngrams"), F.sum(F.expr("ngrams * seen"))
    ).collect():
        counts_of_counts[n - 1, count_bin], count_sums[n - 1, count_bin] = (
            num_ngrams,
            total,
        )
    empty_context = (
        count_sums[0].sum(),
        counts_of_counts[0, 1],
        counts_of_counts[0, 2],
        counts_of_counts[0, 3:].sum(),
    )
    return dataclasses.replace(
        model,
        discounts=tuple(
            _estimate_discounts(*row[1:5].tolist()) for row in counts_of_counts
        ),
        empty_context=tuple(map(int, empty_context)),
    )


def _estimate_discounts(*counts_of_counts: int) -> tuple[float, ...]:
    """Estimate the three discounts from the numbers of n-grams with counts of 1 to 4."""
    if min(counts_of_counts) == 0:
        return _DEFAULT_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    estimates = tuple(
        k - (k + 1) * scale * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _DEFAULT_DISCOUNTS


def _score_rows(
    model: LanguageModel, rows: pa.Table, texts: pa.Array, lookup: LookupFn
) -> pa.RecordBatch:
    return _score_texts(model, texts, lookup).add_column(
        0, "doc_id", rows["doc_id"].combine_chunks()
    )


def _score_texts(
    model: LanguageModel, texts: pa.Array, lookup: LookupFn
) -> pa.RecordBatch:
    sequence = _TokenSequence.of(model, texts, lookup)
    positions = sequence.places
    num_outcomes = model.vocabulary_size + 1
    probability = np.full(len(positions), 1 / num_outcomes)
    context_stats = np.array([model.empty_context])
    context_indices = np.zeros(len(positions), np.int64)
    for n, (discounts, hashes) in enumerate(
        zip(model.discounts, sequence.ngram_hashes(model.order)), 1
    ):
        rows, row_indices = lookup(model.ngrams(n), hashes)
        if n == 1:
            row_indices = row_indices.take(sequence.words)
        discounted_counts = (
            rows[:, 0] - np.array([0, *discounts])[np.minimum(rows[:, 0], 3)]
        )
        totals = np.maximum(context_stats[:, 0], 1)
        # An unseen context backs off to the lower-order probability with weight 1.
        backoff_weights = np.where(
            context_stats[:, 0] > 0,
            (context_stats[:, 1:] * discounts).sum(axis=1) / totals,
            1,
        )
        discounted_probability = discounted_counts.take(
            row_indices.take(positions)
        ) / totals.take(context_indices)
        probability = (
            discounted_probability + backoff_weights.take(context_indices) * probability
        )
        context_stats = rows[:, 1:]
        context_indices = row_indices.take(positions - 1)
    pseudo_count = _BASELINE_PSEUDO_COUNT
    baseline = (sequence.train_counts + pseudo_count) / (
        model.train_tokens + pseudo_count * num_outcomes
    )
    starts = arrays.lengths_to_offsets(sequence.lengths)[:-1]
    token_metrics = {
        "n_known": (sequence.train_counts > 0).astype(np.int64),
        "base_score": np.log10(baseline),
        "score": np.log10(probability),
    }
    sums = {
        name: np.add.reduceat(values, starts) for name, values in token_metrics.items()
    }
    return pa.record_batch({"n_tokens": sequence.lengths, **sums})
