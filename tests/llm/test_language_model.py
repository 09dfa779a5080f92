"""Test the Kneser-Ney language model against a dictionary-based reference implementation."""

import math
import zlib
from collections import Counter, defaultdict

import pytest

from radlake.llm import language_model, queries
from radlake.llm.language_model import LanguageModel
from radlake.sources.dataset import load
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    with_doc_ids,
    generate_text,
    words_in,
)
from tests.support import assert_rows, assert_same_rows, data_dir

BEGIN, END = 0, 1

PARAMETRIZE_LOOKUP_STRATEGIES = pytest.mark.parametrize(
    "limit", [language_model.MAX_MAPPED_BYTES, 0], ids=["mapped", "routed"]
)


class ReferenceLanguageModel:
    def __init__(self, texts, order):
        self.order, self.tokens = order, Counter(
            token for text in texts for token in self.split(text)
        )
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            t, self.discounts[n] = Counter(counts.values()), [0, 0.5, 1, 1.5]
            if all(t[k] for k in (1, 2, 3, 4)):
                estimates = [
                    k - (k + 1) * t[1] / (t[1] + 2 * t[2]) * t[k + 1] / t[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[n] = (
                    [0, *estimates] if min(estimates) > 0 else self.discounts[n]
                )
            counts = Counter(ngram[1:] for ngram in counts)
        self.masses = {
            context: (
                sum(next_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(c, 3)]
                    for c in next_counts.values()
                ),
            )
            for context, next_counts in self.followers.items()
        }

    @staticmethod
    def split(text):
        return [*words_in(ascii_lower(text)), END]

    def ngrams(self, text):
        padded = [BEGIN] * (self.order - 1) + self.split(text)
        return zip(*(padded[offset:] for offset in range(self.order)))

    def probability(self, ngram):
        backoff_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.tokens) + 1)
        )
        if ngram[:-1] not in self.masses:
            return backoff_prob
        count, (total, discount_mass) = (
            self.followers[ngram[:-1]].get(ngram[-1], 0),
            self.masses[ngram[:-1]],
        )
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * backoff_prob
        ) / total

    def row(self, text):
        counts = [self.tokens[t] for t in self.split(text)]
        smoothed_total = self.tokens.total() + 0.1 * (len(self.tokens) + 1)
        score = sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))
        return (
            len(counts),
            sum(c > 0 for c in counts),
            sum(math.log10((c + 0.1) / smoothed_total) for c in counts),
            score,
        )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceLanguageModel(
        [generate_text(seed, 300, 40) for seed in range(5)], 3
    )
    for context in [
        (BEGIN, BEGIN),
        ("the", "of"),
        ("unseen", "the"),
        ("the", "unseen"),
    ]:
        assert sum(
            model.probability((*context, token)) for token in [*model.tokens, "unseen"]
        ) == pytest.approx(1)


@PARAMETRIZE_LOOKUP_STRATEGIES
@pytest.mark.parametrize("order", [1, 4])
def test_scores_match_reference_model_on_edge_cases(spark, tmp_path, order, limit):
    train_rows = [
        *with_doc_ids(
            [*EDGE_CASE_TEXTS, *(generate_text(seed, 200, 60) for seed in range(20))]
        ),
        (None, "one"),
        (3, "one"),
    ]
    eval_rows = [
        *train_rows,
        (90, generate_text(90, 400, 90)),
        (91, "of the " * 100_000),
    ]
    model = language_model.train(
        documents(spark, train_rows), str(tmp_path / "a model"), order, 1_000, limit
    )
    assert LanguageModel.load(spark, str(tmp_path / "a model")) == model
    reference = ReferenceLanguageModel([text for _, text in train_rows], order)
    result_df = language_model.score(documents(spark, eval_rows), model, limit).drop(
        "perplexity"
    )
    assert_rows(
        result_df, [(doc_id, *reference.row(text)) for doc_id, text in eval_rows]
    )


@PARAMETRIZE_LOOKUP_STRATEGIES
def test_model_trained_on_empty_corpus_has_no_known_tokens(spark, limit):
    model = language_model.train(documents(spark, []), max_mapped_bytes=limit)
    assert_rows(
        language_model.score(documents(spark, [(1, "a b")]), model, limit),
        [(1, 3, 0, 0.0, 0.0, 1.0)],
    )
    assert language_model.score(documents(spark, []), model, limit).isEmpty()


def test_scores_match_between_local_and_remote_storage(spark, tmp_path):
    docs_df = documents(
        spark, with_doc_ids(generate_text(seed, 100) for seed in range(5))
    )
    local_model = language_model.train(docs_df, str(tmp_path), order=2)
    remote_model = LanguageModel.load(spark, f"viewfs://remote/local{tmp_path}")
    assert_same_rows(
        language_model.score(docs_df, remote_model),
        language_model.score(docs_df, local_model),
    )


def test_train_rejects_non_empty_output_directory(spark, tmp_path):
    (tmp_path / "precious").touch()
    with pytest.raises(FileExistsError):
        language_model.train(documents(spark, []), str(tmp_path))


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_data(spark):
    rows = (
        load(spark, data_dir("sf0.001"), "documents").select("doc_id", "text").collect()
    )
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceLanguageModel(
        [text for doc_id, text in rows if doc_id not in held_out_ids], 3
    )
    result_df = queries.language_model_scores(spark, data_dir("sf0.001"))
    expected = [
        (doc_id, doc_id in held_out_ids, reference.tokens.total(), *reference.row(text))
        for doc_id, text in rows
    ]
    assert_rows(
        result_df,
        expected,
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    assert sum(row[-1] - row[-2] for row in expected if row[1]) > 0
