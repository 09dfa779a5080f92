"""A weakly supervised quality classifier (Dawid and Skene, 1979; Ratner et al., 2016).

Heuristic labellers vote on every document. Expectation-maximisation estimates each labeller's
accuracy from their agreement alone. The posteriors are used as soft labels for a linear model over
hashed features, which also scores the texts on which the labellers abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from radlake.llm import arrays, corpus
from radlake.llm.labellers import BAD, DEFAULT_LABELLERS, GOOD, Labeller, word_traits
from radlake.llm.linear import FEATURE_SCHEMA, Features, LinearModel, bounded_sample
from radlake.llm.words import Words, hash_strings

# Caps the number of distinct vote patterns at about half a million, regardless of corpus size.
MAX_LABELLERS = 12

_MAX_ITERATIONS, _TOLERANCE = 500, 1e-8


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good text and the likelihoods ``vote_rates[is_good, labeller, vote]``."""

    good_share: float
    vote_rates: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model to distinct vote patterns and their counts using expectation-maximisation.

        Initialisation assumes that each ``BAD`` vote makes a text much less likely to be good,
        which also determines which of the two latent classes is the good one.
        """
        p_good = 0.25 ** (patterns == BAD).sum(axis=1)
        one_hot_votes = patterns[:, :, None] == np.arange(3)
        for _ in range(_MAX_ITERATIONS):
            weights = np.stack([1 - p_good, p_good]) * counts
            votes = np.einsum("cp,plv->clv", weights, one_hot_votes) + 1
            model = cls(
                (weights[1].sum() + 1) / (counts.sum() + 2),
                votes / votes.sum(axis=2, keepdims=True),
            )
            prev_p_good = p_good
            p_good = model.posteriors(patterns)
            if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
                break
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeller, excluding abstentions."""
        joint_bad, joint_good = (
            self.vote_rates
            * np.array([1 - self.good_share, self.good_share])[:, None, None]
        )
        p_correct = joint_bad[:, BAD] + joint_good[:, GOOD]
        return p_correct / (p_correct + joint_bad[:, GOOD] + joint_good[:, BAD])

    def posteriors(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is good for each vote pattern."""
        p_given_bad, p_given_good = self.vote_rates[
            :, np.arange(patterns.shape[1]), patterns
        ].prod(axis=2)
        return (
            self.good_share
            * p_given_good
            / (self.good_share * p_given_good + (1 - self.good_share) * p_given_bad)
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted label model and the linear scorer trained on its soft labels."""

    label_model: LabelModel
    scorer: LinearModel

    def probability(self, spark: SparkSession) -> Column:
        """Return the probability that the ``text`` column is good, or 0 if it is null or has no words."""

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            words = Words.of(texts)
            return [
                self.scorer.posteriors(_features(words, word_traits(words)))[:, 1]
                * (words.counts > 0)
            ]

        return corpus.apply_text_udf(spark, score_batch, "good double")["good"]


def train(
    documents: DataFrame,
    labellers: Sequence[Labeller] = DEFAULT_LABELLERS,
    sample_rows: int = 10_000,
    sample_bytes: int = 64 << 20,
) -> QualityClassifier:
    """Estimate the labellers' accuracies from their votes on all documents, then fit the scorer.

    The scorer is trained on a sample of ``sample_rows`` distinct, untruncated texts, capped at
    ``sample_bytes``. Labellers abstain on null and empty texts, and duplicate rows each count as votes.
    If ``documents`` is empty, the classifier scores every text with words as 0.5.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"Give 1 to {MAX_LABELLERS} labellers")
    spark = documents.sparkSession
    texts = documents.select("text")
    place_values = 3 ** np.arange(len(labellers))

    def encode_votes(words: Words, traits: dict[str, np.ndarray]) -> np.ndarray:
        return sum(
            labeller.vote(words, traits) * place_value
            for labeller, place_value in zip(labellers, place_values)
        )

    def decode_votes(table: pa.Table) -> np.ndarray:
        return table["pattern"].to_numpy()[:, None] // place_values % 3

    def label_batch(batch: pa.Array) -> list[np.ndarray]:
        return [encode_votes(words := Words.of(batch), word_traits(words))]

    def build_examples(batch: pa.Array) -> list:
        traits = word_traits(words := Words.of(batch))
        return [encode_votes(words, traits), *_features(words, traits).to_arrow()]

    patterns = texts.select(
        corpus.apply_text_udf(spark, label_batch, "pattern long")["pattern"].alias(
            "pattern"
        )
    )
    pattern_counts = patterns.groupBy("pattern").count().toArrow().sort_by("pattern")
    label_model = LabelModel.fit(
        decode_votes(pattern_counts), pattern_counts["count"].to_numpy()
    )

    example_col = corpus.apply_text_udf(
        spark, build_examples, f"pattern long, {FEATURE_SCHEMA}"
    ).alias("described")
    sample = bounded_sample(texts, sample_rows, sample_bytes).select(
        "draw", example_col
    )
    sample = sample.select("draw", "described.*").toArrow().sort_by("draw")
    # Treat texts with no BAD votes as good; otherwise a clean corpus would be split on abstentions alone.
    p_good = np.where(
        (decode_votes(sample) == BAD).any(axis=1),
        label_model.posteriors(decode_votes(sample)),
        1.0,
    )
    scorer = LinearModel.fit(
        Features.from_arrow(sample), np.column_stack([1 - p_good, p_good])
    )
    return QualityClassifier(label_model, scorer)


def classify(
    documents: DataFrame, classifier: QualityClassifier, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``quality_score`` and ``kept`` (score >= ``threshold``) for each input row.

    Texts that are null or have no words score 0. Null and duplicate ids pass through, and other
    columns are dropped.
    """
    scored = documents.select(
        "doc_id", classifier.probability(documents.sparkSession).alias("quality_score")
    )
    return scored.withColumn("kept", scored["quality_score"] >= threshold)


def filter_by_quality(
    documents: DataFrame, classifier: QualityClassifier, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with all columns unchanged."""
    return documents.filter(classifier.probability(documents.sparkSession) >= threshold)


def _features(words: Words, traits: dict[str, np.ndarray]) -> Features:
    """Build two hashed features per word: the word itself and its trait bitmask."""
    trait_masks = sum(
        flags.astype(np.uint16) << bit for bit, flags in enumerate(traits.values())
    )
    trait_hashes = arrays.hash_rows([np.arange(1 << len(traits))])
    return Features.hashed(
        words.counts,
        [hash_strings(words.vocabulary)[words.ids], trait_hashes.take(trait_masks)],
    )
