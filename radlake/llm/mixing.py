"""Corpus resampling to target domain weights, with soft domain membership.

A classifier, trained on a labelled table, gives each document a posterior over the domains. A
document with ``t`` tokens, posterior ``p`` and sampling rate ``r`` is expected to contribute
``r * t * p`` tokens to the domains. Projected gradient descent fits the rates so that these totals
match the targets in the least-squares sense. Tokens are words.
"""

from __future__ import annotations

import dataclasses
import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radlake.llm import corpus
from radlake.llm.linear import FEATURE_SCHEMA, Features, LinearModel, bounded_sample
from radlake.llm.words import Words, hash_strings


@dataclass(frozen=True)
class DomainClassifier:
    """A linear model whose classes are ``domains``."""

    domains: tuple[str, ...]
    model: LinearModel

    def membership(self, spark: SparkSession) -> Column:
        """Return a struct of ``n_tokens`` and ``posteriors`` for ``text``. Texts without words get the domain priors."""

        def predict(texts: pa.Array) -> list:
            token_counts, features = _word_features(texts)
            posteriors = self.model.posteriors(features).ravel()
            return [
                token_counts,
                pa.ListArray.from_arrays(
                    np.arange(len(texts) + 1) * len(self.domains), posteriors
                ),
            ]

        return corpus.apply_text_udf(
            spark, predict, "n_tokens long, posteriors array<double>"
        )


@dataclass(frozen=True)
class SamplingRates:
    """Fitted sampling rates, stored as an initial rate and gradient steps, and their expected token totals.

    A document's rate is computed from its posteriors by replaying the steps, so the optimizer keeps
    no per-document state that a task failure could lose.
    """

    start: float
    max_rate: float
    targets: tuple[float, ...]
    expected: tuple[float, ...]
    steps: tuple[tuple[float, ...], ...] = ()

    def rate(self, posteriors: Column) -> Column:
        """Return the sampling rate for a document with the given posteriors."""

        def apply_step(rate: Column, step: Column) -> Column:
            updated_rate = rate - sum(
                posteriors[d] * step[d] for d in range(len(self.targets))
            )
            return F.least(F.greatest(updated_rate, F.lit(0.0)), F.lit(self.max_rate))

        steps = F.lit([list(step) for step in self.steps]).cast("array<array<double>>")
        return F.aggregate(steps, F.lit(self.start), apply_step)


def train_classifier(
    documents: DataFrame,
    labelled: DataFrame,
    domains: Sequence[str],
    sample_rows: int = 5_000,
    sample_bytes: int = 32 << 20,
) -> DomainClassifier:
    """Train a domain classifier on the documents that have a label in ``labelled`` (``doc_id``, ``domain``).

    Training samples up to ``sample_rows`` distinct label rows, stopping early at ``sample_bytes`` of text
    without truncating any document. Labels with a null id, or a domain that is null or not in ``domains``,
    are ignored. With no labels, every document gets a uniform posterior.
    """

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        return _word_features(texts)[1].to_arrow()

    valid_labels = (
        labelled.select("doc_id", F.col("domain").cast("string"))
        .dropna()
        .filter(F.col("domain").isin(*domains))
    )
    sampled_labels = (
        valid_labels.distinct()
        .orderBy(F.xxhash64("doc_id", "domain"))
        .limit(sample_rows)
    )
    training_df = (
        corpus.select_id_and_text(documents)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "domain")
    )
    training_df = corpus.store(training_df, "labelled")
    features = corpus.apply_text_udf(
        documents.sparkSession, extract_features, FEATURE_SCHEMA
    ).alias("described")
    sample = bounded_sample(training_df, sample_rows, sample_bytes).select(
        "draw", "domain", features
    )
    sample = sample.select("draw", "domain", "described.*").toArrow().sort_by("draw")
    one_hot_labels = np.eye(len(domains))[
        pc.index_in(sample["domain"], pa.array(domains)).to_numpy()
    ]
    return DomainClassifier(
        tuple(domains), LinearModel.fit(Features.from_arrow(sample), one_hot_labels)
    )


def fit_rates(
    memberships: DataFrame,
    weights: Sequence[float],
    total_tokens: float | None = None,
    max_rate: float = math.inf,
    tolerance: float = 1e-5,
    max_steps: int = 100,
) -> SamplingRates:
    """Fit sampling rates in [0, ``max_rate``] from ``n_tokens`` and ``posteriors``, with one aggregation per step.

    The targets split ``total_tokens`` in proportion to ``weights``. It defaults to the corpus size,
    or less if a domain would be exhausted at ``max_rate``. Gradient descent starts from a uniform rate
    and converges when no domain total changes by more than ``tolerance * total_tokens``. Infeasible
    targets get the closest achievable totals, reported in ``SamplingRates.expected``. A domain that is
    not the top prediction for any document is treated as absent, and its target is ignored so that
    it does not distort the others.

    Residuals are preconditioned by the inverse of the domain overlap matrix, the sum of ``t * p * p'``.
    This makes a unit step stable, and exact when no rate is clipped.
    """
    if min(weights) < 0 or sum(weights) <= 0 or max_rate <= 0:
        raise ValueError(
            "Weights must not be negative, and their sum and the greatest rate must be positive"
        )
    proportions = np.array(weights) / sum(weights)
    posteriors = F.col("posteriors")

    def sum_domain_tokens(factors: Sequence[Column]) -> np.ndarray:
        weighted_df = memberships.select(
            posteriors,
            F.array([factor * F.col("n_tokens") for factor in factors]).alias("by"),
        )
        sums = [
            F.sum(weighted_df["by"][i] * posteriors[d])
            for i in range(len(factors))
            for d in range(len(proportions))
        ]
        return np.array(
            [total or 0.0 for total in weighted_df.agg(*sums).first()]
        ).reshape(len(factors), -1)

    domain_posteriors = [posteriors[d] for d in range(len(proportions))]
    is_top_domain = [
        (posterior == F.array_max(posteriors)).cast("double")
        for posterior in domain_posteriors
    ]
    overlap, top_domain_tokens = np.split(
        sum_domain_tokens([*domain_posteriors, *is_top_domain]), 2
    )
    available_tokens = overlap.sum(axis=0)
    is_present = top_domain_tokens.diagonal() > 0
    preconditioner = np.linalg.pinv(
        overlap * np.outer(is_present, is_present), rcond=1e-10
    )
    if total_tokens is None:
        is_active = is_present & (proportions > 0)
        total_tokens = (
            max_rate * available_tokens[is_active] / proportions[is_active]
        ).min(initial=available_tokens.sum())
    initial_rate = float(min(max_rate, total_tokens / max(available_tokens.sum(), 1)))
    targets = proportions * total_tokens
    rates = SamplingRates(
        initial_rate,
        float(max_rate),
        tuple(targets.tolist()),
        tuple((initial_rate * available_tokens).tolist()),
    )
    for _ in range(max_steps):
        previous_totals = np.array(rates.expected)
        rates = dataclasses.replace(
            rates,
            steps=(
                *rates.steps,
                tuple((preconditioner @ (previous_totals - targets)).tolist()),
            ),
        )
        rates = dataclasses.replace(
            rates,
            expected=tuple(sum_domain_tokens([rates.rate(posteriors)])[0].tolist()),
        )
        if np.abs(rates.expected - previous_totals).max() <= tolerance * total_tokens:
            break
    return rates


def plan_mix(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = math.inf,
    seed: int = 0,
) -> tuple[DataFrame, SamplingRates]:
    """Return a sampling plan and the fitted rates.

    The plan has ``doc_id``, ``n_tokens``, ``posteriors``, ``rate`` and ``copies`` for each input row.
    ``copies`` is the rate stochastically rounded using a hash of id, text and ``seed``, so it is unbiased
    and reproducible. Domains without a weight have a target of 0. Null and empty texts have no tokens
    and get the domain priors as their posteriors. Null ids pass through, duplicate rows count each
    time and get identical results, and other columns are dropped.
    """
    if unknown_domains := set(weights) - set(classifier.domains):
        raise ValueError(
            f"The classifier does not know the domains {sorted(unknown_domains)}"
        )
    membership = classifier.membership(documents.sparkSession).alias("membership")
    memberships = documents.select(
        "doc_id", _uniform_hash(seed).alias("draw"), membership
    )
    memberships = corpus.store(
        memberships.select("doc_id", "draw", "membership.*"), "memberships"
    )
    rates = fit_rates(
        memberships,
        [weights.get(domain, 0.0) for domain in classifier.domains],
        total_tokens,
        max_rate,
    )
    plan_df = memberships.withColumn("rate", rates.rate(F.col("posteriors")))
    return (
        plan_df.withColumn("copies", F.floor(F.col("rate") + F.col("draw"))).drop(
            "draw"
        ),
        rates,
    )


def resample(
    documents: DataFrame,
    classifier: DomainClassifier,
    rates: SamplingRates,
    seed: int = 0,
) -> DataFrame:
    """Emit each row as many times as its ``copies`` value in ``plan_mix``, with all columns unchanged.

    The posteriors are recomputed, which is cheaper than shuffling the texts to join them with the plan.
    """
    temp_column = f"copies_{uuid.uuid4().hex}"
    classified_df = documents.withColumn(
        temp_column, classifier.membership(documents.sparkSession)["posteriors"]
    )
    copies = F.floor(rates.rate(F.col(temp_column)) + _uniform_hash(seed)).cast("int")
    return classified_df.withColumn(
        temp_column, F.explode(F.array_repeat(F.lit(0), copies))
    ).drop(temp_column)


def _uniform_hash(seed: int) -> Column:
    """Hash each row's id and text to a deterministic uniform value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / float(
        1 << 53
    )


def _word_features(texts: pa.Array) -> tuple[np.ndarray, Features]:
    words = Words.of(pc.ascii_lower(texts))
    return words.counts, Features.hashed(
        words.counts, [hash_strings(words.without_punctuation())[words.ids]]
    )
