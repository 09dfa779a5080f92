"""Test domain mixing against NumPy least squares and language labels not seen by the classifier."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from radlake.llm import mixing, queries
from radlake.sources.dataset import load
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_doc_ids
from tests.support import data_dir, collect_sorted_rows

WEIGHTS = np.array([0.3, 0.3, 0.4])


@pytest.fixture(scope="module")
def soft(spark):
    """Return a DataFrame of documents with soft assignments to three domains, and their per-domain token counts."""
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 500, 1_000)
    posteriors = rng.dirichlet([1.0, 0.4, 0.2], 1_000)
    df = spark.createDataFrame(
        pa.table({"n_tokens": token_counts, "posteriors": posteriors.tolist()})
    )
    return df.coalesce(2), token_counts[:, None] * posteriors


def collect_sampling_rates(df, rates):
    return np.array(
        [rate for (rate,) in df.select(rates.rate(F.col("posteriors"))).collect()]
    )


def test_rates_match_least_squares_when_bounds_are_inactive(soft):
    df, domain_tokens = soft
    weights = np.array([0.6, 0.26, 0.14])
    sqrt_tokens = np.sqrt(domain_tokens.sum(axis=1))
    rate_deltas = (
        np.linalg.lstsq(
            domain_tokens.T / sqrt_tokens,
            weights * domain_tokens.sum() - domain_tokens.sum(axis=0),
        )[0]
        / sqrt_tokens
    )
    assert collect_sampling_rates(df, mixing.fit_rates(df, weights)) == pytest.approx(
        1 + rate_deltas
    )


def test_rates_respect_bounds_and_meet_targets(soft):
    df, domain_tokens = soft
    rates = collect_sampling_rates(
        df, mixing.fit_rates(df, WEIGHTS, total_tokens=100_000, max_rate=2.0)
    )
    assert (rates.min(), rates.max()) == (0, 2)
    assert rates @ domain_tokens == pytest.approx(100_000 * WEIGHTS, rel=1e-3)


def test_missing_domain_does_not_undersample_other_domains(spark):
    posteriors = [[0.99, 0.009, 0.001]] * 3 + [[0.008, 0.99, 0.002]]
    df = spark.createDataFrame(
        pa.table({"n_tokens": [100] * 4, "posteriors": posteriors})
    )
    rates = mixing.fit_rates(df, [1, 1, 1], max_rate=1.0)
    assert rates.expected[:2] == pytest.approx([100, 100], rel=0.02)


def test_expected_totals_show_shortfall_for_infeasible_targets(soft):
    df, domain_tokens = soft
    rates = mixing.fit_rates(
        df,
        domain_tokens.sum(axis=0),
        total_tokens=10 * domain_tokens.sum(),
        max_rate=1.0,
    )
    assert rates.expected == pytest.approx(domain_tokens.sum(axis=0))


def test_resample_matches_plan_on_edge_cases(spark):
    train_df = documents(spark, with_doc_ids(["cat dog", "red blue", None, "cat", "x"]))
    labels = {
        "doc_id": [0, 0, 1, 2, 3, 4, None],
        "domain": ["pets", "pets", "colours", "pets", None, "other", "pets"],
    }
    classifier = mixing.train_classifier(
        train_df, spark.createDataFrame(pa.table(labels)), ["pets", "colours"]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *["dog cat " * 500] * 60,
        *["blue red " * 500] * 20,
        "dog " * 100_000,
    ]
    docs_df = documents(spark, [*with_doc_ids(texts), (None, "red"), (8, texts[8])])
    plan_df, rates = mixing.plan_mix(docs_df, classifier, {"pets": 1, "colours": 1})
    assert rates.expected == pytest.approx(rates.targets, rel=1e-3)
    plan_rows = collect_sorted_rows(plan_df, "doc_id", "copies")
    assert len(plan_rows) == len(texts) + 2 and {0, 1} < {
        copies for _, copies in plan_rows
    }
    resampled_df = mixing.resample(docs_df, classifier, rates)
    assert resampled_df.columns == docs_df.columns
    assert Counter(collect_sorted_rows(resampled_df, "doc_id")) == Counter(
        (doc_id,) for doc_id, copies in plan_rows for _ in range(copies)
    )


def test_empty_documents_and_labels_return_no_rows(spark):
    empty_df = documents(spark, [])
    classifier = mixing.train_classifier(
        empty_df, empty_df.withColumn("domain", F.lit("a")), ["a", "b"]
    )
    plan_df, rates = mixing.plan_mix(empty_df, classifier, {"a": 1})
    assert (
        plan_df.collect()
        == mixing.resample(empty_df, classifier, rates).collect()
        == []
    )
    with pytest.raises(ValueError, match="unknown"):
        mixing.plan_mix(empty_df, classifier, {"unknown": 1})


def test_query_meets_target_weights_on_ground_truth_languages(spark):
    input_dir = data_dir("sf0.01")
    plan_df = queries.mixing_rates(spark, input_dir).join(
        load(spark, input_dir, "documents"), "doc_id"
    )
    tokens_by_lang = dict(
        plan_df.groupBy("lang").agg(F.sum(F.col("rate") * F.col("n_tokens"))).collect()
    )
    lang_proportions = {
        lang: count / sum(tokens_by_lang.values())
        for lang, count in tokens_by_lang.items()
    }
    assert lang_proportions == pytest.approx(queries.TARGET_WEIGHTS, abs=0.01)
    unlabelled_df = plan_df.join(
        load(spark, input_dir, "labels"), "doc_id", "left_anti"
    )
    assert unlabelled_df.selectExpr("avg(int(domain = lang))").first()[0] > 0.95
