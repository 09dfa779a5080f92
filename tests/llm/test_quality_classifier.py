"""Test the label model against known accuracies and the quality classifier against held-out labels."""

import numpy as np
import pytest

from radlake.llm import quality_classifier, queries
from radlake.llm.labellers import ABSTAIN, BAD, GOOD
from radlake.llm.linear import bounded_sample
from radlake.llm.quality_classifier import LabelModel
from radlake.sources.dataset import load
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_doc_ids, generate_text
from tests.support import assert_rows, assert_same_rows, data_dir


def test_expectation_maximisation_recovers_accuracies_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.6, 0.55, 0.55, 0.3])
    true_labels = rng.random(50_000) < 0.7
    votes = np.where(
        (rng.random((len(true_labels), 6)) < accuracies) == true_labels[:, None],
        GOOD,
        BAD,
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    majority_vote = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    assert ((model.posteriors(votes) > 0.5) == true_labels).mean() > (
        majority_vote == true_labels
    ).mean() + 0.1


def test_query_agrees_with_ground_truth_labels(spark):
    labels_df = load(spark, data_dir("sf0.01"), "labels")
    scored_df = queries.quality_scores(spark, data_dir("sf0.01")).join(
        labels_df, "doc_id"
    )
    retention_by_label = dict(
        scored_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_by_label[1] > 0.99 and retention_by_label[0] < 0.05


def test_classifies_edge_cases_and_preserves_columns(spark):
    high_quality_rows = [
        *with_doc_ids(generate_text(seed, 150) for seed in range(60)),
        (None, generate_text(60, 90)),
        (0, generate_text(0, 150)),
    ]
    low_quality_rows = with_doc_ids(
        [
            *(
                generate_text(seed, 90).upper().replace(" ", "!! ")
                for seed in range(15)
            ),
            None,
            "",
            " \n",
        ],
        100,
    )
    docs_df = documents(spark, high_quality_rows + low_quality_rows)
    classifier = quality_classifier.train(docs_df)
    filtered_df = quality_classifier.filter_by_quality(docs_df, classifier)
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df, high_quality_rows, "doc_id", "text")

    unseen_df = documents(
        spark, with_doc_ids([*EDGE_CASE_TEXTS, generate_text(99, 100_000, 10**6)])
    )
    scores = [
        row.quality_score
        for row in sorted(quality_classifier.classify(unseen_df, classifier).collect())
    ]
    assert (
        scores[:3] == [0, 0, 0]
        and all(0 < score <= 1 for score in scores[3:])
        and scores[-1] > 0.5
    )


def test_retains_all_documents_in_clean_corpus(spark):
    docs_df = documents(
        spark,
        with_doc_ids(
            generate_text(seed, 8 if seed % 3 else 200) for seed in range(300)
        ),
    )
    assert (
        quality_classifier.filter_by_quality(
            docs_df, quality_classifier.train(docs_df)
        ).count()
        == 300
    )


def test_training_on_empty_corpus_returns_neutral_classifier(spark):
    classifier = quality_classifier.train(documents(spark, []))
    assert quality_classifier.classify(documents(spark, []), classifier).collect() == []
    predictions_df = quality_classifier.classify(
        documents(spark, [(1, "a"), (2, None)]), classifier
    )
    assert_rows(predictions_df, [(1, 0.5, True), (2, 0.0, False)])


def test_bounded_sample_respects_row_and_size_limits_regardless_of_partitioning(spark):
    rows = with_doc_ids([*(f"text {i:05d}" for i in range(200)), *["same again"] * 200])
    texts_df = documents(spark, rows).select("text")
    assert bounded_sample(texts_df, 500, 10**6).count() == 201
    assert bounded_sample(texts_df, 20, 45).count() == 5
    assert_same_rows(
        bounded_sample(texts_df, 20, 10**6),
        bounded_sample(texts_df.repartition(7), 50, 200),
    )
