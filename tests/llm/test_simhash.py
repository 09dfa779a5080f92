"""Tests for SimHash fingerprints, the Gray-order index and duplicate groups against brute-force references."""

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from radlake.llm import queries, simhash
from radlake.llm.gray_index import GrayIndex, gray_rank
from radlake.sources.dataset import load
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    with_doc_ids,
    generate_text,
    words_in,
)
from tests.support import assert_rows, data_dir


def fingerprint(text):
    words = words_in(ascii_lower(text))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def pairwise_hamming_distances(fingerprints):
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints)


def connected_component_labels(fingerprints):
    adjacency = pairwise_hamming_distances(fingerprints) <= 3
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1), labels
    ):
        labels = min_labels
    return labels.tolist()


def generate_clustered_fingerprints(count, varying_bits):
    """Generate distinct fingerprints, each derived by flipping a few bits of an earlier one."""
    rng = np.random.default_rng(count)
    fingerprints = [2**63 + 12_345]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << int(bit)
            for bit in rng.choice(varying_bits, rng.integers(1, 8), replace=False)
        )
        fingerprints = list(
            dict.fromkeys(
                [
                    *fingerprints,
                    fingerprints[rng.integers(len(fingerprints))] ^ flip_mask,
                ]
            )
        )
    return np.array(fingerprints, np.uint64)


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 12_345, 2**63, 2**64 - 1], np.uint64)
    assert np.array_equal(gray_rank(ranks ^ ranks >> np.uint64(1)), ranks)


@pytest.mark.parametrize(
    ("count", "distance"), [(1, 3), (2, 7), (900, 0), (900, 3), (900, 6)]
)
def test_index_finds_each_pair_within_distance_once(count, distance):
    fingerprints = generate_clustered_fingerprints(count, 64)
    pairs = [
        sorted(pair)
        for batch in GrayIndex(fingerprints).pairs_within(distance)
        for pair in zip(*batch)
    ]
    assert (
        sorted(pairs)
        == np.argwhere(
            np.triu(pairwise_hamming_distances(fingerprints) <= distance, 1)
        ).tolist()
    )


def test_index_prunes_most_of_search_space():
    index = GrayIndex(np.random.default_rng(0).integers(0, 2**64, 8_000, np.uint64))
    assert list(index.pairs_within(3)) == []
    assert index.visits < 8_000**2 / 10


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    rows = with_doc_ids(
        [*EDGE_CASE_TEXTS, "a b c a b c", "a b c d", generate_text(1, 20_000)]
    )
    expected = [
        (doc_id, (fingerprint(text) + 2**63) % 2**64 - 2**63) for doc_id, text in rows
    ]
    assert_rows(simhash.fingerprints(documents(spark, rows)), expected)


def test_groups_are_exact_when_oversized_blocks_are_subdivided(spark, monkeypatch):
    fingerprints = generate_clustered_fingerprints(500, 40)
    fingerprints_df = spark.createDataFrame(
        pa.table(
            {
                "doc_id": np.arange(len(fingerprints)),
                "fingerprint": fingerprints.view(np.int64),
            }
        )
    )
    monkeypatch.setattr(simhash, "fingerprints", lambda *_: fingerprints_df)
    expected = connected_component_labels(fingerprints)
    assert 20 < len(set(expected)) < 400
    groups_df = simhash.find_duplicate_groups(documents(spark, []), cell_size=16)
    assert_rows(groups_df, enumerate(expected), "doc_id", "component_id")


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(1, 3_000)
    other_text = generate_text(2, 50)
    rows = [
        (5, text),
        (6, text.upper()),
        (7, f"{text} more"),
        (8, other_text),
        (8, other_text),
    ]
    documents_df = documents(spark, [*rows, (None, text), (9, None), (10, " ")])
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_rows(
        deduplicated_df,
        [(5, text), (8, other_text), (None, text), (9, None)],
        "doc_id",
        "text",
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    rows = sorted(
        load(spark, data_dir("sf0.001"), "documents").select("doc_id", "text").collect()
    )
    fingerprints = [fingerprint(text) for _, text in rows]
    labels = connected_component_labels(np.array(fingerprints, np.uint64))
    expected = [
        (row.doc_id, f"{value:016x}", rows[label].doc_id)
        for row, value, label in zip(rows, fingerprints, labels)
    ]
    assert_rows(queries.near_duplicate_groups(spark, data_dir("sf0.001")), expected)
