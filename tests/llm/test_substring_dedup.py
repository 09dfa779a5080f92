"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re

import pytest

from radlake.llm import queries, substring_dedup
from radlake.sources.dataset import load
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_doc_ids, generate_text
from tests.support import assert_rows, data_dir


def brute_force_substring_dedup(rows, length):
    seen = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(window)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", duplicate_mask)
        ]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


@pytest.mark.parametrize(
    ("length", "bucket_pieces"), [(100, 40_000), (100, 20), (13, 400), (1, 40_000)]
)
def test_deduplication_matches_brute_force(spark, length, bucket_pieces):
    rng = random.Random(length)
    passage = generate_text(1, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed, 8)}|{passage[seed : seed + size]}|{seed}"
            for seed in range(30)
            for size in (99, 100, 101)
        ),
        *("".join(rng.choices("ab", [9, 1], k=400)) for _ in range(10)),
        *[passage] * 3,
        *["a" * 99, "a" * 100, "a" * 101, "é" * 300, "abc" * 500],
        *["x" * 60, "x" * 60],
        generate_text(2, 15_000) + passage + generate_text(2, 9_000),
    ]
    rows = with_doc_ids(rng.sample(texts, len(texts)), first=-5)
    result = substring_dedup.remove_repeats(
        documents(spark, rows), length, bucket_pieces
    )
    assert_rows(result.drop("text"), brute_force_substring_dedup(rows, length))


def test_handles_edge_case_ids_and_split_multibyte_characters(spark):
    rows = [
        (1, "abcé"),
        (1, "abcé"),
        (1, None),
        (None, "abcé"),
        (2, "abcè!"),
        (2**62, "abcé"),
    ]
    result = substring_dedup.remove_repeats(documents(spark, rows), 4)
    assert_rows(
        result, [(1, "abcé"), (None, "abcé"), (2, "�!"), (2**62, "")], "doc_id", "text"
    )


def test_empty_input_returns_no_rows(spark):
    assert substring_dedup.remove_repeats(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    rows = (
        load(spark, data_dir("sf0.001"), "documents").select("doc_id", "text").collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_substring_dedup(
            rows, 100
        )
    ]
    assert any(row[2] for row in expected)
    assert_rows(queries.repeated_passages(spark, data_dir("sf0.001")), expected)
