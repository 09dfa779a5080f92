"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random

import pyarrow as pa
import pytest

from radlake.llm import line_dedup, queries
from radlake.sources.dataset import load
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_doc_ids,
    generate_text,
    words_in,
)
from tests.support import assert_rows, data_dir


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def brute_force_line_dedup(rows, max_edits, min_words):
    seen_long, seen_short = [], set()
    for doc_id, text in sorted(rows):
        lines, removed = (text or "").split("\n"), []
        for line_index, words in enumerate(map(words_in, lines)):
            if len(words) >= min_words:
                word_set = set(words)
                if any(
                    len(word_set - s) <= max_edits
                    and edit_distance(words, w) <= max_edits
                    for w, s in seen_long
                ):
                    removed.append(line_index)
                seen_long.append((words, word_set))
            elif words:
                if tuple(words) in seen_short:
                    removed.append(line_index)
                seen_short.add(tuple(words))
        yield doc_id, removed, text and "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )


@pytest.mark.parametrize(
    ("max_edits", "alphabet"), [(0, "ab"), (1, "abcd"), (2, "abcdefgh")]
)
def test_deduplication_matches_brute_force(spark, max_edits, alphabet):
    rng = random.Random(max_edits)
    lines = [" ".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(600)]
    rows = with_doc_ids(
        [*EDGE_CASE_TEXTS, *("\n".join(lines[start::60]) for start in range(60))],
        first=-20,
    )
    expected = list(brute_force_line_dedup(rows, max_edits, 4))
    lengths = [
        len(words_in(dict(rows)[doc_id].split("\n")[n]))
        for doc_id, removed, _ in expected
        for n in removed
    ]
    assert 50 < sum(length >= 4 for length in lengths) < 300
    assert 50 < sum(length < 4 for length in lengths) < 300
    assert_rows(
        line_dedup.remove_repeated_lines(documents(spark, rows), max_edits, 4), expected
    )


def test_short_lines_require_exact_match_and_blank_lines_are_preserved(spark):
    rows = [
        (1, "Home\n\nBack to top\nHome\na b c d e\nv w x y\n "),
        (2, " Back  to top\n\nBack to start\nAbout\na b c d\nv w x y z\n "),
        (3, "a b c d\nHome"),
    ]
    expected = [
        (1, [3], "Home\n\nBack to top\na b c d e\nv w x y\n "),
        (2, [0], "\nBack to start\nAbout\na b c d\nv w x y z\n "),
        (3, [0, 1], ""),
    ]
    assert_rows(line_dedup.remove_repeated_lines(documents(spark, rows)), expected)


def test_deduplicates_shared_boilerplate_and_very_long_lines(spark):
    long_line = generate_text(1, 100_000)
    rows = with_doc_ids(
        [
            *(f"page {n} of the manual\nown {n}" for n in range(2_000)),
            long_line,
            f"new {long_line}\n",
        ]
    )
    expected = [(0, [], rows[0][1]), *((n, [0], f"own {n}") for n in range(1, 2_000))]
    result_df = line_dedup.remove_repeated_lines(documents(spark, rows))
    assert_rows(result_df, [*expected, (2_000, [], long_line), (2_001, [0], "")])


def test_handles_duplicate_and_null_ids(spark):
    line = "one two three four five"
    result_df = line_dedup.remove_repeated_lines(
        documents(spark, [(1, line), (1, line), (None, line), (2, line)])
    )
    assert_rows(result_df, [(1, [], line), (None, [], line), (2, [0], "")])


@pytest.mark.parametrize(
    "lines", [("a b c d e", "a c b d e"), ("a b", "a c"), ("a b c d", "a b c d e")]
)
def test_hash_collision_does_not_remove_lines(spark, monkeypatch, lines):
    false_match_df = spark.createDataFrame(
        pa.table({"doc_id": [2], "line": [0], "earlier_id": [1], "earlier_line": [0]})
    )
    monkeypatch.setattr(line_dedup, "_candidates", lambda *_: false_match_df)
    rows = with_doc_ids(lines, first=1)
    assert_rows(
        line_dedup.remove_repeated_lines(documents(spark, rows)), rows, "doc_id", "text"
    )


def test_empty_input_returns_no_rows(spark):
    assert line_dedup.remove_repeated_lines(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    rows = (
        load(spark, data_dir("sf0.001"), "documents").select("doc_id", "text").collect()
    )
    assert_rows(
        queries.deduplicated_lines(spark, data_dir("sf0.001")),
        brute_force_line_dedup(rows, 1, 5),
    )


def test_multi_stage_variant_shuffle_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_VARIANT_FAN_OUT", 2)
    rng = random.Random(5)
    rows = with_doc_ids(
        [
            "\n".join(" ".join(rng.choices("abcd", k=6)) for _ in range(8))
            for _ in range(30)
        ]
    )
    assert_rows(
        line_dedup.remove_repeated_lines(documents(spark, rows)),
        brute_force_line_dedup(rows, 1, 5),
    )
