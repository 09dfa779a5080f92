"""Test the repetition rules against brute-force n-gram counting."""

import random
import re
from collections import Counter

from radlake.llm import queries, repetition
from radlake.sources.dataset import load
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_doc_ids,
    generate_text,
    words_in,
)
from tests.support import assert_rows, data_dir, executed_plan


def find_repeated_ngram_starts(words, n):
    ngrams = list(zip(*(words[offset:] for offset in range(n))))
    counts = Counter(ngrams)
    return {start for start, ngram in enumerate(ngrams) if counts[ngram] > 1}


def brute_force_repetition_stats(text):
    words = words_in(text)
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    starts_by_n = [None]
    while repeat_starts := find_repeated_ngram_starts(words, len(starts_by_n)):
        starts_by_n.append(repeat_starts)
    longest_repeat, starts_by_n = len(starts_by_n) - 1, [*starts_by_n, *[set()] * 6]
    dup_3gram_words, dup_5gram_words = (
        len({s + i for s in starts_by_n[n] for i in range(n)}) for n in (3, 5)
    )
    num_maximal_repeats = sum(
        not {s, s - 1} & starts_by_n[n + 1]
        for n in range(5, longest_repeat + 1)
        for s in starts_by_n[n]
    )
    base_failed = len(words) < 50 or 100 * dup_3gram_words > 50 * len(words)
    passes_filter = (
        not base_failed
        and dup_5gram_words <= 0.4 * len(words)
        and longest_repeat <= max(50, 0.2 * len(words))
    )
    num_symbols, num_dup_lines = len(re.findall("[#*$%&|<>]", text or "")), len(
        lines
    ) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        num_dup_lines,
        dup_3gram_words,
        num_maximal_repeats,
        dup_5gram_words,
        longest_repeat,
        base_failed,
        passes_filter,
    )


def test_metrics_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "#é|\n", "\n", " \n"], k=size))
        for size in range(0, 200, 5)
    ]
    rows = [
        *with_doc_ids([*EDGE_CASE_TEXTS, *random_texts, "x " * 70, "a\r\na\na\r"]),
        (None, "a b c"),
        (3, "a b c"),
        (3, "a b c"),
    ]
    assert_rows(
        repetition.evaluate_repetition(documents(spark, rows)),
        [(doc_id, *brute_force_repetition_stats(text)) for doc_id, text in rows],
    )


def test_each_threshold_rejects_independently(spark):
    def make_unique_words(start, count):
        return " ".join(f"w{i}" for i in range(start, start + count))

    scattered_repeats = " ".join(
        f"{make_unique_words(0, 5)} {make_unique_words(10 * n, 7)}"
        for n in range(1, 11)
    )
    rows = [
        (1, generate_text(1, 50_000)),
        (2, scattered_repeats),
        (3, f"{'x ' * 90} {make_unique_words(0, 210)}"),
        (4, "x " * 300_000),
    ]
    expected = [
        (1, False, True),
        (2, False, False),
        (3, False, False),
        (4, True, False),
    ]
    assert_rows(
        repetition.evaluate_repetition(documents(spark, rows)),
        expected,
        "doc_id",
        "base_failed",
        "kept",
    )


def test_empty_input_returns_no_rows(spark):
    assert repetition.evaluate_repetition(documents(spark, [])).collect() == []


def test_query_matches_brute_force_in_single_pass_without_shuffle(spark):
    rows = (
        load(spark, data_dir("sf0.001"), "documents").select("doc_id", "text").collect()
    )
    result_df = queries.repetition_metrics(spark, data_dir("sf0.001"))
    assert_rows(
        result_df,
        [(doc_id, *brute_force_repetition_stats(text)) for doc_id, text in rows],
    )
    assert (
        "Exchange" not in executed_plan(result_df)
        and executed_plan(result_df).count("evaluate(") == 1
    )
