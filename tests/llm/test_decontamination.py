"""Test decontamination on synthetic questions and against a brute-force n-gram overlap search."""

import string

import pyarrow as pa

from radlake.llm import decontamination, queries
from radlake.sources.dataset import load
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_doc_ids,
    generate_text,
    words_in,
)
from tests.support import assert_rows, data_dir

QUESTION_TEMPLATE = "{0} walks {1} {2} to meet {3}, and {4} then walks {5} {6} back home with {7}. How far did {8} walk in all?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Alice", 3, "miles", "Bob", "Bob", 2, "miles", "Alice", "Alice"
)
SHORT_BENCHMARK_ITEM = "Which river flows through the capital?"


def benchmark(spark, rows):
    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def test_flags_only_copies_and_consistent_rewrites(spark):
    benchmark_df = benchmark(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (9, BENCHMARK_ITEM),
            (2, SHORT_BENCHMARK_ITEM),
            (3, None),
            (4, ""),
            (5, "the of"),
        ],
    )
    copies = [
        f"{generate_text(1, 100_000)} {BENCHMARK_ITEM} {generate_text(2, 30)}",
        BENCHMARK_ITEM.upper(),
        BENCHMARK_ITEM.lower().replace(",", " ;\n"),
        BENCHMARK_ITEM[30:],
    ]
    rewritten = QUESTION_TEMPLATE.format(
        "Chen", "twelve", "km", "Dara", "Dara", 7.5, "km", "Chen", "Chen"
    )
    clean_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(3, 500),
        QUESTION_TEMPLATE.format(
            "Chen", 1, "km", "Dara", "Emil", 2, "hours", "Femi", "Gita"
        ),
        QUESTION_TEMPLATE.format(
            "Chen", 1, "km", "Chen", "Chen", 1, "km", "Chen", "Chen"
        ),
        *["Which river flows", "through the capital?"],
    ]
    rows = [
        *with_doc_ids(copies),
        (10, rewritten),
        (11, f"Quiz: {SHORT_BENCHMARK_ITEM} Go!"),
        *with_doc_ids(clean_texts, 20),
    ]
    expected = [
        *((doc_id, True, [1, 9], False) for doc_id in range(len(copies))),
        *[(10, True, [1, 9], True), (11, True, [2], False)],
        *((doc_id, False, [], False) for doc_id, _ in with_doc_ids(clean_texts, 20)),
    ]
    assert_rows(
        decontamination.find_leaks(documents(spark, rows), benchmark_df).drop(
            "matched_windows"
        ),
        expected,
    )


def test_detects_rewrites_of_questions_with_few_fixed_words(spark):
    race_template = "{} ran {} {} in {} {} and {} ran {} {} in {} {}. Who ran faster?"
    race_item = race_template.format(
        "Tom", 5, "miles", 40, "minutes", "Ann", 3, "miles", 30, "minutes"
    )
    arithmetic_template = "add {} {} {} to {} {} {} then take {} {} from"
    questions = [
        race_item,
        "What is 12 times 7?",
        "What follows 1 2 3 4 5 6 7 8 9?",
        f"please work through this without any help: {arithmetic_template.format(*range(8))} it",
        "2 3 5 7 11",
    ]
    rewritten = race_template.format(
        "Chen", 8, "km", 2, "hours", "Dara", 6, "km", 1, "hours"
    )
    leak_cases = [
        (f"{generate_text(1, 50)} {rewritten} {generate_text(2, 50)}", [1], True),
        (race_item.replace("Tom", "Emil"), [1], True),
        (race_item, [1], False),
        ("Quiz: what is 9 times 4? Go!", [2], True),
        ("What follows 9 8 7 6 5 4 3 2 1?", [3], True),
        (arithmetic_template.format(*range(10, 18)), [4], True),
        ("primes: 2, 3, 5, 7, 11", [5], False),
    ]
    clean_texts = [
        race_template.format("Chen", 1, "km", 1, "km", "Chen", 1, "km", 1, "km"),
        "Chen ran 8 km in 2 hours and Dara ran home.",
        *[
            "What is 9 plus 4?",
            "What is 9 times",
            "4?",
            "What follows 9 8 7 6 5 4?",
            "10 20 30 40 50",
        ],
    ]
    rows = [
        *with_doc_ids(text for text, _, _ in leak_cases),
        *with_doc_ids(clean_texts, 20),
    ]
    expected = [
        *(
            (doc_id, True, item_ids, is_rewrite)
            for doc_id, (_, item_ids, is_rewrite) in with_doc_ids(leak_cases)
        ),
        *((doc_id, False, [], False) for doc_id, _ in with_doc_ids(clean_texts, 20)),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = benchmark(spark, with_doc_ids(questions, 1))
    assert_rows(
        decontamination.find_leaks(docs_df, benchmark_df).drop("matched_windows"),
        expected,
    )
    assert_rows(
        decontamination.drop_contaminated(docs_df, benchmark_df),
        with_doc_ids(clean_texts, 20),
        "doc_id",
        "text",
    )


def test_overlapping_items_are_all_reported_and_fully_aligned(spark):
    def make_passage(start, end):
        return " ".join(f"word{i}" for i in range(start, end))

    benchmark_df = benchmark(
        spark,
        with_doc_ids(
            [
                make_passage(0, 12),
                make_passage(2, 11),
                make_passage(0, 30),
                make_passage(0, 12),
            ],
            1,
        ),
    )
    rows = with_doc_ids(
        [
            make_passage(0, 30),
            make_passage(2, 11),
            make_passage(4, 12),
            make_passage(15, 30),
        ]
    )
    expected = [
        (0, [1, 2, 3, 4], 23),
        (1, [1, 2, 3, 4], 2),
        (2, [1, 3, 4], 1),
        (3, [3], 8),
    ]
    leaks_df = decontamination.find_leaks(documents(spark, rows), benchmark_df)
    assert_rows(leaks_df, expected, "doc_id", "item_ids", "matched_windows")


def test_checks_slots_per_item_even_with_shared_template_and_id(spark):
    consistent_item = QUESTION_TEMPLATE.format(
        "Emil", 4, "yards", "Femi", "Femi", 9, "yards", "Emil", "Emil"
    )
    inconsistent_item = QUESTION_TEMPLATE.format(
        "Gita", 1, "feet", "Gita", "Gita", 1, "feet", "Gita", "Gita"
    )
    rewritten = QUESTION_TEMPLATE.format(
        "Chen", 12, "km", "Dara", "Dara", 7, "km", "Chen", "Chen"
    )
    benchmark_df = benchmark(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (1, consistent_item),
            (2, consistent_item),
            (3, inconsistent_item),
        ],
    )
    assert_rows(
        decontamination.find_leaks(documents(spark, [(0, rewritten)]), benchmark_df),
        [([1, 2],)],
        "item_ids",
    )


def test_drop_contaminated_filters_per_row_and_preserves_columns(spark):
    clean_rows = [(1, "fine"), (1, "fine"), (None, "fine"), (2, None)]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            (1, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
            (3, BENCHMARK_ITEM),
            (3, BENCHMARK_ITEM),
        ],
    )
    clean_df = decontamination.drop_contaminated(
        docs_df, benchmark(spark, [(None, BENCHMARK_ITEM)])
    )
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df, clean_rows, "doc_id", "text")


def test_empty_tables(spark):
    assert (
        decontamination.find_leaks(
            documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
        ).collect()
        == []
    )
    leaks_df = decontamination.find_leaks(
        documents(spark, [(1, BENCHMARK_ITEM), (2, None)]), benchmark(spark, [])
    )
    assert_rows(leaks_df, [(1, False, [], 0, False), (2, False, [], 0, False)])


def test_query_matches_brute_force_8gram_overlap(spark):
    def extract_ngrams(text):
        words = [
            stripped
            for word in words_in(text.lower())
            if (stripped := word.strip(string.punctuation))
        ]
        return set(zip(*(words[offset:] for offset in range(8))))

    input_dir = data_dir("sf0.01")
    benchmark_ngrams = set().union(
        *(
            extract_ngrams(item.text)
            for item in load(spark, input_dir, "benchmark").collect()
        )
    )
    expected = [
        (row.doc_id, bool(extract_ngrams(row.text) & benchmark_ngrams))
        for row in load(spark, input_dir, "documents").collect()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows(
        queries.benchmark_leaks(spark, input_dir), expected, "doc_id", "contaminated"
    )
