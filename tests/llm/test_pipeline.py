"""Test the corpus pipeline end to end, and each stage on edge-case rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from radlake.llm import queries
from radlake.sources.dataset import load
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_doc_ids, generate_text
from tests.support import data_dir, collect_sorted_rows


def test_output_is_filtered_deduplicated_decontaminated_and_matches_target_mix(spark):
    input_dir = data_dir("sf0.01")
    index_df = corpus_pipeline.run(spark, input_dir)
    index_rows = sorted(index_df.select("doc_id", "start", "n_tokens").collect())
    assert [row.start for row in index_rows] == [
        0,
        *(row.start + row.n_tokens for row in index_rows[:-1]),
    ]

    retained_df = load(spark, input_dir, "documents").join(index_df, "doc_id")
    texts = [row.text for row in retained_df.collect()]
    benchmark_items = load(spark, input_dir, "benchmark").collect()
    assert 500 < len(set(texts)) == len(texts)
    assert not any(item.text in text for item in benchmark_items for text in texts)
    assert (
        retained_df.join(load(spark, input_dir, "labels"), "doc_id")
        .agg(F.avg("quality"))
        .first()[0]
        > 0.98
    )
    words_by_lang = dict(
        retained_df.groupBy("lang")
        .agg(F.sum(F.size(F.split("text", r"\s+"))))
        .collect()
    )
    lang_proportions = {
        lang: count / sum(words_by_lang.values())
        for lang, count in words_by_lang.items()
    }
    assert lang_proportions == pytest.approx(queries.TARGET_WEIGHTS, abs=0.04)


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_cases_and_empty_input(spark, name, stage):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 120) for seed in range(30)),
        generate_text(99, 50_000, 10**6),
    ]
    rows = [
        *with_doc_ids(texts),
        (None, generate_text(50, 120)),
        (None, None),
        (9, texts[9]),
        (9, generate_text(51, 120)),
    ]
    docs_df = documents(spark, rows).withColumns(
        {column: F.lit(None).cast("string") for column in ("lang", "source")}
    )
    result_df = stage(spark, docs_df, data_dir("sf0.001"))
    if name == "token_output":
        assert result_df.count() == len(rows)
    else:
        assert result_df.columns == docs_df.columns and set() < set(
            collect_sorted_rows(result_df, "doc_id", "text")
        ) <= set(rows)
    assert stage(spark, documents(spark, []), data_dir("sf0.001")).collect() == []
