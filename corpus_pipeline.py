"""Corpus pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last return rows of ``docs`` with the schema and values unchanged, including extra columns, so column
names cannot collide. Empty input produces empty output. Texts are evaluated in full, without truncation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from radlake.llm import (
    corpus,
    decontamination,
    mixing,
    quality_classifier,
    queries,
    simhash,
)
from radlake.sources.dataset import load


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a weakly supervised classifier, and texts that are null or have no words.

    Scoring depends only on the text, so duplicate rows get the same result and null ids have no effect.
    """
    return quality_classifier.filter_by_quality(docs, quality_classifier.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each SimHash cluster; null and empty texts form one cluster.

    For duplicate ids, the row with the lexicographically greatest text is used. Rows with a null id are kept.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, regardless of id. Null and empty texts are kept."""
    return decontamination.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to the largest corpus that matches the target domain weights without oversampling.

    Domains are predicted from the text, so null ids, languages and sources have no effect. Duplicate
    rows get the same result. Null and empty texts add no tokens and are sampled at an average rate.
    """
    classifier = queries.domain_classifier(spark, sf_dir)
    _, rates = mixing.plan_mix(docs, classifier, queries.TARGET_WEIGHTS, max_rate=1.0)
    return mixing.resample(docs, classifier, rates)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to token files, null ids first, and return the index. Null text encodes as EOS only."""
    return queries.build_token_index(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("mixing", mix_domains),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet to the shared directory."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = corpus.store(stage(spark, docs, sf_dir), name)
    return docs
