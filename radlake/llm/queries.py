"""Queries that run each operator with production settings on a directory of ``<table>.parquet`` files."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radlake.llm import (
    decontamination,
    language_model,
    line_dedup,
    mixing,
    quality_classifier,
    repetition,
    simhash,
    substring_dedup,
    token_files,
)
from radlake.sources import scratch
from radlake.sources.dataset import load

log = logging.getLogger(__name__)

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3

# Target fraction of tokens per language in the data mix.
TARGET_WEIGHTS = {"en": 0.52, "de": 0.18, "fr": 0.18, "es": 0.12}


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on weak labels from the same corpus."""
    documents = load(spark, data_dir, "documents")
    return quality_classifier.classify(documents, quality_classifier.train(documents))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates, capped at 4, for a mix of the same size with the target weights."""
    documents = load(spark, data_dir, "documents")
    classifier = domain_classifier(spark, data_dir)
    plan, _ = mixing.plan_mix(documents, classifier, TARGET_WEIGHTS, max_rate=4.0)
    top_domain_index = F.array_position("posteriors", F.array_max("posteriors")).cast(
        "int"
    )
    return plan.withColumn(
        "domain", F.element_at(F.lit(list(classifier.domains)), top_domain_index)
    )


def domain_classifier(spark: SparkSession, data_dir: str) -> mixing.DomainClassifier:
    """Train a classifier on the documents listed in the ``labels`` table, using language as the domain."""
    documents = load(spark, data_dir, "documents")
    languages = documents.select("doc_id", F.col("lang").alias("domain"))
    labelled = languages.join(load(spark, data_dir, "labels"), "doc_id", "left_semi")
    return mixing.train_classifier(documents, labelled, list(TARGET_WEIGHTS))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on a 90% split of the corpus."""
    documents = load(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = language_model.train(documents.filter(~held_out), order=3)
    return language_model.score(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return per-document removal counts and a digest of the remaining bytes."""
    return substring_dedup.remove_repeats(
        load(spark, data_dir, "documents"), length=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line; lines of five or more words may differ by one word."""
    return line_dedup.remove_repeated_lines(
        load(spark, data_dir, "documents"), max_edits=1, min_words=5
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its group at Hamming distance <= 3."""
    groups = simhash.find_duplicate_groups(
        load(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, either verbatim or with different slot values."""
    return decontamination.find_leaks(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )


def repetition_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the default rules."""
    return repetition.evaluate_repetition(load(spark, data_dir, "documents"))


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files, then read back each document's offset and checksum."""
    return build_token_index(load(spark, data_dir, "documents"))


def build_token_index(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to a scratch directory and index them; ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    spark = documents.sparkSession
    output_dir = scratch.new_scratch_path(spark, "token-files")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_files.write_tokens(documents, output_dir, tokenizer_file, END_OF_DOCUMENT)
    log.info("The token files are in %s", output_dir)
    tokens = token_files.read_tokens(spark, output_dir)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
