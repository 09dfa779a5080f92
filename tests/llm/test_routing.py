"""Tests for lookups routed to hash buckets, using a Python dictionary as the reference."""

import dataclasses

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from radlake.llm import shared_files
from radlake.llm.buckets import Buckets
from radlake.llm.hash_arrays import HashArrays
from radlake.llm.routing import RoutedTexts
from radlake.llm.words import Words, hash_strings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_doc_ids,
    generate_text,
    words_in,
)
from tests.support import assert_rows


def stored(folder, values: dict[str, int]) -> HashArrays:
    table = HashArrays(f"file:{folder}", Buckets(11, fan_out=4), 1)
    hashes = hash_strings(pa.array(list(values)))
    value_array = np.array(list(values.values()))
    order = np.argsort(hashes)
    for bucket in range(table.buckets.count):
        indices = order[table.buckets.of(hashes[order]) == bucket]
        table.write(bucket, hashes[indices], [value_array[indices]])
    return table


def test_multi_hop_lookups_return_results_to_requesting_rows(spark, tmp_path):
    rows = [
        *with_doc_ids(
            [*EDGE_CASE_TEXTS, *(generate_text(seed, 80, 300) for seed in range(30))]
        ),
        (None, "one"),
        (3, "one"),
    ]
    values = {
        word: number
        for number, word in enumerate(
            sorted(set(words_in(generate_text(99, 400, 300)))), 1
        )
    }
    table = stored(tmp_path, values)

    def hash_words(words):
        return hash_strings(words.vocabulary)[words.ids]

    def sum_word_values(batch, texts, lookup):
        counts, row_indices = lookup(table, hash_words(words := Words.of(texts)))
        sums = words.sum_by_text(counts[row_indices, 0])
        return pa.record_batch(
            {"doc_id": batch["doc_id"].combine_chunks(), "total": sums}
        )

    routed = RoutedTexts.of(
        documents(spark, rows).select("doc_id", "text"), 2, batch_bytes=1_000
    )
    routed = dataclasses.replace(
        routed, batches=Buckets(routed.batches.count, fan_out=4)
    )
    result = routed.ask([table], lambda texts, _: [hash_words(Words.of(texts))]).map(
        sum_word_values, "doc_id long, total long"
    )
    assert_rows(
        result,
        [
            (doc_id, sum(values.get(word, 0) for word in words_in(text)))
            for doc_id, text in rows
        ],
    )


def test_duplicate_rows_are_distributed_across_batches(spark):
    routed = RoutedTexts.of(
        spark.range(2_000).select(F.lit("the same").alias("text")), 1, batch_bytes=900
    )
    sizes = [row["count"] for row in routed.rows.groupBy("bucket").count().collect()]
    assert len(sizes) == 20 and max(sizes) < 150


def test_arrays_are_distributed_only_within_size_limit(spark, tmp_path):
    folder = stored(tmp_path, {"one": 1}).folder
    size = sum(file.stat().st_size for file in tmp_path.iterdir())
    assert shared_files.distribute_if_small(spark, [folder], size)
    assert not shared_files.distribute_if_small(
        spark, [f"viewfs://remote/local{tmp_path}"], size - 1
    )
    assert not any(tmp_path.name in name for name in spark.sparkContext.listFiles)
