"""Tests for helpers shared by multiple operators."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from radlake.llm import arrays, components, corpus, shared_files, suffixes, varints
from radlake.llm.buckets import BLOCK_SCHEMA, Buckets
from radlake.llm.words import Words, text_batches
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, words_in
from tests.support import assert_rows

hypothesis_settings = settings(deadline=None, derandomize=True, database=None)


def common_prefix_length(left, right):
    return len(os.path.commonprefix([left, right]))


@hypothesis_settings
@given(
    st.lists(
        st.integers(0, 20)
        | st.integers(2**64 - 20, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_sort_is_stable_even_when_keys_differ_only_in_low_bits(keys):
    sorted_keys, order = arrays.sort_with_order(np.array(keys, np.uint64))
    assert sorted_keys.tolist() == sorted(keys)
    assert order.tolist() == sorted(range(len(keys)), key=keys.__getitem__)


@pytest.mark.parametrize("count", [0, 127, 128, 2**15, 2**31, 2**60])
def test_downcast_counts_preserve_values_and_sum_without_overflow(count):
    downcast_counts = arrays.narrowed(np.full(4, count))
    assert arrays.run_sums(downcast_counts, np.array([0, 1])).tolist() == [
        count,
        3 * count,
    ]


def test_splits_words_on_ascii_whitespace_only():
    [(_, texts)] = text_batches(pa.array(EDGE_CASE_TEXTS))
    words = Words.of(texts)
    assert words.vocabulary.take(words.ids).to_pylist() == [
        w for text in EDGE_CASE_TEXTS for w in words_in(text)
    ]
    assert words.counts.tolist() == [len(words_in(text)) for text in EDGE_CASE_TEXTS]


@hypothesis_settings
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_matches_naive_sort(symbols):
    symbols = [*symbols, 9]
    order, lcp = suffixes.suffix_array(np.array(symbols))
    assert order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    assert lcp.tolist() == [
        0,
        *(
            common_prefix_length(symbols[a:], symbols[b:])
            for a, b in zip(order, order[1:])
        ),
    ]


@hypothesis_settings
@given(
    st.lists(st.sampled_from([0, 0, 0, 255]), min_size=25, max_size=90),
    st.integers(1, 25),
)
def test_longest_previous_factors_match_brute_force(data, depth):
    order, lcp = suffixes.sort_suffixes(
        np.array(data, np.uint8), np.arange(len(data) - depth + 1), depth
    )
    expected = [
        max(
            (common_prefix_length(data[p : p + depth], data[q:]) for q in range(p)),
            default=0,
        )
        for p in order
    ]
    assert suffixes.longest_previous_factors(order, lcp).tolist() == expected


@hypothesis_settings
@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([255, 256, 65_535, 65_536, 2**24 - 1, 2**24])
    )
)
def test_varints_round_trip(values):
    assert (
        varints.decode(
            *varints.encode(np.array(values, np.uint32)), len(values)
        ).tolist()
        == values
    )


def test_varints_store_control_and_data_bytes_separately():
    control, data = varints.encode(
        np.array([1, 0x0302, 0x060504, 0x0A090807], np.uint32)
    )
    assert (control.tolist(), data.tolist()) == ([0b11_10_01_00], list(range(1, 11)))


@pytest.mark.parametrize("fan_out", [512, 3])
def test_single_and_multi_stage_shuffles_route_each_record_to_its_bucket_once(
    spark, fan_out
):
    buckets = Buckets(20, fan_out)

    def partition_batches(batches):
        for ids in (batch["id"].to_numpy() for batch in batches):
            yield buckets.deal(
                arrays.mix(ids),
                [arrays.mix(ids), ids << 54, pa.array([b"x" * (i % 3) for i in ids])],
            )

    def process_bucket(bucket, records):
        assert (buckets.of(records[0]) == bucket).all()
        ids = records[1] >> 54
        content = records[2].cast(pa.binary())
        return pa.record_batch(
            {"id": ids, "content": content, "peers": [len(ids)] * len(ids)}
        )

    blocks_df = corpus.map_batches(
        spark.range(-500, 500, numPartitions=2), partition_batches, BLOCK_SCHEMA
    )
    bucket_ids = buckets.of(arrays.mix(np.arange(-500, 500))).tolist()
    expected = [
        (i, b"x" * (i % 3), Counter(bucket_ids)[bucket_id])
        for i, bucket_id in enumerate(bucket_ids, -500)
    ]
    assert_rows(
        buckets.apply(blocks_df, process_bucket, "id long, content binary, peers long"),
        expected,
    )


def test_large_task_output_is_forwarded_in_chunks(spark):
    buckets = Buckets(4, fan_out=2)
    num_records = 12_000_000

    def generate_blocks(_):
        for hashes in map(arrays.mix, np.split(np.arange(num_records), 60)):
            yield buckets.deal(hashes, [hashes])

    blocks_df = corpus.map_batches(
        spark.range(1, numPartitions=1), generate_blocks, BLOCK_SCHEMA
    )
    max_bytes, total_bytes = (
        buckets._forwarded(blocks_df)
        .selectExpr("max(length(block))", "sum(length(block))")
        .first()
    )
    assert total_bytes > 7 * num_records and max_bytes < total_bytes / 12
    counts_df = buckets.apply(
        blocks_df,
        lambda _, records: pa.record_batch({"n": [len(records[0])]}),
        "n long",
    )
    assert_rows(counts_df.selectExpr("count(*)", "sum(n)"), [(4, num_records)])


def test_connected_components_handle_long_chains_and_high_degree_nodes(spark):
    chain = np.random.default_rng(0).permutation(40).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((999, neighbour) for neighbour in range(100, 400)),
    ]
    edges_df = spark.createDataFrame(
        pa.table({"node": list(map(max, edges)), "parent": list(map(min, edges))})
    )
    expected = [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in [*range(101, 400), 999]),
    ]
    assert_rows(components.connected_components(edges_df), expected)


def test_deduplicate_by_id_breaks_ties_by_text(spark):
    docs_df = documents(
        spark,
        [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "x"), (None, "x")],
    )
    deduplicated_df = corpus.deduplicate_by_id(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df,
        [(1, "b"), (2, None), (None, "x"), (None, "x")],
        "doc_id",
        "text",
    )


def test_shared_file_write_is_atomic_and_idempotent(tmp_path):
    def fail_after_first_chunk():
        yield b"half"
        raise InterruptedError

    uri = f"file:{tmp_path}/part"
    with pytest.raises(InterruptedError):
        shared_files.write(uri, fail_after_first_chunk())
    assert list(tmp_path.glob("[!.]*")) == []
    for _ in range(2):
        shared_files.write(uri, [b"ab", b"c"])
    assert shared_files.memory_map(uri).to_pybytes() == b"abc"
