"""Tests that token files match the result of tokenizing each full text directly."""

import itertools
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from radlake.llm import queries, token_files, tokenizing
from radlake.session import overridden
from radlake.sources.dataset import load
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_doc_ids, generate_text
from tests.support import assert_rows, data_dir


def tokenizer_file(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_rows(rows, name=queries.TOKENIZER_FILE, end_id=2):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    ids_per_doc = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    offsets = itertools.accumulate(map(len, ids_per_doc), initial=0)
    return [
        (row[0], offset, len(ids), np.array(ids, "<u4").tobytes())
        for row, offset, ids in zip(rows, offsets, ids_per_doc)
    ]


@pytest.mark.parametrize(
    ("name", "end_id"), [(queries.TOKENIZER_FILE, 2), ("byte_bpe_50k.json", 70_000)]
)
def test_edge_case_rows_round_trip_in_order(spark, tmp_path, name, end_id):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 100) for seed in range(40)),
        generate_text(1, 50_000),
    ]
    rows = [(None, "no id"), (-9, "twice"), (-9, "twice"), *with_doc_ids(texts)]
    token_files.write_tokens(
        documents(spark, rows),
        str(tmp_path),
        tokenizer_file(name),
        end_id,
        frame_bytes=3_000,
    )
    expected = expected_rows(rows, name, end_id)
    assert_rows(token_files.read_tokens(spark, str(tmp_path)), expected)

    ids_by_rank = np.frombuffer((tmp_path / "ranks.bin").read_bytes(), "<u4", offset=4)
    counts = Counter(
        np.frombuffer(b"".join(row[3] for row in expected), "<u4").tolist()
    )
    assert ids_by_rank.tolist() == sorted(
        counts, key=lambda token: (-counts[token], token)
    )
    files = sorted(tmp_path.glob("tokens-*.bin"))
    frames = token_files.decode_frames(
        b"".join(file.read_bytes() for file in files), ids_by_rank
    )
    assert (
        len(files) > 3
        and [tuple(row.values()) for frame in frames for row in frame.to_pylist()]
        == expected
    )


def test_cached_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 500)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    encoder = tokenizing.Encoder(tokenizer.to_str())
    assert encoder.by_word
    fragments = st.sampled_from(
        [*filter(None, EDGE_CASE_TEXTS), *" \n'sSΣ.,1", "<|ENDOFTEXT|>"]
    ) | st.text(max_size=3)

    @settings(deadline=None, derandomize=True, database=None, max_examples=300)
    @given(
        st.lists(st.lists(fragments, max_size=8).map("".join), min_size=1, max_size=3)
    )
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, lengths = encoder.encode(pa.array(texts))
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_matches_tokenizer()


def test_read_raises_on_corrupt_file_or_incomplete_output(spark, tmp_path):
    with pytest.raises(Exception, match="ranks.bin"):
        token_files.read_tokens(spark, str(tmp_path))
    token_files.write_tokens(
        documents(spark, [(1, "some words")]), str(tmp_path), tokenizer_file(), 2
    )
    [file] = tmp_path.glob("tokens-*.bin")
    file.write_bytes(file.read_bytes()[:-1] + b"\xff")
    with pytest.raises(Exception, match="damaged"):
        token_files.read_tokens(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_rows(spark):
    assert queries.build_token_index(documents(spark, [])).collect() == []


def test_query_matches_reference_tokenizer(spark):
    rows = sorted(
        load(spark, data_dir("sf0.001"), "documents").select("doc_id", "text").collect()
    )
    expected = [(*row[:3], zlib.crc32(row[3])) for row in expected_rows(rows)]
    with overridden(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert_rows(queries.token_index(spark, data_dir("sf0.001")), expected)
