"""Read and write a corpus as compact binary files of token ids.

Ids are replaced by their corpus-wide frequency rank, so the 256 most frequent take one byte,
and are then encoded with ``varints``. All numbers are little-endian. An output folder contains:

``tokens-<start>.bin``
    One frame per file. File names and documents follow ``doc_id`` order, and files can be
    concatenated. A frame consists of a header (``_HEADER``), document ids (int64), token counts
    (int64), id validity flags (one byte each), the control bytes, and the data bytes.
``ranks.bin``
    The magic bytes, then the token id of each rank (uint32). It is written last, so it also serves
    as the success marker.
"""

from __future__ import annotations

import functools
import itertools
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radlake.llm import arrays, corpus, shared_files, varints
from radlake.llm.tokenizing import encoder_for
from radlake.llm.words import document_batches

# Magic, start token offset, document count, control size, data size, CRC-32 of the frame body.
_HEADER = struct.Struct("<4sqqqqI")
_MAGIC = b"TOK1"
_RANKS_FILE = "ranks.bin"

_BLOCK_SCHEMA = (
    "part int, before long, tokens long, doc_ids array<long>, lengths array<long>, ids binary, "
    "seen array<struct<id: long, times: long>>"
)


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    frame_bytes: int = 6 << 20,
) -> None:
    """Tokenize each document in full, append ``end_id``, and write the ids to a new or empty folder.

    ``tokenizer_file`` is a ``tokenizers`` JSON file readable by the driver; it is broadcast to
    the executors. A null text is treated as empty and produces only ``end_id``. Every row is written:
    null ids sort first, and duplicate ids are ordered by text hash. Other columns are ignored,
    and empty input produces a folder with no frames. Each frame holds the token ids for about
    ``frame_bytes`` of text.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_bc = spark.sparkContext.broadcast(file.read())
    folder = shared_files.create_output_folder(spark, folder)

    # The last sort key is a salt that only spreads otherwise identical rows, so their order does not matter.
    keyed = corpus.select_id_and_text(documents).withColumns(
        {"tie": F.xxhash64("text"), "spread": F.spark_partition_id()}
    )
    ordered = keyed.sort("doc_id", "tie", "spread").select(
        "doc_id", "text", F.spark_partition_id().alias("part")
    )
    tokenize = functools.partial(_tokenize, tokenizer_bc, end_id, frame_bytes)
    blocks = corpus.store(
        corpus.map_batches(ordered, tokenize, _BLOCK_SCHEMA), "tokens", large_rows=True
    )

    # Small enough to collect: one row per token id, and one row per partition.
    token_counts = (
        blocks.select(F.inline("seen"))
        .groupBy("id")
        .agg(F.sum("times").alias("times"))
        .toArrow()
    )
    rank_to_id = (
        token_counts.sort_by([("times", "descending"), ("id", "ascending")])["id"]
        .to_numpy()
        .astype("<u4")
    )
    totals = sorted(blocks.groupBy("part").agg(F.sum("tokens")).collect())
    partition_offsets = dict(
        zip(
            (part for part, _ in totals),
            itertools.accumulate((n for _, n in totals), initial=0),
        )
    )

    write = functools.partial(
        _write_frames,
        folder,
        spark.sparkContext.broadcast((rank_to_id, partition_offsets)),
    )
    with corpus.small_parquet_batches(spark):
        corpus.map_batches(blocks.drop("seen"), write, "file string").count()
    shared_files.write(f"{folder}/{_RANKS_FILE}", [_MAGIC, rank_to_id.tobytes()])


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values. An incomplete folder or a corrupt frame
    raises an error.
    """
    read = spark.read.format("binaryFile").load
    rank_to_id = np.frombuffer(
        read(f"{folder}/{_RANKS_FILE}").first().content, "<u4", offset=len(_MAGIC)
    )

    def decode_files(batches: corpus.Batches) -> corpus.Batches:
        for content in (content for batch in batches for content in batch["content"]):
            yield from decode_frames(memoryview(content.as_buffer()), rank_to_id)

    contents = read(folder, pathGlobFilter="tokens-*.bin").select("content")
    return corpus.map_batches(
        contents, decode_files, "doc_id long, start long, n_tokens long, ids binary"
    )


def decode_frames(
    content: bytes | memoryview, rank_to_id: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Decode a token file into one record batch per frame, using the ``read_tokens`` schema."""
    while len(content):
        magic, start, doc_count, control_size, data_size, checksum = (
            _HEADER.unpack_from(content)
        )
        bounds = arrays.lengths_to_offsets(
            np.array([8 * doc_count, 8 * doc_count, doc_count, control_size, data_size])
        )
        body = content[_HEADER.size :][: bounds[-1]]
        content = content[_HEADER.size + bounds[-1] :]
        if magic != _MAGIC or zlib.crc32(body) != checksum:
            raise ValueError(f"The frame at token {start} is damaged")
        doc_ids, lengths, has_id, control, data = np.split(
            np.frombuffer(body, np.uint8), bounds[1:-1]
        )
        offsets = arrays.lengths_to_offsets(lengths.view("<i8"))
        ids = rank_to_id.take(varints.decode(control, data, offsets[-1]))
        buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids)]
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids.view("<i8").copy(), mask=has_id == 0),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.Array.from_buffers(
                    pa.large_binary(), doc_count, buffers
                ).cast(pa.binary()),
            }
        )


def _tokenize(
    tokenizer_bc: Broadcast, end_id: int, frame_bytes: int, batches: corpus.Batches
) -> corpus.Batches:
    """Tokenize a sorted partition into one row per frame, with its documents, token ids and token counts."""
    token_offset = 0
    for rows, texts in document_batches(batches, frame_bytes):
        ids, lengths = encoder_for(tokenizer_bc.value).encode(texts)
        ids = np.insert(ids, np.cumsum(lengths), end_id).astype("<u4", copy=False)
        counts = np.bincount(ids)
        token_counts = pa.StructArray.from_arrays(
            [np.flatnonzero(counts), counts[counts > 0]], ["id", "times"]
        )
        yield pa.record_batch(
            {
                "part": rows["part"][:1],
                "before": [token_offset],
                "tokens": [len(ids)],
                "doc_ids": _to_single_list_array(rows["doc_id"]),
                "lengths": _to_single_list_array(lengths + 1),
                "ids": [_compress_ids(ids)],
                "seen": _to_single_list_array(token_counts),
            }
        )
        token_offset += len(ids)


def _to_single_list_array(values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _compress_ids(ids: np.ndarray) -> bytes:
    """Byte-shuffle and compress token ids for intermediate storage until their ranks are known."""
    return zstandard.compress(ids.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _decompress_ids(content: pa.Buffer) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(content), np.uint8).reshape(4, -1)
    return np.stack(byte_planes, axis=1).view("<u4").ravel()


def _write_frames(
    folder: str, lookups_bc: Broadcast, batches: corpus.Batches
) -> corpus.Batches:
    """Write each ``_tokenize`` row to its own file, using the broadcast ranks and partition offsets."""
    rank_to_id, partition_offsets = lookups_bc.value
    id_to_rank = np.zeros(rank_to_id.max(initial=0) + 1, np.uint32)
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))
    for block in (block for batch in batches for block in batch.to_struct_array()):
        control, data = varints.encode(
            id_to_rank.take(_decompress_ids(block["ids"].as_buffer()))
        )
        doc_ids = block["doc_ids"].values
        start = partition_offsets[block["part"].as_py()] + block["before"].as_py()
        columns = [doc_ids.fill_null(0), block["lengths"].values, doc_ids.is_valid()]
        body = b"".join(
            [
                *(column.to_numpy(zero_copy_only=False) for column in columns),
                control,
                data,
            ]
        )
        header = _HEADER.pack(
            _MAGIC, start, len(doc_ids), len(control), len(data), zlib.crc32(body)
        )
        shared_files.write(path := f"{folder}/tokens-{start:018d}.bin", [header, body])
        yield pa.record_batch({"file": [path]})
