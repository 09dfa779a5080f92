"""Hash-partition large numbers of small records, packing thousands into each shuffled row.

One Spark row per n-gram or fingerprint would make the shuffle ten times the size of the
corpus. Tasks therefore write each bucket's records as one compressed columnar block.
"""

from __future__ import annotations

import itertools
import math
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radlake.llm import arrays
from radlake.llm.words import utf8_bytes

# Columns of equal length: 64-bit integers in NumPy, or byte strings in Arrow.
Records = Sequence[np.ndarray | pa.Array]

BLOCK_SCHEMA = "bucket int, block binary"

# Use one task per bucket, capped at the number of tasks that a Spark stage handles well.
_MAX_TASKS = 200_000

# Records are buffered up to roughly this size before being flushed to the shuffle.
_MAX_BATCH_BYTES = 16 << 20

# Per column: type code, delta-encoding flag, bytes per value, and base value.
_COLUMN_HEADER = struct.Struct("<c?BQ")
_BLOCK_HEADER = struct.Struct("<IB")


@dataclass(frozen=True)
class Buckets:
    """A partitioning of the 64-bit hash space into ``count`` equal ranges.

    A batch is split into at most ``fan_out`` blocks. With more buckets than that, records are
    routed through a multi-stage shuffle, so blocks stay large regardless of corpus size.
    """

    count: int
    fan_out: int = 512

    @classmethod
    def holding(cls, total_size: int, bucket_size: int) -> Buckets:
        """Create enough buckets for ``total_size`` units, with about ``bucket_size`` per bucket."""
        return cls(max(8, math.ceil(total_size / bucket_size)))

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the bucket id of each hash: the high 64 bits of the 128-bit product of hash and count."""
        shift = np.uint64(32)
        count = np.uint64(self.count)
        carry = (hashes & np.uint64(0xFFFFFFFF)) * count >> shift
        return (((hashes >> shift) * count + carry) >> shift).view(np.int64)

    def deal(self, hashes: np.ndarray, records: Records) -> pa.RecordBatch:
        """Partition records by hash into ``BLOCK_SCHEMA`` rows."""
        return self.send(self.of(hashes), records)

    def send(self, bucket_ids: np.ndarray, records: Records) -> pa.RecordBatch:
        """Partition records by bucket id into ``BLOCK_SCHEMA`` rows, preserving order within each bucket."""
        return _encode_blocks([bucket_ids, *records], self._widths()[0])

    def apply(
        self,
        blocks_df: DataFrame,
        func: Callable[[int, Records], pa.RecordBatch],
        schema: str,
        default_records: Records | None = None,
    ) -> DataFrame:
        """Call ``func(bucket, records)`` once for each non-empty bucket.

        If ``default_records`` is given, also call ``func`` with those records for each empty bucket.
        """
        blocks_df = self._forwarded(blocks_df)
        if default_records is not None:
            blocks_df = blocks_df.union(
                blocks_df.sparkSession.range(self.count).selectExpr("int(id)", "NULL")
            )

        def process_bucket(blocks):
            return pa.table(
                func(
                    blocks["bucket"][0].as_py(),
                    _decode_blocks(blocks)[1:] or default_records,
                )
            )

        partitioned_df = blocks_df.repartitionById(
            min(self.count, _MAX_TASKS), F.col("bucket")
        )
        return partitioned_df.groupBy("bucket").applyInArrow(process_bucket, schema)

    def apply_beside(
        self,
        df: DataFrame,
        blocks_df: DataFrame,
        func: Callable[[pa.Table, Records], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Cogroup ``df`` and ``blocks_df`` by ``bucket`` and call ``func(rows, records)`` once per bucket.

        Every bucket that has records must also appear in ``df``.
        """

        def process_bucket(rows, blocks):
            return pa.table(func(rows, _decode_blocks(blocks)[1:]))

        num_tasks = min(self.count, _MAX_TASKS)
        left, right = (
            side.repartition(num_tasks, "bucket").groupBy("bucket")
            for side in (df, self._forwarded(blocks_df))
        )
        return left.cogroup(right).applyInArrow(process_bucket, schema)

    def _forwarded(self, blocks_df: DataFrame) -> DataFrame:
        """Apply all shuffle stages but the last, so that each block holds the records of a single bucket."""
        widths = self._widths()
        for width, next_width in zip(widths, widths[1:]):
            # Salt by source partition id so that a retried task writes to the same shuffle partitions.
            salted_df = blocks_df.withColumn(
                "lane", F.spark_partition_id() % width
            ).repartition("bucket", "lane")
            blocks_df = (
                salted_df.drop("lane")
                .sortWithinPartitions("bucket")
                .mapInArrow(_make_block_splitter(next_width), BLOCK_SCHEMA)
            )
        return blocks_df

    def _widths(self) -> list[int]:
        """Return the number of buckets per block at each shuffle stage; the last is always 1."""
        widths = [1]
        while widths[0] * self.fan_out < self.count:
            widths.insert(0, widths[0] * self.fan_out)
        return widths


def take(records: Records, indices: np.ndarray) -> list:
    """Select the records at the given row indices."""
    return [column.take(indices) for column in records]


def group_indices(labels: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Group row indices by label, preserving row order. Labels must be small non-negative integers."""
    order = np.argsort(
        labels.astype(np.min_scalar_type(labels.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(arrays.run_start_mask(labels[order]))
    return list(zip(labels[order[starts]].tolist(), np.split(order, starts[1:])))


def coalesce_batches(batches: Iterable[Records]) -> Iterator[Records]:
    """Concatenate whole batches up to ``_MAX_BATCH_BYTES``; an oversized batch is yielded immediately."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        batch_bytes = sum(column.nbytes for column in batch)
        if batch_bytes > _MAX_BATCH_BYTES:
            yield batch
            continue
        if buffered_bytes + batch_bytes > _MAX_BATCH_BYTES:
            merged = _concat_records(buffer)
            buffer = []
            buffered_bytes = 0
            yield merged
        buffer.append(batch)
        buffered_bytes += batch_bytes
    if buffer:
        yield _concat_records(buffer)


def _make_block_splitter(
    width: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a function that splits sorted blocks into blocks spanning ``width`` buckets each.

    Blocks are streamed a few at a time, because a partition holds everything its upstream tasks sent to it.
    """

    def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor()
        rows = (
            row
            for batch in batches
            for row in zip(batch["bucket"].to_pylist(), batch["block"])
        )
        for _, group in itertools.groupby(rows, lambda row: row[0]):
            for records in coalesce_batches(
                _unpack(block.as_py(), decompressor) for _, block in group
            ):
                yield _encode_blocks(records, width)

    return split_blocks


def _encode_blocks(records: Records, width: int) -> pa.RecordBatch:
    groups = group_indices(records[0] // width)
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = [_pack(take(records, indices), compressor) for _, indices in groups]
    labels = [label for label, _ in groups]
    return pa.record_batch(
        {"bucket": pa.array(labels, pa.int32()), "block": pa.array(blocks, pa.binary())}
    )


def _decode_blocks(blocks: pa.Table) -> list:
    decompressor = zstandard.ZstdDecompressor()
    return _concat_records(
        _unpack(block.as_py(), decompressor) for block in blocks["block"].drop_null()
    )


def _concat_records(batches: Iterable[Records]) -> list:
    return [
        np.concatenate(c) if isinstance(c[0], np.ndarray) else pa.concat_arrays(c)
        for c in zip(*batches)
    ]


def _pack(records: Records, compressor: zstandard.ZstdCompressor) -> bytes:
    """Serialize records into a block, delta-encoding sorted columns and compressing each byte plane separately."""
    header, planes = [_BLOCK_HEADER.pack(len(records[0]), len(records))], []
    for column in records:
        type_code, data_buffers = b"s", []
        if isinstance(column, np.ndarray):
            type_code = column.dtype.kind.encode()
        else:
            data, offsets = utf8_bytes(column)
            column, data_buffers = offsets[1:], [data]
        is_sorted = bool((column[1:] >= column[:-1]).all())
        base = column.min(keepdims=True)
        deltas = (
            column - (np.concatenate([base, column[:-1]]) if is_sorted else base)
        ).view(np.uint64)
        byte_width = (int(deltas.max()).bit_length() + 7) // 8
        header.append(
            _COLUMN_HEADER.pack(
                type_code, is_sorted, byte_width, int(base.view(np.uint64)[0])
            )
        )
        planes += [
            *(
                deltas.view(np.uint8)[byte_index::8].copy()
                for byte_index in range(byte_width)
            ),
            *data_buffers,
        ]
    stream = compressor.compressobj()
    body = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*header, *body, stream.flush()])


def _unpack(block: bytes, decompressor: zstandard.ZstdDecompressor) -> list:
    num_rows, num_columns = _BLOCK_HEADER.unpack_from(block)
    body_offset = _BLOCK_HEADER.size + num_columns * _COLUMN_HEADER.size
    planes = np.frombuffer(
        decompressor.decompressobj().decompress(block[body_offset:]), np.uint8
    )
    records = []
    for type_code, is_sorted, byte_width, base in _COLUMN_HEADER.iter_unpack(
        block[_BLOCK_HEADER.size : body_offset]
    ):
        values = np.zeros(num_rows, np.uint64)
        for byte_index in range(byte_width):
            values.view(np.uint8)[byte_index::8], planes = (
                planes[:num_rows],
                planes[num_rows:],
            )
        values = (
            np.cumsum(values) if is_sorted and byte_width else values
        ) + np.uint64(base)
        if type_code == b"s":
            data = planes[: values[-1]]
            planes = planes[values[-1] :]
            buffers = [None, pa.py_buffer(np.insert(values, 0, 0)), pa.py_buffer(data)]
            records.append(pa.Array.from_buffers(pa.large_binary(), num_rows, buffers))
        else:
            records.append(values.view(f"{type_code.decode()}8"))
    return records
