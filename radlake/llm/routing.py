"""Distributed lookups of texts in hash arrays that are too large for one machine.

Lookup requests are shuffled instead of the arrays. Texts are split into evenly sized batches.
Each batch sends each of its distinct hashes once to the task that reads that bucket's file, so
a frequent word costs one request per batch. Responses preserve request order, so they do not
need to include the hashes.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radlake.llm import arrays, corpus
from radlake.llm.buckets import BLOCK_SCHEMA, Buckets, Records, group_indices, take
from radlake.llm.hash_arrays import LookupFn, HashArrays


@dataclass(frozen=True)
class RoutedTexts:
    """Materialised rows partitioned into ``batches``, with their lookup results (``answers``) from the ``asked`` tables.

    Every result is padded to ``width`` counts, the width of the widest table.
    """

    rows: DataFrame
    batches: Buckets
    width: int
    answers: DataFrame
    asked: tuple[HashArrays, ...] = ()

    @classmethod
    def of(cls, df: DataFrame, width: int, batch_bytes: int) -> RoutedTexts:
        """Hash-partition rows with a ``text`` column by row id, so duplicate texts do not skew one batch."""
        indexed = corpus.store(
            df.withColumn("row", F.monotonically_increasing_id()), "texts"
        )
        batches = Buckets.holding(corpus.total_text_bytes(indexed), batch_bytes)
        bucketed = indexed.withColumn(
            "bucket", F.pmod(F.xxhash64("row"), F.lit(batches.count)).cast("int")
        )
        return cls(
            bucketed,
            batches,
            width,
            df.sparkSession.createDataFrame([], BLOCK_SCHEMA).limit(0),
        )

    def ask(
        self,
        tables: Sequence[HashArrays],
        get_keys: Callable[[pa.Array, LookupFn], Sequence[np.ndarray]],
    ) -> RoutedTexts:
        """Look up the hashes from ``get_keys(texts, lookup)`` in each of ``tables``, which must share their buckets.

        Later ``lookup`` calls resolve exactly these hashes, so ``get_keys`` must be deterministic.
        """
        buckets = tables[0].buckets
        batches = self.batches
        width = self.width
        table_offset = len(self.asked)

        def build_requests(
            rows: pa.Table, texts: pa.Array, lookup: LookupFn
        ) -> pa.RecordBatch:
            sorted_hashes = map(np.sort, get_keys(texts, lookup))
            distinct_hashes = [
                hashes[arrays.run_start_mask(hashes)] for hashes in sorted_hashes
            ]
            batch_id = rows["bucket"][0].as_py()
            blocks = (
                buckets.deal(
                    hashes,
                    [
                        hashes,
                        np.full(len(hashes), table_index),
                        np.full(len(hashes), batch_id),
                    ],
                )
                for table_index, hashes in enumerate(distinct_hashes)
            )
            return pa.concat_batches(list(blocks))

        def resolve_requests(bucket: int, records: Records) -> pa.RecordBatch:
            blocks = []
            for table_index, indices in group_indices(records[1]):
                hashes, _, batch_ids = take(records, indices)
                counts = list(tables[table_index].rows_in(bucket, hashes).T)
                padding = [np.zeros(len(hashes), np.int64)] * (width - len(counts))
                source_keys = np.full(
                    len(hashes), (table_offset + table_index) << 32 | bucket
                )
                blocks.append(batches.send(batch_ids, [source_keys, *counts, *padding]))
            return pa.concat_batches(blocks)

        responses = corpus.store(
            buckets.apply(
                self.map(build_requests, BLOCK_SCHEMA), resolve_requests, BLOCK_SCHEMA
            ),
            "answers",
            large_rows=True,
        )
        return dataclasses.replace(
            self, answers=self.answers.union(responses), asked=(*self.asked, *tables)
        )

    def map(
        self,
        func: Callable[[pa.Table, pa.Array, LookupFn], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply ``func(rows, texts, lookup)`` to each batch, treating null texts as empty strings."""
        queried_tables = self.asked

        def process_batch(rows: pa.Table, responses: Records) -> pa.RecordBatch:
            def lookup(
                table: HashArrays, hashes: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray]:
                source_keys, *counts = responses or np.zeros(
                    (1 + table.width, 0), np.int64
                )
                indices = np.flatnonzero(
                    source_keys >> 32 == queried_tables.index(table)
                )
                # Buckets are hash ranges, so a stable sort by bucket restores the order of the distinct hashes.
                indices = indices[np.argsort(source_keys[indices], kind="stable")]
                return (
                    np.column_stack(take(counts[: table.width], indices)),
                    np.unique(hashes, return_inverse=True)[1],
                )

            rows = rows.sort_by("row")
            return func(rows, rows["text"].combine_chunks().fill_null(""), lookup)

        return self.batches.apply_beside(self.rows, self.answers, process_batch, schema)
