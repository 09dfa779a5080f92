"""DataFrame helpers shared by the operators: input columns, Arrow UDFs and materialization."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import radlake
from radlake.frames import broadcast_if_small
from radlake.llm.words import text_batches
from radlake.session import overridden
from radlake.sources import scratch

Batches = Iterator[pa.RecordBatch]

_LARGE_ROW_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 32 << 20,
}


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so that other columns cannot collide with an operator's own."""
    df = documents.select("doc_id", "text")
    # A redundant cast would prevent Spark from reusing one shuffle of the texts across two joins.
    if df.dtypes == [("doc_id", "bigint"), ("text", "string")]:
        return df
    return df.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep the row with the greatest text for each ``doc_id``. Rows with a null id are all kept.

    Ids are usually unique, so they are checked first to avoid shuffling the texts in that case.
    """
    with_id = documents.where(F.col("doc_id").isNotNull())
    if with_id.groupBy("doc_id").count().where("count > 1").isEmpty():
        return documents
    row = F.struct("*")
    deduped = with_id.groupBy("doc_id").agg(
        F.max_by(row, F.struct("text", F.to_json(row))).alias("row")
    )
    return store(
        deduped.select("row.*").union(documents.where(F.col("doc_id").isNull())),
        "unique",
    )


def exclude_keys(df: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``df`` on ``key`` against the single column of ``excluded_keys``, preserving the schema.

    The keys are counted first. If they are few enough to broadcast, no text is shuffled.
    """
    key_name = f"key_{uuid.uuid4().hex}"
    keys = broadcast_if_small(store(excluded_keys.toDF(key_name), "unwanted"))
    return df.join(keys, key == keys[key_name], "left_anti")


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total text size in bytes, plus one per row. Operators use this to size their buckets."""
    return (
        documents.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[
            0
        ]
        or 0
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark removes an action's shuffle files as soon as the action completes."""
    return overridden(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def small_parquet_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Parquet is read in batches small enough for multi-megabyte rows."""
    return overridden(spark, "spark.sql.parquet.columnarReaderBatchSize", "4")


def store(df: DataFrame, label: str, large_rows: bool = False) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and read it back, freeing its shuffle files.

    With ``large_rows``, the writer checks its buffers after every row instead of every hundred.
    """
    spark = df.sparkSession
    options = _LARGE_ROW_OPTIONS if large_rows else {}
    path = scratch.new_scratch_path(spark, label)
    with eager_shuffle_cleanup(spark):
        df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package importable on the workers."""
    _add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(func, schema)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], Sequence[np.ndarray | pa.Array]],
    schema: str,
) -> Column:
    """Apply ``func`` to the ``text`` column in batches of bounded size and return a struct column.

    ``func`` returns one array for each field of ``schema``. Null texts are treated as empty strings.
    """
    _add_package_to_worker_path(spark)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def evaluate(texts: pa.Array) -> pa.Array:
        chunks = []
        for _, batch in text_batches(texts):
            columns = [
                pa.array(column, field.type)
                for column, field in zip(func(batch), fields)
            ]
            chunks.append(pa.StructArray.from_arrays(columns, fields=fields))
        return pa.chunked_array(chunks, pa.struct(fields)).combine_chunks()

    return F.arrow_udf(evaluate, return_type)(F.col("text").cast("string"))


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """Append the directory this package was imported from to the Python workers' ``PYTHONPATH``."""
    environment = spark.sparkContext.environment
    root = str(Path(radlake.__file__).resolve().parents[1])
    python_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, root])
