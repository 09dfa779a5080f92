"""Shared source, trigger and checkpoint setup for the streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from radlake.operators.extract import normalize_raw_schema
from radlake.sources import files
from radlake.sources.tables import read_table


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        checkpoint: The checkpoint location on shared storage. A query restarted
            with the same location resumes where it stopped.
        interval: The processing-time trigger interval, such as ``"1 minute"``. By
            default the query processes all available data and then stops.
        files_per_batch: The maximum number of files per micro-batch.
    """

    checkpoint: str
    interval: str | None = None
    files_per_batch: int | None = None

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer for ``df`` with this checkpoint location and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return df.writeStream.option("checkpointLocation", self.checkpoint).trigger(
            **trigger
        )


def stream_raw(spark: SparkSession, raw: str, settings: StreamSettings) -> DataFrame:
    """Stream an append-only raw table, given by name or path, using the table's own schema."""
    static_df = read_table(spark, raw)
    reader = spark.readStream
    if settings.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", settings.files_per_batch)
    if "/" not in raw:
        return normalize_raw_schema(reader.table(raw))
    if files.is_file(spark, raw):
        # The file source requires a folder or a glob, so pass a single file as a glob matching only its name.
        folder, _, name = raw.rpartition("/")
        raw = f"{folder}/{{{name}}}"
    return normalize_raw_schema(reader.schema(static_df.schema).parquet(raw))
