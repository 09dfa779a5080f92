"""Streaming ingestion of landed files into the raw table."""

from __future__ import annotations

import time
from collections import Counter

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from radlake.operators import intake
from radlake.plans import defaults
from radlake.sources import files
from radlake.sources.landing import reject_unreadable_files, stream_landing
from radlake.sources.tables import get_table_folder
from radlake.streaming.runner import StreamSettings

LINE_METRICS = "landed_lines"

_POLL_SECONDS = 0.5
_LISTING_SECONDS = 300


def start_raw_ingest(
    spark: SparkSession,
    landing_path: str,
    settings: StreamSettings,
    target: str = defaults.STREAMED_RAW_TABLE,
    payload_format: str = "string",
) -> StreamingQuery:
    """Append the lines of new ``*.jsonl`` files exactly once, with their ``source_file``.

    The checkpoint tracks input files and the sink's metadata log tracks output files,
    so a batch replayed after a restart replaces its first attempt. Dropped lines
    are counted in every progress update, under ``LINE_METRICS``.
    """
    lines_df = stream_landing(spark, landing_path, settings.files_per_batch)
    validated_df = intake.validate_lines(lines_df, payload_format).observe(
        LINE_METRICS, *intake.build_line_count_aggs()
    )
    raw_df = intake.to_raw_rows(validated_df, F.current_timestamp(), "source_file")
    folder = get_table_folder(spark, target)
    files.create_folder(spark, folder)
    return settings.writer(raw_df).toTable(target, format="parquet", path=folder)


def await_ingest(
    spark: SparkSession, query: StreamingQuery, landing_path: str
) -> Counter[str]:
    """Wait for a newly started query to terminate and return its line counts by validation outcome.

    Spark retains only recent progress updates, so metrics are accumulated while polling, once per
    batch. Stops the query and raises an error if files land that Spark would skip.
    """
    counts: Counter[str] = Counter()
    last_batch_id = None
    terminated = False
    next_listing_time = time.monotonic() + _LISTING_SECONDS
    try:
        while not terminated:
            terminated = query.awaitTermination(_POLL_SECONDS)
            for progress in query.recentProgress:
                if LINE_METRICS in progress.observedMetrics and (
                    last_batch_id is None or progress.batchId > last_batch_id
                ):
                    if (
                        last_batch_id is not None
                        and progress.batchId > last_batch_id + 1
                    ):
                        raise RuntimeError(
                            f"Spark dropped the report of batch {last_batch_id + 1} before it was read"
                        )
                    counts.update(progress.observedMetrics[LINE_METRICS].asDict())
                    last_batch_id = progress.batchId
            if terminated or time.monotonic() > next_listing_time:
                reject_unreadable_files(spark, landing_path)
                next_listing_time = time.monotonic() + _LISTING_SECONDS
    finally:
        query.stop()
    return counts
