"""Streaming upserts of incoming instances into the classified series table."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from radlake.plans import defaults
from radlake.plans.live_series import LiveSeriesTable
from radlake.sources import files
from radlake.sources.tables import Source
from radlake.streaming.runner import StreamSettings, stream_raw

_STREAM_PREFIX = "stream-"


def start_series_upsert(
    spark: SparkSession,
    raw: str,
    settings: StreamSettings,
    rules: Source = defaults.RULES_TABLE,
    target: str = defaults.LIVE_SERIES_TABLE,
) -> StreamingQuery:
    """Merge each micro-batch of raw rows into the affected series.

    The target table holds the state, so late data is never dropped and no watermark is
    needed. Each batch is committed with the checkpoint's query ID and its batch ID, so
    replays are idempotent. A table written from a different checkpoint is rejected, because
    that checkpoint's batch IDs refer to different rows.
    """
    series_table = LiveSeriesTable(spark, target, rules)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        source_id = (
            _STREAM_PREFIX
            + json.loads(files.read_text(spark, f"{settings.checkpoint}/metadata"))[
                "id"
            ]
        )
        offsets = {
            name: offset
            for name, offset in series_table.table.progress.items()
            if name.startswith(_STREAM_PREFIX)
        }
        if offsets.keys() - {source_id}:
            raise RuntimeError(
                f"{target} was fed from another checkpoint than {settings.checkpoint}"
            )
        if offsets.get(source_id, batch_id) > batch_id:
            raise RuntimeError(
                f"{target} is ahead of the checkpoint {settings.checkpoint}"
            )
        series_table.add_instances(batch_df, source_id, batch_id)

    return (
        settings.writer(stream_raw(spark, raw, settings))
        .foreachBatch(upsert_batch)
        .start()
    )
