"""Daily ingestion volume and delay metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from radlake.fields import INGESTION_TIMESTAMP_COL, get_fields
from radlake.functions.periods import utc_date
from radlake.operators.extract import with_fields
from radlake.plans import defaults
from radlake.session import overridden
from radlake.sources.upserts import UpsertTable
from radlake.streaming.runner import StreamSettings, stream_raw

# Each task emits one partial aggregate per day and modality, so a few state stores suffice at any volume.
STATE_PARTITIONS = 8

_KEY = ("ingestion_day", "modality")


def aggregate_daily_arrivals(raw: DataFrame) -> DataFrame:
    """Aggregate row counts and delay in days since the study date, by UTC ingestion day and modality."""
    delay_days = F.datediff("ingestion_day", "study_date")
    return (
        with_fields(raw, get_fields("modality", "study_date"))
        .withColumn("ingestion_day", utc_date(INGESTION_TIMESTAMP_COL))
        .groupBy(*_KEY)
        .agg(
            F.count("*").alias("instance_count"),
            F.count_if(F.isnull("study_date")).alias("undated_count"),
            F.max(delay_days).alias("max_delay_days"),
            F.avg(delay_days).alias("mean_delay_days"),
        )
    )


def start_ingest_monitor(
    spark: SparkSession,
    raw: str,
    settings: StreamSettings,
    target: str = defaults.DAILY_INGEST_TABLE,
) -> StreamingQuery:
    """Start a stream that upserts the output of ``aggregate_daily_arrivals`` into ``target``.

    The state is one row per day and modality, so no watermark is needed. Each micro-batch
    upserts running totals rather than increments, which makes replays idempotent.
    """
    table = UpsertTable(spark, target, _KEY)
    writer = settings.writer(
        aggregate_daily_arrivals(stream_raw(spark, raw, settings))
    ).outputMode("update")
    with overridden(spark, "spark.sql.shuffle.partitions", str(STATE_PARTITIONS)):
        return writer.foreachBatch(
            lambda batch_df, batch_id: table.upsert(batch_df, "stream", batch_id)
        ).start()
