"""Queries that run each streaming job until it has processed the entire raw table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from radlake.fields import SERIES_KEY
from radlake.operators.series import LAST_INGESTED
from radlake.session import apply_defaults
from radlake.sources.dataset import get_table_path
from radlake.sources.tables import Workspace
from radlake.streaming.alerts import start_dose_alerts
from radlake.streaming.monitor import start_ingest_monitor
from radlake.streaming.runner import StreamSettings
from radlake.streaming.series import start_series_upsert


def _run_stream_to_completion(
    start_stream: Callable[..., StreamingQuery],
    spark: SparkSession,
    data_dir: str,
    **options: str,
) -> DataFrame:
    workspace = Workspace.create(apply_defaults(spark))
    target = workspace.table("result")
    raw_path = get_table_path(data_dir, "raw_instances")
    start_stream(
        spark, raw_path, StreamSettings(workspace.checkpoint), target=target, **options
    ).awaitTermination()
    return spark.table(target)


def stream_series_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming upsert and return the resulting series table."""
    rules_path = get_table_path(data_dir, "series_type_rules")
    return _run_stream_to_completion(
        start_series_upsert, spark, data_dir, rules=rules_path
    ).select(
        *SERIES_KEY,
        "modality",
        "manufacturer",
        "protocol_name",
        "study_date",
        "slice_thickness",
        "image_type",
        "instance_count",
        LAST_INGESTED,
        "series_type",
    )


def stream_ingest_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingestion volume and delay per day and modality."""
    return _run_stream_to_completion(start_ingest_monitor, spark, data_dir)


def stream_dose_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per CT series and region with an image above the dose reference level."""
    return _run_stream_to_completion(start_dose_alerts, spark, data_dir)
