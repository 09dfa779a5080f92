"""End-to-end pipeline from landed files to the raw table, series table, keyword lookup and tag view."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radlake.fields import STUDY_UID_COL
from radlake.plans.raw_layer import load_raw_table
from radlake.plans.series_table import build_series_table
from radlake.plans.tag_view import load_keyword_lookup, publish_tag_view
from radlake.sources import files
from radlake.sources.tables import (
    Source,
    get_current_version,
    ensure_schema,
    read_table,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LakehouseConfig:
    """Input and output configuration for a full pipeline run.

    Attributes:
        landing_path: The directory containing the ``*.jsonl`` files.
        rules: The series classification rules.
        attributes: The published attribute list, as a ``.json`` file or a table.
        schema: The schema for all outputs; created if missing.
        location: Where to create the schema; defaults to the warehouse directory.
        payload_format: ``string`` or ``variant``.
    """

    landing_path: str
    rules: Source
    attributes: Source
    schema: str = "imaging"
    location: str | None = None
    payload_format: str = "string"
    raw_table: str = "instances"
    series_table: str = "series"
    keyword_table: str = "tag_keywords"
    tag_view: str = "series_tags"

    def output(self, name: str) -> str:
        """Return the schema-qualified name of an output."""
        return f"{self.schema}.{name}"


def run_lakehouse(
    spark: SparkSession, config: LakehouseConfig, run_id: str | None = None
) -> dict[str, int]:
    """Run all stages, verify their outputs and return each output's row count.

    Every stage fully overwrites its output, so an interrupted run is safe to restart.
    Restarting with the same ``run_id`` also skips the stages that already completed.
    """
    if run_id is not None and not re.fullmatch(r"[\w-]+", run_id):
        raise ValueError(
            f"A run id may hold letters, digits, '_' and '-'; got {run_id!r}"
        )
    ensure_schema(spark, config.schema, config.location)
    raw_table, series_table, keyword_table, tag_view = map(
        config.output,
        (config.raw_table, config.series_table, config.keyword_table, config.tag_view),
    )
    stages: dict[str, Callable[[], object]] = {
        raw_table: lambda: load_raw_table(
            spark, config.landing_path, raw_table, config.payload_format
        ),
        series_table: lambda: build_series_table(
            spark, raw_table, rules=config.rules, target=series_table
        ),
        keyword_table: lambda: load_keyword_lookup(
            spark, config.attributes, keyword_table
        ),
    }
    resuming = run_id is not None
    for table, build in stages.items():
        # The marker is stored in the version directory, so replacing the table invalidates it.
        marker = f"_built_in_{run_id}"
        version_dir = get_current_version(spark, table)
        resuming = (
            resuming
            and version_dir is not None
            and files.exists(spark, f"{version_dir}/{marker}")
        )
        if resuming:
            log.info("%s was already built in run %s", table, run_id)
            continue
        build()
        if run_id is not None:
            files.create_marker(spark, f"{get_current_version(spark, table)}/{marker}")
    publish_tag_view(spark, raw_table, keyword_table, tag_view)

    row_counts = {name: read_table(spark, name).count() for name in (*stages, tag_view)}
    log.info("All outputs exist, with these row counts: %s", row_counts)
    return row_counts


def summarize_series(series: DataFrame) -> DataFrame:
    """Count series, studies and instances per modality and series type."""
    return series.groupBy("modality", "series_type").agg(
        F.count("*").alias("series_count"),
        F.count_distinct(STUDY_UID_COL).alias("study_count"),
        F.sum("instance_count").alias("instance_count"),
    )
