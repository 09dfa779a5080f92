"""Data quality checks and profiling for the raw layer."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from radlake.operators import profiling, quality
from radlake.plans.series_table import record_expectations
from radlake.sources.dataset import load, raw_instances
from radlake.sources.scratch import materialize
from radlake.sources.tables import Workspace

log = logging.getLogger(__name__)


def series_constant_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series with an inconsistent modality, manufacturer or slice thickness."""
    return quality.find_inconsistent_series(raw_instances(spark, data_dir))


def series_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series that fail each warn-only expectation."""
    target = Workspace.create(spark).table("series_expectations")
    return record_expectations(spark, raw_instances(spark, data_dir), target)


def uid_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between the ID columns and the IDs in the payloads."""
    return quality.count_id_mismatches(raw_instances(spark, data_dir))


def tag_type_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of each tag that cannot be parsed as their declared type."""
    return quality.validate_tag_types(raw_instances(spark, data_dir))


def scout_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize slice thickness by manufacturer, modality and image class, with no exclusions."""
    return quality.measure_scout_contamination(raw_instances(spark, data_dir))


def payload_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile string columns for DICOM JSON, and log an error for each table that has none."""
    tables = {
        name: load(spark, data_dir, name) for name in ("raw_instances", "landing_lines")
    }
    profile_df = materialize(profiling.profile_payload_columns(tables), "profile")
    for name, table in tables.items():
        try:
            log.info(
                "%s: payload in %s",
                name,
                profiling.choose_payload_column(profile_df, name, table),
            )
        except ValueError as exc:
            log.error("%s", exc)
    return profile_df


def payload_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distinct encodings of each top-level payload key."""
    return profiling.schema_report(raw_instances(spark, data_dir))


def tag_richness_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize tag counts per instance in a sample of 200 payloads."""
    return profiling.summarize_sampled_tag_counts(
        raw_instances(spark, data_dir), sample_size=200
    )


def approx_volume_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate study, series and instance counts per scanner and year."""
    return profiling.estimate_volume(raw_instances(spark, data_dir))


def approx_tag_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values of each tag."""
    return profiling.estimate_tag_cardinality(raw_instances(spark, data_dir))
