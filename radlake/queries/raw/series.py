"""Queries that extract typed instances from raw payloads and build the series table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from radlake.fields import SERIES_KEY
from radlake.functions.payload import Field
from radlake.operators import extract
from radlake.operators.parameters import value_counts
from radlake.operators.series import LAST_INGESTED
from radlake.operators.utilization import compute_durations_from_images
from radlake.operators.vendors import compare_raw_and_curated_thickness
from radlake.operators.volume import compute_site_volumes
from radlake.plans.live_series import LiveSeriesTable
from radlake.plans.series_table import build_series_table
from radlake.sources.dataset import load, raw_instances
from radlake.sources.tables import Workspace

CONTRAST_VOLUME = Field("contrast_bolus_volume", "00181041", "double")


def instance_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 30 core fields from every raw row."""
    return extract.extract_instances(raw_instances(spark, data_dir))


def acquisition_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one acquisition timestamp per raw row from whichever representation is present."""
    return extract.extract_acquisition_timestamps(raw_instances(spark, data_dir))


def study_duration_from_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CT study durations from first to last image, since series-level times understate them."""
    return compute_durations_from_images(raw_instances(spark, data_dir), ["CT"])


def site_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count studies, series and instances for 2024 and 2025 per scanner, per site and overall."""
    return compute_site_volumes(
        raw_instances(spark, data_dir), dt.date(2024, 1, 1), dt.date(2025, 12, 31)
    )


def series_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated, classified series table and read it back."""
    return build_series_table(
        spark,
        raw_instances(spark, data_dir),
        rules=load(spark, data_dir, "series_type_rules"),
        target=Workspace.create(spark).table("series"),
    ).table


def curated_vendor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare CT slice thickness per manufacturer between the raw rows and the curated series table."""
    raw_df = raw_instances(spark, data_dir)
    curated_df = series_table_build(spark, data_dir)
    return compare_raw_and_curated_thickness(
        raw_df, curated_df, "CT", {"PHILIPS": 2.0}, others=1.25
    )


def series_table_add_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the contrast volume tag to the series table and return its ten most frequent values."""
    build = build_series_table(
        spark,
        raw_instances(spark, data_dir),
        rules=load(spark, data_dir, "series_type_rules"),
        target=Workspace.create(spark).table("series"),
        extra_fields=[CONTRAST_VOLUME],
    )
    return value_counts(build.table, CONTRAST_VOLUME.name, limit=10)


def series_table_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the extended series table and select its dose, contrast and time columns."""
    target = Workspace.create(spark).table("series_extended")
    raw_df = raw_instances(spark, data_dir)
    return build_series_table(
        spark, raw_df, rules=None, target=target, extended=True
    ).table.select(
        *SERIES_KEY,
        "modality",
        "sop_class_uid",
        "slice_thickness",
        "ctdi_vol",
        "repetition_time",
        "echo_time",
        "exposure_time",
        "xray_tube_current",
        "contrast_bolus_agent",
        "scan_options",
        "study_time",
        "series_time",
        "acquisition_time",
        "instance_count",
    )


def series_table_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the series table from landed files and return each series with its refresh action."""
    target = Workspace.create(spark).table("series")
    series_table = LiveSeriesTable(
        spark, target, load(spark, data_dir, "series_type_rules")
    )
    series_table.seed(raw_instances(spark, data_dir))
    return series_table.refresh(load(spark, data_dir, "landing_lines")).select(
        *SERIES_KEY,
        "modality",
        "protocol_name",
        "slice_thickness",
        "image_type",
        "instance_count",
        LAST_INGESTED,
        "series_type",
        "refresh_action",
    )


def series_table_reclassify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify the stored series table with the revised rules and return the previous and new types."""
    target = Workspace.create(spark).table("series")
    LiveSeriesTable(spark, target, load(spark, data_dir, "series_type_rules")).seed(
        raw_instances(spark, data_dir)
    )
    revised_table = LiveSeriesTable(
        spark, target, load(spark, data_dir, "series_type_rules_revised")
    )
    return revised_table.reclassify().select(
        *SERIES_KEY,
        "modality",
        "protocol_name",
        "slice_thickness",
        "image_type",
        "instance_count",
        "previous_type",
        "series_type",
        "is_changed",
    )
