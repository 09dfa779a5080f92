"""Queries on dose values from CT headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from radlake.operators import coverage, dose_levels
from radlake.sources.dataset import archive_series, load


def dose_coverage_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of CT series with a dose value per vendor, with and without scouts."""
    return coverage.parameter_coverage(
        archive_series(spark, data_dir), "CT", "ctdi_vol"
    )


def dose_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chest CT series that exceed the reference level, highest dose first."""
    reference_level = dose_levels.ADULT_REFERENCE_LEVELS["CHEST"]
    return dose_levels.find_doses_above_level(
        archive_series(spark, data_dir), "CHEST", reference_level
    )


def dose_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CT dose percentiles per body region."""
    return dose_levels.compute_dose_percentiles_by_region(
        archive_series(spark, data_dir)
    )


def dose_level_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of adult series above the reference level per scanner."""
    return dose_levels.compute_adult_compliance(archive_series(spark, data_dir))


def pediatric_dose_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scanner's pediatric series with the reference level for their region and age band."""
    reference_levels_df = load(spark, data_dir, "dose_reference_levels")
    return dose_levels.compute_pediatric_compliance(
        archive_series(spark, data_dir), reference_levels_df
    )
