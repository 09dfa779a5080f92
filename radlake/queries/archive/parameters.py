"""Acquisition parameters: thresholds, distributions, vendor-specific limits and coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from radlake.operators import coverage, parameters, vendors
from radlake.operators.parameters import Criterion
from radlake.operators.rules import RuleSet
from radlake.sources.dataset import archive_series, load


def _load_rules(spark: SparkSession, data_dir: str) -> RuleSet:
    return RuleSet(load(spark, data_dir, "series_type_rules"))


def _load_vendor_config(spark: SparkSession, data_dir: str) -> vendors.VendorConfig:
    return vendors.VendorConfig(load(spark, data_dir, "manufacturer_config"))


def threshold_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select thin-slice CT, MR with a long repetition time, and radiographs at 80-120 kVp."""
    criteria = [
        Criterion("CT", "slice_thickness", "<", 0.75),
        Criterion("MR", "repetition_time", ">", 4000),
        Criterion("DX", "kvp", "between", (80, 120)),
    ]
    return parameters.threshold_filter(archive_series(spark, data_dir), criteria)


def thickness_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CT slice thickness percentiles per vendor."""
    return parameters.compute_distribution(
        archive_series(spark, data_dir), "CT", "slice_thickness"
    )


def thickness_by_station_and_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CT slice thickness quartiles per scanner and body region for protocol calibration."""
    return parameters.compute_distribution(
        archive_series(spark, data_dir),
        "CT",
        "slice_thickness",
        by=("station_name", "region"),
        fractions=(0.25, 0.5, 0.75),
    )


def approx_parameter_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of five parameters per modality and scanner model."""
    return parameters.compute_approx_distribution(
        archive_series(spark, data_dir),
        ("slice_thickness", "kvp", "ctdi_vol", "repetition_time", "echo_time"),
        by=("modality", "manufacturer_model_name"),
    )


def parameter_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CT slice thickness and dose percentiles per quarter since 2018."""
    labels = {"slice_thickness": "thickness", "ctdi_vol": "ctdi"}
    series_df = archive_series(spark, data_dir)
    return parameters.compute_trend(
        series_df, "CT", labels, grain="quarter", since=dt.date(2018, 1, 1)
    )


def parameter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CT series whose dose is unusually high for their scanner and body part."""
    return parameters.find_high_outliers(
        archive_series(spark, data_dir), "CT", "ctdi_vol"
    )


def protocol_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series outside the tolerance bands of their protocol."""
    bands_df = load(spark, data_dir, "protocol_bands")
    return parameters.find_protocol_deviations(
        archive_series(spark, data_dir), bands_df
    )


def metric_applicability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each parameter is populated and whether it is applicable there."""
    return parameters.audit_applicability(archive_series(spark, data_dir))


def exclusion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each exclusion method affects series counts and mean slice thickness."""
    return parameters.compute_exclusion_impact(
        archive_series(spark, data_dir), _load_rules(spark, data_dir)
    )


def slice_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count volumetric series with thin, standard and thick slices per vendor group."""
    series_df = archive_series(spark, data_dir)
    return vendors.count_slice_categories(
        series_df, _load_rules(spark, data_dir), _load_vendor_config(spark, data_dir)
    )


def configured_thin_slice_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of volumetric series within the thickness threshold in ``manufacturer_config``."""
    return vendors.compute_configured_threshold_rate(
        archive_series(spark, data_dir),
        _load_rules(spark, data_dir),
        _load_vendor_config(spark, data_dir),
        "slice_thickness",
    )


def vendor_threshold_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag thin-slice CT series: up to 0.80 mm for Philips and 0.425 mm for other vendors."""
    series_df = archive_series(spark, data_dir)
    return vendors.compute_threshold_status(
        series_df, "CT", "slice_thickness", {"PHILIPS": 0.80}, others=0.425
    )


def vendor_threshold_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of CT series within each vendor's slice thickness threshold."""
    thresholds = {"GE": 0.625, "SIEMENS": 0.5, "PHILIPS": 0.8, "CANON": 0.5}
    return vendors.compute_threshold_rate(
        archive_series(spark, data_dir), "CT", "slice_thickness", thresholds
    )


def vendor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare slice thickness across manufacturers for volumetric CT series."""
    return vendors.compare_manufacturers(
        archive_series(spark, data_dir),
        _load_rules(spark, data_dir),
        "CT",
        "slice_thickness",
        fractions={"p50_mm": 0.5, "p95_mm": 0.95},
    ).withColumnRenamed("mean", "avg_mm")


def coverage_by_modality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate of four key parameters per modality."""
    columns = ("slice_thickness", "kvp", "ctdi_vol", "repetition_time")
    return coverage.column_coverage(archive_series(spark, data_dir), columns)
