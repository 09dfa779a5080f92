"""Queries on DICOM sequences, object references and multi-frame objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from radlake.operators import multiframe, sequences
from radlake.sources.dataset import raw_instances


def referenced_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first study referenced by each series."""
    return sequences.referenced_studies(raw_instances(spark, data_dir))


def nested_tag_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tags nested in sequences, by path."""
    return sequences.nested_tag_inventory(raw_instances(spark, data_dir))


def image_reference_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each referencing image to the root of its reference chain."""
    return sequences.find_reference_roots(raw_instances(spark, data_dir))


def object_family_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count multi-frame and classic objects, and how often each lacks a top-level slice thickness."""
    return multiframe.object_families(raw_instances(spark, data_dir))


def shared_group_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract slice thickness, dose and echo time from each multi-frame row's shared functional group."""
    parameters = {
        "slice_thickness_shared": "slice_thickness",
        "ctdi_vol_shared": "ctdi_vol",
        "effective_echo_time": "echo_time",
    }
    return multiframe.extract_shared_parameters(
        raw_instances(spark, data_dir), parameters
    )


def per_frame_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract slice thickness, dose, tube current and echo time for each frame."""
    parameters = ("slice_thickness", "ctdi_vol", "tube_current_ma", "echo_time")
    return multiframe.extract_frame_parameters(
        raw_instances(spark, data_dir), parameters
    )


def multiframe_fleet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and 90th percentile of shared multi-frame parameters per vendor."""
    parameters = ("slice_thickness", "ctdi_vol", "repetition_time", "echo_time")
    return multiframe.compute_fleet_profile(raw_instances(spark, data_dir), parameters)


def tube_current_modulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each scanner's tube current modulation across the frames of multi-frame CT objects."""
    return multiframe.compute_tube_current_modulation(raw_instances(spark, data_dir))
