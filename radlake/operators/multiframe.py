"""Operators for multi-frame objects, which store parameters in functional groups instead of top-level tags."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radlake.fields import (
    FRAME_GROUPS,
    GROUP_PATHS,
    ID_COLUMNS,
    INSTANCE_UID_COL,
    SERIES_KEY,
    SHARED_GROUP,
    get_fields,
)
from radlake.frames import join_null_safe
from radlake.functions.exclusions import scout_free
from radlake.functions.normalize import vendor
from radlake.functions.payload import Field
from radlake.operators.extract import prefilter_by_substrings, with_fields
from radlake.operators.percentiles import (
    compute_exact_percentiles,
    build_percentile_names,
)
from radlake.operators.privacy import reject_direct_identifiers
from radlake.operators.versions import current_fields

# SOP class UIDs of enhanced and legacy-converted CT, MR and PET images.
ENHANCED_CT_CLASSES = ("1.2.840.10008.5.1.4.1.1.2.1", "1.2.840.10008.5.1.4.1.1.2.2")
ENHANCED_CLASSES = (
    *ENHANCED_CT_CLASSES,
    "1.2.840.10008.5.1.4.1.1.4.1",
    "1.2.840.10008.5.1.4.1.1.4.4",
    "1.2.840.10008.5.1.4.1.1.128.1",
)


def _is_enhanced(sop_classes: Sequence[str]) -> Column:
    return F.col("sop_class_uid").isin(*sop_classes)


def _build_functional_group_field(name: str, group: str, parameter: str) -> Field:
    """Build a double field in a functional group. ``parameter`` is a ``GROUP_PATHS`` key or a tag path."""
    path = f"{group} > {GROUP_PATHS.get(parameter, parameter)}"
    field = Field(name, path, "double", every_item=group == FRAME_GROUPS)
    reject_direct_identifiers(field)
    return field


def object_families(
    raw: DataFrame, sop_classes: Sequence[str] = ENHANCED_CLASSES
) -> DataFrame:
    """Count instances, series and null slice thicknesses per modality and SOP class, labelled enhanced or classic."""
    iod_family = F.when(_is_enhanced(sop_classes), "enhanced").otherwise("classic")
    return (
        with_fields(raw, get_fields("modality", "sop_class_uid", "slice_thickness"))
        .groupBy("modality", "sop_class_uid", iod_family.alias("iod_family"))
        .agg(
            F.count("*").alias("instance_count"),
            F.count_distinct(F.struct(*SERIES_KEY)).alias("series_count"),
            F.count_if(F.isnull("slice_thickness")).alias("rows_without_thickness"),
        )
    )


def extract_shared_parameters(
    raw: DataFrame,
    parameters: Mapping[str, str],
    sop_classes: Sequence[str] = ENHANCED_CLASSES,
) -> DataFrame:
    """Extract shared group values per multi-frame row. ``parameters`` maps output columns to parameters."""
    fields = [
        _build_functional_group_field(name, SHARED_GROUP, source)
        for name, source in parameters.items()
    ]
    return (
        with_fields(
            prefilter_by_substrings(raw, *sop_classes),
            [*get_fields("sop_class_uid"), *fields],
        )
        .filter(_is_enhanced(sop_classes))
        .select(*ID_COLUMNS, *parameters)
    )


def extract_frame_parameters(
    raw: DataFrame,
    parameters: Sequence[str],
    sop_classes: Sequence[str] = ENHANCED_CLASSES,
) -> DataFrame:
    """Return one row per frame of each current version. Per-frame values override shared values."""
    per_frame_fields = [
        _build_functional_group_field(f"own_{name}", FRAME_GROUPS, name)
        for name in parameters
    ]
    shared_fields = [
        _build_functional_group_field(f"shared_{name}", SHARED_GROUP, name)
        for name in parameters
    ]
    fields = [*get_fields("sop_class_uid"), *per_frame_fields, *shared_fields]
    exploded_frames = F.posexplode(
        F.arrays_zip(*(field.name for field in per_frame_fields))
    )
    value_cols = (
        F.coalesce(f"frame.own_{name}", f"shared_{name}").alias(name)
        for name in parameters
    )
    return (
        current_fields(
            raw, fields, _is_enhanced(sop_classes), mentioning=[FRAME_GROUPS]
        )
        .select("*", exploded_frames.alias("frame_idx", "frame"))
        .select(INSTANCE_UID_COL, "frame_idx", *SERIES_KEY, *value_cols)
    )


def compute_fleet_profile(
    raw: DataFrame,
    parameters: Sequence[str],
    fractions: Sequence[float] = (0.5, 0.9),
    sop_classes: Sequence[str] = ENHANCED_CLASSES,
) -> DataFrame:
    """Compute exact percentiles of each shared parameter per vendor and modality, over non-scout current versions."""
    shared_fields = [
        _build_functional_group_field(name, SHARED_GROUP, name) for name in parameters
    ]
    fields = [
        *get_fields("sop_class_uid", "image_type", "manufacturer", "modality"),
        *shared_fields,
    ]
    instances_df = current_fields(
        raw, fields, _is_enhanced(sop_classes) & scout_free(), mentioning=sop_classes
    )
    group_cols = ["vendor", "modality", "parameter_name"]
    percentiles = build_percentile_names(fractions)
    values_df = instances_df.withColumn("vendor", vendor()).unpivot(
        group_cols[:2], list(parameters), group_cols[2], "value"
    )
    return compute_exact_percentiles(
        values_df, group_cols, "value", percentiles
    ).selectExpr(
        *group_cols,
        "row_count AS instance_count",
        "value_count AS with_value",
        *percentiles,
    )


def compute_tube_current_modulation(
    raw: DataFrame, sop_classes: Sequence[str] = ENHANCED_CT_CLASSES
) -> DataFrame:
    """Summarize tube current modulation per station over non-scout current versions.

    Only frames with a positive tube current (per-frame, falling back to shared) are included, and an
    instance needs at least two. Its modulation *depth* is the range of its currents divided by their mean.
    """
    per_frame_field = _build_functional_group_field(
        "own", FRAME_GROUPS, "tube_current_ma"
    )
    shared_field = _build_functional_group_field(
        "shared", SHARED_GROUP, "tube_current_ma"
    )
    fields = [
        *get_fields("sop_class_uid", "image_type", "station_name"),
        per_frame_field,
        shared_field,
    ]
    instances_df = (
        current_fields(
            raw,
            fields,
            _is_enhanced(sop_classes) & scout_free(),
            mentioning=[FRAME_GROUPS],
        )
        .selectExpr(
            "station_name",
            "filter(transform(own, ma -> coalesce(ma, shared)), ma -> ma > 0) AS currents",
        )
        .filter("size(currents) >= 2")
        .selectExpr(
            "*",
            "size(currents) AS frames",
            "aggregate(currents, 0D, (sum, ma) -> sum + ma) AS total",
        )
        .selectExpr(
            "*",
            "(array_max(currents) - array_min(currents)) / (total / frames) AS depth",
        )
    )
    totals_df = instances_df.groupBy("station_name").agg(
        F.count("*").alias("instance_count"),
        F.sum("frames").alias("frame_count"),
        F.count_if(F.col("depth") > 0).alias("modulated_instances"),
        (F.sum("total") / F.sum("frames")).alias("mean_ma"),
    )
    percentiles = {"p50_depth": 0.5, "p90_depth": 0.9}
    percentiles_df = compute_exact_percentiles(
        instances_df, ["station_name"], "depth", percentiles
    )
    return join_null_safe(
        totals_df, percentiles_df.select("station_name", *percentiles), ["station_name"]
    )
