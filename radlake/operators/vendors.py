"""Manufacturer-specific analyses, based on explicit thresholds or a manually maintained config table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from radlake.fields import SERIES_KEY, get_fields
from radlake.frames import any_of, join_null_safe, require_columns
from radlake.functions.exclusions import scout_free
from radlake.functions.normalize import contains_any, vendor
from radlake.functions.numbers import percent
from radlake.functions.sql import (
    LIKE_FIELDS,
    bind_variable,
    matches_like_row,
    like_parts,
    rows_literal,
)
from radlake.operators.extract import with_fields
from radlake.operators.percentiles import compute_exact_percentiles
from radlake.operators.rules import VOLUMETRIC, RuleSet
from radlake.operators.selection import Modalities, nullify_non_finite, select_series

_SETTING_TYPES = {
    "manufacturer_pattern": "string",
    "manufacturer_group": "string",
    "slice_category_thin": "double",
    "slice_category_std": "double",
    "threshold_value": "double",
}


def _nulls_last_sort_key(row: Row, columns: Iterable[str]) -> list[tuple]:
    return [(row[column] is None, row[column]) for column in columns]


class VendorConfig:
    """The manufacturer configuration table, as an expression that finds a series' row.

    Patterns may overlap and rows may repeat, so a join would multiply series.
    Instead exactly one row applies: that with the longest pattern, then with the
    smallest pattern, group and bounds.
    """

    def __init__(self, config_df: DataFrame) -> None:
        valid_df = nullify_non_finite(config_df).filter(
            "manufacturer_pattern IS NOT NULL"
        )
        self.rows = sorted(
            valid_df.collect(),
            key=lambda row: (
                -len(row.manufacturer_pattern),
                _nulls_last_sort_key(row, _SETTING_TYPES),
            ),
        )

    def listing(self) -> list[Row]:
        """Return the config rows in use, sorted by group and modality."""
        return sorted(
            self.rows,
            key=lambda row: _nulls_last_sort_key(
                row, ["manufacturer_group", "modality"]
            ),
        )

    def group_setting(self) -> Column:
        """Return the config row that maps a manufacturer to its group as a struct, or null if none matches."""
        return _find_first_match(
            row for row in self.rows if row.manufacturer_group is not None
        )

    def parameter_setting(self, parameter: str) -> Column:
        """Return the config row with the ``parameter`` thresholds for a series' manufacturer and modality."""
        return _find_first_match(
            (row for row in self.rows if row.parameter_name == parameter),
            "entry.modality = modality",
        )


def _find_first_match(rows: Iterable[Row], condition: str = "true") -> Column:
    """Return the first ``entry`` in ``rows`` that satisfies ``condition`` and whose pattern matches the manufacturer."""
    column_types = {**_SETTING_TYPES, "modality": "string"}
    entries = (
        {
            **{c: row[c] for c in column_types},
            **like_parts(row.manufacturer_pattern.upper()),
        }
        for row in rows
    )
    entries_sql = rows_literal(
        entries,
        ", ".join(
            [
                *(
                    f"{column}: {data_type}"
                    for column, data_type in column_types.items()
                ),
                LIKE_FIELDS,
            ]
        ),
    )
    matches_sql = f"filter({entries_sql}, entry -> {condition} AND {matches_like_row('maker', 'entry')})"
    return F.expr(
        bind_variable("maker", "upper(manufacturer)", f"get({matches_sql}, 0)")
    )


def assign_manufacturer_groups(series: DataFrame, config: VendorConfig) -> DataFrame:
    """Return each series with its matched manufacturer pattern and the corresponding group."""
    return series.withColumn("setting", config.group_setting()).selectExpr(
        *SERIES_KEY,
        "manufacturer",
        "setting.manufacturer_pattern AS matched_pattern",
        "coalesce(setting.manufacturer_group, manufacturer) AS manufacturer_normalized",
    )


def _select_configured_volumetric_series(
    series: DataFrame, rules: RuleSet, config: VendorConfig, parameter: str
) -> DataFrame:
    """Select the volumetric series with a non-null ``parameter`` and a matching ``setting``."""
    require_columns(series, [parameter])
    return (
        select_series(series, where=F.isnotnull(parameter))
        .filter(rules.is_volumetric())
        .withColumn("setting", config.parameter_setting(parameter))
        .filter("setting IS NOT NULL")
    )


def count_slice_categories(
    series: DataFrame, rules: RuleSet, config: VendorConfig
) -> DataFrame:
    """Count thin, standard and thick volumetric series using vendor-specific thresholds."""
    thickness = F.col("slice_thickness")
    category = (
        F.when(thickness <= F.col("setting.slice_category_thin"), "thin")
        .when(thickness <= F.col("setting.slice_category_std"), "standard")
        .otherwise("thick")
    )
    return (
        _select_configured_volumetric_series(series, rules, config, "slice_thickness")
        .groupBy(
            "setting.manufacturer_group", "modality", category.alias("slice_category")
        )
        .agg(F.count("*").alias("series_count"))
    )


def _compute_qualifying_rate(
    series: DataFrame, group_cols: Sequence[Column | str], condition: Column
) -> DataFrame:
    return (
        series.groupBy(*group_cols)
        .agg(F.count("*").alias("total"), F.count_if(condition).alias("qualifying"))
        .withColumn("pct_qualifying", percent("qualifying", "total"))
    )


def compute_configured_threshold_rate(
    series: DataFrame, rules: RuleSet, config: VendorConfig, parameter: str
) -> DataFrame:
    """Compute the percentage of volumetric series at or below their vendor's configured threshold."""
    return _compute_qualifying_rate(
        _select_configured_volumetric_series(series, rules, config, parameter),
        ["setting.manufacturer_group", "modality", "setting.threshold_value"],
        F.col(parameter) <= F.col("setting.threshold_value"),
    )


def meets_limit(
    parameter: str, thresholds: Mapping[str, float], others: float | None = None
) -> Column:
    """Check whether a value is at or below the threshold for any name contained in its manufacturer.

    ``others`` is the fallback threshold for manufacturers that contain none of the names.
    """
    value = F.col(parameter)
    conditions = [
        contains_any("manufacturer", [name]) & (value <= threshold)
        for name, threshold in thresholds.items()
    ]
    if others is not None:
        is_unmatched = F.isnotnull("manufacturer") & ~contains_any(
            "manufacturer", thresholds
        )
        conditions.append(is_unmatched & (value <= others))
    return any_of(conditions)


def compute_threshold_status(
    series: DataFrame,
    modalities: Modalities,
    parameter: str,
    thresholds: Mapping[str, float],
    others: float | None = None,
) -> DataFrame:
    """Label each non-scout series as qualifying or not according to ``meets_limit``."""
    require_columns(series, [parameter])
    status = F.when(meets_limit(parameter, thresholds, others), "qualifying").otherwise(
        "not qualifying"
    )
    return (
        select_series(series, modalities)
        .filter(scout_free())
        .select(
            *SERIES_KEY, "manufacturer", parameter, status.alias("qualification_status")
        )
    )


def compute_threshold_rate(
    series: DataFrame,
    modalities: Modalities,
    parameter: str,
    thresholds: Mapping[str, float],
    others: float | None = None,
) -> DataFrame:
    """Compute the percentage of non-scout series that satisfy ``meets_limit``, per vendor."""
    require_columns(series, [parameter])
    candidates = select_series(series, modalities).filter(scout_free())
    return _compute_qualifying_rate(
        candidates,
        [vendor().alias("vendor")],
        meets_limit(parameter, thresholds, others),
    )


def compare_manufacturers(
    series: DataFrame,
    rules: RuleSet,
    modalities: Modalities,
    parameter: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Compute the mean and exact percentiles of a parameter per manufacturer, over volumetric series."""
    require_columns(series, [parameter])
    volumetric_series = select_series(series, modalities).filter(rules.is_volumetric())
    stats = compute_exact_percentiles(
        volumetric_series, ["manufacturer"], parameter, fractions
    )
    return stats.select(
        "manufacturer", F.col("row_count").alias("series_count"), "mean", *fractions
    )


def compare_raw_and_curated_thickness(
    raw: DataFrame,
    curated: DataFrame,
    modality: str,
    thresholds: Mapping[str, float],
    others: float | None = None,
) -> DataFrame:
    """Compare slice thickness between all raw rows and the curated volumetric series, per manufacturer.

    ``curated`` is a classified series table. ``thin_series`` counts its series that satisfy ``meets_limit``.
    """
    keys = ["manufacturer"]
    raw_stats = (
        with_fields(raw, get_fields("modality", "manufacturer", "slice_thickness"))
        .filter(F.col("modality") == modality)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("raw_rows"), F.avg("slice_thickness").alias("raw_avg_mm")
        )
    )
    volumetric_series = select_series(curated, modality).filter(
        F.col("series_type") == VOLUMETRIC
    )
    thin_counts = volumetric_series.groupBy(*keys).agg(
        F.count_if(meets_limit("slice_thickness", thresholds, others)).alias("thin")
    )
    curated_stats = join_null_safe(
        compute_exact_percentiles(
            volumetric_series, keys, "slice_thickness", {"p50_mm": 0.5}
        ),
        thin_counts,
        keys,
    )
    return (
        raw_stats.unionByName(curated_stats, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.zeroifnull(F.max("raw_rows")).alias("raw_rows"),
            F.max("raw_avg_mm").alias("raw_avg_mm"),
            F.zeroifnull(F.max("row_count")).alias("series_count"),
            F.max("mean").alias("avg_mm"),
            F.max("p50_mm").alias("p50_mm"),
            F.zeroifnull(F.max("thin")).alias("thin_series"),
        )
    )
