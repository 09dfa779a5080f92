"""Analytical queries on the acquisition parameters in a series table.

Scouts are excluded by default because they would distort the results. Where a function takes
``series_filter``, that predicate replaces the default, e.g. ``col("series_type") == "volumetric"``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radlake.fields import SERIES_KEY
from radlake.frames import any_of, broadcast_if_small, join_salted, require_columns
from radlake.functions.exclusions import (
    DERIVED_LABELS,
    SCOUT_LABELS,
    has_no_labels,
    scout_free,
)
from radlake.functions.numbers import TOLERANCE, Threshold, compare
from radlake.functions.periods import period_start
from radlake.functions.sql import case_when, identifier, is_in, literal
from radlake.operators.percentiles import (
    compute_exact_percentiles,
    build_percentile_names,
)
from radlake.operators.rules import RuleSet
from radlake.operators.selection import (
    Modalities,
    nullify_non_finite,
    select_series,
    with_groupings,
)
from radlake.sources.scratch import materialize

# The modalities that each parameter applies to.
APPLICABLE_MODALITIES = {
    "slice_thickness": ("CT",),
    "ctdi_vol": ("CT",),
    "kvp": ("CT", "XA", "RF"),
    "repetition_time": ("MR",),
    "echo_time": ("MR",),
    "flip_angle": ("MR",),
}

BANDED_PARAMETERS = ("slice_thickness", "kvp", "repetition_time", "echo_time")


class Criterion(NamedTuple):
    """A threshold condition on one column for one modality, e.g. ``Criterion("CT", "kvp", "<", 100)``."""

    modality: str
    column: str
    comparison: str
    threshold: Threshold


def _resolve_filter(series_filter: Column | None) -> Column:
    return scout_free() if series_filter is None else series_filter


def _select_series_with_parameter(
    series_df: DataFrame,
    modalities: Modalities,
    parameter: str,
    series_filter: Column | None,
) -> DataFrame:
    require_columns(series_df, [parameter])
    return select_series(
        series_df,
        modalities,
        where=_resolve_filter(series_filter) & F.isnotnull(parameter),
    )


def _unpivot_parameters(
    series_df: DataFrame, id_cols: Sequence[str], parameters: Sequence[str]
) -> DataFrame:
    """Unpivot ``parameters`` into ``parameter_name`` and ``value``, dropping null and non-finite values."""
    require_columns(series_df, [*id_cols, *parameters])
    unpivoted_df = nullify_non_finite(series_df).unpivot(
        list(id_cols), list(parameters), "parameter_name", "value"
    )
    return unpivoted_df.filter("value IS NOT NULL")


def threshold_filter(
    series_df: DataFrame,
    criteria: Sequence[Criterion],
    series_filter: Column | None = None,
) -> DataFrame:
    """Return one row per non-scout series and matching criterion, in a single scan."""
    require_columns(series_df, (criterion.column for criterion in criteria))
    conditions = [
        (F.col("modality") == c.modality) & compare(c.column, c.comparison, c.threshold)
        for c in criteria
    ]
    parameter_structs = (
        F.struct(
            F.lit(c.column).alias("parameter_name"),
            F.col(c.column).cast("double").alias("parameter_value"),
        )
        for c in criteria
    )
    matches = F.array_compact(F.array(*map(F.when, conditions, parameter_structs)))
    matched_df = select_series(
        series_df, where=_resolve_filter(series_filter) & any_of(conditions)
    )
    return matched_df.select(*SERIES_KEY, "modality", "manufacturer", F.inline(matches))


def compute_distribution(
    series_df: DataFrame,
    modalities: Modalities,
    parameter: str,
    by: Sequence[str] = ("vendor",),
    fractions: Sequence[float] = (0.5, 0.9, 0.99),
    series_filter: Column | None = None,
) -> DataFrame:
    """Compute exact percentiles of a parameter over the non-scout series where it is not null.

    ``by`` accepts ``vendor``, ``region`` and any column name, such as ``station_name``.
    """
    filtered_df = _select_series_with_parameter(
        series_df, modalities, parameter, series_filter
    )
    percentiles = build_percentile_names(fractions)
    percentiles_df = compute_exact_percentiles(
        with_groupings(filtered_df, by), by, parameter, percentiles
    )
    return percentiles_df.select(
        *by, F.col("row_count").alias("series_count"), *percentiles
    )


def compute_approx_distribution(
    series_df: DataFrame,
    parameters: Sequence[str],
    by: Sequence[str],
    fractions: Sequence[float] = (0.5, 0.9, 0.99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate percentiles of several parameters with one scan and one shuffle of small sketches."""
    percentiles = build_percentile_names(fractions)
    values_df = _unpivot_parameters(
        with_groupings(series_df.filter(scout_free()), by), by, parameters
    )
    summary_df = values_df.groupBy(*by, "parameter_name").agg(
        F.count("*").alias("value_count"),
        F.percentile_approx(
            "value", list(percentiles.values()), round(1 / rank_error)
        ).alias("found"),
    )
    percentile_cols = {name: F.col("found")[i] for i, name in enumerate(percentiles)}
    return summary_df.withColumns(percentile_cols).drop("found")


def compute_trend(
    series_df: DataFrame,
    modalities: Modalities,
    parameters: Mapping[str, str],
    grain: str = "quarter",
    since: dt.date | None = None,
    fractions: Sequence[float] = (0.5, 0.9),
    series_filter: Column | None = None,
) -> DataFrame:
    """Compute exact percentiles per period over non-scout series.

    ``parameters`` maps each column to a label; output columns are named like ``p50_<label>``.
    """
    require_columns(series_df, parameters)
    percentiles = build_percentile_names(fractions)
    map_entries_sql = ", ".join(
        f"{literal(name)}, double({identifier(name)})" for name in parameters
    )
    values_df = select_series(
        series_df, modalities, since, where=_resolve_filter(series_filter)
    ).select(
        period_start("study_date", grain).alias("period_start"),
        F.expr(f"explode(map({map_entries_sql})) AS (parameter_name, value)"),
    )
    pivot_aggs = (
        F.max(F.when(F.col("parameter_name") == parameter, F.col(name))).alias(
            f"{name}_{label}"
        )
        for parameter, label in parameters.items()
        for name in percentiles
    )
    return (
        compute_exact_percentiles(
            values_df, ["period_start", "parameter_name"], "value", percentiles
        )
        .groupBy("period_start")
        .agg(F.max("row_count").alias("series_count"), *pivot_aggs)
    )


def find_high_outliers(
    series_df: DataFrame,
    modalities: Modalities,
    parameter: str,
    iqr_multiplier: float = 1.5,
    series_filter: Column | None = None,
) -> DataFrame:
    """Return non-scout series above their group's upper Tukey fence, ``Q3 + iqr_multiplier * IQR``.

    Series are grouped by station and by trimmed, uppercased body part.
    """
    group_cols = ["station_name", "body_part"]
    body_part = F.expr("upper(trim(body_part_examined))")
    filtered_df = _select_series_with_parameter(
        series_df, modalities, parameter, series_filter
    ).withColumn("body_part", body_part)
    fences_df = compute_exact_percentiles(
        filtered_df, group_cols, parameter, {"p25": 0.25, "p75": 0.75}
    ).selectExpr(
        *group_cols,
        f"p75 + {literal(float(iqr_multiplier))} * (p75 - p25) AS upper_fence",
        "row_count AS group_size",
    )
    return (
        join_salted(
            filtered_df, materialize(fences_df, "fences"), group_cols, SERIES_KEY
        )
        .filter(F.col(parameter) - F.col("upper_fence") > TOLERANCE)
        .select(*SERIES_KEY, "station_name", parameter, "upper_fence", "group_size")
    )


def find_protocol_deviations(
    series_df: DataFrame,
    bands_df: DataFrame,
    parameters: Sequence[str] = BANDED_PARAMETERS,
) -> DataFrame:
    """Return one row per non-scout series and protocol tolerance band that it violates."""
    protocol = F.expr("upper(trim(protocol_name))")
    join_keys = ["protocol", "modality", "parameter_name"]
    tolerance_cols = ["target_value", "allowed_deviation"]
    bands_df = (
        nullify_non_finite(bands_df)
        .withColumn("protocol", protocol)
        .select(*join_keys, *tolerance_cols)
    )
    filtered_df = series_df.filter(scout_free()).withColumn("protocol", protocol)
    return (
        _unpivot_parameters(
            filtered_df,
            [*SERIES_KEY, "station_name", "protocol", "modality"],
            parameters,
        )
        .join(broadcast_if_small(bands_df.distinct()), join_keys)
        .filter(F.expr("abs(value - target_value) - allowed_deviation") > TOLERANCE)
        .selectExpr(
            *SERIES_KEY,
            "parameter_name",
            *tolerance_cols,
            "station_name",
            "value AS actual_value",
        )
    )


def audit_applicability(
    series_df: DataFrame,
    applicable_modalities: Mapping[str, Sequence[str]] = APPLICABLE_MODALITIES,
) -> DataFrame:
    """Count populated values per parameter and modality, and flag whether the parameter applies. Includes scouts."""
    is_applicable = case_when(
        (f"parameter_name = {literal(name)}", is_in("modality", modalities))
        for name, modalities in applicable_modalities.items()
    )
    return (
        _unpivot_parameters(series_df, ["modality"], list(applicable_modalities))
        .groupBy("parameter_name", "modality")
        .agg(F.count("*").alias("series_with_value"))
        .selectExpr(
            "parameter_name AS metric",
            "modality",
            f"{is_applicable} IS TRUE AS is_applicable",
            "series_with_value",
        )
    )


def compute_exclusion_impact(series_df: DataFrame, rules: RuleSet) -> DataFrame:
    """Compute the series count and mean slice thickness per modality under each exclusion filter."""
    series_filters = {
        "none": F.lit(True),
        "scout_labels": scout_free(),
        "scout_and_derived": has_no_labels(SCOUT_LABELS + DERIVED_LABELS),
        "volumetric": rules.is_volumetric(),
    }
    filter_stats_sql = ", ".join(
        f"struct('{name}' AS exclusion, count_if(`{name}`) AS kept_series,"
        f" avg(slice_thickness) FILTER (WHERE `{name}`) AS avg_thickness)"
        for name in series_filters
    )
    return (
        nullify_non_finite(series_df)
        .withColumns(series_filters)
        .groupBy("modality")
        .agg(F.expr(f"array({filter_stats_sql}) AS outcomes"))
        .select("modality", F.inline("outcomes"))
    )


def value_counts(series_df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the ``limit`` most frequent non-null values of a column, breaking ties by ascending value."""
    require_columns(series_df, [column])
    non_null_df = nullify_non_finite(series_df.select(column)).dropna()
    counts_df = non_null_df.groupBy(column).agg(F.count("*").alias("series_count"))
    return counts_df.orderBy(F.desc("series_count"), column).limit(limit)
