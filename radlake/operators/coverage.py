"""Column completeness metrics for a series table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radlake.frames import require_columns
from radlake.functions.exclusions import scout_free
from radlake.functions.numbers import percent
from radlake.operators.selection import (
    Modalities,
    nullify_non_finite,
    select_series,
    with_groupings,
)


def column_coverage(
    series: DataFrame, columns: Sequence[str], by: Sequence[str] = ("modality",)
) -> DataFrame:
    """Count null and non-null values per group and column, including scout series."""
    require_columns(series, columns)
    return (
        with_groupings(nullify_non_finite(series), by)
        .groupBy(*by)
        .agg(
            F.count("*").alias("total_series"), *(F.count(c).alias(c) for c in columns)
        )
        .unpivot([*by, "total_series"], list(columns), "column_name", "with_value")
        .select(*by, "column_name", "total_series", "with_value")
        .withColumn("null_count", F.expr("total_series - with_value"))
        .withColumn("null_pct", percent("null_count", "total_series"))
    )


def parameter_coverage(
    series: DataFrame,
    modalities: Modalities,
    parameter: str,
    by: Sequence[str] = ("vendor",),
) -> DataFrame:
    """Compute the non-null percentage of ``parameter`` per group, both with and without scout series."""
    require_columns(series, [parameter])
    return (
        with_groupings(select_series(series, modalities), by)
        .groupBy(*by)
        .agg(
            F.count("*").alias("total_series"),
            F.count(parameter).alias("with_value"),
            F.count_if(scout_free()).alias("scout_free_series"),
            F.count_if(scout_free() & F.isnotnull(parameter)).alias(
                "scout_free_values"
            ),
        )
        .select(
            *by,
            "total_series",
            "with_value",
            percent("with_value", "total_series").alias("pct_populated"),
            "scout_free_series",
            percent("scout_free_values", "scout_free_series").alias("scout_free_pct"),
        )
    )
