"""Compute exact percentiles per group without loading all of a group's values into one task.

Spark's built-in ``percentile`` holds every distinct value of a group in the memory
of one task. This module counts each distinct value, aggregates the counts into narrow
ordered bins, and ranks values only in the few bins that contain a target rank.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radlake.frames import join_null_safe
from radlake.functions.sql import identifier, literal

# Monotonic log-scale index with 1,024 bins per doubling. Each bin is 0.07% wide regardless
# of unit, and the number of bins is bounded by the range of a double, not by the row count.
_BIN_EXPR = "signum(_value) * floor((coalesce(log2(abs(_value)), 0) + 1100) * 1024)"

_GROUP_STAT_COLUMNS = ("row_count", "value_count", "negative_count", "mean")


def build_percentile_names(fractions: Iterable[float]) -> dict[str, float]:
    """Return the fractions keyed by column name: ``p50`` for 0.5, ``p99_9`` for 0.999."""
    return {
        f"p{100 * fraction:g}".replace(".", "_"): fraction for fraction in fractions
    }


def compute_exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with linearly interpolated percentiles of its non-null values.

    Args:
        df: The input DataFrame, which is scanned once.
        group_cols: The grouping columns. Null keys form their own group.
        value_col: A numeric column without NaN or infinite values.
        percentiles: A mapping of output column names to fractions from 0 to 1.

    Returns:
        The grouping columns, ``row_count``, ``value_count``, ``negative_count``, ``mean`` and
        the percentiles. The mean and percentiles are null for groups with only null values.
    """
    if not percentiles or not all(
        0 <= fraction <= 1 for fraction in percentiles.values()
    ):
        raise ValueError(
            f"Percentiles need fractions from 0 to 1; got {dict(percentiles)}"
        )
    group_expr = (
        f"struct({', '.join(map(identifier, group_cols))})"
        if group_cols
        else "struct(0)"
    )
    histogram_df = (
        df.selectExpr(
            f"{group_expr} AS _group", f"double({identifier(value_col)}) AS _value"
        )
        .groupBy("_group", "_value")
        .agg(F.expr("count(*) AS _rows"))
        .selectExpr("*", f"{_BIN_EXPR} AS _bin")
    )
    positions = {
        name: f"((value_count - 1) * {literal(float(fraction))})"
        for name, fraction in percentiles.items()
    }
    ranked_df = join_null_safe(
        histogram_df,
        _select_bins_at_positions(histogram_df, positions.values()),
        ["_group", "_bin"],
    )
    ranked_df = ranked_df.selectExpr(
        "*",
        "_below + sum(_rows) OVER (PARTITION BY _group, _bin ORDER BY _value) AS _up_to",
    )
    percentiles_df = ranked_df.groupBy("_group").agg(
        *(F.expr(f"max({stat_col}) AS {stat_col}") for stat_col in _GROUP_STAT_COLUMNS),
        *(
            F.expr(_interpolate_at_position(position)).alias(name)
            for name, position in positions.items()
        ),
    )
    key_exprs = (f"_group.{identifier(column)}" for column in group_cols)
    return percentiles_df.selectExpr(
        *key_exprs, *_GROUP_STAT_COLUMNS, *map(identifier, percentiles)
    )


def _select_bins_at_positions(
    histogram_df: DataFrame, positions: Iterable[str]
) -> DataFrame:
    """Select the bins covering ``positions``, with group statistics and the value count in lower bins (``_below``)."""
    group_window = "OVER (PARTITION BY _group)"
    bin_conditions = (
        f"(ceil({position}) >= _below AND floor({position}) < _below + _values)"
        for position in positions
    )
    return (
        histogram_df.groupBy("_group", "_bin")
        .agg(F.expr("sum(_rows) AS _size"), F.expr("sum(_rows * _value) AS _sum"))
        .selectExpr("*", "IF(_bin IS NULL, 0, _size) AS _values")
        .selectExpr(
            "_group",
            "_bin",
            "_values",
            "sum(_values) OVER (PARTITION BY _group ORDER BY _bin) - _values AS _below",
            f"sum(_size) {group_window} AS row_count",
            f"sum(_values) {group_window} AS value_count",
            f"sum(IF(_bin < 0, _size, 0)) {group_window} AS negative_count",
            f"try_divide(sum(_sum) {group_window}, sum(_values) {group_window}) AS mean",
        )
        .filter(" OR ".join(["value_count = 0", *bin_conditions]))
    )


def _interpolate_at_position(position: str) -> str:
    """Build an aggregate expression that interpolates the value at a zero-based fractional position."""
    lower = f"min(_value) FILTER (WHERE _up_to > floor({position}))"
    upper = f"min(_value) FILTER (WHERE _up_to > ceil({position}))"
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
