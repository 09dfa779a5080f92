"""Study, series and instance counts over time. All series are counted, including scouts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radlake.fields import SERIES_KEY, STUDY_UID_COL, get_fields
from radlake.functions.periods import period_start
from radlake.operators.selection import Modalities, select_series, with_groupings
from radlake.operators.utilization import UNKNOWN_SITE
from radlake.operators.versions import current_fields


def compute_volume_by_period(
    series: DataFrame,
    grain: str = "month",
    since: dt.date | None = None,
    modalities: Modalities = None,
    by: Sequence[str] = ("modality",),
) -> DataFrame:
    """Count distinct studies and series per period and group. Periods without series are omitted."""
    return (
        with_groupings(select_series(series, modalities, since), by)
        .groupBy(period_start("study_date", grain).alias("period_start"), *by)
        .agg(
            F.count_distinct("study_instance_uid").alias("study_count"),
            F.count("*").alias("series_count"),
        )
    )


def with_period_change(volume: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``previous_period`` and ``study_change`` to the output of ``compute_volume_by_period``.

    Each row is compared with its group's previous non-empty period. The window holds
    one row per period, so it is unaffected by skew in the number of series per group.
    """
    period_window = Window.partitionBy(*by).orderBy("period_start")
    return volume.withColumns(
        {
            "previous_period": F.lag("period_start").over(period_window),
            "study_change": F.col("study_count")
            - F.lag("study_count").over(period_window),
        }
    )


def forecast_volume(
    series: DataFrame, since: dt.date, until: dt.date, months_ahead: int
) -> DataFrame:
    """Forecast monthly study counts per modality using least-squares linear regression.

    Months without studies count as 0. They contribute nothing to the regression
    sums, so no gap filling is needed. Negative forecasts are clamped to 0.
    """
    num_months = (until.year - since.year) * 12 + until.month - since.month + 1
    if num_months < 2 or months_ahead < 1:
        raise ValueError("A forecast needs at least two months behind it and one ahead")
    first_month = F.lit(since.replace(day=1))
    mean_month_index = (num_months - 1) / 2
    sum_squared_deviations = num_months * (num_months**2 - 1) / 12
    month_index = (
        (F.year("period_start") - since.year) * 12
        + F.month("period_start")
        - since.month
    )
    coefficients = (
        compute_volume_by_period(
            select_series(series, until=until).dropna(subset="modality"), "month", since
        )
        .groupBy("modality")
        .agg(
            (F.sum("study_count") / num_months).alias("level"),
            (
                F.sum((month_index - mean_month_index) * F.col("study_count"))
                / sum_squared_deviations
            ).alias("slope"),
        )
    )
    future_month_index = F.explode(
        F.sequence(F.lit(num_months), F.lit(num_months + months_ahead - 1))
    )
    forecast = F.col("level") + F.col("slope") * (F.col("month") - mean_month_index)
    return coefficients.withColumn("month", future_month_index).select(
        "modality",
        F.add_months(first_month, "month").alias("period_start"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_studies"),
    )


def compute_site_volumes(raw: DataFrame, since: dt.date, until: dt.date) -> DataFrame:
    """Compute exact counts of studies, series and current instances in an inclusive study date range.

    ``report_level`` is ``scanner``, ``site`` or ``fleet``; the fleet row is returned even if no rows match.
    A study or series on two scanners is counted for each, but only once in a total covering both.
    """
    fields = get_fields("study_date", "institution_name", "station_name")
    group_cols = ["report_level", "site", "station_name"]
    levels_sql = (
        "'scanner', own_site, own_station, 'site', own_site, NULL, 'fleet', NULL, NULL"
    )
    studies = (
        current_fields(raw, fields, F.col("study_date").between(since, until))
        .groupBy(
            F.coalesce("institution_name", F.lit(UNKNOWN_SITE)).alias("own_site"),
            F.col("station_name").alias("own_station"),
            *SERIES_KEY,
        )
        .count()
        .selectExpr(
            f"stack(3, {levels_sql}) AS ({', '.join(group_cols)})", *SERIES_KEY, "count"
        )
        .groupBy(*group_cols, *SERIES_KEY)
        .agg(F.sum("count").alias("instances"))
        .groupBy(*group_cols, STUDY_UID_COL)
        .agg(F.count("*").alias("series"), F.sum("instances").alias("instances"))
    )
    return (
        studies.unionByName(
            raw.sparkSession.sql("SELECT 'fleet' AS report_level"),
            allowMissingColumns=True,
        )
        .groupBy(*group_cols)
        .agg(
            F.count("series").alias("study_count"),
            F.zeroifnull(F.sum("series")).alias("series_count"),
            F.zeroifnull(F.sum("instances")).alias("instance_count"),
        )
    )
