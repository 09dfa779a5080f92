"""Imaging volume trends and scanner utilization."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from radlake.functions.periods import months_before
from radlake.operators import utilization, volume
from radlake.plans.series_table import build_study_table
from radlake.sources.dataset import archive_series, load
from radlake.sources.tables import Workspace

# Fixed as-of and start dates keep the results reproducible regardless of the run date.
AS_OF_DATE = dt.date(2025, 12, 31)
REPORTING_START = dt.date(2018, 1, 1)


def study_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the study table (one row per study) and read it back."""
    rules_df = load(spark, data_dir, "series_type_rules")
    target = Workspace.create(spark).table("studies")
    return build_study_table(spark, archive_series(spark, data_dir), rules_df, target)


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count CT, MR and PET studies and series per month."""
    series_df = archive_series(spark, data_dir)
    return volume.compute_volume_by_period(
        series_df, "month", REPORTING_START, ("CT", "MR", "PT")
    )


def yearly_volume_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scanner's yearly CT study count and the change from its previous active year."""
    series_df = archive_series(spark, data_dir)
    yearly_df = volume.compute_volume_by_period(
        series_df, "year", REPORTING_START, "CT", by=["station_name"]
    )
    return volume.with_period_change(yearly_df, ["station_name"]).selectExpr(
        "station_name",
        "year(period_start) AS study_year",
        "study_count",
        "year(previous_period) AS previous_year",
        "study_change",
    )


def recent_volume_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count MR series per month and vendor over the last 24 months."""
    series_df = archive_series(spark, data_dir)
    monthly_df = volume.compute_volume_by_period(
        series_df, "month", months_before(AS_OF_DATE, 24), "MR", by=["vendor"]
    )
    return monthly_df.drop("study_count")


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast study counts per modality for the next six months from the trend of the last four years."""
    series_df = archive_series(spark, data_dir)
    return volume.forecast_volume(
        series_df, dt.date(2022, 1, 1), AS_OF_DATE, months_ahead=6
    )


def study_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CT study durations per scanner over the last 12 months."""
    series_df = archive_series(spark, data_dir)
    return utilization.compute_study_durations(
        series_df, "CT", since=months_before(AS_OF_DATE, 12)
    )


def interpatient_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the idle time between CT studies on each scanner."""
    return utilization.interpatient_gaps(archive_series(spark, data_dir), "CT")


def station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sites and time zones associated with each CT station name."""
    return utilization.summarize_station_sites(archive_series(spark, data_dir), "CT")


def hourly_throughput_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count study starts per UTC hour of the day."""
    return utilization.count_hourly_starts(archive_series(spark, data_dir))
