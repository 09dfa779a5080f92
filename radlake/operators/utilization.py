"""Scanner utilization estimated from acquisition times. Scouts use scanner time, so they are included.

Image metadata does not record preparation, no-shows or cancellations, so these
figures are estimates, not a replacement for appointment data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radlake.fields import STUDY_UID_COL, get_fields
from radlake.functions.periods import local_epoch_seconds, epoch_day, offset_seconds
from radlake.operators.extract import ACQUIRED_AT, ACQUISITION_FIELDS
from radlake.operators.percentiles import compute_exact_percentiles
from radlake.operators.selection import Modalities, select_series
from radlake.operators.versions import current_fields
from radlake.sources.scratch import materialize

UNKNOWN_SITE = "unknown"

_DURATION_PERCENTILES = {"median_duration_min": 0.5, "p90_duration_min": 0.9}


def visits(
    df: DataFrame, modalities: Modalities, since: dt.date | None = None
) -> DataFrame:
    """Return the acquisition ``start`` and ``finish`` per study and station, in local epoch seconds."""
    return (
        select_series(df, modalities, since)
        .withColumn("moment", local_epoch_seconds("study_date", "acquisition_time"))
        .groupBy("station_name", STUDY_UID_COL)
        .agg(F.min("moment").alias("start"), F.max("moment").alias("finish"))
        .filter("start IS NOT NULL")
    )


def compute_study_durations(
    df: DataFrame, modalities: Modalities, since: dt.date | None = None
) -> DataFrame:
    """Compute the visit count and the median and 90th percentile duration in minutes per station."""
    durations = visits(df, modalities, since).withColumn(
        "minutes", F.expr("(finish - start) / 60")
    )
    stats = compute_exact_percentiles(
        durations, ["station_name"], "minutes", _DURATION_PERCENTILES
    )
    return stats.selectExpr(
        "station_name", "row_count AS studies", *_DURATION_PERCENTILES
    )


def compute_durations_from_images(
    raw: DataFrame, modalities: Sequence[str], max_minutes: float = 12 * 60
) -> DataFrame:
    """Summarize per station the minutes from a study's first image to its last, using current versions.

    Each image's own date and time is used, so a study may cross midnight. A study id whose images
    span more than ``max_minutes``, such as a placeholder id, is not a single visit. It is
    counted in ``overlong_studies`` and excluded from ``studies`` and the percentiles.
    """
    fields = [*get_fields("modality", "station_name"), *ACQUISITION_FIELDS]
    epoch_seconds = F.unix_seconds(F.expr(ACQUIRED_AT))
    minutes = (F.max(epoch_seconds) - F.min(epoch_seconds)) / 60
    durations = (
        current_fields(
            raw, fields, F.col("modality").isin(*modalities) & epoch_seconds.isNotNull()
        )
        .groupBy("station_name", STUDY_UID_COL)
        .agg(F.when(minutes <= max_minutes, minutes).alias("minutes"))
    )
    return compute_exact_percentiles(
        durations, ["station_name"], "minutes", _DURATION_PERCENTILES
    ).selectExpr(
        "station_name",
        "value_count AS studies",
        "row_count - value_count AS overlong_studies",
        *_DURATION_PERCENTILES,
    )


def _with_previous_finish(visits_df: DataFrame) -> DataFrame:
    """Pair each visit's ``start`` with the ``previous_finish`` on the same station.

    A window partitioned only by station would be skewed: all visits with a factory-default station
    name would go to one task. Visits are instead range-partitioned into equal-sized blocks,
    materialized to keep the boundaries stable, and linked through one summary row per block.
    """
    range_partitioned = visits_df.repartitionByRange(
        "station_name", "start", STUDY_UID_COL
    )
    visits_with_block = materialize(
        range_partitioned.withColumn("block", F.spark_partition_id()), "visits"
    )
    block_window = Window.partitionBy("station_name", "block").orderBy(
        "start", STUDY_UID_COL
    )
    station_window = Window.partitionBy("station_name").orderBy("block")
    block_summaries = visits_with_block.groupBy("station_name", "block").agg(
        F.min("start").alias("start"),
        F.max_by("finish", F.struct("start", STUDY_UID_COL)).alias("finish"),
    )
    within_blocks, across_blocks = (
        df.select(
            "station_name",
            "start",
            F.lag("finish").over(window).alias("previous_finish"),
        )
        for df, window in (
            (visits_with_block, block_window),
            (block_summaries, station_window),
        )
    )
    return within_blocks.unionByName(across_blocks).filter(
        "previous_finish IS NOT NULL"
    )


def interpatient_gaps(
    series: DataFrame, modalities: Modalities, same_day: bool = True
) -> DataFrame:
    """Compute the median minutes between the end of one visit and the start of the next, per station.

    Overlapping visits produce negative gaps, which are included and also reported as overlaps.
    Disable ``same_day`` for scanners that run overnight.
    """
    pairs = _with_previous_finish(visits(series, modalities))
    if same_day:
        pairs = pairs.filter(
            epoch_day(F.col("start")) == epoch_day(F.col("previous_finish"))
        )
    gaps = pairs.withColumn("minutes", F.expr("(start - previous_finish) / 60"))
    fractions = {"median_interpatient_min": 0.5}
    return compute_exact_percentiles(
        gaps, ["station_name"], "minutes", fractions
    ).selectExpr(
        "station_name",
        "row_count AS gap_count",
        "negative_count AS overlap_count",
        *fractions,
    )


def summarize_station_sites(series: DataFrame, modalities: Modalities) -> DataFrame:
    """List the sites and UTC offsets per station name. Timings may be unreliable if a station has several."""
    site = F.coalesce("institution_name", F.lit(UNKNOWN_SITE)).alias("institution")
    return (
        select_series(series, modalities)
        .groupBy("station_name", site)
        .agg(
            F.count("*").alias("series_count"),
            F.sort_array(F.collect_set("utc_offset")).alias("utc_offsets"),
        )
        .withColumn(
            "station_site_count", F.count("*").over(Window.partitionBy("station_name"))
        )
    )


def count_hourly_starts(series: DataFrame) -> DataFrame:
    """Count study starts per modality and UTC hour of day, using series with a valid time and UTC offset."""
    utc_seconds = local_epoch_seconds(
        "acquisition_date", "acquisition_time"
    ) - offset_seconds("utc_offset")
    return (
        series.groupBy("modality", STUDY_UID_COL)
        .agg(F.min(utc_seconds).alias("start"))
        .filter("start IS NOT NULL")
        .groupBy("modality", F.expr("int(pmod(floor(start / 3600), 24)) AS utc_hour"))
        .agg(
            F.count("*").alias("study_count"),
            F.count_distinct(epoch_day(F.col("start"))).alias("active_days"),
        )
    )
