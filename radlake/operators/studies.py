"""Aggregation of a series table to one row per study."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radlake.fields import STUDY_UID_COL
from radlake.frames import require_columns
from radlake.operators.rules import RuleSet
from radlake.operators.selection import nullify_non_finite


def roll_up_studies(series: DataFrame, rules: RuleSet) -> DataFrame:
    """Return each study's earliest date, modalities, scanners, series and instance counts, and contrast use.

    Scouts and documents are included, but thickness and dose come from volumetric series only.
    Series are pre-aggregated by scanner and modality, so ``collect_set`` processes few rows.
    """
    require_columns(series, ["contrast_bolus_agent", "ctdi_vol"])
    return (
        nullify_non_finite(series)
        .withColumn("is_volume", rules.is_volumetric())
        .groupBy(STUDY_UID_COL, "modality", "station_name")
        .agg(
            F.min("study_date").alias("study_date"),
            F.count("*").alias("series_count"),
            F.sum("instance_count").alias("instance_count"),
            F.count("contrast_bolus_agent").alias("with_contrast"),
            F.count_if("is_volume").alias("volumes"),
            F.expr("min(IF(is_volume, slice_thickness, NULL)) AS thinnest"),
            F.expr("max(IF(is_volume, ctdi_vol, NULL)) AS highest_dose"),
        )
        .groupBy(STUDY_UID_COL)
        .agg(
            F.min("study_date").alias("study_date"),
            F.sort_array(F.collect_set("modality")).alias("modalities"),
            F.sort_array(F.collect_set("station_name")).alias("stations"),
            F.sum("series_count").alias("series_count"),
            F.zeroifnull(F.sum("instance_count")).alias("instance_count"),
            (F.sum("with_contrast") > 0).alias("has_contrast"),
            F.sum("volumes").alias("volumetric_series"),
            F.min("thinnest").alias("min_slice_thickness"),
            F.max("highest_dose").alias("max_ctdi_vol"),
        )
    )
