"""Reports on how free-text values in a series table are normalized.

Each report aggregates by raw value first, so normalization runs once per distinct spelling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radlake.frames import evaluate_once, join_null_safe
from radlake.functions.ages import age_days, age_number, age_unit, age_years
from radlake.functions.normalize import body_region, vendor


def _count_spellings(series: DataFrame, *columns: str) -> DataFrame:
    return series.groupBy(*columns).agg(F.count("*").alias("series_count"))


def summarize_manufacturer_spellings(series: DataFrame) -> DataFrame:
    """Return each raw manufacturer value with its vendor, its series count and the vendor's total."""
    spelling_counts = _count_spellings(series, "manufacturer").withColumn(
        "vendor", vendor()
    )
    vendor_counts = spelling_counts.groupBy("vendor").agg(
        F.sum("series_count").alias("vendor_series")
    )
    return join_null_safe(spelling_counts, vendor_counts, ["vendor"]).select(
        "manufacturer", "vendor", "series_count", "vendor_series"
    )


def summarize_body_part_spellings(series: DataFrame) -> DataFrame:
    """Return each raw body part value with its region, both with and without spine-level detail."""
    return _count_spellings(series, "body_part_examined").select(
        "body_part_examined",
        body_region().alias("region"),
        body_region(spine_levels=True).alias("region_detail"),
        "series_count",
    )


def summarize_age_spellings(series: DataFrame) -> DataFrame:
    """Return each raw age value with its parsed number, unit, years and days."""
    return _count_spellings(series, "patient_age").select(
        "patient_age",
        age_number().alias("age_number"),
        age_unit().alias("age_unit"),
        age_years().alias("age_years"),
        age_days().alias("age_days"),
        "series_count",
    )


def count_series_by_age_unit(series: DataFrame) -> DataFrame:
    """Count series per age unit and flag whether a filter on age in years can match them.

    Bare numbers, which such a filter treats as years, have the unit ``none``. Null and unparseable
    ages, which it drops, have the unit ``unknown``.
    """
    unit = F.when(F.isnull("age_number"), "unknown").otherwise(
        F.coalesce("age_unit", F.lit("none"))
    )
    return (
        summarize_age_spellings(series)
        .groupBy(
            unit.alias("age_unit"), F.isnotnull("age_years").alias("reads_as_years")
        )
        .agg(F.sum("series_count").alias("series_count"))
    )


def find_suspect_spellings(series: DataFrame) -> DataFrame:
    """Find spellings whose vendor or region comes from matching an abbreviation inside a longer word."""
    spellings = series.unpivot(
        [], ["manufacturer", "body_part_examined"], "column_name", "spelling"
    )

    def normalize_spelling(strict: bool) -> Column:
        vendor_case = F.when(
            F.col("column_name") == "manufacturer", vendor("spelling", strict=strict)
        )
        return vendor_case.otherwise(body_region("spelling", strict=strict))

    spelling_counts = _count_spellings(spellings, "column_name", "spelling").withColumn(
        "normalized", normalize_spelling(False)
    )
    with_strict_result = evaluate_once(
        spelling_counts, "whole_word_result", normalize_spelling(True)
    )
    return with_strict_result.filter("normalized != whole_word_result")
