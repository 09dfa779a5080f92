"""Compare CT doses in a series table with diagnostic reference levels (DRLs), excluding scouts.

Header doses are suitable for fleet-level statistics but undercount repeated exposures; for
individual irradiation events, see ``dose_reports``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from radlake.fields import SERIES_KEY
from radlake.frames import join_null_safe
from radlake.functions.ages import DAYS_PER_UNIT, age_days, age_years
from radlake.functions.exclusions import scout_free
from radlake.functions.normalize import DOSE_REGIONS, body_region
from radlake.functions.numbers import percent
from radlake.functions.sql import case_when, literal, rows_literal
from radlake.operators.parameters import compute_distribution
from radlake.operators.percentiles import compute_exact_percentiles
from radlake.operators.selection import nullify_non_finite, select_series

# Illustrative adult CTDIvol reference levels in mGy. Each site should pass its own.
ADULT_REFERENCE_LEVELS = {
    "HEAD": 60.0,
    "CHEST": 14.0,
    "ABDOMEN": 25.0,
    "ABDOMEN_PELVIS": 25.0,
}
ADULT_AGE = 18


def select_ct_doses(series: DataFrame) -> DataFrame:
    """Select non-scout CT series with a non-null dose and add a ``region`` column."""
    ct_series = select_series(
        series, "CT", where=F.isnotnull("ctdi_vol") & scout_free()
    )
    return ct_series.withColumn("region", body_region(vocabulary=DOSE_REGIONS))


def with_reference_levels(
    series: DataFrame, levels: Mapping[str, float] = ADULT_REFERENCE_LEVELS
) -> DataFrame:
    """Return ``select_ct_doses`` rows for the regions in ``levels``, adding the reference level as ``drl_mgy``."""
    branches = (
        (f"region = {literal(region)}", literal(float(drl_mgy)))
        for region, drl_mgy in levels.items()
    )
    level = F.expr(case_when(branches, "double(NULL)"))
    return select_ct_doses(series).withColumn("drl_mgy", level).dropna(subset="drl_mgy")


def find_doses_above_level(series: DataFrame, region: str, level: float) -> DataFrame:
    """Return the series in ``region`` whose dose exceeds ``level``, highest dose first."""
    return (
        select_ct_doses(series.filter(F.col("ctdi_vol") > level))
        .filter(F.col("region") == region)
        .selectExpr(
            *SERIES_KEY,
            "region AS body_part_normalized",
            "body_part_examined AS body_part_raw",
            "ctdi_vol",
            "manufacturer",
            "station_name",
        )
        # A global sort samples its input; shuffling first avoids scanning the source twice.
        .hint("rebalance")
        .orderBy(F.desc("ctdi_vol"), *SERIES_KEY)
    )


def compute_dose_percentiles_by_region(
    series: DataFrame, quantiles: Sequence[float] = (0.5, 0.75, 0.95)
) -> DataFrame:
    """Compute exact dose percentiles per region."""
    return compute_distribution(
        select_ct_doses(series), "CT", "ctdi_vol", ["region"], quantiles
    )


def compute_adult_compliance(
    series: DataFrame, levels: Mapping[str, float] = ADULT_REFERENCE_LEVELS
) -> DataFrame:
    """Compute the percentage of adult series above the reference level, per scanner and region."""
    return (
        with_reference_levels(series, levels)
        .filter(age_years() >= ADULT_AGE)
        .groupBy("station_name", "region", "drl_mgy")
        .agg(
            F.count("*").alias("series_count"),
            F.expr("count_if(ctdi_vol > drl_mgy) AS over_level"),
        )
        .withColumn("pct_over", percent("over_level", "series_count"))
    )


def _lookup_pediatric_level(levels: DataFrame) -> Column:
    """Return a struct column with the lowest reference level matching ``region`` and ``age_days``.

    ``levels`` is maintained manually and its age bands may overlap or repeat, so a join would duplicate series.
    """
    schema = "level_id bigint, region string, age_band string, min_age_days int, max_age_days int, drl_mgy double"
    valid_levels = (
        nullify_non_finite(levels.to(StructType.fromDDL(schema)))
        .dropna(subset="drl_mgy")
        .collect()
    )
    sorted_levels = (
        row.asDict()
        for row in sorted(valid_levels, key=lambda row: (row.drl_mgy, row.level_id))
    )
    in_band = "(age_days >= band.min_age_days) IS NOT FALSE AND (age_days < band.max_age_days) IS NOT FALSE"
    matches_sql = f"filter({rows_literal(sorted_levels, schema)}, band -> band.region = region AND {in_band})"
    return F.get(F.expr(matches_sql), 0)


def compute_pediatric_compliance(series: DataFrame, levels: DataFrame) -> DataFrame:
    """Compute the pediatric median dose and percentage of series above the DRL, per scanner, region and level.

    ``levels`` has the columns ``level_id``, ``region``, ``age_band``, ``min_age_days``, ``max_age_days``
    (exclusive) and ``drl_mgy``. Series with no matching level are grouped under a null level.
    """
    pediatric_series = (
        select_ct_doses(series)
        .withColumn("age_days", age_days())
        .filter(F.col("age_days") < ADULT_AGE * DAYS_PER_UNIT["Y"])
        .withColumn("level", _lookup_pediatric_level(levels))
    )
    keys = ["station_name", "region", "level"]
    exceedance_counts = pediatric_series.groupBy(*keys).agg(
        F.expr("sum(int(ctdi_vol > level.drl_mgy)) AS over_level")
    )
    return join_null_safe(
        compute_exact_percentiles(
            pediatric_series, keys, "ctdi_vol", {"median_ctdi": 0.5}
        ),
        exceedance_counts,
        keys,
    ).selectExpr(
        "station_name",
        "region",
        "level.level_id",
        "level.age_band",
        "level.drl_mgy",
        "row_count AS series_count",
        "median_ctdi",
        "over_level",
        "100D * over_level / row_count AS pct_over",
    )
