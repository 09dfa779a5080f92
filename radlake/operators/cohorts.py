"""Select and summarize research cohorts from a series table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radlake.fields import SERIES_KEY, STUDY_UID_COL
from radlake.frames import all_of, require_columns
from radlake.functions.ages import age_days, age_unit, age_years
from radlake.functions.exclusions import scout_free
from radlake.functions.normalize import contains_any
from radlake.functions.numbers import Threshold, compare
from radlake.operators.privacy import (
    HIGH_AGE_THRESHOLD,
    coarsen_dates,
    truncate_dates,
    screen_columns,
)
from radlake.operators.selection import Modalities, select_series

COHORT_COLUMNS = (
    *SERIES_KEY,
    "modality",
    "manufacturer",
    "body_part_examined",
    "study_date",
    "patient_age",
    "slice_thickness",
    "contrast_bolus_agent",
)


@dataclass(frozen=True)
class CohortCriteria:
    """Inclusion criteria for a cohort. Scouts are always excluded, and unset criteria are ignored.

    Ranges are inclusive, search terms match as case-insensitive substrings, and a null or
    unparseable value fails its filter.

    Attributes:
        modalities: One or more modalities.
        body_parts: Search terms; the body part must contain at least one.
        manufacturers: Search terms; the manufacturer must contain at least one.
        excluded_protocols: Search terms that the protocol name must not contain.
        age_years: Age range in years. Ages recorded in other units are excluded.
        age_days: Age range in days, for ages recorded in any unit. Use this for infants.
        study_dates: The earliest and latest study date.
        parameters: Filters of the form (column, comparison, threshold).
        contrast: Whether a contrast agent must or must not be recorded.
    """

    modalities: Modalities = None
    body_parts: Sequence[str] = ()
    manufacturers: Sequence[str] = ()
    excluded_protocols: Sequence[str] = ()
    age_years: tuple[int, int] | None = None
    age_days: tuple[int, int] | None = None
    study_dates: tuple[dt.date | None, dt.date | None] = (None, None)
    parameters: Sequence[tuple[str, str, Threshold]] = ()
    contrast: bool | None = None

    def members(self, series: DataFrame) -> DataFrame:
        """Return the series that meet the criteria. Dates are not coarsened, so use only within a job."""
        require_columns(series, (column for column, _, _ in self.parameters))
        return select_series(
            series, self.modalities, *self.study_dates, where=all_of(self._tests())
        )

    def _tests(self) -> Iterator[Column]:
        yield from (compare(*condition) for condition in self.parameters)
        yield scout_free()
        if self.contrast is not None:
            yield F.isnotnull("contrast_bolus_agent") == self.contrast
        if self.body_parts:
            yield contains_any("body_part_examined", self.body_parts)
        if self.manufacturers:
            yield contains_any("manufacturer", self.manufacturers)
        if self.excluded_protocols:
            yield ~contains_any("protocol_name", self.excluded_protocols)
        if self.age_years:
            yield age_years().between(*self.age_years)
        if self.age_days:
            yield age_days().between(*self.age_days)


def select_cohort(
    series: DataFrame,
    criteria: CohortCriteria,
    columns: Sequence[str] = COHORT_COLUMNS,
    allow_free_text: bool = False,
) -> DataFrame:
    """Select the cohort's series for release, coarsening dates and rejecting potentially identifying columns."""
    blocked_columns = screen_columns(columns, allow_free_text).withheld
    if blocked_columns:
        raise ValueError(
            f"Columns {blocked_columns} may identify patients and cannot be released"
        )
    require_columns(series, columns)
    cohort = criteria.members(series)
    if criteria.age_years and criteria.age_years[1] < HIGH_AGE_THRESHOLD:
        return truncate_dates(cohort, "'month'").select(*columns)
    return coarsen_dates(cohort).select(*columns)


def summarize_cohort(cohort: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Compute the size, manufacturer count, date range and median age of a ``select_cohort`` result."""
    return cohort.groupBy(*by).agg(
        F.count_distinct(STUDY_UID_COL).alias("cohort_size_studies"),
        F.count("*").alias("cohort_size_series"),
        F.count_distinct("manufacturer").alias("distinct_manufacturers"),
        F.min("study_date").alias("earliest_study"),
        F.max("study_date").alias("latest_study"),
        # The exact median keeps one counter per integer age, so memory is bounded for any cohort size.
        F.median(age_years()).alias("median_age_years"),
    )


def find_excluded_by_age_unit(series: DataFrame, criteria: CohortCriteria) -> DataFrame:
    """Return series that meet all other criteria but fail ``age_years`` because their age is not in years."""
    is_excluded = (age_unit() != "Y") & F.lit(criteria.age_years is not None)
    return replace(criteria, age_years=None).members(series).filter(is_excluded)
