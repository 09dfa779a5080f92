"""De-identification of results: column screening, date generalization and small-cell suppression."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radlake.fields import DIRECT_IDENTIFIERS, FREE_TEXT_FIELDS, get_fields
from radlake.frames import join_null_safe, require_columns
from radlake.functions.ages import DAYS_PER_UNIT, age_days, age_number, age_years
from radlake.functions.payload import Field
from radlake.functions.periods import period_start
from radlake.functions.sql import identifier
from radlake.operators.extract import with_fields
from radlake.sources.scratch import materialize

IDENTIFIER_TAGS = tuple(field.path for field in DIRECT_IDENTIFIERS)

# A release that includes ages at or above this threshold has its dates truncated to the year.
HIGH_AGE_THRESHOLD = 89

# Conventional minimum cell sizes for internal research and external release.
INTERNAL_K = 5
EXTERNAL_K = 11

COARSENING_GRAINS = ("day", "week", "month", "quarter")
SUPPRESSED = "suppressed"

# Inclusive lower bound of each age band, in years.
AGE_BANDS = (0, 1, 5, 10, 15, 18, 45, 65, 80)


class ColumnScreeningResult(NamedTuple):
    """The requested columns, split into released and withheld."""

    released: list[str]
    withheld: list[str]


def screen_columns(
    columns: Sequence[str], allow_free_text: bool = False
) -> ColumnScreeningResult:
    """Withhold direct identifiers always, and free text unless it is explicitly allowed."""
    blocked = {
        f.name
        for f in (*DIRECT_IDENTIFIERS, *(() if allow_free_text else FREE_TEXT_FIELDS))
    }
    return ColumnScreeningResult(
        [column for column in columns if column.lower() not in blocked],
        [column for column in columns if column.lower() in blocked],
    )


def reject_direct_identifiers(*requested: Field | str | None) -> None:
    """Raise ``ValueError`` if a tag id, or any tag in a field's paths, is a direct identifier."""
    paths = (
        path
        for item in requested
        for path in (item.paths if isinstance(item, Field) else [[item]])
    )
    blocked = [tag_id for path in paths for tag_id in path if tag_id in IDENTIFIER_TAGS]
    if blocked:
        raise ValueError(
            f"Tags {blocked} are direct identifiers; their values are never shown"
        )


def truncate_dates(df: DataFrame, grain_expr: str) -> DataFrame:
    """Truncate every date and timestamp column to the grain given by the SQL expression ``grain_expr``."""
    date_columns = [
        name
        for name, dtype in df.dtypes
        if dtype in ("date", "timestamp", "timestamp_ntz")
    ]
    return df.withColumns(
        {
            name: F.expr(f"trunc({identifier(name)}, {grain_expr})")
            for name in date_columns
        }
    )


def coarsen_dates(df: DataFrame, cohort_by: Sequence[str] = ()) -> DataFrame:
    """Truncate dates to the month, or to the year if any age in the cohort reaches ``HIGH_AGE_THRESHOLD``.

    The comparison ignores the age unit, which errs on the safe side. The grain
    is added as ``date_grain``. ``cohort_by`` lists the columns that identify a
    cohort; by default all rows form one cohort.
    """
    grain = (
        F.when(F.max(age_number()) >= HIGH_AGE_THRESHOLD, "year")
        .otherwise("month")
        .alias("date_grain")
    )
    if cohort_by:
        with_grain = join_null_safe(
            df, materialize(df.groupBy(*cohort_by).agg(grain), "grains"), cohort_by
        )
    else:
        with_grain = df.withColumn("date_grain", df.agg(grain).scalar())
    return truncate_dates(with_grain, "date_grain")


def age_band() -> Column:
    """Bucket ``patient_age`` into ``AGE_BANDS``, with labels such as ``18-44`` or ``80+``."""
    years = F.coalesce(age_years(), F.floor(age_days() / DAYS_PER_UNIT["Y"]))
    band = F.when(years >= AGE_BANDS[-1], f"{AGE_BANDS[-1]}+")
    for start, end in zip(AGE_BANDS, AGE_BANDS[1:]):
        band = band.when(
            years < end, f"{start}-{end - 1}" if end - start > 1 else str(start)
        )
    return band


def _compute_cell_sizes(
    df: DataFrame, quasi_identifiers: Sequence[str], k: int
) -> DataFrame:
    require_columns(df, quasi_identifiers)
    if k < 1:
        raise ValueError(f"k must be at least 1; got {k}")
    return df.groupBy(*quasi_identifiers).agg(F.count("*").alias("cell_size"))


def find_small_cells(
    df: DataFrame, quasi_identifiers: Sequence[str], k: int = INTERNAL_K
) -> DataFrame:
    """Return the quasi-identifier combinations shared by fewer than ``k`` rows."""
    return _compute_cell_sizes(df, quasi_identifiers, k).filter(F.col("cell_size") < k)


def plan_cell_release(
    df: DataFrame,
    retained_columns: Sequence[str],
    droppable_column: str,
    k: int = INTERNAL_K,
) -> DataFrame:
    """Determine whether and how each cell of ``retained_columns`` and ``droppable_column`` may be released.

    Cells with at least ``k`` rows are released unchanged. Smaller cells are merged with each other
    by suppressing ``droppable_column`` (``is_merged``). ``cell_size`` is the row count of the final
    cell, or null if that is still below ``k``. ``own_rows`` is the row count before merging.
    """
    cells = _compute_cell_sizes(
        df, [*retained_columns, droppable_column], k
    ).withColumnRenamed("cell_size", "own_rows")
    cells = cells.withColumn("is_merged", F.col("own_rows") < k)
    merged = cells.groupBy(*retained_columns).agg(
        F.expr("sum(IF(is_merged, own_rows, 0)) AS merged_rows")
    )
    size = F.expr("IF(is_merged, merged_rows, own_rows)")
    return (
        join_null_safe(cells, merged, retained_columns)
        .withColumn("cell_size", F.when(size >= k, size))
        .drop("merged_rows")
    )


def count_with_suppression(
    df: DataFrame, quasi_identifiers: Sequence[str], k: int = EXTERNAL_K
) -> DataFrame:
    """Count rows per quasi-identifier combination, suppressing counts below ``k``."""
    size = F.col("cell_size")
    return _compute_cell_sizes(df, quasi_identifiers, k).select(
        *quasi_identifiers,
        F.when(size >= k, size).alias("series_count"),
        (size < k).alias("is_suppressed"),
    )


def generalize_to_k_anonymity(
    df: DataFrame,
    quasi_identifiers: Sequence[str],
    date_column: str = "study_date",
    k: int = INTERNAL_K,
    grains: Sequence[str] = COARSENING_GRAINS,
) -> DataFrame:
    """Release counts at the finest of ``grains`` at which at least ``k`` unreleased rows share a cell.

    Cells still below ``k`` at the last grain are summed into one ``suppressed`` row.
    Rows are pre-aggregated by day, so a window partition holds one row per day of its period.
    """
    daily_counts = _compute_cell_sizes(
        df.dropna(subset=date_column), [*quasi_identifiers, date_column], k
    )
    daily_counts = (
        daily_counts.repartition(*quasi_identifiers)
        if quasi_identifiers
        else daily_counts
    )
    daily_counts = daily_counts.withColumn("release", F.lit(None))
    for grain in grains:
        period = period_start(date_column, grain)
        unreleased_count = F.sum(F.when(F.isnull("release"), F.col("cell_size")))
        meets_threshold = (
            unreleased_count.over(Window.partitionBy(*quasi_identifiers, period)) >= k
        )
        cell = F.struct(
            *quasi_identifiers,
            F.lit(grain).alias("date_grain"),
            period.alias("period_start"),
        )
        daily_counts = daily_counts.withColumn(
            "release", F.coalesce("release", F.when(meets_threshold, cell))
        )
    return (
        daily_counts.groupBy("release")
        .agg(F.sum("cell_size").alias("cell_size"))
        .select("release.*", "cell_size")
        .fillna({"date_grain": SUPPRESSED})
    )


def identifier_exposure(raw: DataFrame) -> DataFrame:
    """Count the rows per modality that contain each direct identifier or leak one in free text."""
    fields_by_metric = {
        "with_patient_name": "patient_name",
        "with_referrer": "referring_physician_name",
        "with_operator": "operators_name",
        "with_patient_id": "patient_id",
        "with_accession": "accession_number",
    }
    text_columns = ("protocol_name", "study_description", "series_description")
    leak_condition = " OR ".join(
        f"({phi_column} != '' AND contains(upper({text_column}), upper({phi_column})))"
        for text_column in text_columns
        for phi_column in ("family_name", "patient_id")
    )
    return (
        with_fields(
            raw, get_fields("modality", *fields_by_metric.values(), *text_columns)
        )
        .withColumn(
            "family_name", F.expr("trim(substring_index(patient_name, '^', 1))")
        )
        .groupBy("modality")
        .agg(
            F.count("*").alias("instance_count"),
            *(
                F.expr(f"count_if({field} != '') AS {metric}")
                for metric, field in fields_by_metric.items()
            ),
            F.expr(f"count_if({leak_condition}) AS free_text_leaks"),
        )
    )
