"""Full rebuilds of the curated series table and the study table derived from it."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from radlake.fields import (
    EXTENDED_FIELDS,
    ID_COLUMNS,
    PAYLOAD_COL,
    SERIES_FIELDS,
    SERIES_KEY,
)
from radlake.frames import require_columns
from radlake.functions.payload import Field
from radlake.operators import quality
from radlake.operators.catalog import origin_comment
from radlake.operators.privacy import reject_direct_identifiers
from radlake.operators.rules import RuleSet, classify
from radlake.operators.series import roll_up
from radlake.operators.studies import roll_up_studies
from radlake.plans import defaults
from radlake.plans.raw_layer import read_raw
from radlake.sources.tables import Source, cluster_by_range, read_table, replace_table

log = logging.getLogger(__name__)

# The series ID comes last so that even a placeholder study is spread over many files.
CLUSTER_COLUMNS = ("modality", *SERIES_KEY)


class SeriesBuildResult(NamedTuple):
    """The stored table and run metrics: total series count and failed series per expectation."""

    table: DataFrame
    metrics: dict[str, int]


def build_series_table(
    spark: SparkSession,
    raw: Source = defaults.RAW_TABLE,
    payload_column: str = PAYLOAD_COL,
    rules: Source | None = defaults.RULES_TABLE,
    target: str = defaults.SERIES_TABLE,
    extra_fields: Sequence[Field] = (),
    extended: bool = False,
) -> SeriesBuildResult:
    """Overwrite the series table with one row per series, classified by the rules.

    Payloads are parsed once. Fields that vary within a series are counted in the
    same pass and logged as warnings; they do not drop rows or fail the run. A failed
    run leaves the existing table unchanged.

    Args:
        spark: The Spark session.
        raw: The raw table, with a string or VARIANT payload.
        payload_column: The name of the raw table's payload column.
        rules: The classification rules, or ``None`` to omit ``series_type``.
        target: The table to overwrite. It is clustered for fast reads by modality and study.
        extra_fields: Additional tags to extract, each with its column name and type.
        extended: Add the dose, contrast, time and site columns, and populate the
            parameters of multi-frame objects from their shared functional group.
    """
    fields = [*(EXTENDED_FIELDS if extended else SERIES_FIELDS), *extra_fields]
    column_names = [field.name.lower() for field in fields] + [
        *ID_COLUMNS,
        "instance_count",
        "series_type",
    ]
    if duplicate_columns := sorted(
        {name for name in column_names if column_names.count(name) > 1}
    ):
        raise ValueError(
            f"The series table already has the columns {duplicate_columns}"
        )
    reject_direct_identifiers(*extra_fields)

    series_df = roll_up(
        read_raw(spark, raw, payload_column),
        fields,
        quality.build_expectation_failure_aggs(),
    )
    if rules is not None:
        series_df = classify(series_df, RuleSet(read_table(spark, rules)))
    observation = Observation()
    observed_df = cluster_by_range(series_df, CLUSTER_COLUMNS).observe(
        observation, *quality.build_expectation_total_aggs()
    )
    table = replace_table(
        _with_column_comments(observed_df.drop(*quality.EXPECTATIONS), fields), target
    )

    require_columns(table, (field.name for field in fields))
    metrics = observation.get
    log.info(
        "%s: %d series in %d columns",
        target,
        metrics["total_series"],
        len(table.columns),
    )
    _log_expectation_failures({name: metrics[name] for name in quality.EXPECTATIONS})
    return SeriesBuildResult(table, metrics)


def build_study_table(
    spark: SparkSession,
    series: Source = defaults.SERIES_TABLE,
    rules: Source = defaults.RULES_TABLE,
    target: str = defaults.STUDY_TABLE,
) -> DataFrame:
    """Overwrite the study table from a series table, which must have the dose and contrast columns."""
    return replace_table(
        roll_up_studies(read_table(spark, series), RuleSet(read_table(spark, rules))),
        target,
    )


def record_expectations(
    spark: SparkSession,
    raw: Source = defaults.RAW_TABLE,
    target: str = defaults.EXPECTATIONS_TABLE,
    payload_column: str = PAYLOAD_COL,
) -> DataFrame:
    """Evaluate the warn-only expectations and store their counts without building the series table."""
    report_df = replace_table(
        quality.build_expectation_report(read_raw(spark, raw, payload_column)), target
    )
    rows = report_df.take(len(quality.EXPECTATIONS))
    _log_expectation_failures({row.expectation: row.failed_series for row in rows})
    return report_df


def _with_column_comments(series_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    column_metadata = {
        field.name: {"comment": origin_comment(field)} for field in fields
    }
    return series_df.select(
        *(
            (
                F.col(c).alias(c, metadata=column_metadata[c])
                if c in column_metadata
                else c
            )
            for c in series_df.columns
        )
    )


def _log_expectation_failures(failure_counts: Mapping[str, int]) -> None:
    for expectation, count in failure_counts.items():
        if count:
            log.warning("Expectation %s is not met by %d series", expectation, count)
