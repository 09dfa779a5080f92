"""Aggregation of instances to one row per series.

Each field independently takes the series' first non-null value, ordered by
instance id and then by value. As a plain minimum, this is deterministic, supports
partial aggregation before the shuffle regardless of series size, and allows
roll-ups of separate batches to be merged without the raw rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radlake.fields import (
    INGESTION_TIMESTAMP_COL,
    INSTANCE_UID_COL,
    SERIES_FIELDS,
    SERIES_KEY,
    SERIES_KEY_FIELDS,
)
from radlake.functions.payload import Field
from radlake.functions.sql import identifier
from radlake.operators.extract import with_fields

LAST_INGESTED = "_last_ingestion_timestamp"
SOURCE_INSTANCE_IDS = "_picked_from"


def first_pick(column: str, instance_id_expr: str = INSTANCE_UID_COL) -> str:
    """Build a SQL aggregate that returns the first non-null ``value`` and its source ``instance``."""
    column = identifier(column)
    return f"min(struct({instance_id_expr} AS instance, {column} AS value)) FILTER (WHERE {column} IS NOT NULL)"


def first_non_null(column: str) -> Column:
    """Build an aggregate for the first non-null value of ``column``, aliased to the same name."""
    return F.expr(f"{first_pick(column)}.value AS {identifier(column)}")


def extract_series_instances(raw: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return the raw rows with ``fields``, keyed by the trimmed study and series ids from their payloads."""
    return with_fields(raw, [*SERIES_KEY_FIELDS, *fields])


def roll_up(
    raw: DataFrame, fields: Sequence[Field] = SERIES_FIELDS, also: Sequence[Column] = ()
) -> DataFrame:
    """Return one row per series with ``fields``, instance count, last ingestion time and the ``also`` aggregates."""
    return (
        extract_series_instances(raw, fields)
        .groupBy(*SERIES_KEY)
        .agg(
            *(first_non_null(field.name) for field in fields),
            F.count("*").alias("instance_count"),
            F.max(INGESTION_TIMESTAMP_COL).alias(LAST_INGESTED),
            *also,
        )
    )


def build_partial_roll_up(
    raw: DataFrame, fields: Sequence[Field] = SERIES_FIELDS
) -> DataFrame:
    """Return ``roll_up`` plus ``SOURCE_INSTANCE_IDS``, which records each value's source instance id."""
    field_names = [field.name for field in fields]
    return roll_up(raw, fields, also=[_picked_from(field_names, first_pick)])


def merge_roll_ups(
    partial_roll_ups: DataFrame, also: Sequence[Column] = ()
) -> DataFrame:
    """Merge ``build_partial_roll_up`` results into the equivalent of one roll-up over all their source rows."""
    field_names = partial_roll_ups.schema[SOURCE_INSTANCE_IDS].dataType.names

    def build_merge_agg(name: str) -> str:
        return first_pick(name, f"{SOURCE_INSTANCE_IDS}.{identifier(name)}")

    return partial_roll_ups.groupBy(*SERIES_KEY).agg(
        *(
            F.expr(f"{build_merge_agg(name)}.value AS {identifier(name)}")
            for name in field_names
        ),
        F.sum("instance_count").alias("instance_count"),
        F.max(LAST_INGESTED).alias(LAST_INGESTED),
        _picked_from(field_names, build_merge_agg),
        *also,
    )


def _picked_from(field_names: Sequence[str], build_agg: Callable[[str], str]) -> Column:
    struct_fields = ", ".join(
        f"{build_agg(name)}.instance AS {identifier(name)}" for name in field_names
    )
    return F.expr(f"struct({struct_fields}) AS {SOURCE_INSTANCE_IDS}")
