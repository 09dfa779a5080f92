"""Extract columns and tag rows from payloads, parsing each payload once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radlake.fields import (
    FIELDS_BY_NAME,
    CORE_FIELDS,
    INGESTION_TIMESTAMP_COL,
    INSTANCE_UID_COL,
    PAYLOAD_COL,
    RAW_COLUMNS,
    SERIES_UID_COL,
    STUDY_UID_COL,
    UNTRIMMED_ID_FIELDS,
)
from radlake.frames import evaluate_once
from radlake.functions.payload import DECODED_TAGS_COL, Field, Payload
from radlake.functions.sql import identifier, is_in
from radlake.functions.values import combine_date_time

# Accepted source column names for each ID, in order of precedence.
ID_NAME_VARIANTS = {
    STUDY_UID_COL: ("study_instance_uid", "study_uid", "studyinstanceuid", "studyuid"),
    SERIES_UID_COL: (
        "series_instance_uid",
        "series_uid",
        "seriesinstanceuid",
        "seriesuid",
    ),
    INSTANCE_UID_COL: ("sop_instance_uid", "sop_uid", "instance_uid", "sopinstanceuid"),
}

# The acquisition date and time fields, and the timestamp expression derived from them.
ACQUISITION_FIELDS = (
    FIELDS_BY_NAME["acquisition_date"],
    FIELDS_BY_NAME["acquisition_time"].but(kind="time"),
    Field("acquisition_datetime", "0008002A", "datetime"),
)
_FROM_DATE_AND_TIME = combine_date_time("acquisition_date", "acquisition_time")
ACQUIRED_AT = f"coalesce({_FROM_DATE_AND_TIME}, acquisition_datetime)"


def _add_fields(
    raw: DataFrame, payload: Payload, tags_expr: str, fields: Sequence[Field]
) -> DataFrame:
    replaced_cols = {DECODED_TAGS_COL, *(field.name for field in fields)}
    passthrough_cols = (
        identifier(column) for column in raw.columns if column not in replaced_cols
    )
    field_exprs = (
        f"{payload.read(field)} AS {identifier(field.name)}" for field in fields
    )
    return evaluate_once(raw, DECODED_TAGS_COL, tags_expr).selectExpr(
        *passthrough_cols, DECODED_TAGS_COL, *field_exprs
    )


def with_fields(
    raw: DataFrame, fields: Sequence[Field], payload: str = PAYLOAD_COL
) -> DataFrame:
    """Add or replace a column for each of ``fields``, and store their tags in ``DECODED_TAGS_COL``."""
    payload_reader = Payload.of(raw, payload)
    return _add_fields(raw, payload_reader, payload_reader.tags_for(fields), fields)


def with_all_tags(
    raw: DataFrame, fields: Sequence[Field] = (), key_filter: str | None = None
) -> DataFrame:
    """Add top-level fields like ``with_fields``, with a map of all tags in ``DECODED_TAGS_COL``.

    ``key_filter`` restricts the map as in ``Payload.all_tags``; the tags of ``fields`` are always included.
    """
    payload_reader = Payload.of(raw, PAYLOAD_COL)
    if key_filter is not None:
        key_filter = f"({key_filter}) OR {is_in('key', (path[0] for field in fields for path in field.paths))}"
    return _add_fields(raw, payload_reader, payload_reader.all_tags(key_filter), fields)


def with_tag_count(raw: DataFrame) -> DataFrame:
    """Add ``tag_count``, the number of top-level keys; null if the payload is not a JSON object."""
    return evaluate_once(
        raw, "tag_count", f"array_size({Payload.of(raw, PAYLOAD_COL).keys()})"
    )


def explode_tags(
    raw: DataFrame, fields: Sequence[Field] = (), key_filter: str | None = None
) -> DataFrame:
    """Explode each payload into one row per top-level key, or one row with a null ``tag_id`` if it has none.

    In addition to ``fields`` and the raw columns other than the payload, each row has the
    uppercased ``tag_id``, its ``vr``, its first element as untrimmed text (``value``) and ``is_bulk``.

    To read only the values of a few tags, pass ``key_filter``, a SQL predicate on the unnormalized ``key``.
    Only matching keys and those of ``fields`` are then returned, without ``vr`` and ``is_bulk``.
    """
    tags_df = with_all_tags(raw, fields, key_filter).drop(PAYLOAD_COL)
    tag_exprs = ["get(_tag.Value, 0) AS value"]
    if key_filter is None:
        tag_exprs = [
            "_tag.vr AS vr",
            *tag_exprs,
            "_tag.BulkDataURI IS NOT NULL AS is_bulk",
        ]
    return (
        tags_df.selectExpr("*", f"explode_outer({DECODED_TAGS_COL}) AS (_key, _tag)")
        .selectExpr("*", "upper(_key) AS tag_id", *tag_exprs)
        .drop(DECODED_TAGS_COL, "_key", "_tag")
    )


def prefilter_by_substrings(raw: DataFrame, *substrings: str) -> DataFrame:
    """Drop rows whose payload definitely contains none of ``substrings``, without parsing it."""
    return raw.filter(Payload.of(raw, PAYLOAD_COL).may_mention(*substrings))


def normalize_raw_schema(source_df: DataFrame, payload: str = PAYLOAD_COL) -> DataFrame:
    """Normalize a raw table to the standard five-column schema.

    Each ID is read from a column listed in ``ID_NAME_VARIANTS``, falling back to
    the payload if none exists. A missing ingestion timestamp becomes null.
    """
    Payload.of(source_df, payload)
    column_lookup = {column.lower(): column for column in source_df.columns}
    source_exprs = {
        PAYLOAD_COL: identifier(payload),
        INGESTION_TIMESTAMP_COL: column_lookup.get(
            INGESTION_TIMESTAMP_COL, "timestamp(NULL)"
        ),
    }
    for name, variants in ID_NAME_VARIANTS.items():
        matched_col = next(
            (
                column_lookup[variant]
                for variant in variants
                if variant in column_lookup
            ),
            None,
        )
        if matched_col:
            source_exprs[name] = identifier(matched_col)
    raw = source_df.selectExpr(
        *(f"{source_expr} AS {name}" for name, source_expr in source_exprs.items())
    )
    missing_fields = [
        field for field in UNTRIMMED_ID_FIELDS if field.name not in source_exprs
    ]
    return (with_fields(raw, missing_fields) if missing_fields else raw).select(
        *RAW_COLUMNS
    )


def extract_instances(
    raw: DataFrame, fields: Sequence[Field] = CORE_FIELDS, payload: str = PAYLOAD_COL
) -> DataFrame:
    """Extract the typed ``fields`` and the ingestion timestamp from each raw row."""
    field_cols = [identifier(field.name) for field in fields]
    return with_fields(raw, fields, payload).selectExpr(
        *field_cols, INGESTION_TIMESTAMP_COL
    )


def extract_acquisition_timestamps(raw: DataFrame) -> DataFrame:
    """Extract acquisition timestamps from the date and time tags, falling back to the datetime tag."""
    return with_fields(raw, ACQUISITION_FIELDS).select(
        INSTANCE_UID_COL,
        F.expr(ACQUIRED_AT).alias("acquired_at"),
        F.timestamp_seconds(F.unix_seconds(F.expr(ACQUIRED_AT))).alias(
            "acquired_second"
        ),
        F.when(F.isnotnull(F.expr(_FROM_DATE_AND_TIME)), "date_and_time")
        .when(F.isnotnull("acquisition_datetime"), "datetime")
        .alias("time_source"),
    )
