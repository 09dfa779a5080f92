"""Data quality checks on the raw layer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radlake.fields import (
    INSTANCE_UID_COL,
    PAYLOAD_COL,
    SERIES_UID_COL,
    SERIES_KEY,
    STUDY_UID_COL,
    UNTRIMMED_ID_FIELDS,
    get_fields,
)
from radlake.functions import first_elements
from radlake.functions.exclusions import has_label
from radlake.functions.payload import DECODED_TAGS_COL, Payload, non_empty_tags
from radlake.functions.sql import bind_variable, case_when, is_in
from radlake.functions.values import KIND_OF_VR, READERS
from radlake.operators.extract import with_fields, with_tag_count
from radlake.operators.series import extract_series_instances

# Maps each warn-only expectation to the field that should be constant within a series.
EXPECTATIONS = {
    "modality_is_series_constant": "modality",
    "manufacturer_is_series_constant": "manufacturer",
    "slice_thickness_is_series_constant_or_null": "slice_thickness",
}


def raw_table_summary(raw: DataFrame) -> DataFrame:
    """Count instances, studies, series and labelled scouts per modality."""
    return (
        with_fields(raw, get_fields("modality", "image_type"))
        .groupBy("modality", *SERIES_KEY)
        .agg(F.count("*").alias("instances"), F.count_if(has_label()).alias("scouts"))
        .groupBy("modality")
        .agg(
            F.sum("instances").alias("instance_count"),
            F.count_distinct(STUDY_UID_COL).alias("study_count"),
            F.count_distinct(SERIES_UID_COL).alias("series_count"),
            F.sum("scouts").alias("localizer_count"),
        )
    )


def extract_verification_fields(raw: DataFrame) -> DataFrame:
    """Extract each row's tag count and one field of each type, to verify that a load preserved them."""
    field_names = ("modality", "study_date", "slice_thickness", "rows_px", "image_type")
    return with_fields(with_tag_count(raw), get_fields(*field_names)).select(
        INSTANCE_UID_COL, *field_names, "tag_count"
    )


def count_id_mismatches(raw: DataFrame) -> DataFrame:
    """For each kind of id, count the rows whose payload id is missing or differs from the id column."""
    fields_by_kind = dict(zip(("study", "series", "sop"), UNTRIMMED_ID_FIELDS))
    with_payload_ids = with_fields(
        raw, [field.but(name=kind) for kind, field in fields_by_kind.items()]
    )
    count_structs = ", ".join(
        f"struct('{kind}' AS id_kind, count(*) AS total_rows,"
        f" count_if({kind} != {field.name}) AS divergent_rows,"
        f" count_if({kind} IS NULL) AS missing_rows)"
        for kind, field in fields_by_kind.items()
    )
    return with_payload_ids.selectExpr(f"array({count_structs}) AS counts").select(
        F.inline("counts")
    )


def find_inconsistent_series(raw: DataFrame) -> DataFrame:
    """Return the series in which a field expected to be constant varies, with distinct counts per field."""
    field_names = list(EXPECTATIONS.values())
    return (
        extract_series_instances(raw, get_fields(*field_names))
        .select(*SERIES_KEY, *field_names)
        .distinct()
        .groupBy(*SERIES_KEY)
        .agg(
            *(
                F.count_distinct(name).alias(f"{name}_distinct_count")
                for name in field_names
            )
        )
        .filter(" OR ".join(f"{name}_distinct_count > 1" for name in field_names))
    )


def build_expectation_failure_aggs() -> list[Column]:
    """Build one aggregate per expectation over a series' instances, true if the expectation fails.

    Comparing the minimum and maximum detects variation without collecting distinct values.
    """
    return [
        F.expr(f"(min({field}) != max({field})) IS TRUE AS {expectation}")
        for expectation, field in EXPECTATIONS.items()
    ]


def build_expectation_total_aggs() -> list[Column]:
    """Build aggregates that total the per-series flags from ``build_expectation_failure_aggs``."""
    return [
        *(
            F.expr(f"count_if({expectation}) AS {expectation}")
            for expectation in EXPECTATIONS
        ),
        F.expr(f"count_if({' OR '.join(EXPECTATIONS)}) AS violating_series"),
        F.expr("count(*) AS total_series"),
    ]


def build_expectation_report(raw: DataFrame) -> DataFrame:
    """Return one row per expectation, with the number of series that fail it."""
    total_columns = ["violating_series", "total_series"]
    return (
        extract_series_instances(raw, get_fields(*EXPECTATIONS.values()))
        .groupBy(*SERIES_KEY)
        .agg(*build_expectation_failure_aggs())
        .agg(*build_expectation_total_aggs())
        .unpivot(total_columns, list(EXPECTATIONS), "expectation", "failed_series")
        .select("expectation", "failed_series", *total_columns)
    )


def validate_tag_types(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Count the first elements that cannot be parsed as their declared type, per tag and VR.

    With ``strict``, the first invalid value fails the job instead. The error
    names the tag but omits the value, which may contain identifying information.
    """
    vrs_by_kind = {
        kind: [vr for vr, k in KIND_OF_VR.items() if k == kind]
        for kind in KIND_OF_VR.values()
    }
    is_invalid = case_when(
        (is_in("vr", vrs), f"{READERS[kind]('value')} IS NULL")
        for kind, vrs in vrs_by_kind.items()
    )
    error_expr = "raise_error(concat('Unreadable ', vr, ' value in tag ', tag_id))"
    invalid_value_expr = (
        f"IF({is_invalid}, {error_expr if strict else 'value'}, string(NULL))"
    )
    payload = Payload.of(raw, PAYLOAD_COL)
    element_expr = (
        "struct(tag.key AS key, tag.value.vr AS vr, tag.value.Value[0] AS value)"
    )
    typed_elements_expr = bind_variable(
        DECODED_TAGS_COL,
        payload.all_tags(),
        f"transform(map_entries({non_empty_tags(KIND_OF_VR)}), tag -> {element_expr})",
    )
    return (
        first_elements.tally(
            raw, payload, first_elements.of_vrs(KIND_OF_VR), typed_elements_expr
        )
        .withColumn("tag_id", F.upper("key"))
        .groupBy("tag_id", "vr", F.expr(invalid_value_expr).alias("invalid"))
        # Pre-aggregate, because min() on a string column would make Spark sort all values.
        .agg(F.sum("occurrences").alias("count"))
        .groupBy("tag_id", "vr")
        .agg(
            F.sum("count").alias("checked_values"),
            F.expr("sum(IF(invalid IS NULL, 0, count)) AS invalid_values"),
            F.min("invalid").alias("first_invalid"),
        )
    )


def measure_scout_contamination(raw: DataFrame) -> DataFrame:
    """Summarize slice thickness by manufacturer, modality and image class to show how scouts distort it."""
    fields = get_fields("manufacturer", "modality", "image_type", "slice_thickness")
    return (
        with_fields(raw, fields)
        .groupBy(
            "manufacturer", "modality", F.get("image_type", 2).alias("image_type_class")
        )
        .agg(
            F.count("*").alias("instance_count"),
            F.avg("slice_thickness").alias("avg_mm"),
            F.min("slice_thickness").alias("min_mm"),
            F.max("slice_thickness").alias("max_mm"),
        )
    )
