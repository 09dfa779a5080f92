"""Radiation dose metrics from the dose reports and image headers in the raw layer.

A dose report's content is a tree of coded items. Each irradiation event is an
item whose measurements are stored in its descendants, at any depth.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radlake.fields import (
    FIELDS_BY_NAME,
    INSTANCE_UID_COL,
    SERIES_UID_COL,
    STUDY_UID_COL,
    get_fields,
)
from radlake.functions.exclusions import has_label
from radlake.functions.normalize import DOSE_REGIONS, body_region, vendor
from radlake.functions.payload import Field
from radlake.functions.sql import case_when, is_in, literal
from radlake.functions.trees import flatten_tree
from radlake.functions.values import as_double, as_text
from radlake.operators.extract import with_fields
from radlake.operators.percentiles import (
    compute_exact_percentiles,
    build_percentile_names,
)
from radlake.operators.privacy import age_band, coarsen_dates, truncate_dates
from radlake.operators.versions import current_fields
from radlake.sources.scratch import materialize

# SOP class UIDs of structured reports, keyed by the inventory column that counts them.
XRAY_DOSE_CLASS = "1.2.840.10008.5.1.4.1.1.88.67"
REPORT_CLASSES = {
    "xray_reports": [XRAY_DOSE_CLASS],
    "tracer_reports": ["1.2.840.10008.5.1.4.1.1.88.68"],
    "other_reports": ["1.2.840.10008.5.1.4.1.1.88.33", "1.2.840.10008.5.1.4.1.1.88.22"],
}

CONTENT_SEQUENCE_TAG = "0040A730"

# DCM concept codes for the irradiation event, its numeric measurements and its phantom type.
EVENT_CODE = "113820"
MEASURE_CODES = {"ctdi_vol": "113830", "dlp": "113838", "kvp": "113733"}
PHANTOM_CODE = "113819"

# The (sequence, tag) path to each attribute of a content item.
_CONTENT_ITEM_PATHS = {
    "code": ("0040A043", "00080100"),
    "scheme": ("0040A043", "00080102"),
    "number": ("0040A300", "0040A30A"),
    "meaning": ("0040A168", "00080104"),
}

# Non-CT dose header fields, mapped to the modalities that use them.
OTHER_DOSE_METRICS = {
    Field("mean_glandular_dose", "00400316", "double"): ["MG"],
    Field("dose_area_product", "0018115E", "double"): ["XA", "RF", "DX", "CR"],
    Field("administered_activity", "00181074", "double"): ["PT", "NM"],
}

_REPORT_FIELDS = (
    *get_fields("modality", "sop_class_uid"),
    Field("content", CONTENT_SEQUENCE_TAG, "list"),
)
_IS_DOSE_REPORT = f"modality = 'SR' AND sop_class_uid = '{XRAY_DOSE_CLASS}'"
_EVENT_COLUMNS = (*MEASURE_CODES, "phantom_type")


def _has_concept_code(code: str) -> str:
    return f"trim(item.code) = '{code}' AND trim(item.scheme) = 'DCM'"


def _explode_events(reports_df: DataFrame) -> DataFrame:
    """Explode each report's ``content`` into one row per event, without a shuffle."""

    def find_first_descendant(code: str) -> str:
        return f"get(filter(below, item -> {_has_concept_code(code)}), 0)"

    passthrough_cols = [column for column in reports_df.columns if column != "content"]
    subtree_expr = f"IF({_has_concept_code(EVENT_CODE)}, slice(items, place + 2, item.descendants), NULL)"
    events_expr = f"array_compact(transform(items, (item, place) -> {subtree_expr}))"
    measure_exprs = (
        f"{find_first_descendant(code)}.number AS {name}"
        for name, code in MEASURE_CODES.items()
    )
    return (
        reports_df.withColumn(
            "items",
            flatten_tree(F.col("content"), CONTENT_SEQUENCE_TAG, _CONTENT_ITEM_PATHS),
        )
        .selectExpr(
            *passthrough_cols, f"posexplode({events_expr}) AS (event_idx, below)"
        )
        .selectExpr(
            "*",
            *measure_exprs,
            f"{find_first_descendant(PHANTOM_CODE)}.meaning AS phantom",
        )
        .selectExpr(
            *passthrough_cols,
            "event_idx",
            *(f"{as_double(name)} AS {name}" for name in MEASURE_CODES),
            f"{as_text('phantom')} AS phantom_type",
        )
    )


def dose_events(raw: DataFrame, also: Sequence[Field] = ()) -> DataFrame:
    """Return one row per irradiation event in the current dose reports, plus the report fields in ``also``.

    Events are indexed in document order. Each measurement comes from the event's
    first descendant, at any depth, with the matching concept code.
    """
    reports_df = current_fields(
        raw, [*_REPORT_FIELDS, *also], F.expr(_IS_DOSE_REPORT), [CONTENT_SEQUENCE_TAG]
    )
    extra_cols = (field.name for field in also)
    return _explode_events(reports_df).select(
        INSTANCE_UID_COL, "event_idx", STUDY_UID_COL, *_EVENT_COLUMNS, *extra_cols
    )


def build_report_inventory(raw: DataFrame) -> DataFrame:
    """Count CT instances and reports per study, and flag CT studies without a dose report."""
    kind_conditions = {
        "ct_instances": "modality = 'CT'",
        **{
            name: f"modality = 'SR' AND {is_in('sop_class_uid', sop_classes)}"
            for name, sop_classes in REPORT_CLASSES.items()
        },
    }
    kind_expr = case_when(
        (condition, literal(name)) for name, condition in kind_conditions.items()
    )
    return (
        with_fields(raw, get_fields("modality", "sop_class_uid"))
        .selectExpr(STUDY_UID_COL, INSTANCE_UID_COL, f"{kind_expr} AS kind")
        .filter("kind IS NOT NULL")
        .distinct()
        .groupBy(STUDY_UID_COL)
        .agg(
            *(
                F.expr(f"count_if(kind = '{name}') AS {name}")
                for name in kind_conditions
            )
        )
        .withColumn(
            "missing_dose_report", F.expr("ct_instances > 0 AND xray_reports = 0")
        )
    )


def reconcile_study_doses(raw: DataFrame) -> DataFrame:
    """Aggregate CT header doses and dose report events per study for comparison."""
    has_header_dose = "modality = 'CT' AND header_ctdi IS NOT NULL"
    fields = [*_REPORT_FIELDS, FIELDS_BY_NAME["ctdi_vol"].but(name="header_ctdi")]
    row_filter = F.expr(f"({has_header_dose}) OR ({_IS_DOSE_REPORT})")
    current_df = current_fields(
        raw, fields, row_filter, [CONTENT_SEQUENCE_TAG, FIELDS_BY_NAME["ctdi_vol"].path]
    )
    headers_df = current_df.filter(has_header_dose).select(
        STUDY_UID_COL, SERIES_UID_COL, "header_ctdi"
    )
    events_df = _explode_events(current_df.filter(_IS_DOSE_REPORT)).select(
        STUDY_UID_COL, "event_idx", "ctdi_vol", "dlp"
    )
    return (
        headers_df.unionByName(events_df, allowMissingColumns=True)
        .groupBy(STUDY_UID_COL)
        .agg(
            F.count_distinct(SERIES_UID_COL).alias("header_series"),
            F.max("header_ctdi").alias("header_max_ctdi"),
            F.count("event_idx").alias("event_count"),
            F.max("ctdi_vol").alias("event_max_ctdi"),
            F.sum("dlp").alias("total_dlp"),
        )
    )


def summarize_cumulative_dose(raw: DataFrame) -> DataFrame:
    """Compute percentiles of total dose-length product per patient, grouped by study count."""
    patient_totals_df = (
        dose_events(raw, get_fields("patient_id"))
        .filter("patient_id != '' AND dlp IS NOT NULL")
        .groupBy("patient_id")
        .agg(
            F.sum("dlp").alias("dlp"),
            F.count_distinct(STUDY_UID_COL).alias("study_count"),
        )
    )
    percentiles = {"median_dlp": 0.5, "p95_dlp": 0.95, "max_dlp": 1.0}
    percentiles_df = compute_exact_percentiles(
        patient_totals_df, ["study_count"], "dlp", percentiles
    )
    return percentiles_df.selectExpr(
        "study_count", "row_count AS patient_count", *percentiles
    )


def registry_records(raw: DataFrame) -> DataFrame:
    """Return dose events with the attributes a registry benchmarks on, omitting direct identifiers.

    Ages are banded and dates coarsened. Records that lack a required value are
    retained, with ``is_submittable`` false and the failed checks listed in ``problems``.
    """
    context_cols = (
        "institution_name",
        "station_name",
        "manufacturer_model_name",
        "patient_sex",
    )
    fields = get_fields(
        *context_cols, "manufacturer", "body_part_examined", "patient_age", "study_date"
    )
    validation_rules = {
        "no_ctdi_vol": "ctdi_vol > 0",
        "no_dlp": "dlp > 0",
        "no_phantom_type": "phantom_type != ''",
        "no_study_date": "study_date IS NOT NULL",
    }
    problems_sql = ", ".join(
        f"IF({condition}, NULL, '{name}')"
        for name, condition in validation_rules.items()
    )
    region = body_region(vocabulary=DOSE_REGIONS)
    return (
        coarsen_dates(
            materialize(truncate_dates(dose_events(raw, fields), "'month'"), "events")
        )
        .select(
            STUDY_UID_COL,
            INSTANCE_UID_COL,
            "event_idx",
            F.col("study_date").alias("study_period"),
            "date_grain",
            vendor().alias("vendor"),
            *context_cols,
            age_band().alias("age_band"),
            F.when(region.isin(*DOSE_REGIONS), region)
            .when(region != "", "OTHER")
            .alias("region"),
            *_EVENT_COLUMNS,
            F.expr(f"array_compact(array({problems_sql})) AS problems"),
        )
        .withColumn("is_submittable", F.size("problems") == 0)
    )


def summarize_other_modality_doses(
    raw: DataFrame, fractions: Sequence[float] = (0.5, 0.75, 0.95)
) -> DataFrame:
    """Compute percentiles of each non-CT modality's dose metric over current versions, excluding scouts."""
    metric_conditions = {
        field.name: is_in("modality", modalities)
        for field, modalities in OTHER_DOSE_METRICS.items()
    }
    row_filter = F.expr(" OR ".join(metric_conditions.values())) & ~has_label()
    fields = [*get_fields("modality", "image_type"), *OTHER_DOSE_METRICS]
    doses_df = current_fields(raw, fields, row_filter).selectExpr(
        "modality",
        f"{case_when((condition, literal(name)) for name, condition in metric_conditions.items())} AS dose_metric",
        f"{case_when((condition, name) for name, condition in metric_conditions.items())} AS dose",
    )
    percentiles = build_percentile_names(fractions)
    return compute_exact_percentiles(
        doses_df, ["modality", "dose_metric"], "dose", percentiles
    ).selectExpr(
        "modality",
        "dose_metric",
        "row_count AS instance_count",
        "value_count AS with_value",
        *percentiles,
    )
