"""Cohorts, exports and small cells. All patients here are made up for the tests."""

import datetime as dt

import pytest

from radlake.fields import get_fields
from radlake.functions.payload import Field
from radlake.operators import dose_reports, multiframe, privacy, tags
from radlake.operators.cohorts import CohortCriteria, select_cohort
from radlake.plans.series_table import build_series_table
from radlake.queries.index import load_duckdb_statements
from radlake.queries.raw.dose import dose_registry_submission
from tests.builders import (
    content_item,
    dose_report,
    raw_table,
    series_row,
    series_table,
)
from tests.support import assert_rows, assert_same_rows

DAY = dt.date(2024, 5, 17)
MONTH = dt.date(2024, 5, 1)
YEAR = dt.date(2024, 1, 1)


@pytest.mark.parametrize(
    "oldest, period", [("088Y", MONTH), ("089Y", YEAR), ("090D", YEAR), ("?", MONTH)]
)
def test_oldest_patient_determines_cohort_date_precision(spark, oldest, period):
    series = series_table(
        spark,
        series_row("young", patient_age="030Y", study_date=DAY),
        series_row("old", patient_age=oldest, study_date=DAY),
        series_row("no member", patient_age="099Y", study_date=DAY, modality="MR"),
    )
    assert_rows(
        select_cohort(series, CohortCriteria("CT"), ["study_date"]), [(period,)] * 2
    )


def test_cohort_free_text_columns_require_opt_in(spark):
    series = series_table(spark, series_row("s1", protocol_name="note"))
    with pytest.raises(ValueError, match="may identify patients"):
        select_cohort(series, CohortCriteria(), ["protocol_name"])
    assert_rows(
        select_cohort(series, CohortCriteria(), ["protocol_name"], True), [("note",)]
    )


def test_cross_tabulate_rejects_direct_identifiers(spark):
    with pytest.raises(ValueError, match="direct identifiers"):
        tags.cross_tabulate(raw_table(spark), get_fields("patient_id"), {}, limit=5)


@pytest.mark.parametrize(
    "field",
    [
        Field("a", "00101002 > 00100020"),
        Field("b", "00181041", fallback="00100020"),
        Field("c", " 00100020"),
    ],
    ids=["nested", "fallback", "padded"],
)
def test_rejects_field_paths_referencing_direct_identifiers(spark, field):
    with pytest.raises(ValueError, match="direct identifiers"):
        build_series_table(spark, raw_table(spark), extra_fields=[field])
    with pytest.raises(ValueError, match="direct identifiers"):
        tags.cross_tabulate(raw_table(spark), [field], {}, limit=5)


@pytest.mark.parametrize(
    "ask",
    [
        lambda raw: tags.cross_tabulate(
            raw, get_fields("modality"), {"00100020": "P1"}, limit=5
        ),
        lambda raw: multiframe.extract_shared_parameters(raw, {"number": "00100020"}),
    ],
)
def test_filters_and_shared_parameters_reject_direct_identifiers(spark, ask):
    with pytest.raises(ValueError, match="direct identifiers"):
        ask(raw_table(spark))


def test_generalization_uses_finest_k_anonymous_date_grain(spark):
    counts_by_day = {
        (5, 13): 3,
        (5, 14): 2,
        (5, 19): 1,
        (5, 20): 2,
        (5, 31): 1,
        (4, 1): 2,
        (6, 30): 1,
        (7, 1): 2,
    }
    dates = [
        dt.date(2024, *day)
        for day, count in counts_by_day.items()
        for _ in range(count)
    ]
    series = series_table(
        spark, *(series_row("s", study_date=date) for date in [*dates, None])
    )
    assert_rows(
        privacy.generalize_to_k_anonymity(series, ["modality"], k=3),
        [
            ("CT", "day", dt.date(2024, 5, 13), 3),
            ("CT", "week", dt.date(2024, 5, 13), 3),
            ("CT", "month", MONTH, 3),
            ("CT", "quarter", dt.date(2024, 4, 1), 3),
            (None, "suppressed", None, 2),
        ],
    )


def test_registry_submission_includes_all_dose_events(spark, tables, duck):
    events = duck.sql(load_duckdb_statements()["dose_events_table"]).to_arrow_table()
    records = dose_registry_submission(spark, tables)
    assert_same_rows(records.select(*events.column_names), events)
    assert not privacy.screen_columns(records.columns).withheld


def test_registry_records_are_generalized_and_validated(spark):
    ctdi_vol = content_item("113830", number="8")
    dlp = content_item("113838", number="300")
    phantom = content_item("113819", meaning="body")
    raw = raw_table(
        spark,
        dose_report(
            "complete",
            content_item("113820", ctdi_vol, dlp, phantom),
            patient_age="092Y",
            study_date="20240517",
            body_part_examined="thorax",
        ),
        dose_report(
            "partial",
            content_item("113820", ctdi_vol),
            patient_age="018M",
            body_part_examined="toe",
        ),
    )
    assert_rows(
        dose_reports.registry_records(raw),
        [
            (YEAR, "80+", "CHEST", [], True),
            (
                None,
                "1-4",
                "OTHER",
                ["no_dlp", "no_phantom_type", "no_study_date"],
                False,
            ),
        ],
        *("study_period", "age_band", "region", "problems", "is_submittable"),
    )
