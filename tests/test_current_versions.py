"""Jobs on the current version of each instance. All rows, the corrupted text too, are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from radlake.fields import INSTANCE_UID_COL, PAYLOAD_COL
from radlake.operators import dose_reports, multiframe, sequences, utilization, volume
from tests.builders import (
    AXIAL,
    ENHANCED_CT,
    content_item,
    dose_report,
    instance,
    raw_table,
    sequence,
    tag,
    tube_current,
)
from tests.support import assert_rows

DOSE_EVENT = content_item("113820", content_item("113838", number="7.5"))


def deeply_nested_report(sop: str, depth: int) -> dict:
    """Build a dose report with its event nested ``depth`` containers deep, bypassing the ``json.dumps`` depth limit."""
    nested_json = (
        '{"0040A730":{"vr":"SQ","Value":[' * depth
        + json.dumps(DOSE_EVENT)
        + "]}}" * depth
    )
    report = dose_report(sop, "tree")
    return {**report, PAYLOAD_COL: report[PAYLOAD_COL].replace('"tree"', nested_json)}


def test_dose_events_are_extracted_at_any_nesting_depth(spark):
    depths = [0, 300, 400, 20_000]
    raw_df = raw_table(
        spark, *(deeply_nested_report(str(depth), depth) for depth in depths)
    )
    assert_rows(
        dose_reports.dose_events(raw_df),
        [(str(depth), 7.5) for depth in depths],
        INSTANCE_UID_COL,
        "dlp",
    )


@pytest.mark.parametrize(
    "damage", [("7.5", '7.5" "'), ('"7.5"', "NaN"), ('"7.5"', "[")]
)
def test_deeply_nested_invalid_json_yields_no_tags(spark, damage):
    report = deeply_nested_report("deep", 20_000)
    raw_df = raw_table(
        spark,
        {**report, PAYLOAD_COL: report[PAYLOAD_COL].replace(*damage)},
        deeply_nested_report("sound", 400),
    )
    assert_rows(dose_reports.dose_events(raw_df), [("sound",)], INSTANCE_UID_COL)
    assert (
        sequences.nested_tag_inventory(raw_df).agg(F.max("nesting_depth")).first()[0]
        == 404
    )


def test_unpaired_surrogate_is_replaced_without_error(spark):
    report = dose_report(
        "r1", content_item("113820", content_item("113819", meaning="body HALF"))
    )
    raw_df = raw_table(
        spark, {**report, PAYLOAD_COL: report[PAYLOAD_COL].replace("HALF", "\\ud83d")}
    )
    assert_rows(dose_reports.dose_events(raw_df), [("body ?",)], "phantom_type")


def test_non_report_version_supersedes_report_only_when_latest(spark):
    raw_df = raw_table(
        spark,
        *[dose_report("withdrawn", DOSE_EVENT), instance("withdrawn", day=2)],
        *[dose_report("corrected", DOSE_EVENT, day=2), instance("corrected")],
        *[dose_report("repeated", DOSE_EVENT)] * 3,
        *[
            dose_report("wins tie", DOSE_EVENT),
            instance("wins tie", text="before any JSON"),
        ],
        *[
            dose_report("loses tie", DOSE_EVENT),
            instance("loses tie", text="~ after any JSON"),
        ],
    )
    assert_rows(
        dose_reports.dose_events(raw_df),
        [("corrected",), ("repeated",), ("wins tie",)],
        INSTANCE_UID_COL,
    )


def test_study_duration_spans_first_to_last_image_using_latest_versions(spark):
    def make_image(sop, station, date=None, time=None, **kwargs):
        acquisition_fields = {"acquisition_date": date, "acquisition_time": time}
        return instance(
            sop, station_name=station, modality="CT", **acquisition_fields, **kwargs
        )

    raw_df = raw_table(
        spark,
        *[
            make_image("a", "night", "20240101", "235800"),
            make_image("b", "night", "20240102", "000300"),
        ],
        *[
            make_image("c", "whole", "20240101", "100000"),
            make_image("d", "whole", tags={"0008002A": tag("20240101100700")}),
        ],
        *[
            make_image("e", "fixed", "20240101", "100000"),
            make_image("f", "fixed", "20240101", "180000"),
        ],
        make_image("f", "fixed", "20240101", "100200", day=2),
        *[
            make_image("g", "placeholder", "20150101", "100000"),
            make_image("h", "placeholder", "20240101", "100000"),
        ],
    )
    assert_rows(
        utilization.compute_durations_from_images(raw_df, ["CT"]).drop(
            "p90_duration_min"
        ),
        [
            ("night", 1, 0, 5.0),
            ("whole", 1, 0, 7.0),
            ("fixed", 1, 0, 2.0),
            ("placeholder", 0, 1, None),
        ],
    )


def test_multi_scanner_series_counts_once_per_scanner_and_once_in_rollup(spark):
    def make_image(sop, station, site="Site", date="20240101"):
        return instance(
            sop, station_name=station, institution_name=site, study_date=date
        )

    invalid_date_image = make_image("d", "A", date="2024")
    raw_df = raw_table(
        spark,
        *[make_image("a", "A")] * 2,
        make_image("b", "B"),
        make_image("c", None, None),
        invalid_date_image,
    )
    assert_rows(
        volume.compute_site_volumes(raw_df, dt.date(2024, 1, 1), dt.date(2024, 1, 1)),
        [
            *[
                ("scanner", "Site", "A", 1, 1, 1),
                ("scanner", "Site", "B", 1, 1, 1),
                ("site", "Site", None, 1, 1, 2),
            ],
            *[
                ("scanner", "unknown", None, 1, 1, 1),
                ("site", "unknown", None, 1, 1, 1),
            ],
            ("fleet", None, None, 1, 1, 3),
        ],
    )
    assert_rows(
        volume.compute_site_volumes(raw_df, dt.date(2030, 1, 1), dt.date(2031, 1, 1)),
        [("fleet", None, None, 0, 0, 0)],
    )


def test_frames_without_tube_current_fall_back_to_shared_value(spark):
    groups = {
        "52009229": sequence(tube_current(100)),
        "52009230": sequence(*map(tube_current, [50, "x", 0, 150])),
    }
    raw_df = raw_table(
        spark, instance(tags=groups, image_type=AXIAL, station_name="A", **ENHANCED_CT)
    )
    assert_rows(
        multiframe.compute_tube_current_modulation(raw_df),
        [("A", 1, 3, 1, 100.0, 1.0, 1.0)],
    )
