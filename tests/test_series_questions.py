"""Tests for options and edge cases of analytical queries on the series table."""

import datetime as dt

import pytest

from radlake.functions.exclusions import has_label
from radlake.functions.normalize import body_region
from radlake.functions.numbers import percent
from radlake.functions.periods import months_before
from radlake.operators import (
    dose_levels,
    parameters,
    spellings,
    utilization,
    vendors,
    volume,
)
from radlake.operators.parameters import Criterion
from radlake.operators.rules import RuleSet, explain_classification
from radlake.queries.index import load_duckdb_statements
from radlake.session import overridden
from radlake.sources.dataset import archive_series
from tests.builders import series_row, series_table, table
from tests.support import assert_rows, assert_same_rows


def test_body_region_supports_spine_levels_and_whole_word_abbreviations(spark):
    expected = [
        ("Scapula", "CHEST_ABDOMEN_PELVIS", "SCAPULA"),
        ("CT_CAP", "CHEST_ABDOMEN_PELVIS", "CHEST_ABDOMEN_PELVIS"),
        ("cervical spine", "NECK", "CERVICAL_SPINE"),
        ("head and cervical", "HEAD", "HEAD"),
        (None, None, None),
    ]
    body_parts_df = spark.createDataFrame([row[:1] for row in expected], "part string")
    strict_region = body_region("part", spine_levels=True, strict=True)
    assert_rows(
        body_parts_df.select("part", body_region("part"), strict_region), expected
    )


def test_suspect_spellings_include_only_false_positive_matches(spark):
    series_df = series_table(
        spark,
        series_row("1", manufacturer="Image Labs", body_part_examined="Scapula"),
        series_row("2", manufacturer="Image Labs", body_part_examined="CAP"),
        series_row("3", manufacturer="Siemens Germany", body_part_examined="kneecap"),
        series_row("4", manufacturer="GE_1"),
    )
    assert_rows(
        spellings.find_suspect_spellings(series_df),
        [
            ("manufacturer", "Image Labs", 2, "GE", "Image Labs"),
            ("manufacturer", "Siemens Germany", 1, "GE", "SIEMENS"),
            ("body_part_examined", "Scapula", 1, "CHEST_ABDOMEN_PELVIS", "SCAPULA"),
            ("body_part_examined", "kneecap", 1, "CHEST_ABDOMEN_PELVIS", "KNEE"),
        ],
    )


def test_percentages_round_half_up_exactly(spark):
    cases = [(201, 20_000, 1.01), (1, 3, 33.33), (1, 32, 3.13), (0, 0, None)]
    counts_df = spark.createDataFrame(
        [case[:2] for case in cases], "part long, whole long"
    )
    assert_rows(counts_df.select("*", percent("part", "whole")), cases)


def test_months_before_clamps_to_month_end():
    assert months_before(dt.date(2024, 3, 31), 13) == dt.date(2023, 2, 28)


@pytest.mark.parametrize(
    "comparison, threshold, expected",
    [
        ("<", 2, [1]),
        ("<=", 2, [1, 2]),
        (">=", 2, [2, 3]),
        ("!=", 2, [1, 3]),
        ("between", (2, 3), [2, 3]),
    ],
)
def test_threshold_comparisons(spark, comparison, threshold, expected):
    series_df = series_table(
        spark, *(series_row(str(kvp), kvp=kvp) for kvp in (1.0, 2.0, 3.0, None))
    )
    filtered_df = parameters.threshold_filter(
        series_df, [Criterion("CT", "kvp", comparison, threshold)]
    )
    assert_rows(filtered_df, [(float(value),) for value in expected], "parameter_value")


@pytest.mark.parametrize(
    "ask, message",
    [
        (
            lambda df: parameters.threshold_filter(
                df, [Criterion("CT", "mass", "<", 1)]
            ),
            "Unknown columns",
        ),
        (
            lambda df: parameters.threshold_filter(
                df, [Criterion("CT", "kvp", "~", 1)]
            ),
            "Unknown comparison",
        ),
        (
            lambda df: parameters.threshold_filter(
                df, [Criterion("CT", "kvp", "between", 1)]
            ),
            "not suit",
        ),
        (
            lambda df: parameters.compute_distribution(df, "CT", "kvp", by=["planet"]),
            "Unknown columns",
        ),
        (lambda df: volume.compute_volume_by_period(df, "fortnight"), "Unknown grain"),
    ],
)
def test_invalid_arguments_raise_value_error(spark, ask, message):
    with pytest.raises(ValueError, match=message):
        ask(series_table(spark))


def test_custom_predicate_overrides_scout_exclusion(spark):
    image_types = {1.0: None, 2.0: [], 600.0: ["SCOUT"]}
    rows = (
        series_row(str(mm), slice_thickness=mm, image_type=labels)
        for mm, labels in image_types.items()
    )
    series_df = series_table(spark, *rows)
    for predicate, expected in ((None, (1, 2.0)), (~has_label(), (2, 1.5))):
        assert_rows(
            parameters.compute_distribution(
                series_df, "CT", "slice_thickness", [], [0.5], predicate
            ),
            [expected],
        )


def test_gaps_match_duckdb_when_station_spans_multiple_partitions(spark, tables, duck):
    with overridden(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        gaps_df = utilization.interpatient_gaps(archive_series(spark, tables), "CT")
    assert len(gaps_df.inputFiles()) == 8
    assert_same_rows(
        gaps_df,
        duck.sql(load_duckdb_statements()["interpatient_gaps"]).to_arrow_table(),
    )


def test_gaps_count_overlaps_and_optionally_span_days(spark):
    acquisitions_by_study = {
        "a": [(1, "100000"), (1, "103000")],
        "b": [(1, "102000"), (1, "102500")],
        "c": [(1, "130500")],
        "d": [(2, "130500")],
    }
    rows = [
        series_row(time, study, study_date=dt.date(2024, 1, day), acquisition_time=time)
        for study, acquisitions in acquisitions_by_study.items()
        for day, time in acquisitions
    ]
    series_df = series_table(spark, *rows)
    assert_rows(utilization.interpatient_gaps(series_df, "CT"), [(None, 2, 1, 75.0)])
    assert_rows(
        utilization.interpatient_gaps(series_df, "CT", same_day=False),
        [(None, 3, 1, 160.0)],
    )


def test_empty_config_tables_match_nothing(spark, rules):
    series_df = series_table(spark, series_row("s1", manufacturer="A"))
    classified_df = explain_classification(series_df, RuleSet(rules.limit(0)))
    assert_rows(
        classified_df, [("other", None, 0)], "series_type", "rule_id", "matched_rules"
    )
    config = vendors.VendorConfig(table(spark, "manufacturer_config", []))
    assert_rows(
        vendors.assign_manufacturer_groups(series_df, config),
        [("t1", "s1", "A", None, "A")],
    )


def test_classification_supports_large_rules_table(spark):
    rules_df = spark.range(5_000).selectExpr(
        "id AS rule_id",
        "'modality' AS signal_source",
        "'in' AS match_operator",
        "concat('CT,', id) AS match_value",
        "string(id) AS series_type",
        "int(-id) AS priority",
    )
    last_id = 4_999
    classified_df = explain_classification(
        series_table(spark, series_row("s1")).repartition(1), RuleSet(rules_df)
    )
    assert_rows(
        classified_df,
        [(str(last_id), last_id, last_id + 1)],
        "series_type",
        "rule_id",
        "matched_rules",
    )


def test_manufacturer_grouping_supports_large_pattern_table(spark):
    rows = [
        {"manufacturer_pattern": f"%maker {n}%", "manufacturer_group": str(n)}
        for n in range(1_100)
    ]
    config = vendors.VendorConfig(table(spark, "manufacturer_config", rows))
    series_df = series_table(
        spark, series_row("s1", manufacturer="Maker 1099")
    ).repartition(1)
    assert_rows(
        vendors.assign_manufacturer_groups(series_df, config),
        [("1099",)],
        "manufacturer_normalized",
    )


def test_unitless_ages_are_counted_separately_from_unknown_ages(spark):
    ages = ["050Y", "61", " 7 ", "010M", "045y", None]
    assert_rows(
        spellings.count_series_by_age_unit(
            series_table(
                spark, *(series_row(str(age), patient_age=age) for age in ages)
            )
        ),
        [("Y", True, 1), ("none", True, 2), ("M", False, 1), ("unknown", False, 2)],
    )


def test_pediatric_compliance_uses_only_strictest_applicable_reference_level(spark):
    columns = ("level_id", "region", "min_age_days", "max_age_days", "drl_mgy")
    bands = [
        (1, "HEAD", None, None, 40.0),
        (2, "HEAD", 0, 365, 25.0),
        (3, "HEAD", 0, 365, 25.0),
    ]
    bands += [(4, "chest", 0, 999, 1.0)]
    levels_df = table(
        spark, "dose_reference_levels", [dict(zip(columns, band)) for band in bands]
    )
    scans = [
        ("011M", "brain", 25.0),
        ("364D", "head", 30.0),
        ("001Y", "head", 30.0),
        ("002Y", "chest", 9.0),
    ]
    scans += [("018Y", "head", 99.0), ("5", "head", 99.0)]
    rows = (
        series_row(age, patient_age=age, body_part_examined=part, ctdi_vol=dose)
        for age, part, dose in scans
    )
    assert_rows(
        dose_levels.compute_pediatric_compliance(
            series_table(spark, *rows), levels_df
        ).drop("station_name", "age_band"),
        [
            ("HEAD", 2, 25.0, 2, 27.5, 1, 50.0),
            ("HEAD", 1, 40.0, 1, 30.0, 0, 0.0),
            ("CHEST", None, None, 1, 9.0, None, None),
        ],
    )
