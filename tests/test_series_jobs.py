"""Tests for series table builds and refreshes, the tag view and the end-to-end pipeline."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from radlake.fields import SERIES_FIELDS
from radlake.functions.payload import Field
from radlake.operators import catalog
from radlake.operators.dictionary import build_field_for_keyword, build_keyword_lookup
from radlake.plans import lakehouse, tag_view
from radlake.plans.live_series import LiveSeriesTable
from radlake.plans.series_table import build_series_table
from radlake.sources.dataset import load, get_table_path
from radlake.sources.tables import replace_table
from radlake.sources.upserts import BATCH_COLUMN
from tests.builders import (
    instance,
    write_landing_file,
    line,
    create_landing_lines_df,
    payload,
    raw_table,
    tag,
)
from tests.support import assert_rows, assert_same_rows, stopped_before_commit

THICK_CT = {"modality": "CT", "slice_thickness": "600"}


def test_build_aggregates_fields_independently_and_warns_on_violations(
    spark, workspace, rules, caplog
):
    raw_df = raw_table(
        spark,
        instance("i2", modality="CT", kvp="120", slice_thickness="5.0"),
        instance("i10", series=" s1 ", modality="MR", kvp="n/a", slice_thickness="5"),
        instance("i3", study="t2", modality=""),
    ).withColumnRenamed("dicom_payload", "metadata")
    series_df, metrics = build_series_table(
        spark, raw_df, "metadata", rules, workspace.table("series")
    )

    expected = [
        ("t1", "MR", 120.0, 2, "volumetric"),
        ("t2", "", None, 1, "non_volumetric"),
    ]
    assert_rows(
        series_df,
        expected,
        "study_instance_uid",
        "modality",
        "kvp",
        "instance_count",
        "series_type",
    )
    assert list(metrics.values()) == [1, 0, 0, 1, 2]
    assert "modality_is_series_constant is not met by 1 series" in caplog.text


def test_failed_build_preserves_existing_table(spark, workspace, rules):
    raw_df = raw_table(spark, instance()).repartition(2)
    target = workspace.table("series")
    build_series_table(spark, raw_df, rules=rules, target=target)
    failing_df = raw_df.withColumn(
        "sop_instance_uid", F.raise_error(F.lit("lost")).cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        build_series_table(spark, failing_df, rules=rules, target=target)
    assert spark.table(target).count() == 1


def test_extra_field_adds_cataloged_column_without_changing_others(
    spark, workspace, rules, tables
):
    raw_df = raw_table(spark, instance(tags={"00181041": tag("80.000")}, **THICK_CT))
    bolus_field = Field("bolus", "00181041", "double")
    options = {"rules": rules, "target": workspace.table("series")}
    baseline = build_series_table(spark, raw_df, **options).table.toArrow()
    extended_df = build_series_table(
        spark, raw_df, extra_fields=[bolus_field], **options
    ).table
    assert (baseline.num_columns, extended_df.first().bolus) == (32, 80.0)
    assert_same_rows(extended_df.drop("bolus"), baseline)

    lookup = build_keyword_lookup(load(spark, tables, "tag_attributes"))
    lineage_df = catalog.column_origins(
        catalog.list_columns(spark, {"series": extended_df}), lookup
    )
    tag_ids = dict(lineage_df.select("field_name", "tag_id").collect())
    assert all(
        tag_ids[field.name] == field.path for field in (*SERIES_FIELDS, bolus_field)
    )
    with pytest.raises(ValueError, match="already has the columns"):
        build_series_table(
            spark, raw_df, extra_fields=[bolus_field.but(name="KVP")], **options
        )


def test_fields_resolve_by_keyword_and_direct_identifiers_are_rejected(spark, tables):
    lookup = build_keyword_lookup(load(spark, tables, "tag_attributes"))
    assert build_field_for_keyword(lookup, "ContrastBolusVolume") == Field(
        "contrast_bolus_volume", "00181041", "double"
    )
    with pytest.raises(ValueError, match="no keyword"):
        build_field_for_keyword(lookup, "contrastbolusvolume")
    with pytest.raises(ValueError, match="direct identifiers"):
        build_series_table(
            spark,
            raw_table(spark),
            extra_fields=[build_field_for_keyword(lookup, "PatientID")],
        )


def test_incremental_refresh_matches_full_rebuild_after_failures_and_replays(
    spark, workspace, rules
):
    table_name = workspace.table("live")
    seed_rows = [
        instance("i5", **THICK_CT, protocol_name="later"),
        instance("x", "untouched"),
    ]
    new_rows = [
        instance(f"i{n}", day=2, **THICK_CT, protocol_name="earlier") for n in range(5)
    ]
    new_rows.append(instance("y", "added", day=2))
    lines = [line(row["dicom_payload"]) for row in new_rows]
    LiveSeriesTable(spark, table_name, rules).seed(raw_table(spark, *seed_rows))
    assert_rows(spark.table(table_name), [("scout",), ("other",)], "series_type")
    with stopped_before_commit():
        LiveSeriesTable(spark, table_name, rules).refresh(
            create_landing_lines_df(spark, *lines)
        )

    live_series = LiveSeriesTable(spark, table_name, rules)
    live_series.seed(raw_table(spark, *seed_rows))
    assert_rows(
        live_series.refresh(create_landing_lines_df(spark, *lines)),
        [
            ("s1", "volumetric", "updated"),
            ("untouched", "other", "unchanged"),
            ("added", "other", "inserted"),
        ],
        "series_instance_uid",
        "series_type",
        "refresh_action",
    )
    live_series.compact()
    assert_rows(
        live_series.refresh(create_landing_lines_df(spark, *lines)),
        [("unchanged",)] * 3,
        "refresh_action",
    )

    live_series.refresh(
        create_landing_lines_df(
            spark, *lines, {**lines[0], "source_file": "again.jsonl"}
        )
    )
    full_raw_df = raw_table(spark, *seed_rows, *new_rows, new_rows[0])
    rebuilt_df = build_series_table(
        spark, full_raw_df, rules=rules, target=workspace.table("full")
    ).table
    assert_same_rows(spark.table(table_name), rebuilt_df)


def test_reclassify_rewrites_only_affected_series(spark, workspace, rules):
    table_name = workspace.table("live")
    LiveSeriesTable(spark, table_name, rules).seed(
        raw_table(spark, instance(**THICK_CT), instance("i2", "s2"))
    )
    live_series = LiveSeriesTable(
        spark, table_name, rules.filter("series_type != 'scout'")
    )
    columns = ("previous_type", "series_type", "is_changed")
    assert_rows(
        live_series.reclassify(),
        [("scout", "volumetric", True), ("other", "other", False)],
        *columns,
    )
    assert_rows(
        live_series.reclassify(),
        [("volumetric", "volumetric", False), ("other", "other", False)],
        *columns,
    )
    assert_rows(
        live_series.table.read(),
        [("volumetric", 1), ("other", 0)],
        "series_type",
        BATCH_COLUMN,
    )


def test_tag_view_reflects_raw_table_changes_and_masks_identifiers(
    spark, workspace, tables
):
    source_table, keyword_table, view_name = map(
        workspace.table, ("raw", "keywords", "tags")
    )
    replace_table(
        raw_table(spark, instance(patient_id="made up for the test")), source_table
    )
    tag_view.load_keyword_lookup(
        spark, get_table_path(tables, "tag_attributes"), keyword_table
    )
    view_df = tag_view.publish_tag_view(spark, source_table, keyword_table, view_name)
    assert_rows(view_df.filter("tag_id = '00100020'"), [(None,)], "value")

    raw_table(spark, instance("i2", slice_thickness="5mm")).write.insertInto(
        source_table
    )
    summary = tag_view.check_tag_view(spark, view_name, top=2)
    assert (summary.row_count, len(summary.top_tags), summary.top_thicknesses) == (
        5,
        2,
        [("5mm", 1)],
    )

    replace_table(raw_table(spark, instance()), source_table)
    assert spark.table(view_name).count() == 3
    with pytest.raises(ValueError, match="'body' is missing"):
        tag_view.publish_tag_view(
            spark, source_table, keyword_table, view_name, payload_column="body"
        )


def test_interrupted_pipeline_resumes_after_last_completed_step(
    spark, workspace, rules, tables, tmp_path
):
    write_landing_file(
        tmp_path, "a.jsonl", payload(**THICK_CT), payload("i2", "s2"), ""
    )
    attributes_df = load(spark, tables, "tag_attributes").filter("keyword = 'AFirst'")
    config = lakehouse.LakehouseConfig(
        str(tmp_path), rules, attributes_df, workspace.schema, payload_format="variant"
    )
    with mock.patch.object(
        lakehouse, "build_series_table", side_effect=KeyboardInterrupt
    ):
        with pytest.raises(KeyboardInterrupt):
            lakehouse.run_lakehouse(spark, config, "night-1")
    spark.sql(f"DROP TABLE {config.output(config.raw_table)}")

    with mock.patch.object(
        lakehouse, "load_raw_table", side_effect=AssertionError("loaded twice")
    ):
        resumed_counts = lakehouse.run_lakehouse(spark, config, "night-1")
    assert list(resumed_counts.values()) == [2, 2, 3, 8]
    assert lakehouse.run_lakehouse(spark, config, "night-2") == resumed_counts


def test_pipeline_creates_empty_tables_for_empty_input(
    spark, workspace, rules, tables, tmp_path
):
    attributes_df = load(spark, tables, "tag_attributes").limit(0)
    config = lakehouse.LakehouseConfig(
        str(tmp_path), rules.limit(0), attributes_df, workspace.schema
    )
    assert list(lakehouse.run_lakehouse(spark, config).values()) == [0, 0, 0, 0]
