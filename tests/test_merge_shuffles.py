"""Merging moves only the payloads that compete for an instance. All rows are made up for the tests."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from radlake.fields import (
    INGESTION_TIMESTAMP_COL,
    INSTANCE_UID_COL,
    PAYLOAD_COL,
    SERIES_UID_COL,
    get_fields,
)
from radlake.plans import raw_layer
from radlake.queries.raw.loading import bronze_upsert
from radlake.session import overridden
from radlake.sources.upserts import UpsertTable
from tests.builders import instance, line, create_landing_lines_df, payload, raw_table
from tests.support import assert_rows, data_dir, executed_plan


@pytest.fixture
def written_plans(spark):
    """Capture the physical plan of each Parquet write, with automatic broadcast joins disabled."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(executed_plan(writer._df))
        original_write(writer, path)

    with overridden(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        with mock.patch.object(DataFrameWriter, "parquet", record_plan_and_write):
            yield plans


def test_fields_are_extracted_before_joining_batches(spark, workspace):
    target = workspace.table("current")
    raw_layer.seed_merged_table(
        spark, raw_table(spark, instance(" a", modality="CT"), instance("a")), target
    )
    fields = get_fields("modality", INSTANCE_UID_COL)
    assert_rows(
        raw_layer.read_merged(spark, fields, target),
        [("a", "CT"), ("a", None)],
        INSTANCE_UID_COL,
        "modality",
    )

    raw_layer.merge_landing(
        create_landing_lines_df(spark, line(payload("a", modality="MR"))), target
    )
    with overridden(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        merged_df = raw_layer.read_merged(spark, fields, target)
        post_shuffle_plan, shuffle_input = re.match(
            r"(?s)(.*?)Exchange[^\n]*\n([^\n]*)", executed_plan(merged_df)
        ).groups()
        assert (
            "LeftAnti" in post_shuffle_plan
            and PAYLOAD_COL not in post_shuffle_plan
            and "Project" in shuffle_input
        )
        assert_rows(merged_df, [("a", "CT"), ("a", "MR")], INSTANCE_UID_COL, "modality")


def test_merging_newer_lines_uses_six_scans_and_one_payload_shuffle(
    spark, workspace, written_plans
):
    target = workspace.table("current")
    raw_layer.seed_merged_table(spark, raw_table(spark, instance("a")), target)
    create_landing_lines_df(
        spark, line(payload("a")), line(payload("b"))
    ).write.parquet(landing_path := f"{workspace.location}/lines")
    written_plans.clear()
    with mock.patch.object(type(spark.range(0)), "count") as mock_count:
        raw_layer.merge_landing(spark.read.parquet(landing_path), target)
    mock_count.assert_not_called()
    assert [plan.count("FileScan") for plan in written_plans] == [1, 3, 2]
    assert "Exchange" not in written_plans[-1].partition("SortMergeJoin")[0]


def test_upsert_reconciles_batches_and_adds_origins_in_single_join(spark):
    with overridden(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = executed_plan(bronze_upsert(spark, data_dir("sf0.001")))
    assert plan.count("Join") == 1


def test_annotations_are_joined_to_latest_row_per_key(spark, workspace):
    table = UpsertTable(spark, workspace.table("pairs"), ["key"])
    annotations_df = spark.createDataFrame(
        [("a", "x"), (None, "y"), ("unknown", "z")], "key string, note string"
    )
    for value, keys in enumerate((["a", "b", "", None], ["b", None], ["b", "c"])):
        table.upsert(
            spark.createDataFrame(
                [(key, value) for key in keys], "key string, value int"
            )
        )
    expected = [
        ("a", 0, "x"),
        ("", 0, None),
        (None, 1, "y"),
        ("b", 2, None),
        ("c", 2, None),
    ]
    assert_rows(table.read_as(lambda df: df, annotations_df), expected)


@pytest.mark.parametrize("filter_is_full", [False, True])
def test_merge_ranks_late_tied_duplicate_and_null_timestamp_lines_consistently(
    spark, workspace, monkeypatch, filter_is_full
):
    if filter_is_full:
        monkeypatch.setattr(
            "radlake.frames.key_filter_sql",
            lambda keys: (f"xxhash64({keys[0]}) & 0", "1L"),
        )
    target = workspace.table("current")
    existing_rows = [
        instance(sop, day=2)
        for sop in (
            None,
            "",
            "kept",
            "kept",
            "late",
            "wins",
            "loses",
            "no arrival time",
        )
    ]
    raw_layer.seed_merged_table(
        spark,
        raw_table(
            spark,
            *existing_rows,
            {**instance("no time"), INGESTION_TIMESTAMP_COL: None},
        ),
        target,
    )
    lines_df = create_landing_lines_df(
        spark,
        line(payload("late", "s2"), day=1),
        line(payload("loses", "s0")),
        *(
            line(payload(sop, "s2"))
            for sop in ("", "wins", "no time", "new", "new", None)
        ),
        {**line(payload("no arrival time", "s2")), "landed_at": None},
        line(None),
    )
    resent_uids = ("", "late", "wins", "loses", "no arrival time", "no time")
    assert_rows(
        raw_layer.merge_landing(lines_df, target).origins,
        [("new", "new"), *((sop, "resent") for sop in resent_uids)],
    )

    expected = [
        (sop, "s1") for sop in (None, "kept", "late", "loses", "no arrival time")
    ]
    expected += [(sop, "s2") for sop in ("", "wins", "no time", "new")]
    assert_rows(
        raw_layer.read_merged(spark, get_fields("modality"), target),
        expected,
        INSTANCE_UID_COL,
        SERIES_UID_COL,
    )
    for noop_batch_df in (
        lines_df,
        create_landing_lines_df(spark, line("{}")),
        create_landing_lines_df(spark),
    ):
        raw_layer.merge_landing(noop_batch_df, target)
        assert_rows(
            raw_layer.read_merged(spark, get_fields("modality"), target),
            expected,
            INSTANCE_UID_COL,
            SERIES_UID_COL,
        )


def test_merge_handles_empty_or_missing_target(spark, workspace):
    raw_layer.seed_merged_table(spark, raw_table(spark), workspace.table("empty"))
    for name in ("empty", "missing"):
        merge_result = raw_layer.merge_landing(
            create_landing_lines_df(spark, line(payload()), line(payload())),
            workspace.table(name),
        )
        assert_rows(merge_result.origins, [("i1", "new")])
        assert_rows(merge_result.table, [("i1",)], INSTANCE_UID_COL)
