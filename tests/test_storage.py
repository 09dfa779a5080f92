"""Tests for upsert tables, table replacement and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from radlake import frames
from radlake.sources import scratch, upserts
from radlake.sources.tables import (
    ensure_schema,
    read_table,
    replace_table,
    list_unused_versions,
)
from radlake.sources.upserts import UpsertTable
from tests.support import assert_rows, executed_plan, stopped_before_commit


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int")


def test_upsert_replaces_by_key_and_writes_only_changes(spark, workspace):
    table = UpsertTable(spark, workspace.table("pairs"), ["key"])
    table.upsert(pairs(spark, ("a", 1), ("", 1), (None, 1)))
    table.upsert(pairs(spark, (None, 2), ("b", 2)))
    table.upsert(pairs(spark))
    table.upsert(pairs(spark, ("b", 3)))
    assert_rows(spark.table(table.name), [("a", 1), ("", 1), (None, 2), ("b", 3)])
    assert_rows(
        table.lookup(pairs(spark, (None, 0), ("b", 0), ("c", 0))), [(None, 2), ("b", 3)]
    )
    assert spark.read.parquet(f"{table.folder}/batches/*").count() == 6
    assert_rows(table.lookup(pairs(spark, ("c", 0))), [])
    assert_rows(table.lookup(pairs(spark, ("b", 0)), columns=[]), [("b",)])


def test_small_upsert_into_large_table_uses_broadcast_join(spark, workspace):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    table = UpsertTable(session, workspace.table("numbers"), ["id"])
    table.upsert(session.range(200_000))
    table.upsert(session.range(3))
    assert "BroadcastHashJoin" in executed_plan(session.table(table.name))
    with pytest.raises(ValueError, match="differ from"):
        table.upsert(session.range(3).selectExpr("string(id) AS id"))


def test_uncommitted_batch_is_not_visible(spark, workspace):
    table_name = workspace.table("pairs")
    UpsertTable(spark, table_name, ["key"]).upsert(pairs(spark, ("a", 1)), "first")
    with stopped_before_commit():
        UpsertTable(spark, table_name, ["key"]).upsert(pairs(spark, ("a", 2)), "second")
    spark.sql(f"DROP VIEW {table_name}")

    reopened = UpsertTable(spark, table_name, ["key"])
    assert reopened.has_applied("first") and not reopened.has_applied("second")
    assert_rows(spark.table(table_name), [("a", 1)])
    assert len(reopened.unused_folders()) == 1


def test_compaction_preserves_rows_and_idempotency_tokens(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(upserts, "MAX_OPEN_BATCHES", 2)
    table = UpsertTable(spark, workspace.table("pairs"), ["key"])
    for step in range(4):
        table.upsert(pairs(spark, ("latest", step), (str(step), step)), f"step-{step}")
    expected = [("latest", 3), *((str(step), step) for step in range(4))]
    assert len(table.unused_folders()) == 2
    assert_rows(spark.table(table.name), expected)

    table.compact()
    assert len(table.unused_folders()) == 5
    assert_rows(spark.table(table.name), expected)
    assert UpsertTable(spark, table.name, ["key"]).has_applied("step-1")


def test_opening_table_requires_only_latest_commit_marker(spark, workspace):
    table = UpsertTable(spark, workspace.table("pairs"), ["key"])
    for offset in range(3):
        table.upsert(pairs(spark, ("a", offset)), "feed", offset)
    table.compact()
    for marker in sorted(
        Path(table.folder.removeprefix("file:"), "commits").glob("*/*/[0-9]*")
    )[:-1]:
        marker.unlink()
    reopened = UpsertTable(spark, table.name, ["key"])
    assert reopened.progress == {"feed": 2}
    assert_rows(reopened.read(), [("a", 2, 3)])


def test_broadcast_hint_respects_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTE_LIMIT", 1_000)
    for key, expected in (("short", True), ("long" * 250, False)):
        result_df = frames.broadcast_if_small(pairs(spark, (key, 1), (None, 2)))
        assert (
            "broadcast" in result_df._jdf.queryExecution().analyzed().toString()
        ) == expected


def test_key_filters_without_broadcast_keep_all_matches_with_few_false_positives(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = pairs(session, ("a", 1), ("b", 2), (None, 3))
    assert_rows(
        frames.filter_by_keys(df, pairs(session, ("a", 0), (None, 0)), ["key"]),
        [("a", 1), (None, 3)],
    )
    keys_df = session.range(0, 1_000_000, 10).selectExpr("int(id) AS id")
    assert (
        100_000
        <= frames.filter_by_bloom(session.range(1_000_000), keys_df, ["id"]).count()
        < 100_100
    )


def test_failed_replace_keeps_existing_rows_readable(spark, workspace):
    table_name = workspace.table("numbers")
    original_df = replace_table(spark.range(3), table_name)
    with pytest.raises(Exception, match="stopped"):
        replace_table(
            spark.range(8).selectExpr("IF(id < 7, id, raise_error('stopped')) AS id"),
            table_name,
        )
    with stopped_before_commit():
        replace_table(spark.range(8), table_name)
    assert spark.table(table_name).count() == 3
    spark.sql(f"DROP TABLE {table_name}")
    assert read_table(spark, table_name).count() == 3

    assert_rows(
        replace_table(original_df.selectExpr("string(max(id)) AS last"), table_name),
        [("2",)],
    )
    assert (
        original_df.count() == 3 and len(list_unused_versions(spark, table_name)) == 3
    )


def test_replace_rejects_managed_table(spark, workspace):
    spark.range(3).write.saveAsTable(table_name := workspace.table("managed"))
    with pytest.raises(ValueError, match="managed table"):
        replace_table(spark.range(8), table_name)
    assert spark.table(table_name).count() == 3


def test_failed_initial_write_leaves_no_partial_table(spark, workspace):
    table_name = workspace.table("numbers")
    with pytest.raises(Exception, match="stopped"):
        replace_table(
            spark.range(8).selectExpr("IF(id < 7, id, raise_error('stopped')) AS id"),
            table_name,
        )
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        read_table(spark, table_name)
    assert replace_table(spark.range(8), table_name).count() == 8


def test_read_table_recovers_from_missing_catalog_entry(spark, tmp_path):
    ensure_schema(spark, "relocated", str(tmp_path / "with space"))
    replace_table(spark.range(3), "relocated.numbers")
    spark.sql("DROP TABLE relocated.numbers")
    assert read_table(spark, "relocated.numbers").count() == 3
    assert (tmp_path / "with space" / "numbers-versions").is_dir()
    with pytest.raises(ValueError, match="takes no upserts"):
        UpsertTable(spark, "relocated.numbers", ["id"])


def test_upsert_supports_special_characters_in_path(spark, tmp_path):
    ensure_schema(spark, "unusual", str(tmp_path / "é 50%"))
    table = UpsertTable(spark, "unusual.pairs", ["key"])
    for value in (1, 2):
        table.upsert(pairs(spark, ("a", value)))
    assert_rows(table.lookup(spark.table(table.name)), [("a", 2)])


def test_scratch_files_are_written_to_checkpoint_dir_and_cleaned_up(spark):
    with scratch.temporary(spark, spark.range(3), "numbers") as materialized_df:
        paths = [
            Path(uri.removeprefix("file://")) for uri in materialized_df.inputFiles()
        ]
        assert all(
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for path in paths
        )
        assert materialized_df.count() == 3
    assert not any(path.exists() for path in paths)


def test_scratch_storage_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.run_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
