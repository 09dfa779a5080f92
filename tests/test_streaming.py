"""Tests that streaming output matches batch output across micro-batches, failures and restarts."""

import datetime as dt
import shutil
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from radlake.fields import INSTANCE_UID_COL, PAYLOAD_COL
from radlake.plans.series_table import build_series_table
from radlake.streaming.alerts import start_dose_alerts
from radlake.streaming.ingest import LINE_METRICS, await_ingest, start_raw_ingest
from radlake.streaming.monitor import start_ingest_monitor
from radlake.streaming.runner import StreamSettings
from radlake.streaming.series import start_series_upsert
from tests.builders import AXIAL, arrow_table, instance, write_landing_file, payload
from tests.support import assert_rows, assert_same_rows, stopped_before_commit


@pytest.fixture
def settings(tmp_path):
    return StreamSettings(str(tmp_path / "checkpoint"), files_per_batch=1)


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "input").mkdir()
    return tmp_path / "input"


def write_input_batch(folder: Path, name: str, *rows: dict) -> None:
    pq.write_table(arrow_table("raw_instances", list(rows)), folder / f"{name}.parquet")


def delete_last_commit(settings: StreamSettings) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a batch."""
    commits_dir = Path(settings.checkpoint) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_ingest_loads_lines_exactly_once_and_feeds_downstream_query(
    spark, workspace, settings, folder, tmp_path
):
    raw_table = workspace.table("raw")
    daily_table = workspace.table("daily")

    def run_ingest():
        query = start_raw_ingest(spark, str(folder), settings, raw_table)
        return await_ingest(spark, query, str(folder))

    # The malformed line is synthetic test data.
    write_landing_file(folder, "a b+%20é.jsonl", payload(), payload(), "{broken")
    write_landing_file(folder, "skipped.txt", payload("i9"))
    metrics = run_ingest()
    assert (metrics["loaded_lines"], metrics["malformed_lines"]) == (2, 1)
    delete_last_commit(settings)
    write_landing_file(folder, "c.jsonl", payload("i2"))
    run_ingest()

    expected = [("a b+%20é.jsonl", "i1", payload())] * 2 + [
        ("c.jsonl", "i2", payload("i2"))
    ]
    assert_rows(
        spark.table(raw_table), expected, "source_file", INSTANCE_UID_COL, PAYLOAD_COL
    )
    start_ingest_monitor(
        spark, raw_table, StreamSettings(str(tmp_path / "next")), daily_table
    ).awaitTermination()
    assert spark.table(daily_table).groupBy().sum("instance_count").first()[0] == 3


def test_ingest_metrics_include_batches_beyond_progress_retention(spark, folder):
    progress = [
        SimpleNamespace(batchId=n, observedMetrics={LINE_METRICS: Row(line_count=2)})
        for n in range(150)
    ]

    def await_mock_query(*polls):
        query = mock.Mock(
            **{"awaitTermination.side_effect": [False] * (len(polls) - 1) + [True]}
        )
        type(query).recentProgress = mock.PropertyMock(side_effect=polls)
        return await_ingest(spark, query, str(folder))

    assert await_mock_query(progress[:60], progress[20:120], progress[50:]) == {
        "line_count": 300
    }
    with pytest.raises(RuntimeError, match="batch 10 "):
        await_mock_query(progress[:10], progress[50:])


def test_ingest_raises_on_hidden_file_added_after_start(
    spark, workspace, settings, folder
):
    query = start_raw_ingest(spark, str(folder), settings, workspace.table("raw"))
    write_landing_file(folder, "_late.jsonl", payload())
    with pytest.raises(ValueError, match="_late.jsonl"):
        await_ingest(spark, query, str(folder))


def test_streaming_series_upsert_matches_batch_build(
    spark, workspace, settings, folder, rules, tmp_path
):
    target = workspace.table("series")

    def run_upsert(stream_settings=settings):
        start_series_upsert(
            spark, str(folder), stream_settings, rules, target
        ).awaitTermination()

    write_input_batch(
        folder,
        "first",
        instance("i7", modality="CT", slice_thickness="600"),
        instance(text="{}"),
    )
    run_upsert()
    assert_rows(spark.table(target), [("scout",), ("other",)], "series_type")
    delete_last_commit(settings)
    shutil.copytree(settings.checkpoint, tmp_path / "old copy")
    write_input_batch(
        folder,
        "late",
        *(instance(f"i{n}", day=9, kvp=n) for n in range(6)),
        instance(text="{}"),
    )
    with stopped_before_commit():
        run_upsert()
    run_upsert()

    assert_rows(
        spark.table(target),
        [("volumetric", 7), ("other", 2)],
        "series_type",
        "instance_count",
    )
    batch_result = build_series_table(
        spark, str(folder), rules=rules, target=workspace.table("full")
    )
    assert_same_rows(spark.table(target), batch_result.table)
    with pytest.raises(Exception, match="ahead of the checkpoint"):
        run_upsert(StreamSettings(str(tmp_path / "old copy")))


def test_target_table_rejects_different_checkpoint(
    spark, workspace, settings, folder, rules, tmp_path
):
    target = workspace.table("series")
    write_input_batch(folder, "first", instance("i1"))
    start_series_upsert(spark, str(folder), settings, rules, target).awaitTermination()
    write_input_batch(folder, "second", instance("i2"))
    with pytest.raises(Exception, match="fed from another checkpoint"):
        start_series_upsert(
            spark, str(folder), StreamSettings(str(tmp_path / "new")), rules, target
        ).awaitTermination()
    start_series_upsert(spark, str(folder), settings, rules, target).awaitTermination()
    assert_rows(spark.table(target), [(2,)], "instance_count")


def test_monitor_counts_late_rows_exactly_once(spark, workspace, settings, folder):
    target = workspace.table("daily")
    write_input_batch(
        folder, "first", instance(day=20, study_date="20250110"), instance(day=1)
    )
    start_ingest_monitor(spark, str(folder), settings, target).awaitTermination()
    delete_last_commit(settings)
    write_input_batch(
        folder,
        "late",
        instance(day=1, study_date="20250104"),
        instance(day=1, study_date="20241228"),
    )
    start_ingest_monitor(spark, str(folder), settings, target).awaitTermination()
    assert_rows(
        spark.table(target),
        [
            (dt.date(2025, 1, 1), None, 3, 1, 4, 0.5),
            (dt.date(2025, 1, 20), None, 1, 0, 10, 10.0),
        ],
    )


def test_dose_alerts_are_deduplicated_per_series(spark, workspace, settings, folder):
    def make_chest_instance(series_uid, dose):
        fields = {"modality": "CT", "image_type": AXIAL, "body_part_examined": "Thorax"}
        return instance(series=series_uid, ctdi_vol=dose, **fields)

    target = workspace.table("alerts")
    write_input_batch(
        folder,
        "first",
        make_chest_instance("high", 15),
        make_chest_instance("high", 16),
        make_chest_instance("rising", 14),
    )
    start_dose_alerts(spark, str(folder), settings, target).awaitTermination()
    assert_rows(spark.table(target), [("t1", "high", "CHEST", 14.0)])
    delete_last_commit(settings)
    write_input_batch(
        folder,
        "late",
        make_chest_instance("high", 17),
        make_chest_instance("rising", 14.1),
    )
    start_dose_alerts(spark, str(folder), settings, target).awaitTermination()
    assert_rows(
        spark.table(target),
        [("t1", "high", "CHEST", 14.0), ("t1", "rising", "CHEST", 14.0)],
    )
