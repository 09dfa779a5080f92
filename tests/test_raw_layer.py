"""Loading, auditing, merging and migrating. The broken lines are made up for the tests."""

import json
from unittest import mock

import pytest

from radlake.fields import (
    ID_COLUMNS,
    INGESTION_TIMESTAMP_COL,
    INSTANCE_UID_COL,
    PAYLOAD_COL,
    get_fields,
)
from radlake.operators.extract import with_fields
from radlake.plans import raw_layer, tag_view
from tests.builders import (
    instance,
    write_landing_file,
    line,
    create_landing_lines_df,
    payload,
    raw_table,
)
from tests.support import assert_rows, collect_sorted_rows, stopped_before_commit


@pytest.mark.parametrize("payload_format", ["string", "variant"])
def test_load_keeps_duplicates_counts_dropped_lines_and_overwrites_table(
    spark, tmp_path, payload_format
):
    valid_json = payload(" i1 ", modality="É")
    write_landing_file(
        tmp_path,
        "a.jsonl",
        valid_json,
        "",
        valid_json,
        valid_json[:-1],
        f"[{valid_json}]",
        payload(sop=None),
    )
    write_landing_file(tmp_path / "later", "b.jsonl", payload("i2"))
    write_landing_file(tmp_path, "c.jsonl.tmp", payload("i3"))
    target = f"new_schema_{payload_format}.instances"

    raw_layer.load_raw_table(spark, str(tmp_path), target, payload_format)
    table, counts = raw_layer.load_raw_table(
        spark, str(tmp_path), target, payload_format
    )

    expected_dtypes = [
        *((c, "string") for c in ID_COLUMNS),
        (PAYLOAD_COL, payload_format),
        (INGESTION_TIMESTAMP_COL, "timestamp"),
    ]
    assert table.dtypes == expected_dtypes
    expected = [(" i1 ", "É"), (" i1 ", "É"), ("i2", None)]
    assert_rows(
        with_fields(table, get_fields("modality")),
        expected,
        INSTANCE_UID_COL,
        "modality",
    )
    assert table.select(INGESTION_TIMESTAMP_COL).dropna().distinct().count() == 1
    assert counts == {
        "line_count": 7,
        "blank_lines": 1,
        "malformed_lines": 2,
        "missing_id_lines": 1,
        "loaded_lines": 3,
        "stored_rows": 3,
    }


def test_load_error_lists_files_spark_would_skip(spark, workspace, tmp_path):
    unreadable_files = [
        ".c.jsonl",
        "2026-01-01T10:00.jsonl",
        "_b.jsonl",
        "_old/d.jsonl",
    ]
    for name in [*unreadable_files, "a.jsonl", "_day=1/e.jsonl", "_notes.txt"]:
        write_landing_file((tmp_path / name).parent, (tmp_path / name).name, payload())
    with pytest.raises(ValueError) as exc_info:
        raw_layer.load_raw_table(spark, str(tmp_path), workspace.table("instances"))
    assert str(exc_info.value).endswith(str(unreadable_files))


def test_rejects_unknown_payload_format(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown payload format"):
        raw_layer.load_raw_table(spark, str(tmp_path), "unused", "xml")


def test_audit_quarantines_dropped_lines(spark, workspace):
    reasons = {" ": "blank", "[1]": "malformed", "{}": "missing_id"}
    lines = create_landing_lines_df(
        spark, *map(line, reasons), line(payload()), line("x", "notes.txt")
    )
    raw_layer.audit_landing(lines, workspace.table("dropped"))
    expected = [("a.jsonl", reason, text) for text, reason in reasons.items()]
    assert_rows(spark.table(workspace.table("dropped")).drop("landed_at"), expected)


def test_merge_is_restartable_and_idempotent(spark, workspace):
    target = workspace.table("current")
    seed_rows = [
        instance("kept"),
        instance("kept"),
        instance("old"),
        instance("newer", day=9),
    ]
    raw_layer.seed_merged_table(spark, raw_table(spark, *seed_rows), target)
    lines = create_landing_lines_df(
        spark, *(line(payload(sop, "resent")) for sop in ("old", "newer", "new", "new"))
    )
    with stopped_before_commit():
        raw_layer.merge_landing(lines, target)

    result = raw_layer.merge_landing(lines, target)
    expected = [("kept", "s1"), ("old", "resent"), ("newer", "s1"), ("new", "resent")]
    assert_rows(result.table, expected, INSTANCE_UID_COL, "series_instance_uid")
    assert_rows(
        result.origins, [("old", "resent"), ("newer", "resent"), ("new", "new")]
    )

    rows_before_rerun = collect_sorted_rows(result.table)
    raw_layer.seed_merged_table(spark, raw_table(spark, *seed_rows), target)
    assert_rows(raw_layer.merge_landing(lines, target).table, rows_before_rerun)


def test_migration_quarantines_only_unparsable_copy_and_output_supports_merge(
    spark, workspace
):
    raw = raw_table(spark, instance(), instance(text=payload()[:-1]), instance("i2"))
    variant_table, quarantine_table, merged_table = map(
        workspace.table, ("variant", "rejected", "merged")
    )
    for _ in range(2):
        report = raw_layer.migrate_to_variant(
            spark, raw, variant_table, quarantine_table
        )
        assert_rows(report.drop("ingestion_month"), [(3, 2, 1, 6, 0)])
    assert_rows(
        spark.table(quarantine_table),
        [("i1", payload()[:-1])],
        INSTANCE_UID_COL,
        PAYLOAD_COL,
    )

    raw_layer.seed_merged_table(spark, variant_table, merged_table)
    table = raw_layer.merge_landing(
        create_landing_lines_df(spark, line(payload(modality="MR"))), merged_table
    ).table
    assert dict(table.dtypes)[PAYLOAD_COL] == "variant"
    assert_rows(
        with_fields(table, get_fields("modality")),
        [("i1", "MR"), ("i2", None)],
        INSTANCE_UID_COL,
        "modality",
    )


def test_migration_reparses_only_instances_with_rejected_rows(spark, workspace):
    malformed_rows = [
        instance("0", text="{"),
        instance(None, text="[]"),
        instance(None, text="[]"),
    ]
    raw = raw_table(spark, *malformed_rows, *(instance(str(n)) for n in range(200)))
    with mock.patch.object(
        raw_layer, "evaluate_once", wraps=raw_layer.evaluate_once
    ) as evaluate_spy:
        raw_layer.migrate_to_variant(
            spark, raw, workspace.table("variant"), workspace.table("rejected")
        )
    assert [call.args[0].count() for call in evaluate_spy.call_args_list] == [203, 4]
    assert_rows(
        spark.table(workspace.table("rejected")),
        collect_sorted_rows(raw_table(spark, *malformed_rows)),
    )


def test_keyword_lookup_accepts_attribute_field_aliases(spark, workspace, tmp_path):
    entries = [
        {
            "tag": "(0008,0060)",
            "keyword": "A",
            "name": "a",
            "valueRepresentation": "CS",
            "retired": "N",
        },
        {
            "tag_text": "(60xx,001a)",
            "keyword": "B",
            "value_multiplicity": "1-n",
            "retired": "Y",
        },
        {
            "tag_id_pretty": "(0008,0001)",
            "tag_keyword": "C",
            "vr": "UL",
            "vm": 1,
            "is_retired": True,
        },
        {"tag_text": "(0008,0002)", "keyword": "D", "retired": "true"},
        {"tag": "00080070", "keyword": "NoBracket"},
        {"tag": "(0008,0070)", "keyword": ""},
    ]
    path = tmp_path / "attributes.json"
    path.write_text(json.dumps(entries, indent=2))
    assert_rows(
        tag_view.load_keyword_lookup(spark, str(path), workspace.table("keywords")),
        [
            ("00080060", "(0008,0060)", "A", "a", "CS", None, False),
            ("60XX001A", "(60xx,001a)", "B", None, None, "1-n", True),
            ("00080001", "(0008,0001)", "C", None, "UL", "1", True),
            ("00080002", "(0008,0002)", "D", None, None, None, False),
        ],
    )
