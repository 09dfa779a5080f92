"""End-to-end CLI tests that run commands in sequence, as an operator would."""

import pytest

from radlake import cli
from radlake.fields import PAYLOAD_COL
from radlake.sources import files, scratch
from radlake.sources.dataset import get_table_path
from radlake.sources.tables import Workspace, register_external_table, clean_up
from tests.builders import AXIAL, content_item, dose_report, write_landing_file, payload
from tests.support import assert_rows


@pytest.fixture
def run(spark, workspace, tables, tmp_path):
    """Return a function that runs a CLI command after substituting the {schema} and input path placeholders."""
    chest_payload = payload(
        modality="CT", image_type=AXIAL, body_part_examined="CHEST", ctdi_vol=20
    )
    report_payload = dose_report("i2", content_item("113820"), series="s2")[PAYLOAD_COL]
    write_landing_file(
        tmp_path / "landing",
        "a.jsonl",
        chest_payload,
        chest_payload,
        report_payload,
        "",
    )
    placeholders = {
        "schema": workspace.schema,
        "tmp": tmp_path,
        "data": tables,
        "rules": get_table_path(tables, "series_type_rules"),
        "attributes": get_table_path(tables, "tag_attributes"),
    }

    def run_command(command: str) -> None:
        cli.run(
            spark,
            cli.build_parser().parse_args(
                [arg.format(**placeholders) for arg in command.split()]
            ),
        )

    return run_command


def test_run_all_then_build_series_with_extra_tag(spark, workspace, run, capsys):
    run(
        "run-all --landing {tmp}/landing --rules {rules} --attributes {attributes} --schema {schema}"
    )
    run(
        "build-series --raw {schema}.instances --rules {rules} --target {schema}.s --add kind:00080060:text"
    )
    run("verify --raw {schema}.instances")
    assert_rows(spark.table(workspace.table("s")), [("CT",), ("SR",)], "kind")
    assert "localizer_count" in capsys.readouterr().out


def test_remaining_commands_write_target_tables(spark, workspace, run, capsys):
    row_counts = {
        "load --landing {tmp}/landing": 3,
        "audit --landing {tmp}/landing": 1,
        "merge --landing {tmp}/landing --compact": 2,
        "migrate --raw {schema}.load --quarantine {schema}.rejected": 3,
        "refresh-series --landing {tmp}/landing --rules {rules} --seed {schema}.load --reclassify": 2,
        "build-series --raw {schema}.load --rules {rules} --extended": 2,
        "build-studies --series {schema}.build_series --rules {rules}": 1,
        "publish-tags --raw {schema}.migrate --attributes {attributes} --keywords {schema}.keywords": 13,
        "dose-events --raw {schema}.merge": 1,
        "private-values --raw {schema}.migrate": 0,
        "export --raw {schema}.load --columns modality": 2,
        "stream-ingest --landing {tmp}/landing --checkpoint {tmp}/1": 3,
        "stream-series --raw {schema}.stream_ingest --rules {rules} --checkpoint {tmp}/2": 2,
        "stream-monitor --raw {schema}.migrate --checkpoint {tmp}/3": 2,
        "stream-alerts --raw {schema}.load --checkpoint {tmp}/4": 1,
        "query age_unit_counts --data {data}": 6,
    }
    for command, expected in row_counts.items():
        target = workspace.table(command.split()[0].replace("-", "_"))
        run(f"{command} --target {target}")
        assert spark.table(target).count() == expected, command
    run(
        "reclassify --rules {data}/series_type_rules_revised.parquet --target {schema}.stream_series"
    )
    assert "previous_type" in capsys.readouterr().out


def test_clean_up_removes_only_resources_created_by_run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("radlake.sources.tables._workspaces_in_use", [])
    monkeypatch.setattr(scratch, "_folders_in_use", set())
    monkeypatch.setattr(scratch, "run_folder", lambda _: str(tmp_path / "own"))
    spark.range(1).write.parquet(str(tmp_path / "foreign"))
    workspace = Workspace.create(spark)
    register_external_table(
        spark, workspace.table("attached"), str(tmp_path / "foreign")
    )
    scratch.materialize(spark.range(1), "numbers")

    clean_up(spark)
    assert files.list_folder(spark, str(tmp_path)) == ["foreign"]
    assert not spark.catalog.databaseExists(workspace.schema)


@pytest.mark.parametrize(
    "arguments",
    [
        ["query", "unknown", "--data", "."],
        ["build-series", "--add", "name:0018:text"],
        ["load"],
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments)
