"""Test query result ordering and logged metrics."""

import logging

import pytest

from radlake.queries.index import discover_queries, load_duckdb_statements

QUERIES = discover_queries()


@pytest.fixture
def logged(spark, tables, caplog):
    """Return a function that runs a query and gets the args of the log message with a given prefix."""

    def get_log_args(query_name: str, prefix: str):
        with caplog.at_level(logging.INFO, "radlake"):
            QUERIES[query_name](spark, tables)
        [record] = [
            record for record in caplog.records if record.msg.startswith(prefix)
        ]
        return record.args

    return get_log_args


def test_dose_outliers_are_sorted_descending(spark, tables):
    doses = [row.ctdi_vol for row in QUERIES["dose_outliers"](spark, tables).collect()]
    assert len(set(doses)) > 1 and doses == sorted(doses, reverse=True)


def test_logs_manufacturer_config_sorted_by_group_and_modality(logged, duck):
    [config_text] = logged("manufacturer_config_groups", "Manufacturer configuration")
    expected = duck.sql(
        "SELECT manufacturer_group, modality FROM manufacturer_config"
        " WHERE manufacturer_pattern IS NOT NULL ORDER BY ALL NULLS LAST"
    ).fetchall()
    for line, (group, modality) in zip(config_text.splitlines(), expected, strict=True):
        assert f"manufacturer_group={group!r}, modality={modality!r}" in line


def test_classification_logs_series_count_per_type(logged, duck):
    expected = dict(duck.sql(load_duckdb_statements()["series_type_counts"]).fetchall())
    assert logged("series_type_assign", "Series per type") == expected


def test_verification_logs_row_count_and_schema(logged, duck):
    row_count, schema = logged("bronze_verification", "The raw table has")
    assert [(row_count,)] == duck.sql("SELECT count(*) FROM raw_instances").fetchall()
    assert (
        "dicom_payload:string" in schema and "_ingestion_timestamp:timestamp" in schema
    )
