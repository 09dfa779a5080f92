"""Test approximate counts against exact counts, and profiling of tables with unknown schemas."""

import pytest

from radlake.fields import PAYLOAD_COL
from radlake.operators import profiling, quality
from radlake.queries.index import with_definitions
from radlake.queries.raw.quality import (
    approx_tag_cardinality,
    approx_volume_counts,
    tag_richness_sample,
)
from tests.builders import instance, raw_table, tag
from tests.support import assert_rows


def assert_estimate_close(estimate: int, exact: int) -> None:
    assert estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)


def test_tag_cardinality_is_close_to_exact_count(spark, tables, duck):
    query = """
        SELECT tag_id, (count(*), count(DISTINCT written)) FROM instance_tags
        WHERE json_type(body, '$.Value[0]') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') GROUP BY ALL
    """
    exact = dict(duck.sql(with_definitions(query)).fetchall())
    rows = approx_tag_cardinality(spark, tables).collect()
    assert {row.tag_id: row.value_count for row in rows} == {
        t: n for t, (n, _) in exact.items()
    }
    for row in rows:
        assert_estimate_close(row.approx_distinct, exact[row.tag_id][1])


def test_cardinality_compares_first_elements_as_text(spark):
    values = [
        [5],
        ["5"],
        ["5", "x"],
        [5, 6],
        [""],
        ['a"b'],
        ['a"c'],
        ["a,b"],
        ["5", "\\"],
        [True],
    ]
    raw = raw_table(
        spark, *(instance(tags={"0018000a": tag(*value)}) for value in values)
    )
    assert_rows(
        profiling.estimate_tag_cardinality(raw).filter("tag_id = '0018000A'"),
        [("0018000A", 9, 5)],
    )


def test_cardinality_distinguishes_number_formats(spark):
    payloads = (
        f'{{"00180050":{{"Value":[5.{"0" * zeros}]}}}}' for zeros in range(1, 7)
    )
    raw = raw_table(spark, *(instance(text=text) for text in payloads))
    assert_rows(profiling.estimate_tag_cardinality(raw), [("00180050", 6, 6)])


def test_volume_estimates_are_close_to_exact_counts(spark, tables, duck):
    query = """
        SELECT (station_name, year(study_date)),
               (count(*), count(DISTINCT study_instance_uid), count(DISTINCT series_instance_uid),
                count(DISTINCT sop_instance_uid))
        FROM instances GROUP BY ALL
    """
    exact = dict(duck.sql(with_definitions(query)).fetchall())
    rows = approx_volume_counts(spark, tables).collect()
    assert {row[:2]: row.row_count for row in rows} == {
        key: n[0] for key, n in exact.items()
    }
    for row in rows:
        for estimate, count in zip(row[3:], exact[row[:2]][1:], strict=True):
            assert_estimate_close(estimate, count)


def test_estimates_are_accurate_at_high_cardinality(spark):
    raw = spark.range(300_000).selectExpr(
        "'' AS study_instance_uid",
        "string(id % 20000) AS series_instance_uid",
        "string(id) AS sop_instance_uid",
        f"'{{}}' AS {PAYLOAD_COL}",
    )
    for estimate, count in zip(
        profiling.estimate_volume(raw).first()[3:], (1, 20_000, 300_000)
    ):
        assert_estimate_close(estimate, count)


def test_sample_statistics_are_consistent_with_source_rows(spark, tables, duck):
    query = "SELECT list(tag_count ORDER BY tag_count) FROM instances WHERE is_object"
    [(counts,)] = duck.sql(with_definitions(query)).fetchall()
    sample = tag_richness_sample(spark, tables).first()
    assert sample.sample_size == 200
    assert {sample.min_tags, sample.max_tags} <= set(counts)
    assert sum(counts[:200]) / 200 <= sample.avg_tags <= sum(counts[-200:]) / 200


def test_sample_expands_until_valid_payloads_are_found(spark):
    # The malformed payloads are synthetic.
    malformed_rows = [instance(text="junk")] * 500
    assert_rows(
        profiling.summarize_sampled_tag_counts(
            raw_table(spark, *malformed_rows, instance()), 2
        ),
        [(1, 3, 3, 3.0)],
    )
    assert_rows(
        profiling.summarize_sampled_tag_counts(raw_table(spark)),
        [(0, None, None, None)],
    )


def test_detects_payload_column_by_content_type_and_name(spark):
    columns = (f"{PAYLOAD_COL} AS a", f"{PAYLOAD_COL} AS Metadata", "'{}' AS payload")
    raw = raw_table(spark, instance()).selectExpr(*columns)
    assert profiling.find_payload_column(raw) == "Metadata"
    assert (
        profiling.find_payload_column(raw.selectExpr("*", "parse_json(a) AS z")) == "z"
    )
    with pytest.raises(ValueError, match="No payload column in notes"):
        profiling.find_payload_column(raw.select("payload"), "notes")
    with pytest.raises(ValueError, match="No payload column"):
        profiling.find_payload_column(spark.range(1))


def test_strict_validation_fails_only_on_unparsable_values(spark):
    valid_row, invalid_row = (
        instance(tags={"00180050": tag(text, vr="DS")}) for text in ("1.25", "1.25mm")
    )
    report = quality.validate_tag_types(raw_table(spark, valid_row), strict=True)
    assert_rows(report, [("00180050", "DS", 1, 0, None)])
    with pytest.raises(Exception, match="Unreadable DS value in tag 00180050"):
        quality.validate_tag_types(
            raw_table(spark, valid_row, invalid_row), strict=True
        ).collect()
