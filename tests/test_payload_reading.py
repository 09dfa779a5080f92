"""Reading tags from text and VARIANT payloads. The corrupted payloads are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from radlake.fields import (
    INGESTION_TIMESTAMP_COL,
    INSTANCE_UID_COL,
    PAYLOAD_COL,
    RAW_COLUMNS,
    get_fields,
)
from radlake.functions.payload import Field, Payload
from radlake.functions.sql import matches_like, literal
from radlake.functions.values import READERS
from radlake.operators import (
    dose_reports,
    extract,
    multiframe,
    privacy,
    profiling,
    quality,
    sequences,
    series,
    tags,
)
from radlake.plans.raw_layer import migrate_to_variant
from radlake.sources.dataset import raw_instances
from radlake.sources.tables import Workspace
from tests.builders import instance, raw_table, tag
from tests.odd_rows import INVALID_PAYLOADS
from tests.support import assert_rows, assert_same_rows

HALF_PAST_TWO_MICROS = (14 * 3600 + 30 * 60) * 1_000_000

VALID_VALUES = {
    "text": {" a b ": "a b", "": "", "\ta": "\ta"},
    "double": {" 1.25 ": 1.25, "+5.": 5.0, "-.5E1": -5.0},
    "int": {" +007 ": 7, "-2147483648": -(2**31)},
    "date": {" 2024.02-29": dt.date(2024, 2, 29), "1582/10/10": dt.date(1582, 10, 10)},
    "time": {
        "14:30: 00": HALF_PAST_TWO_MICROS,
        "143000.25": HALF_PAST_TWO_MICROS + 250_000,
        "000000.000001": 1,
    },
    "datetime": {" 19000101023000.5": dt.datetime(1900, 1, 1, 2, 30, 0, 500_000)},
}
INVALID_VALUES = {
    "text": [],
    "double": [
        "",
        "1.25mm",
        "2,0",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "1\n",
        "\t1",
        ".",
    ],
    "int": ["", "1.0", "1e2", "2147483648", "1\n", "١"],
    "date": [
        "",
        "202403",
        "20230229",
        "00000101",
        "2024 01 02",
        "202401021",
        "20240102\n",
    ],
    "time": ["", "1430", "240000", "146000", "143060", "143000.", "143000.1234567"],
    "datetime": ["20240102", "20240230120000", "20240102 143000", "2024010214:30:00"],
}


@pytest.mark.parametrize("kind", VALID_VALUES)
def test_readers_return_parsed_value_or_null(spark, kind):
    expected = {**VALID_VALUES[kind], **dict.fromkeys([*INVALID_VALUES[kind], None])}
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert_rows(df.selectExpr("text", READERS[kind]("text")), expected.items())


def test_literals_escape_quotes_backslashes_and_variables(spark):
    texts = ["it's", "a\\", "\\n", "${spark.app.name}", "50\\%", "x\ny", "') OR ('"]
    row = (
        spark.range(1)
        .selectExpr(*map(literal, texts), matches_like(literal("a\\bc"), "a\\_%"))
        .first()
    )
    assert list(row) == [*texts, True]


def test_tags_are_null_unless_payload_is_single_json_object(spark):
    valid_tag = '"00080060":{"Value":["CT"]}'
    nonstandard_json = [
        f'{{{valid_tag},"x":NaN}}',
        f"{{{valid_tag},}}",
        f'{{{valid_tag},"x":"a\tb"}}',
        f'{{{valid_tag},"x":01}}',
    ]
    raw = raw_table(
        spark, *(instance(text=text) for text in [*INVALID_PAYLOADS, *nonstandard_json])
    )
    payload = Payload.of(raw, PAYLOAD_COL)
    exprs = [payload.all_tags(), payload.tag_texts(), payload.keys(), payload.variant()]
    exprs.append(payload.tags_for(get_fields("modality")))
    assert raw.filter(" OR ".join(f"{expr} IS NOT NULL" for expr in exprs)).count() == 0


def test_preserves_json_number_formatting(spark):
    numbers = [
        "5",
        "5.0",
        "5.000000",
        "1.25",
        "-1.250",
        "1e3",
        "2.5E-7",
        "0.0001",
        "12345678.5",
    ]
    payloads = {
        n: f'{{"00181030": {{"vr": "DS", "Value": [ {n}, 2.50]}}}}' for n in numbers
    }
    raw = raw_table(spark, *(instance(n, text=text) for n, text in payloads.items()))
    fields = [*get_fields("protocol_name"), Field("number", "00181030", "double")]
    expected = [(n, n, float(n)) for n in numbers]
    assert_rows(
        extract.with_fields(raw, fields),
        expected,
        INSTANCE_UID_COL,
        "protocol_name",
        "number",
    )
    assert_rows(
        extract.explode_tags(raw, fields), expected, INSTANCE_UID_COL, "value", "number"
    )


def test_only_strings_and_numbers_are_read_as_text(spark):
    cases = [
        (True, None),
        ("true", "true"),
        ({"a": 1}, None),
        ('{"a":1}', '{"a":1}'),
        ([1], None),
        (7, "7"),
    ]
    rows = (
        instance(str(n), tags={"00080060": tag(element)})
        for n, (element, _) in enumerate(cases)
    )
    raw = raw_table(spark, *rows)
    expected = [(str(n), text) for n, (_, text) in enumerate(cases)]
    for df in (raw, raw.withColumn(PAYLOAD_COL, F.parse_json(PAYLOAD_COL))):
        for extractor in (extract.with_fields, extract.with_all_tags):
            assert_rows(
                extractor(df, get_fields("modality")),
                expected,
                INSTANCE_UID_COL,
                "modality",
            )


def test_sequence_item_is_serialized_as_compact_json_in_original_key_order(spark):
    item = '{"b":{"vr":"DS","Value":[1.50]},"a":{"vr":"LO","Value":["1.50 \\"Value\\":[1.50]"]}}'
    raw = raw_table(spark, instance(text=f'{{"00081110": {{"Value": [ {item} ]}}}}'))
    assert_rows(extract.explode_tags(raw), [(item,)], "value")


@pytest.mark.parametrize(
    ("neighbour", "elements"),
    [
        ('{"vr":"CS","Value":["HELICAL"]}', ["HELICAL"]),
        ('{"vr":"CS","Value":"HELICAL"}', None),
        ('"{\\"Value\\":[1]}"', None),
        (
            '{"vr":"SQ","Value":[null,' + "[" * 3000 + "]" * 3000 + "]}",
            [None, "[" * 3000 + "]" * 3000],
        ),
    ],
    ids=["sound", "no list", "no object", "very deep"],
)
def test_tag_extraction_is_independent_of_sibling_tags(spark, neighbour, elements):
    base_values = {
        "00180050": "5.0",
        "00280010": "512.0",
        "00081110": '{"b":{"Value":[2.0,true,null]},"a":["]\\"é"]}',
    }
    edge_case_values = {
        **base_values,
        "00180060": "-0",
        "00081140": '{"b":{"Value":[1.50,2.50,"1.50"]},"a":{}}',
    }
    for values in (base_values, edge_case_values):
        tags_json = "".join(
            f'"{key}": {{"vr": "US", "Value": [ {value} ]}}, '
            for key, value in values.items()
        )
        text = f'{{{tags_json.replace("é", "\\u00e9").replace(",", " , ")}"00180022":{neighbour}}}'
        raw = raw_table(spark, instance(text=text))
        assert_rows(
            extract.explode_tags(raw).filter("tag_id != '00180022'"),
            values.items(),
            "tag_id",
            "value",
        )
    fields = [
        *get_fields("rows_px", "slice_thickness", "scan_options"),
        Field("item", "00081140", "raw"),
    ]
    expected = (None, 5.0, elements, edge_case_values["00081140"])
    assert_rows(
        extract.with_fields(raw, fields), [expected], *(field.name for field in fields)
    )


def test_typed_values_match_between_text_and_variant(spark):
    cases = {"512": 512, '" 512"': 512, "512.0": None, "5.12e2": None, '"512.0"': None}
    raw = raw_table(
        spark, *(instance(n, text=f'{{"00280010":{{"Value":[{n}]}}}}') for n in cases)
    )
    fields = [*get_fields("rows_px"), Field("number", "00280010", "double")]
    for df in (raw, raw.withColumn(PAYLOAD_COL, F.parse_json(PAYLOAD_COL))):
        expected = [(n, int_value, 512.0) for n, int_value in cases.items()]
        assert_rows(
            extract.with_fields(df, fields),
            expected,
            INSTANCE_UID_COL,
            "rows_px",
            "number",
        )


def test_preserves_number_formatting_in_arrays(spark):
    raw = raw_table(spark, instance(text='{"00080008":{"Value":["A",1.50,null,1e2]}}'))
    assert_rows(
        extract.with_fields(raw, get_fields("image_type")),
        [(["A", "1.50", None, "1e2"],)],
        "image_type",
    )


def test_duplicate_key_does_not_affect_other_tags(spark):
    base_json = json.dumps({"00080060": tag("CT"), "00080070": tag("A")})
    raw = raw_table(spark, instance(text=base_json[:-1] + ', "00080070": {}}'))
    variant_df = raw.withColumn(
        PAYLOAD_COL, F.expr(Payload.of(raw, PAYLOAD_COL).variant())
    )
    for df in (raw, variant_df):
        assert_rows(
            extract.with_fields(df, get_fields("modality")), [("CT",)], "modality"
        )


@pytest.fixture(scope="module")
def both_formats(spark, tables):
    """Return the valid raw rows as two DataFrames: one with string payloads, one with VARIANT."""
    workspace = Workspace.create(spark)
    target = workspace.table("variant")
    quarantine = workspace.table("rejected")
    text_df = raw_instances(spark, tables)
    migrate_to_variant(spark, text_df, target, quarantine)
    valid_df = text_df.join(spark.table(quarantine), PAYLOAD_COL, "left_anti").select(
        *RAW_COLUMNS
    )
    return valid_df, spark.table(target)


@pytest.mark.parametrize(
    "operator",
    [
        extract.extract_instances,
        series.roll_up,
        quality.raw_table_summary,
        tags.top_values,
        profiling.schema_report,
        privacy.identifier_exposure,
        sequences.referenced_studies,
        sequences.nested_tag_inventory,
        multiframe.object_families,
    ],
)
def test_operator_results_match_between_text_and_variant(both_formats, operator):
    assert_same_rows(*map(operator, both_formats))


def test_latest_versions_differ_between_formats_only_by_payload_tiebreaker(
    both_formats,
):
    text_df, variant_df = both_formats
    text_events, variant_events = map(dose_reports.dose_events, both_formats)
    reserialized_df = variant_df.withColumn(PAYLOAD_COL, F.to_json(PAYLOAD_COL))
    assert_same_rows(variant_events, dose_reports.dose_events(reserialized_df))

    ties_df = (
        text_df.distinct()
        .groupBy(INSTANCE_UID_COL, INGESTION_TIMESTAMP_COL)
        .count()
        .filter("count > 1")
    )
    assert_same_rows(
        *(
            events.join(ties_df, INSTANCE_UID_COL, "left_anti")
            for events in (text_events, variant_events)
        )
    )


def test_ids_resolve_from_column_aliases_with_payload_fallback(spark):
    raw = raw_table(spark, instance(" in payload"))
    aliased_df = raw.selectExpr(f"{PAYLOAD_COL} AS `meta data`", "'column' AS StudyUID")
    normalized_df = extract.normalize_raw_schema(aliased_df, "meta data")
    assert normalized_df.columns == list(RAW_COLUMNS)
    assert_rows(
        normalized_df.drop(PAYLOAD_COL), [("column", "s1", " in payload", None)]
    )


def test_missing_or_mistyped_payload_column_raises(spark):
    raw = raw_table(spark, instance())
    with pytest.raises(ValueError, match="'payload' is missing"):
        extract.extract_instances(raw, payload="payload")
    with pytest.raises(ValueError, match="string or variant, not timestamp"):
        extract.extract_instances(raw, payload="_ingestion_timestamp")


@pytest.mark.parametrize(
    "path, kind", [("0018,0050", "text"), ("x') --", "text"), ("00180050", "real")]
)
def test_field_rejects_invalid_tag_or_type(path, kind):
    with pytest.raises(ValueError):
        Field("name", path, kind)
