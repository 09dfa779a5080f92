"""Reporting how tags are encoded. All payloads are made up for the tests, the corrupted ones too."""

import json
import random

from pyspark.sql import functions as F

from radlake.fields import PAYLOAD_COL
from radlake.functions.payload import Payload
from radlake.operators.profiling import schema_report
from tests.awkward_payloads import ELEMENTS, TAGS, build_edge_case_table
from tests.builders import instance, raw_table, sequence, tag
from tests.support import assert_rows, assert_same_rows

WELL_FORMED_TAGS = {
    "00080008": tag('a","b', "],\\", "é", vr="CS"),
    "00080050": {"vr": "SH"},
    "00080090": tag(vr="PN"),
    "00081140": sequence({"00081155": tag("x", "y"), "00081160": sequence({})}, {}),
    "00100010": tag({"Alphabetic": "Made^Up"}, vr="PN"),
    "0018000a": tag(-1.25, 2, vr="DS"),
    "00181030": tag(None, "x"),
    "00420011": {"vr": "OB", "InlineBinary": "AAAA"},
    "7FE00010": {"vr": "OW", "BulkDataURI": "[1,2]"},
}
EXPECTED_REPORT = [
    ("00080008", "CS", "string", 3),
    ("00080050", "SH", "empty", 0),
    ("00080090", "PN", "empty", 0),
    ("00081140", "SQ", "object", 2),
    ("00100010", "PN", "object", 1),
    ("0018000a", "DS", "number", 2),
    ("00181030", "LO", "null", 2),
    ("00420011", "OB", "empty", 0),
    ("7FE00010", "OW", "bulk", 0),
]
JSON_VARIANTS = [
    json.dumps(WELL_FORMED_TAGS, separators=separators, sort_keys=sort_keys)
    for separators in (None, ",:")
    for sort_keys in (False, True)
]


def expected_report_rows(payload_count: int) -> list[tuple]:
    return [
        (key, vr, kind, payload_count, length)
        for key, vr, kind, length in EXPECTED_REPORT
    ]


def test_well_formed_payloads_skip_json_parsing(spark, monkeypatch):
    monkeypatch.setattr(Payload, "tag_texts", lambda _: "map('parsed', map('vr', ''))")
    payloads = [
        *JSON_VARIANTS,
        *(text.replace("-1.25", "-1.250e3") for text in JSON_VARIANTS),
    ]
    assert_rows(
        schema_report(raw_table(spark, *(instance(text=text) for text in payloads))),
        expected_report_rows(len(payloads)),
    )


def test_handles_null_duplicate_and_empty_rows(spark):
    rows = [instance(sop, text=JSON_VARIANTS[0]) for sop in ("i1", "i1", None)]
    raw = raw_table(
        spark,
        *rows,
        instance(text="{}"),
        instance(text=""),
        {**instance(), PAYLOAD_COL: None},
    )
    assert_rows(schema_report(raw), expected_report_rows(3))
    assert_rows(
        schema_report(raw.withColumn(PAYLOAD_COL, F.try_parse_json(PAYLOAD_COL))),
        expected_report_rows(3),
    )
    assert_rows(schema_report(raw_table(spark)), [])


def test_fast_path_matches_full_json_parse(spark, monkeypatch):
    deeply_nested = [
        '{"a":{"vr":"SQ","Value":[' * depth + "]}}" * depth for depth in (8, 9, 400)
    ]
    elements = [
        *ELEMENTS,
        *deeply_nested,
        "1" * 2000,
        f'{{"{"a" * 60_000}":""}}',
        '"$1"',
        '" "',
        r'"\u00g0"',
        "01",
        "1.",
    ]
    bodies = [*TAGS, *(f'{{"vr":"DS","Value":[{element},2]}}' for element in elements)]
    bodies += [
        '{"vr":"DS","Value":[1],"vr":"IS"}',
        '{"vr":"OW","BulkDataURI":null}',
        '{"vr":"DSX"}',
    ]
    payloads = [
        f'{{"00080008":{body}{duplicate_tag}}}'
        for body in bodies
        for duplicate_tag in ("", ',"00080008":{"vr":"CS"}')
    ]
    rng = random.Random(5)
    for text in JSON_VARIANTS:
        payloads += [
            f"{text}\n",
            f" {text}",
            text + text,
            f"{text[:-1]},{text}",
            f"{text[:-1]},}}",
            text[1:],
            text[:-1],
        ]
        for offset in rng.choices(range(len(text) + 1), k=1000):
            mutation = rng.choice([*'{}[]",:\\ .-0e\n', "null", "]}", "},", ""])
            payloads.append(
                text[:offset] + mutation + text[offset + rng.choice([0, 1, 2, 5]) :]
            )
    # Use a unique tag ID per payload so that aggregation cannot mask a mismatch.
    rows = (
        instance(text=text.replace("00080008", f"{n:08d}"))
        for n, text in enumerate(payloads)
    )
    raw = build_edge_case_table(spark).union(raw_table(spark, *rows))

    report = schema_report(raw).toArrow()
    monkeypatch.setattr(
        "radlake.functions.regular_tags.cut", lambda _: "CAST(NULL AS array<string>)"
    )
    assert report.num_rows > 500
    assert_same_rows(report, schema_report(raw))
