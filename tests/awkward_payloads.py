"""Payloads on which two JSON readers could differ. All are made up for the tests, the corrupted ones too."""

from pyspark.sql import DataFrame, SparkSession

from tests.builders import instance, raw_table
from tests.odd_rows import INVALID_PAYLOADS
from tests.test_damaged_payloads import generate_corrupt_payloads

ELEMENTS = [
    *[
        "5",
        '"5"',
        "5.0",
        "5.000",
        "-0",
        "1e3",
        '""',
        '" 7 "',
        "true",
        '"true"',
        "null",
        "NaN",
        "[1.50, {}]",
    ],
    *[
        '"a,b"',
        r'"a\"b"',
        r'"\u00e9"',
        r'"\ud83d"',
        r'"\ud83d\ude00"',
        '"😀"',
        "[" * 3000 + "]" * 3000,
    ],
    *[
        '{"b": 1.50, "a": [null, false, "é/"]}',
        r'{"a": "\u001f\n"}',
        '{"a": "😀"}',
        '{"a": 1, "a": 2}',
    ],
]
TAGS = [
    '{"vr": "DS"}',
    '{"vr": "DS", "Value": "[5]"}',
    '{"vr": ["DS"], "Value": [5]}',
    '{"Value": []}',
    "[]",
    "7",
]


def build_edge_case_table(spark: SparkSession) -> DataFrame:
    """Build a raw table with one instance per edge-case payload."""
    tags = [
        *(f'{{"vr": "DS", "Value": [{element}, 2]}}' for element in ELEMENTS),
        *TAGS,
    ]
    payloads = [
        f'{{"00190010": {{"vr": "LO", "Value": [" Maker "]}}, "0019100a": {tag}}}'
        for tag in tags
    ]
    payloads += [
        f'{{"0019100A": {tags[0]}, "0019100A": {tags[2]}, "x": {tags[0]}}}',
        None,
        *INVALID_PAYLOADS,
    ]
    payloads += [
        payload.replace("00180050", "00191050").replace("00081110", "00091110")
        for payload in generate_corrupt_payloads(1500)
    ]
    return raw_table(
        spark, *(instance(str(i), text=payload) for i, payload in enumerate(payloads))
    )


def make_noop_reader():
    """Return a stub batch reader that defers every payload to Spark's parser."""
    return lambda payloads, _: (
        (payload or b"", None) for payload in payloads.to_pylist()
    )
