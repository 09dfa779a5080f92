"""The payload readers against Python's JSON parser, on randomly damaged text made up for the test."""

import json
import random

from radlake.fields import INSTANCE_UID_COL, PAYLOAD_COL
from radlake.functions.payload import Field, Payload
from radlake.operators.extract import with_all_tags, with_fields, with_tag_count
from tests.builders import instance, raw_table
from tests.support import assert_rows

ORIGINAL = (
    '{"00080060":{"vr":"CS","Value":[" C\\u0054"]},"00180050":{"vr":"DS","Value":[1.250,2]},'
    '"00081110":{"vr":"SQ","Value":[{"00080060":{"Value":["inner"]}},{}]},"00280010":{"Value":[512]}}'
)
FIELDS = [
    Field("code", "00080060"),
    Field("number", "00180050"),
    Field("whole", "00280010"),
]
NESTED_FIELD = Field("inner", "00081110 > 00080060")


def generate_corrupt_payloads(count: int) -> list[str]:
    rng = random.Random(3)
    fragments = [*'{}[]",:\\ .-0e5', "null", "true", "]}", "},", '"x"', "\t", ""]
    texts = set()
    while len(texts) < count:
        text = ORIGINAL
        for _ in range(rng.choice([1, 1, 2])):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(fragments)
                + text[offset + rng.choice([0, 0, 1, 2, 3, 5]) :]
            )
        texts.add(text)
    return sorted(texts)


def parsed(text: str) -> dict | None:
    try:
        value = json.loads(text, parse_float=str, parse_int=str)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def extract_field_text(value, field: Field) -> str | None:
    for tag in field.paths[0]:
        try:
            elements = value[tag]["Value"]
        except (KeyError, TypeError):
            return None
        value = elements[0] if isinstance(elements, list) and elements else None
    return value.strip(" ") if isinstance(value, str) else None


def test_all_readers_match_strict_json_parser(spark):
    payloads = {text: parsed(text) for text in generate_corrupt_payloads(12_000)}
    assert sum(tags is not None for tags in payloads.values()) > 1000
    raw_df = raw_table(
        spark, *(instance(text, text=text) for text in payloads)
    ).repartition(8)

    for reader, fields in (
        (with_fields, [*FIELDS, NESTED_FIELD]),
        (with_all_tags, FIELDS),
    ):
        expected = [
            (text, *(extract_field_text(tags, field) for field in fields))
            for text, tags in payloads.items()
        ]
        assert_rows(
            reader(raw_df, fields),
            expected,
            INSTANCE_UID_COL,
            *(field.name for field in fields),
        )

    is_object = f"{Payload.of(raw_df, PAYLOAD_COL).variant()} IS NOT NULL"
    expected_counts = [
        (text, None if tags is None else len(tags), tags is not None)
        for text, tags in payloads.items()
    ]
    assert_rows(
        with_tag_count(raw_df).selectExpr(INSTANCE_UID_COL, "tag_count", is_object),
        expected_counts,
    )
