"""SQL expressions that split a JSON payload into its top-level tags without the JSON parser.

The parser spends most of its time materializing a value for every tag, which is unnecessary for jobs that only
inspect how tags are encoded. A *regular* tag has a VR and at most one other property defined by the
DICOM standard, in either order, with an optional space after colons and commas. A regex can find
the end of such a tag and validate it as JSON. Payloads that contain anything else fall back to the parser.
"""

from __future__ import annotations

from radlake.functions.json_text import LOSSY_NUMBER_PATTERN

# Maximum sequence nesting depth of a regular tag.
MAX_LEVELS = 8

_UNESCAPED_CHARS = r'[^"\\\x00-\x1f]*'
_ESCAPE = r'\\(?:["\\/bfnrt]|u\p{XDigit}{4})'
_STRING = f'"{_UNESCAPED_CHARS}(?:"|(?:{_ESCAPE}{_UNESCAPED_CHARS})++")'
# Lengths are bounded because the parser rejects very long numbers and field names.
_NUMBER = r"-?(?:0|[1-9]\d{0,99})(?:\.\d{1,99})?(?:[eE][+-]?\d{1,3})?"
_NAME = r'"\w{1,99}"'


def cut(json: str) -> str:
    """Split ``json`` into one token per tag; return null unless it is exactly one object of regular tags."""
    # In JSON with a lossy number, only the last duplicate key is kept. That case also falls back to the parser.
    has_unique_keys = (
        "size(array_distinct(transform(tags, tag -> left(tag, 8)))) = size(tags)"
    )
    with_any_numbers = f"get(filter(array({_split_tags_sql(json, _NUMBER)}), tags -> {has_unique_keys}), 0)"
    return f"coalesce({_split_tags_sql(json, f'(?!{LOSSY_NUMBER_PATTERN}){_NUMBER}')}, {with_any_numbers})"


def parts(token: str) -> dict[str, str]:
    """Return SQL to extract the key, VR and content from a tag token such as ``00080060CS"Value":["CT"]``."""
    return {
        "tag_key": f"left({token}, 8)",
        "vr": f"substr({token}, 9, 2)",
        "is_bulk": f"""endswith({token}, '"') AND substr({token}, 12, 4) = 'Bulk'""",
        "json": f"ltrim(substr({token}, 19))",
    }


def _split_tags_sql(json: str, number_pattern: str) -> str:
    vr = r'"vr": ?"(\w\w)"'
    content = f"({_tag_content_pattern(number_pattern, MAX_LEVELS)})"
    tag = rf'"(\w{{8}})": ?\{{(?:{vr}(?:, ?{content})?|{content}, ?{vr})\}}'
    # If no tag matches, the second alternative consumes the remaining input and produces an empty line.
    pattern = rf'(?:^\{{|(?!^)){tag}(?:, ?(?=")|\}}\z)|(?s).+'
    lines = rf"split(regexp_replace({json}, r'{pattern}', '\n$1$2$5$3$4'), '\n')"
    return f"array_remove(get(filter(array({lines}), lines -> element_at(lines, -1) != ''), 0), '')"


def _tag_content_pattern(number_pattern: str, max_depth: int) -> str:
    """Build a regex for a tag's non-VR property. Elements are strings, numbers, nulls, person names or sequence items."""
    member = _STRING
    if max_depth:
        member += "|" + _delimited_list_pattern(
            r"\{",
            rf'"vr": ?"\w\w"|{_tag_content_pattern(number_pattern, max_depth - 1)}',
            r"\}",
        )
    item = _delimited_list_pattern(r"\{", f"{_NAME}: ?(?:{member})", r"\}")
    elements = _delimited_list_pattern(
        r"\[", f"{_STRING}|{number_pattern}|null|{item}", r"\]"
    )
    # Try a single-string array first, as it is by far the most common case.
    return rf'"Value": ?(?>\["{_UNESCAPED_CHARS}"\]|{elements})|"(?:BulkDataURI|InlineBinary)": ?{_STRING}'


def _delimited_list_pattern(opener: str, entry: str, closer: str) -> str:
    """Build a regex for zero or more comma-separated entries in brackets, with no trailing comma."""
    return f"{opener}(?:(?:{entry})(?:(?={closer})|, ?+(?!{closer})))*+{closer}"
