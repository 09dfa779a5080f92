"""SQL expression builders for lossless JSON parsing with Spark's built-in parsers.

By default those parsers ignore trailing text, return partial results for malformed JSON, lose
their position after a schema mismatch, reformat numbers (``5.000`` as ``5.0``) and copy at most
1,000 nesting levels. Typical input is unaffected and is parsed once on the fast path. Other input
is tokenized and flattened first, so that both paths return the same values.
"""

from __future__ import annotations

from radlake.functions.sql import bind_variable

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    f" 'maxNestingDepth', '{2**31 - 1}', 'columnNameOfCorruptRecord', 'misfit')"
)

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_TOKEN = _STRING + r'|[\[\]{},:]|[^\s"\[\]{},:]++'

# Matches a number that parsing would reformat: negative zero, one with an exponent or trailing zeros,
# or one that is very small, very long or very large.
LOSSY_NUMBER_PATTERN = r"-0(?!\.)|-?(?:[\d.]++[eE]|\d++\.(?:\d+0\b|000|\d{9})|\d{8,}\.)"
# Matches such a number in a Value array, after any strings and other numbers. Single-string arrays are skipped early.
_LOSSY_VALUE_PATTERN = (
    r'"Value"(?!:\["[^"\\]*+"\])'
    rf'(?:[^"\]\d-]++|(?!"Value"\s*:){_STRING}|(?!{LOSSY_NUMBER_PATTERN})[-\d][\d.]*+)*+[-\d]'
)
# Matches the parsed form of such a number, or of an enclosing object or array.
_REFORMATTED_PATTERN = r"(?m)^(?:-?\d++\.\d++(?:E|$)|0$|[\[{])"

# SQL reference to the parsed value, for use in the ``reparse_if`` condition of ``parse``.
PARSED = "parsed.body[0]"


def parse(json: str, schema: str, depth: int, reparse_if: str = "false") -> str:
    """Parse exactly one valid JSON value as ``schema``, with null for fields that do not match it.

    ``depth`` is the number of objects and arrays enclosing the innermost strings of ``schema``.
    Numbers keep their original formatting in rows where the ``reparse_if`` condition is true.
    """
    is_valid = f"{_parse_fast(json, 'struct<>')} IS NOT NULL"
    fallback = parse_leniently(
        f"IF({is_valid}, {_stringify_nested(json, depth)}, NULL)", schema
    )
    return f"coalesce({_parse_fast(json, schema, unless=reparse_if)}, {fallback})"


def parse_leniently(json: str, schema: str) -> str:
    """Parse valid JSON via VARIANT, with null only for fields that do not match ``schema``."""
    body = f"try_variant_get(try_parse_json({_wrap_in_array(json)}), '$.body', 'array<{schema}>')"
    return f"get(filter(array({body}), body -> size(body) = 2), 0)[0]"


def rewrite(json: str, pattern: str, replacement: str) -> str:
    """Replace a rarely matched regex. Checking for a match first avoids copying non-matching strings."""
    replaced = f"regexp_replace({json}, r'{pattern}', '{replacement}')"
    return f"IF({json} RLIKE r'{pattern}', {replaced}, {json})"


def has_lossy_number(json: str) -> str:
    """Check whether the JSON may contain a number that parsing would reformat."""
    return f"{json} RLIKE r'{_LOSSY_VALUE_PATTERN}'"


def may_be_reformatted(json: str, parsed_values: list[str]) -> str:
    """Check whether any of the strings or string arrays parsed from ``json`` may have been reformatted."""
    looks_reformatted = (
        rf"concat_ws('\n', {', '.join(parsed_values)}) RLIKE r'{_REFORMATTED_PATTERN}'"
    )
    return (
        f"{looks_reformatted} AND {has_lossy_number(json)}"
        if parsed_values
        else "false"
    )


def _wrap_in_array(json: str) -> str:
    """Wrap the JSON as the first of two array elements, so trailing text invalidates or extends the array."""
    return f"""concat('{{"body":[', {json}, ',null]}}')"""


def _parse_fast(json: str, schema: str, unless: str = "false") -> str:
    """Parse only the fields in ``schema``; null on invalid JSON, on a schema mismatch or if ``unless`` is true."""
    parsed = f"from_json({_wrap_in_array(json)}, 'body array<{schema}>, misfit string', {_STRICT_JSON_OPTIONS})"
    is_valid = (
        f"parsed.misfit IS NULL AND size(parsed.body) = 2 AND ({unless}) IS NOT TRUE"
    )
    return f"get(filter(array({parsed}), parsed -> {is_valid}), 0).body[0]"


def _stringify_nested(json: str, depth: int) -> str:
    """Stringify the numbers in valid JSON, and any objects and arrays nested ``depth`` levels deep.

    An opening bracket's depth is the number of brackets opened minus the number closed before it.
    Comparing the arrays of opening and closing positions gives this without a running count.
    """
    unescaped = """btrim(get_json_object(concat('[', token, ']'), '$'), '[]')"""
    minified = f"""array_join(transform(run, token -> IF(startswith(token, '"'), {unescaped}, token)), '')"""
    inner_sql = rf"""concat('"', regexp_replace({minified}, r'["\\]', r'\\$0'), '"')"""
    outer_sql = r"""array_join(transform(run, token -> regexp_replace(token, r'^[-\d].*', '"$0"')), '')"""
    positions = "sequence(1, size(tokens))"
    bindings = {
        "tokens": f"regexp_extract_all({json}, r'{_TOKEN}', 0)",
        "opens": f"filter({positions}, p -> get(tokens, p - 1) IN ('{{', '['))",
        "closes": f"filter({positions}, p -> get(tokens, p - 1) IN ('}}', ']'))",
        "cuts": f"""sort_array(concat(
            array(1, size(tokens) + 1),
            filter(opens, (p, n) -> p < get(closes, n - {depth}) AND p > nvl(get(closes, n - {depth + 1}), 0)),
            transform(
                filter(closes, (p, n) -> p > get(opens, n + {depth}) AND p <= nvl(get(opens, n + {depth + 1}), p)),
                p -> p + 1
            )
        ))""",
    }
    segments = "transform(sequence(1, size(cuts) - 1), n -> slice(tokens, cuts[n - 1], cuts[n] - cuts[n - 1]))"
    flattened = f"array_join(transform({segments}, (run, n) -> IF(n % 2 = 0, {outer_sql}, {inner_sql})), '')"
    for name, value in reversed(bindings.items()):
        flattened = bind_variable(name, value, flattened)
    return flattened
