"""Helpers for quoting and building Spark SQL expressions."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping

LIKE_FIELDS = "pattern: string, needle: string"


def literal(value: str | int | float | None) -> str:
    """Format ``value`` as a SQL literal, escaping strings and preventing variable substitution."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"double('{value!r}')"
    return str(int(value))


def identifier(name: str) -> str:
    """Quote ``name`` as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_qualified_name(name: str) -> str:
    """Quote each part of a dot-separated table or schema name."""
    return ".".join(identifier(part) for part in name.split("."))


def is_in(value: str, options: Iterable[str | int]) -> str:
    """Build an ``IN`` predicate for the expression ``value``, or ``false`` if ``options`` is empty."""
    in_list = ", ".join(literal(option) for option in options)
    return f"{value} IN ({in_list})" if in_list else "false"


def matches_like(text: str, pattern: str) -> str:
    """Build a ``LIKE`` predicate from a pattern with ``%`` and ``_`` wildcards and no escape character."""
    escaped = pattern.replace("\\", "\\\\")
    return f"{text} LIKE {literal(escaped)}"


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a ``CASE WHEN`` expression from ordered (condition, result) pairs."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def rows_literal(rows: Iterable[Mapping[str, object]], fields: str) -> str:
    """Encode a static lookup table as a constant array of structs with the given ``fields``.

    Unlike one branch per row, this adds no generated code, so the table can be any size.
    """
    return f"from_json({literal(json.dumps(list(rows)))}, 'array<struct<{fields}>>')"


def like_parts(pattern: str) -> dict[str, str]:
    """Convert a ``LIKE`` pattern with no escape character to a row with the ``LIKE_FIELDS`` schema."""
    return {
        "pattern": pattern.replace("\\", "\\\\"),
        "needle": max(re.split("[%_]", pattern), key=len),
    }


def matches_like_row(text: str, row: str) -> str:
    """Match ``text`` against the pattern in ``row``. A substring prefilter skips the ``LIKE`` for most values."""
    return f"contains({text}, {row}.needle) AND {text} LIKE {row}.pattern"


def bind_variable(name: str, value: str, body: str) -> str:
    """Build an expression that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
