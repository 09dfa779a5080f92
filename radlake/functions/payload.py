"""Accessors for an instance's JSON payload, stored as a string or VARIANT column.

A payload maps tag ids to ``{"vr": ..., "Value": [...]}``. It is decoded once
per row, either into a struct of just the tags that a job needs or into a map
of all tags. A ``Field`` describes a typed value to extract from either.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, VariantType

from radlake.functions import json_text
from radlake.functions.sql import bind_variable, identifier, is_in, literal
from radlake.functions.values import READERS

DECODED_TAGS_COL = "_tags"

_TAG_ID = re.compile("[0-9A-F]{8}")
_ALL_TAGS_SCHEMA = (
    "map<string, struct<vr: string, Value: array<string>, BulkDataURI: string>>"
)
_ALL_VALUES_SCHEMA = "map<string, struct<Value: array<string>>>"
_FORMAT_SENSITIVE_KINDS = ("raw", "text", "list", "date", "time", "datetime")

# Each element is nested three JSON levels deep: the object of tags, the tag, and its Value array.
_LEVELS_PER_TAG = 3

TagPath = tuple[str, ...]


def _split_path(path: str) -> TagPath:
    tags = tuple(tag.strip() for tag in path.split(">"))
    if not all(_TAG_ID.fullmatch(tag) for tag in tags):
        raise ValueError(f"A tag id is eight upper-case hex digits; got {path!r}")
    return tags


@dataclass(frozen=True)
class Field:
    """A named, typed column extracted from the payload.

    Attributes:
        name: The output column name.
        path: A tag id, or ``"A > B"`` for tag B in the first item of sequence A.
        kind: A key of ``values.READERS``, or ``"list"`` for all elements as strings.
        element: Zero-based index of the element to read from a multi-valued tag.
        fallback: The path to read when ``path`` yields null.
        every_item: Whether to read from every item of the outermost sequence into an array.
    """

    name: str
    path: str
    kind: str = "text"
    element: int = 0
    fallback: str | None = None
    every_item: bool = False

    def __post_init__(self) -> None:
        if self.kind not in (*READERS, "list"):
            raise ValueError(
                f"Unknown type {self.kind!r}; expected one of {[*READERS, 'list']}"
            )
        if (len(self.paths[0]) == 1 or self.fallback) and self.every_item:
            raise ValueError(
                "every_item needs a path through a sequence, and no fallback"
            )

    @property
    def paths(self) -> list[TagPath]:
        """The path and its fallback, each as a tuple of tag ids."""
        return [
            _split_path(path) for path in (self.path, self.fallback) if path is not None
        ]

    def but(self, **changes) -> Field:
        """Return a copy with the given attributes replaced."""
        return replace(self, **changes)


def _elements_at(tags: str, path: TagPath) -> str:
    """Return SQL for the ``Value`` array at ``path``, following the first item of each sequence."""
    for sequence in path[:-1]:
        tags = f"get({tags}['{sequence}'].Value, 0)"
    return f"{tags}['{path[-1]}'].Value"


def _typed_value_sql(field: Field, tags: str, path: TagPath) -> str:
    elements = _elements_at(tags, path)
    return (
        elements
        if field.kind == "list"
        else READERS[field.kind](f"get({elements}, {field.element:d})")
    )


def non_empty_tags(vrs: Sequence[str] | None = None) -> str:
    """Filter the ``DECODED_TAGS_COL`` map to tags with a non-null first element and, if given, a VR in ``vrs``."""
    has_vr = "true" if vrs is None else is_in("tag.vr", vrs)
    return f"map_filter({DECODED_TAGS_COL}, (key, tag) -> get(tag.Value, 0) IS NOT NULL AND {has_vr})"


def _tag_types(paths: Iterable[TagPath]) -> dict[str, str]:
    """Map each top-level tag in ``paths`` to the minimal schema that covers its nested paths."""
    subpaths_by_tag = defaultdict(list)
    for tag, *nested in paths:
        subpaths_by_tag[tag].append(tuple(nested))
    types = {}
    for tag, nested in subpaths_by_tag.items():
        if any(nested) and not all(nested):
            raise ValueError(f"Tag {tag} is read both as a value and as a sequence")
        element_type = _struct_type(_tag_types(nested)) if any(nested) else "string"
        types[tag] = f"struct<Value: array<{element_type}>>"
    return types


def _struct_type(types: dict[str, str]) -> str:
    return (
        "struct<"
        + ", ".join(f"`{tag}`: {data_type}" for tag, data_type in types.items())
        + ">"
    )


@dataclass(frozen=True)
class Payload:
    """A payload column and its storage type.

    Methods return SQL expressions. A string that is not exactly one valid JSON
    object decodes to null.
    """

    name: str
    is_variant: bool

    @classmethod
    def of(cls, df: DataFrame, name: str) -> Payload:
        """Detect the payload type from the schema of ``df``; raise if the column is missing or unsupported."""
        types = {field.name.lower(): field.dataType for field in df.schema}
        data_type = types.get(name.lower())
        if data_type is None:
            raise ValueError(
                f"Payload column {name!r} is missing; the table has {df.columns}"
            )
        if not isinstance(data_type, (StringType, VariantType)):
            raise ValueError(
                f"Payload column {name!r} must be string or variant, not {data_type.simpleString()}"
            )
        return cls(name, isinstance(data_type, VariantType))

    def tags_for(self, fields: Sequence[Field]) -> str:
        """Decode only the tags referenced by ``fields`` into a struct, skipping the rest."""
        types = _tag_types(path for field in fields for path in field.paths)
        if self.is_variant:
            # Using one path per tag lets Spark prune the unused parts of a shredded column.
            tags = (
                f"try_variant_get({self._column}, '$.{tag}', '{data_type}') AS `{tag}`"
                for tag, data_type in types.items()
            )
            return f"struct({', '.join(tags)})"
        paths = [(field.kind, path) for field in fields for path in field.paths]
        texts = [
            _elements_at(json_text.PARSED, path)
            for kind, path in paths
            if kind in _FORMAT_SENSITIVE_KINDS
        ]
        depth = _LEVELS_PER_TAG * max((len(path) for _, path in paths), default=1)
        needs_reparse = json_text.may_be_reformatted(self._column, texts)
        return json_text.parse(self._column, _struct_type(types), depth, needs_reparse)

    def all_tags(self, key_filter: str | None = None) -> str:
        """Decode the payload into a map from top-level key to its VR, string elements and bulk data URI.

        If ``key_filter``, a SQL predicate on ``key``, is given, return only matching keys and only their elements.
        The JSON is then scanned for lossy numbers only when they could affect one of those entries.
        """
        has_lossy_number = json_text.has_lossy_number(self._column)
        if key_filter is None:
            return self._decode(_ALL_TAGS_SCHEMA, has_lossy_number)

        def filter_tags(reparse: str = "false") -> str:
            return f"map_filter({self._decode(_ALL_VALUES_SCHEMA, reparse)}, (key, tag) -> {key_filter})"

        if self.is_variant:
            return filter_tags()
        reformatted = json_text.may_be_reformatted(
            self._column, ["flatten(array_compact(map_values(kept).Value))"]
        )
        # JSON with a lossy number uses a parser that keeps only the last occurrence of a duplicate key.
        has_duplicate_keys = "size(array_distinct(map_keys(kept))) < size(kept)"
        # Use IF rather than AND/OR, or Spark would factor out the scan and run it on every row.
        needs_reparse = f"IF({has_duplicate_keys}, {has_lossy_number}, {reformatted})"
        return bind_variable(
            "kept",
            filter_tags(),
            f"IF({needs_reparse}, {filter_tags(reparse='true')}, kept)",
        )

    def fields_and_keys(
        self, fields: Sequence[Field], vrs: Sequence[str] | None = None
    ) -> str:
        """Build a struct of the given top-level ``fields`` and the ``keys`` of ``non_empty_tags``."""
        schema = f"map<string, struct<{'' if vrs is None else 'vr: string, '}Value: array<string>>>"
        texts = [
            _elements_at(json_text.PARSED, path)
            for field in fields
            for path in field.paths
        ]
        values = [f"{self.read(field)} AS {identifier(field.name)}" for field in fields]
        summary = (
            f"struct({', '.join(values)}, map_keys({non_empty_tags(vrs)}) AS keys)"
        )
        return bind_variable(
            DECODED_TAGS_COL,
            self._decode(schema, json_text.may_be_reformatted(self._column, texts)),
            summary,
        )

    def tag_texts(self) -> str:
        """Map each top-level key to a map of its properties, keeping the ``Value`` array as a JSON string.

        Unlike ``all_tags``, this preserves the JSON type of each element.
        """
        normalized_json = json_text.rewrite(
            self.text(), r'"Value"(?=\s*:\s*")', '"Text"'
        )
        needs_reparse = json_text.has_lossy_number("text")
        parsed = json_text.parse(
            "text",
            "map<string, map<string, string>>",
            _LEVELS_PER_TAG - 1,
            needs_reparse,
        )
        return bind_variable("text", normalized_json, parsed)

    def read(self, field: Field) -> str:
        """Extract a field from the ``DECODED_TAGS_COL`` column produced by ``tags_for`` or ``all_tags``."""
        if field.every_item:
            (path,) = field.paths
            items = _elements_at(DECODED_TAGS_COL, path[:1])
            return f"transform({items}, item -> {_typed_value_sql(field, 'item', path[1:])})"
        values = [
            _typed_value_sql(field, DECODED_TAGS_COL, path) for path in field.paths
        ]
        if field.kind == "text" or (field.kind == "int" and self.is_variant):
            is_type_mismatch = (
                self._is_no_text if field.kind == "text" else self._is_decimal
            )
            conditions = (is_type_mismatch(path, field.element) for path in field.paths)
            values = [
                f"IF({condition}, NULL, {value})"
                for condition, value in zip(conditions, values)
            ]
        return f"coalesce({', '.join(values)})"

    def keys(self) -> str:
        """Return the top-level keys exactly as they appear in the payload."""
        # Casting a VARIANT object to boolean fails without decoding its fields.
        placeholder_type = "boolean" if self.is_variant else "struct<>"
        return f"map_keys({self._decode(f'map<string, {placeholder_type}>')})"

    def variant(self) -> str:
        """Return the payload as a VARIANT."""
        if self.is_variant:
            return self._column
        parsed = json_text.parse_leniently(self._column, "variant")
        return rf"IF({self._column} RLIKE r'^\s*\{{', {parsed}, NULL)"

    def text(self) -> str:
        """Return the payload as a JSON string, without validating it."""
        return f"to_json({self._column})" if self.is_variant else self._column

    def may_mention(self, *terms: str) -> str:
        """Build a cheap prefilter that is false only if no key or string in the payload contains any of ``terms``.

        This skips JSON parsing for most rows. JSON encodes letters, digits and dots
        either literally or as a ``\\u`` escape, so rows with such an escape always pass.
        """
        if (
            self.is_variant
            or not terms
            or not all(re.fullmatch(r"[\w.]+", term) for term in terms)
        ):
            return "true"
        conditions = (
            f"contains({self._column}, {literal(term)})" for term in (*terms, "\\u")
        )
        return f"({' OR '.join(conditions)})"

    def has_key(self, tag: str) -> str:
        """Check whether top-level key ``tag`` exists with any value. ``DECODED_TAGS_COL`` must cover the tag."""
        in_keys = f"coalesce(array_contains({self.keys()}, '{tag}'), false)"
        return f"({DECODED_TAGS_COL}['{tag}'] IS NOT NULL OR ({self.may_mention(tag)} AND {in_keys}))"

    @property
    def _column(self) -> str:
        return identifier(self.name)

    def _is_no_text(self, path: TagPath, index: int) -> str:
        """Check whether an element is an object, array or boolean, reparsing only if it looks like one."""
        text = f"get({_elements_at(DECODED_TAGS_COL, path)}, {index})"
        is_candidate = (
            f"ascii({text}) IN (ascii('{{'), ascii('[')) OR {text} IN ('true', 'false')"
        )
        # Use IF rather than AND, or Spark would share the second parse between fields and run it on every row.
        return f"IF({is_candidate}, {self._json_type(path, index)} != 'STRING', false)"

    def _is_decimal(self, path: TagPath, index: int) -> str:
        """Check whether an element has a decimal point, which VARIANT drops when casting ``512.0`` to string."""
        return f"startswith({self._json_type(path, index)}, 'DECIMAL')"

    def _json_type(self, path: TagPath, index: int) -> str:
        variant = self._column if self.is_variant else f"try_parse_json({self._column})"
        return f"schema_of_variant(try_variant_get({variant}, '$.{'.Value[0].'.join(path)}.Value[{index}]'))"

    def _decode(self, schema: str, needs_reparse: str = "false") -> str:
        if self.is_variant:
            return f"try_variant_get({self._column}, '$', '{schema}')"
        return json_text.parse(self._column, schema, _LEVELS_PER_TAG, needs_reparse)
