"""Flatten a payload's nested sequences into an array.

Spark expressions cannot traverse arbitrarily deep nesting, so these two traversals
run iteratively in Python. They run on Arrow batches, and only for rows that have
sequences; all reading, casting and aggregation stays in Spark.
"""

from __future__ import annotations

import json
import re
import sys
from collections import Counter, deque
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Serialize this module with each task so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]++|\\.)*+"|[\[\]{}])')


def _load(text: str, children: Sequence[object] = ()) -> object:
    """Parse JSON, keeping numbers as strings and replacing each ``NaN`` placeholder with the next of ``children``."""
    queue = deque(children)

    def next_child(constant: str) -> object:
        if not queue:
            raise ValueError(f"{constant} is not JSON")
        return queue.popleft()

    return json.loads(text, parse_float=str, parse_int=str, parse_constant=next_child)


def _load_iteratively(text: str) -> object:
    """Parse JSON of any depth, one object or array at a time."""
    stack: list[tuple[list[str], list[object]]] = [([], [])]
    for token in _STRING_OR_BRACKET.split(text):
        if token in ("[", "{"):
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in ("]", "}") and len(stack) > 1:
            tokens, children = stack.pop()
            stack[-1][0].append("NaN")
            stack[-1][1].append(_load("".join(tokens), children))
    if len(stack) > 1:
        raise ValueError("The text ends inside an object or list")
    return _load("".join(stack[0][0]), stack[0][1])


def _parse(text: str | None) -> object:
    try:
        try:
            return _load(text or "")
        except RecursionError:
            return _load_iteratively(text)
    except ValueError:
        return None


def _utf8(text: str) -> bytes:
    """Encode as UTF-8, replacing unpaired surrogates (allowed in JSON but not UTF-8) with ``?`` as Spark does."""
    return text.encode(errors="replace")


def _elements(item: object, key: str) -> list:
    tag = item.get(key) if isinstance(item, dict) else None
    elements = tag.get("Value") if isinstance(tag, dict) else None
    return elements if isinstance(elements, list) else []


def _text_at(item: object, path: Sequence[str]) -> bytes | None:
    for key in path:
        item = next(iter(_elements(item, key)), None)
    return _utf8(item) if isinstance(item, str) else None


def _apply_tree_udf(
    walk: Callable[..., list[tuple]],
    row_schema: Mapping[str, pa.DataType],
    tree: Column,
) -> Column:
    return_type = pa.list_(pa.struct(row_schema))

    def flatten_trees(batch):
        return pa.array([walk(value.as_py()) for value in batch], return_type)

    return F.arrow_udf(flatten_trees, from_arrow_type(return_type))(tree)


def nested_paths(payload: Column) -> Column:
    """Count the keys nested in a JSON payload's sequences, returning an array of (path, depth, occurrences)."""

    def walk(text: str | None) -> list[tuple]:
        counts = Counter()
        stack = [((), _parse(text))]
        while stack:
            parent_path, item = stack.pop()
            for key, tag in item.items() if isinstance(item, dict) else ():
                if parent_path:
                    counts[*parent_path, key] += 1
                if isinstance(tag, dict) and tag.get("vr") == "SQ":
                    stack += [
                        ((*parent_path, key), child) for child in _elements(item, key)
                    ]
        return [(_utf8("/".join(keys)), len(keys), n) for keys, n in counts.items()]

    row_schema = {"path": pa.string(), "depth": pa.int32(), "occurrences": pa.int64()}
    return _apply_tree_udf(walk, row_schema, payload)


def flatten_tree(
    items: Column, children_tag: str, field_paths: Mapping[str, Sequence[str]]
) -> Column:
    """Flatten a tree of items into an array in document order (pre-order traversal).

    Args:
        items: The root items, as an array of JSON strings.
        children_tag: The sequence tag that holds an item's children.
        field_paths: The string fields to extract from each item, mapping name to tag path.

    Returns:
        One struct per item with the extracted fields and its number of ``descendants``.
        An item's descendants immediately follow it in the array.
    """

    def walk(texts: list[str] | None) -> list[tuple]:
        entries = []
        # Each item is pushed twice: once to reserve its index, and again to fill it in after its descendants.
        stack = [(_parse(text), None) for text in reversed(texts or ())]
        while stack:
            item, index = stack.pop()
            if index is None:
                stack.append((item, len(entries)))
                stack += [
                    (child, None) for child in reversed(_elements(item, children_tag))
                ]
                entries.append(None)
            else:
                entries[index] = (
                    *(_text_at(item, path) for path in field_paths.values()),
                    len(entries) - index - 1,
                )
        return entries

    return _apply_tree_udf(
        walk,
        {**dict.fromkeys(field_paths, pa.string()), "descendants": pa.int32()},
        items,
    )
