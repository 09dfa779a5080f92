"""Shared DataFrame helpers for joins, size estimation and argument validation."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radlake.functions.sql import identifier

BROADCAST_BYTE_LIMIT = 64 << 20

# Hash table overhead per row and per value, excluding string contents.
_ROW_BYTES, _VALUE_BYTES = 32, 16

# Caps the Bloom filter at 2 ** 21 words (about 64 MB when broadcast), regardless of key count.
_FILTER_WORD_BITS = 21

# Bounds the size of the hot key broadcast. Any key beyond this limit has under 0.01% of the rows.
_MAX_SALTED_KEYS = 10_000


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of ``columns``."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise ValueError(f"Unknown columns {missing}; the table has {df.columns}")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; true if there are none."""
    return functools.reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR; false if there are none."""
    return functools.reduce(operator.or_, conditions, F.lit(False))


def evaluate_once(rows: DataFrame, name: str, value: Column | str) -> DataFrame:
    """Add ``value``, an expensive column or SQL expression, as the column ``name``.

    Predicate pushdown would inline a plain projection into every filter that references
    it. Wrapping it in a single-row generator ensures it is evaluated only once per row.
    """
    return rows.withColumn(
        name, F.explode(F.array(F.expr(value) if isinstance(value, str) else value))
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join on ``keys``.

    Spark picks the join strategy from runtime statistics, and splits skewed keys of ``left``
    across tasks when a shuffle is required.
    """
    right_aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(
        f"{identifier(key)} <=> {identifier(alias)}"
        for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def join_salted(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    part_rows: int = 100_000,
) -> DataFrame:
    """Perform a salted ``join_null_safe`` of skewed ``rows`` to a ``lookup_df`` with few rows per key.

    Keys are counted first, so ``rows`` is scanned twice. A key with more than ``part_rows`` rows is split
    into salt buckets of about that size by hashing ``salt_columns``, and its rows in ``lookup_df`` are
    replicated once per bucket. No other rows are replicated.
    """
    key_hash = F.xxhash64(
        *(F.col(identifier(name)).try_cast(rows.schema[name].dataType) for name in keys)
    )
    buckets_df = rows.groupBy(key_hash.alias("_hot")).agg(
        F.ceil(F.count("*") / part_rows).alias("_parts")
    )
    hot_keys_df = F.broadcast(
        buckets_df.filter("_parts > 1")
        .orderBy(F.desc("_parts"), "_hot")
        .limit(_MAX_SALTED_KEYS)
    )
    num_buckets = F.coalesce("_parts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys_df, key_hash == F.col("_hot"), "left")
            .withColumn("_salt", salt)
            .drop("_hot", "_parts")
        )

    salted_df = add_salt(
        rows, F.pmod(F.xxhash64(*map(identifier, salt_columns)), num_buckets)
    )
    replicated_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return join_null_safe(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Estimate the size of numeric and string data and add a broadcast hint if within ``BROADCAST_BYTE_LIMIT``."""
    str_sizes = (
        F.zeroifnull(F.octet_length(identifier(name)))
        for name, dtype in rows.dtypes
        if dtype == "string"
    )
    row_size = sum(str_sizes, F.lit(_ROW_BYTES + _VALUE_BYTES * len(rows.columns)))
    return (
        F.broadcast(rows)
        if (rows.agg(F.sum(row_size)).first()[0] or 0) <= BROADCAST_BYTE_LIMIT
        else rows
    )


def key_filter_sql(keys: Sequence[str]) -> tuple[str, str]:
    """Return SQL for the Bloom filter word index and bitmask of a row's ``keys``."""
    key_hash = f"xxhash64({', '.join(map(identifier, keys))})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    return f"shiftrightunsigned({key_hash}, {64 - _FILTER_WORD_BITS})", f"({bitmask})"


def filter_by_bloom(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose ``keys`` occur in ``keys_df``, plus false positives, without shuffling ``rows``.

    The keys are broadcast as a Bloom filter of bounded size. The false positive rate is about 1%
    at ten million keys; beyond a hundred million, most non-matching rows pass.
    """
    return _join_bloom_filter(rows, keys_df, keys, "left_semi")


def exclude_by_bloom(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the exact complement of ``filter_by_bloom``. Rows with equal keys are kept or dropped together."""
    return _join_bloom_filter(rows, keys_df, keys, "left_anti")


def _join_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    word_index, bitmask = map(F.expr, key_filter_sql(keys))
    cast_keys_df = keys_df.select(
        *(keys_df[key].cast(rows.schema[key].dataType) for key in keys)
    )
    bloom_df = cast_keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(F.broadcast(bloom_df), might_contain, how)


def filter_by_keys(
    rows: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    *,
    narrow: bool = True,
    null_is_key: bool = True,
) -> DataFrame:
    """Return the rows whose ``keys`` occur in ``keys_df``, which must have unique keys.

    With ``narrow``, ``filter_by_bloom`` prefilters the rows to reduce the shuffle, and ``keys_df`` is scanned twice.
    Without ``null_is_key``, null keys never match, and a later window on ``keys`` can reuse that shuffle.
    """
    candidates_df = filter_by_bloom(rows, keys_df, keys) if narrow else rows
    if null_is_key:
        return join_null_safe(candidates_df, keys_df.select(*keys), keys, "left_semi")
    return candidates_df.join(keys_df.select(*keys), list(keys), "left_semi")
