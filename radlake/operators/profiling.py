"""Profiling of raw tables: payload column detection, schema discovery and cardinality estimates."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radlake.fields import (
    ID_FIELDS,
    INSTANCE_UID_COL,
    PAYLOAD_COL,
    SERIES_UID_COL,
    STUDY_UID_COL,
    get_fields,
)
from radlake.frames import evaluate_once
from radlake.functions import first_elements, regular_tags
from radlake.functions.payload import Payload
from radlake.functions.sql import bind_variable, case_when, identifier, is_in, literal
from radlake.operators.extract import with_fields, with_tag_count
from radlake.sources.scratch import materialize

# Likely payload column names, in order of preference.
PAYLOAD_COLUMN_NAMES = (
    "dicom_payload",
    "payload",
    "metadata",
    "dicom_json",
    "dicom_metadata",
)

# A JSON object with any of these keys is treated as a DICOM payload.
DICOM_MARKER_TAGS = tuple(field.path for field in (*ID_FIELDS, *get_fields("modality")))

# 2^14 HyperLogLog buckets give a standard error of 0.8% and use at most 16 KB per group.
SKETCH_LOG2_BUCKETS = 14

# JSON type by the first character of the serialized value; any other character starts a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    '"': "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def _profile_column(df: DataFrame, table_name: str, column: str) -> DataFrame:
    text_df = df.selectExpr(f"{Payload.of(df, column).text()} AS text")
    keys_expr = (
        rf"IF(text RLIKE r'^\s*\{{', {Payload.of(text_df, 'text').keys()}, NULL)"
    )
    is_lowercase_tag = r"key != upper(key) AND key RLIKE r'^[0-9A-Fa-f]{8}\z'"
    return evaluate_once(text_df, "keys", keys_expr).selectExpr(
        f"{literal(table_name)} AS table_name",
        f"{literal(column)} AS column_name",
        "count(*) AS row_count",
        "count_if(left(ltrim(text), 1) IN ('{', '[')) AS json_like_rows",
        "count(keys) AS object_rows",
        f"count_if(exists(keys, key -> {is_in('key', DICOM_MARKER_TAGS)})) AS payload_rows",
        f"count_if(exists(keys, key -> {is_lowercase_tag})) AS lower_case_rows",
    )


def profile_payload_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows containing DICOM JSON in each string or VARIANT column of ``tables``."""
    profiles = [
        _profile_column(df, table_name, column)
        for table_name, df in tables.items()
        for column, dtype in df.dtypes
        if dtype in ("string", "variant")
    ]
    if not profiles:
        raise ValueError(
            f"No payload column: {list(tables)} have no text or VARIANT column"
        )
    profile = functools.reduce(DataFrame.unionByName, profiles)
    return profile.withColumn("is_payload", F.expr("2 * payload_rows > row_count"))


def choose_payload_column(profile: DataFrame, table_name: str, df: DataFrame) -> str:
    """Choose a profiled table's payload column, preferring VARIANT, then ``PAYLOAD_COLUMN_NAMES`` order."""
    payload_profiles = profile.filter(
        (F.col("table_name") == table_name) & F.col("is_payload")
    )
    candidates = [row.column_name for row in payload_profiles.take(len(df.columns))]
    if not candidates:
        raise ValueError(
            f"No payload column in {table_name}: none of {df.columns}"
            " holds JSON objects keyed by tag ids in most rows"
        )
    dtypes = dict(df.dtypes)
    name_ranks = {name: rank for rank, name in enumerate(PAYLOAD_COLUMN_NAMES)}
    return min(
        candidates,
        key=lambda c: (
            dtypes[c] != "variant",
            name_ranks.get(c.lower(), len(name_ranks)),
            c,
        ),
    )


def find_payload_column(df: DataFrame, table_name: str = "the table") -> str:
    """Profile all rows and return the payload column's name, or raise ``ValueError`` if there is none."""
    return choose_payload_column(
        profile_payload_columns({table_name: df}), table_name, df
    )


def _extract_tag_parts(raw: DataFrame) -> DataFrame:
    """Extract ``tag_key``, ``vr``, ``is_bulk`` and ``json`` per top-level key, parsing only text that cannot be split."""
    payload = Payload.of(raw, PAYLOAD_COL)
    fragments_expr = (
        "CAST(NULL AS array<string>)"
        if payload.is_variant
        else regular_tags.cut(payload.text())
    )
    tags_expr = bind_variable(
        "pieces",
        fragments_expr,
        f"struct(pieces, IF(pieces IS NULL, {payload.tag_texts()}, NULL) AS parsed)",
    )
    parsed_exprs = {
        "tag_key": "tag_key",
        "vr": "tag.vr",
        "is_bulk": "tag.BulkDataURI IS NOT NULL",
        "json": "tag.Value",
    }
    split_exprs = regular_tags.parts("piece")
    return (
        evaluate_once(raw, "tags", tags_expr)
        .selectExpr("tags.pieces", "explode_outer(tags.parsed) AS (tag_key, tag)")
        .selectExpr("tag_key", "tag", "explode_outer(pieces) AS piece")
        .filter("piece IS NOT NULL OR tag_key IS NOT NULL")
        .selectExpr(
            *(
                f"IF(piece IS NULL, {parsed_exprs[name]}, {split_exprs[name]}) AS {name}"
                for name in parsed_exprs
            )
        )
    )


def _extract_typed_tags(raw: DataFrame) -> DataFrame:
    """Return one row per raw top-level key, with its ``elements`` as JSON and the first element's type."""
    value_kind_expr = case_when(
        [
            ("elements IS NULL", "IF(is_bulk, 'bulk', 'empty')"),
            *(
                (
                    f"startswith(elements, {literal('[' + first_char)})",
                    literal(json_type),
                )
                for first_char, json_type in _JSON_TYPE_BY_FIRST_CHAR.items()
            ),
        ],
        otherwise="'number'",
    )
    return (
        _extract_tag_parts(raw)
        .withColumn(
            "elements", F.expr("IF(startswith(json, '[') AND json != '[]', json, NULL)")
        )
        .withColumn("value_kind", F.expr(value_kind_expr))
    )


def schema_report(raw: DataFrame) -> DataFrame:
    """Report the observed encodings of each top-level key, by VR and first element type."""
    length_expr = "IF(contains(elements, ','), json_array_length(elements), int(elements IS NOT NULL))"
    return (
        _extract_typed_tags(raw)
        .groupBy("tag_key", "vr", "value_kind")
        .agg(
            F.count("*").alias("row_count"),
            F.expr(f"max({length_expr}) AS max_elements"),
        )
    )


def _approx_distinct(expr: str) -> Column:
    # Hash first, because the sketch would skip empty strings.
    return F.expr(
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64({expr}), {SKETCH_LOG2_BUCKETS}))"
    )


def estimate_tag_cardinality(raw: DataFrame) -> DataFrame:
    """Return the count and approximate distinct count of string and numeric first elements per tag."""
    payload = Payload.of(raw, PAYLOAD_COL)
    # Extract the first element as text. Only arrays with escape sequences need the JSON parser.
    first_element_expr = r"""CASE
        WHEN NOT startswith(tag.value.Value, '["') THEN btrim(substring_index(tag.value.Value, ',', 1), '[]')
        WHEN contains(tag.value.Value, '\\') THEN get_json_object(tag.value.Value, '$[0]')
        ELSE substring_index(substring_index(tag.value.Value, '"', 2), '"', -1)
    END"""
    scalars_expr = rf"""transform(
        filter(map_entries({payload.tag_texts()}), tag -> tag.value.Value RLIKE r'^\[["\d-]'),
        tag -> struct(tag.key AS key, string(NULL) AS vr, {first_element_expr} AS value)
    )"""
    return (
        first_elements.tally(raw, payload, first_elements.scalars, scalars_expr)
        .groupBy(F.upper("key").alias("tag_id"))
        .agg(
            F.sum("occurrences").alias("value_count"),
            _approx_distinct("value").alias("approx_distinct"),
        )
    )


def estimate_volume(raw: DataFrame) -> DataFrame:
    """Count rows and estimate distinct studies, series and instances per scanner and year."""
    columns_by_metric = {
        "approx_studies": STUDY_UID_COL,
        "approx_series": SERIES_UID_COL,
        "approx_instances": INSTANCE_UID_COL,
    }
    return (
        with_fields(raw, get_fields("station_name", "study_date"))
        .groupBy("station_name", F.year("study_date").alias("study_year"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                _approx_distinct(identifier(column)).alias(metric)
                for metric, column in columns_by_metric.items()
            ),
        )
    )


def summarize_sampled_tag_counts(
    raw: DataFrame, sample_size: int = 200, seed: int = 0
) -> DataFrame:
    """Return the minimum, maximum and mean key count in a uniform sample of valid payloads.

    Only a small multiple of ``sample_size`` payloads is parsed. The sampling fraction is
    increased while the sample has too few valid payloads.
    """
    if sample_size < 1:
        raise ValueError(f"The sample size must be positive; got {sample_size}")
    fraction = 4 * sample_size / max(raw.count(), 1)
    while True:
        tag_counts = (
            with_tag_count(raw.sample(min(fraction, 1.0), seed))
            .select("tag_count")
            .dropna()
        )
        sample = materialize(
            tag_counts.orderBy(F.rand(seed + 1)).limit(sample_size), "sample"
        )
        if fraction >= 1 or sample.count() == sample_size:
            break
        fraction *= 16
    return sample.selectExpr(
        "count(*) AS sample_size",
        "min(tag_count) AS min_tags",
        "max(tag_count) AS max_tags",
        "avg(tag_count) AS avg_tags",
    )
