"""Infer table layouts and column lineage from a catalog's column listing.

A listing has the columns ``full_table_name``, ``field_name``, ``field_type`` and ``field_comment``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radlake.fields import (
    COMPONENT_FIELDS,
    INSTANCE_UID_COL,
    SERIES_UID_COL,
    STUDY_UID_COL,
)
from radlake.functions.payload import Field
from radlake.functions.sql import case_when, literal
from radlake.operators.dictionary import deduplicate_lookup
from radlake.operators.extract import ID_NAME_VARIANTS
from radlake.operators.profiling import PAYLOAD_COLUMN_NAMES

_TAG_REFERENCE_PATTERN = r"r'\p{XDigit}{4}(?:\s*,\s*|\s+)\p{XDigit}{4}'"


def list_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build a column listing from the schemas of the given tables."""
    rows = [
        (name, field.name, field.dataType.simpleString(), field.metadata.get("comment"))
        for name, table in tables.items()
        for field in table.schema
    ]
    schema = "full_table_name string, field_name string, field_type string, field_comment string"
    return spark.createDataFrame(rows, schema)


def origin_comment(field: Field) -> str:
    """Build the column comment that records a field's source tag, as parsed by ``column_origins``."""
    tag = field.paths[0][-1]
    tag_reference = f"tag ({tag[:4]},{tag[4:]})"
    if field.element or field in COMPONENT_FIELDS:
        return f"derived: element {field.element + 1} of {tag_reference}"
    return tag_reference


def _name_position_sql(names: Sequence[str]) -> str:
    """Return SQL for the 1-based position of the lowercased ``field_name`` in ``names``, or null if absent."""
    return f"nullif(array_position(array({', '.join(map(literal, names))}), lower(field_name)), 0)"


def discover_layouts(columns_df: DataFrame) -> DataFrame:
    """Detect each table's id and payload columns. An id with no column must be extracted from the payload."""

    def find_id_column(standard_name: str) -> Column:
        position = _name_position_sql(ID_NAME_VARIANTS[standard_name])
        return F.expr(
            f"min(IF({position} > 0, struct({position}, field_name), NULL)).field_name"
        )

    position = _name_position_sql(PAYLOAD_COLUMN_NAMES)
    is_candidate = (
        f"field_type = 'variant' OR (field_type = 'string' AND {position} > 0)"
    )
    sort_key = f"struct(field_type != 'variant', {position} IS NULL, {position}, field_name, field_type)"
    payload = F.expr(f"min({sort_key}) FILTER (WHERE {is_candidate})")
    return columns_df.groupBy("full_table_name").agg(
        find_id_column(STUDY_UID_COL).alias("study_column"),
        find_id_column(SERIES_UID_COL).alias("series_column"),
        find_id_column(INSTANCE_UID_COL).alias("sop_column"),
        payload["field_name"].alias("payload_column"),
        payload["field_type"].alias("payload_type"),
    )


def column_origins(columns_df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Map each column to its source tag, matching by comment, then known curated names, then keyword.

    Names are compared with keywords ignoring case and underscores, so acronyms
    such as ``sop_class_uid`` need no special handling.
    """

    def normalize_name(column: str) -> Column:
        return F.expr(f"lower(replace({column}, '_'))").alias("squashed")

    tags_by_keyword = lookup.groupBy(normalize_name("tag_keyword")).agg(
        F.min("tag_id").alias("by_keyword")
    )
    comment_tag = rf"upper(regexp_replace(regexp_substr(field_comment, {_TAG_REFERENCE_PATTERN}), r'[\s,]', ''))"
    cases = [
        ("startswith(field_comment, 'computed:')", "computed", "NULL"),
        ("startswith(field_comment, 'derived:')", "derived", comment_tag),
        (f"{comment_tag} IS NOT NULL", "direct", comment_tag),
        *(
            (f"field_name = '{f.name}'", "derived", literal(f.path))
            for f in COMPONENT_FIELDS
        ),
        ("field_name = 'instance_count'", "computed", "NULL"),
        ("by_keyword IS NOT NULL", "direct", "by_keyword"),
    ]
    origin = case_when(
        ((condition, literal(name)) for condition, name, _ in cases), "'unknown'"
    )
    tag_id = case_when((condition, tag) for condition, _, tag in cases)
    return (
        columns_df.select("*", normalize_name("field_name"))
        .join(tags_by_keyword, "squashed", "left")
        .withColumns({"origin": F.expr(origin), "tag_id": F.expr(tag_id)})
        .join(deduplicate_lookup(lookup), "tag_id", "left")
        .withColumn("tag_keyword", F.expr("IF(origin = 'direct', tag_keyword, NULL)"))
        .select("full_table_name", "field_name", "origin", "tag_id", "tag_keyword")
    )
