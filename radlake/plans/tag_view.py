"""Publish the keyword lookup table and the long-format tag view."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radlake.fields import FIELDS_BY_NAME, INSTANCE_UID_COL, PAYLOAD_COL
from radlake.frames import require_columns
from radlake.functions.payload import Payload
from radlake.functions.sql import quote_qualified_name
from radlake.operators.dictionary import build_keyword_lookup
from radlake.operators.tags import build_long_view_sql, estimate_sort_partitions
from radlake.plans import defaults
from radlake.sources.landing import read_attribute_list
from radlake.sources.scratch import temporary
from radlake.sources.tables import (
    Source,
    ensure_schema,
    read_table,
    replace_table,
    get_schema_name,
)

log = logging.getLogger(__name__)


class SmokeCheckResult(NamedTuple):
    """A tag view's row count, and its most frequent tags and slice thicknesses with their series counts."""

    row_count: int
    top_tags: list[tuple[str, int]]
    top_thicknesses: list[tuple[str, int]]


def load_keyword_lookup(
    spark: SparkSession, attributes: Source, target: str = defaults.KEYWORD_TABLE
) -> DataFrame:
    """Overwrite the keyword lookup table from the attribute list (a ``.json`` array file or a table)."""
    is_json = isinstance(attributes, str) and attributes.endswith(".json")
    attributes_df = (
        read_attribute_list(spark, attributes)
        if is_json
        else read_table(spark, attributes)
    )
    lookup_df = replace_table(build_keyword_lookup(attributes_df), target)
    log.info("%s: %d entries", target, lookup_df.count())
    return lookup_df


def publish_tag_view(
    spark: SparkSession,
    raw_table: str = defaults.RAW_TABLE,
    lookup_table: str = defaults.KEYWORD_TABLE,
    view: str = defaults.TAG_VIEW,
    payload_column: str = PAYLOAD_COL,
) -> DataFrame:
    """Create or replace the long-format tag view. It is not materialized, so it reflects raw table changes.

    The partition count is based on the table's current size; republish the view once the table has grown severalfold.
    """
    raw_df = read_table(spark, raw_table)
    query = build_long_view_sql(
        raw_table,
        Payload.of(raw_df, payload_column),
        lookup_table,
        estimate_sort_partitions(raw_df),
    )
    require_columns(raw_df, [INSTANCE_UID_COL])
    require_columns(
        read_table(spark, lookup_table), ["tag_id", "tag_keyword", "tag_name"]
    )
    ensure_schema(spark, get_schema_name(spark, view))
    spark.sql(f"CREATE OR REPLACE VIEW {quote_qualified_name(view)} AS {query}")
    return spark.table(view)


def check_tag_view(
    spark: SparkSession, view: str = defaults.TAG_VIEW, top: int = 20
) -> SmokeCheckResult:
    """Run and log smoke checks on the view, evaluating it only once."""
    thickness = F.when(
        F.col("tag_id") == FIELDS_BY_NAME["slice_thickness"].path, F.col("value")
    )
    aggregated_df = (
        spark.table(view).groupBy("tag_keyword", thickness.alias("thickness")).count()
    )
    with temporary(spark, aggregated_df, "tag-counts") as counts_df:

        def get_top_values(column: str) -> list[tuple[str, int]]:
            totals_df = (
                counts_df.dropna(subset=column)
                .groupBy(column)
                .agg(F.sum("count").alias("series"))
            )
            return [
                tuple(row)
                for row in totals_df.orderBy(F.desc("series"), column).take(top)
            ]

        row_count = counts_df.agg(F.zeroifnull(F.sum("count"))).first()[0]
        result = SmokeCheckResult(
            row_count, get_top_values("tag_keyword"), get_top_values("thickness")
        )
    log.info("%s: %s", view, result)
    return result
