"""Tag keyword lookup, table layout discovery and column lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from radlake.operators import catalog, dictionary
from radlake.sources.dataset import load

COMMON_KEYWORDS = (
    "Modality",
    "Manufacturer",
    "SliceThickness",
    "ImageType",
    "BodyPartExamined",
    "KVP",
    "ContrastBolusVolume",
)


def tag_keyword_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the tag IDs and types of common keywords."""
    lookup_df = dictionary.build_keyword_lookup(load(spark, data_dir, "tag_attributes"))
    return dictionary.filter_by_keywords(lookup_df, COMMON_KEYWORDS)


def bronze_layout_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the ID and payload columns of each table in the catalog."""
    return catalog.discover_layouts(load(spark, data_dir, "table_columns"))


def column_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each column in the catalog to its source tag."""
    lookup_df = dictionary.build_keyword_lookup(load(spark, data_dir, "tag_attributes"))
    return catalog.column_origins(load(spark, data_dir, "table_columns"), lookup_df)
