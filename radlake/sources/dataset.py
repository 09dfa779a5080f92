"""Readers for a dataset folder that stores each imaging table as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from radlake.session import apply_defaults


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a single file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Apply the library's session defaults and read one table from ``data_dir``."""
    return apply_defaults(spark).read.parquet(get_table_path(data_dir, name))


def raw_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw layer: one row per received instance, with its JSON payload."""
    return load(spark, data_dir, "raw_instances")


def archive_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive's series index: one row per study and series."""
    return load(spark, data_dir, "archive_series")
