"""Named Parquet tables in the session's catalog.

Each table is stored in a folder named after it under its schema's location, so a
new session can rediscover it even without a persistent catalog.
Each full overwrite writes to a new version subfolder.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from radlake.functions.sql import literal, quote_qualified_name
from radlake.sources import files, scratch

Source = DataFrame | str

_COMPLETION_MARKER = "_complete"

_workspaces_in_use: list[Workspace] = []


def ensure_schema(
    spark: SparkSession, schema: str, location: str | None = None
) -> None:
    """Create a schema if it does not exist, at ``location`` or by default in the warehouse directory."""
    location_clause = (
        f" LOCATION {literal(files.qualify_path(spark, location))}" if location else ""
    )
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_qualified_name(schema)}{location_clause}"
    )


def get_schema_name(spark: SparkSession, name: str) -> str:
    """Return the schema part of a table name, or the current schema if the name is unqualified."""
    return name.rpartition(".")[0] or spark.catalog.currentDatabase()


def get_table_folder(spark: SparkSession, name: str) -> str:
    """Return the storage folder for table ``name``, creating its schema if needed."""
    schema = get_schema_name(spark, name)
    table = name.rpartition(".")[2]
    if not table.isidentifier():
        raise ValueError(f"{name!r} is not a valid table name")
    ensure_schema(spark, schema)
    location = unquote(spark.catalog.getDatabase(schema).locationUri)
    return f"{location.rstrip('/')}/{table.lower()}"


def register_external_table(spark: SparkSession, name: str, path: str) -> None:
    """Register existing Parquet data as an external table without copying it."""
    ensure_schema(spark, get_schema_name(spark, name))
    location = literal(files.qualify_path(spark, path))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_qualified_name(name)} USING parquet LOCATION {location}"
    )


def _versions(spark: SparkSession, name: str) -> tuple[str, list[str]]:
    """Return a table's versions folder and the version names in it, oldest first."""
    parent = f"{get_table_folder(spark, name)}-versions"
    return parent, files.list_folder(spark, parent)


def get_current_version(spark: SparkSession, name: str) -> str | None:
    """Return the folder written by the latest completed ``replace_table``, if any."""
    parent, versions = _versions(spark, name)
    folders = (f"{parent}/{version}" for version in reversed(versions))
    return next(
        (
            folder
            for folder in folders
            if files.exists(spark, f"{folder}/{_COMPLETION_MARKER}")
        ),
        None,
    )


def list_unused_versions(spark: SparkSession, name: str) -> list[str]:
    """List superseded and incomplete table versions, which can be deleted once no job needs them."""
    (parent, versions), current_folder = _versions(spark, name), get_current_version(
        spark, name
    )
    return [
        folder
        for version in versions
        if (folder := f"{parent}/{version}") != current_folder
    ]


def read_table(spark: SparkSession, source: Source) -> DataFrame:
    """Read a table by name or Parquet path (any string with a slash); return a DataFrame unchanged."""
    if isinstance(source, DataFrame):
        return source
    if "/" in source:
        return spark.read.parquet(source)
    if not spark.catalog.tableExists(source):
        folder = get_table_folder(spark, source)
        if version_folder := get_current_version(spark, source):
            register_external_table(spark, source, version_folder)
        elif any(
            files.exists(spark, f"{folder}/{marker}")
            for marker in ("_SUCCESS", "_spark_metadata")
        ):
            register_external_table(spark, source, folder)
    return spark.table(source)


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Fully overwrite table ``name`` and return the stored table.

    Data is written to a new version folder, and the table switches to it only after the write completes.
    An interrupted write leaves the previous version intact, and concurrent readers are unaffected.
    """
    spark = df.sparkSession
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{name} is a view or a managed table; drop it first if it is to be replaced"
        )
    parent, versions = _versions(spark, name)
    next_version = (
        max((int(version) for version in versions if version.isdecimal()), default=0)
        + 1
    )
    folder = f"{parent}/{next_version:08d}"
    df.write.parquet(folder)
    files.create_marker(spark, f"{folder}/{_COMPLETION_MARKER}")
    spark.sql(f"DROP TABLE IF EXISTS {quote_qualified_name(name)}")
    return spark.catalog.createTable(
        quote_qualified_name(name), folder, "parquet", df.schema
    )


def cluster_by_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort by ``columns``, so filters on them skip most row groups.

    Unlike Hive-style partitioning, this spreads a skewed value across many files and
    keeps empty strings distinct from nulls.
    """
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


@dataclass(frozen=True)
class Workspace:
    """A temporary schema in the scratch folder that isolates a run from persistent tables."""

    schema: str
    location: str

    @classmethod
    def create(cls, spark: SparkSession) -> Workspace:
        """Create a workspace with a unique schema name and location."""
        workspace = cls(
            f"radlake_{uuid.uuid4().hex[:12]}",
            scratch.new_scratch_path(spark, "schema"),
        )
        ensure_schema(spark, workspace.schema, workspace.location)
        _workspaces_in_use.append(workspace)
        return workspace

    def table(self, name: str) -> str:
        """Return the qualified name of a table in this schema."""
        return f"{self.schema}.{name}"

    @property
    def checkpoint(self) -> str:
        """The checkpoint location for a single streaming query."""
        return f"{self.location}/stream-checkpoint"


def clean_up(spark: SparkSession) -> None:
    """Drop this process's workspaces and scratch files. Call after their results have been consumed."""
    while _workspaces_in_use:
        spark.sql(f"DROP SCHEMA IF EXISTS {_workspaces_in_use.pop().schema} CASCADE")
    scratch.release(spark)
