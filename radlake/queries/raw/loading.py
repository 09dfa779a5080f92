"""Audit, verify, merge and migrate the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from radlake.fields import (
    INGESTION_TIMESTAMP_COL,
    INSTANCE_UID_COL,
    SERIES_KEY,
    get_fields,
)
from radlake.plans import raw_layer
from radlake.sources.dataset import load, raw_instances
from radlake.sources.tables import Workspace


def bronze_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loaded and dropped line counts per landing file, and quarantine the dropped lines."""
    quarantine = Workspace.create(spark).table("dropped_lines")
    return raw_layer.audit_landing(load(spark, data_dir, "landing_lines"), quarantine)


def bronze_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count instances, studies, series and labelled scouts per modality."""
    return raw_layer.verify_raw_table(spark, raw_instances(spark, data_dir))


def bronze_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landing files into a copy of the raw table and return one row per instance."""
    target = Workspace.create(spark).table("current_instances")
    raw_layer.seed_merged_table(spark, raw_instances(spark, data_dir), target)
    merge_result = raw_layer.merge_landing(
        load(spark, data_dir, "landing_lines"), target
    )
    return (
        raw_layer.read_merged(
            spark, get_fields("protocol_name"), target, notes=merge_result.origins
        )
        .select(
            INSTANCE_UID_COL,
            *SERIES_KEY,
            INGESTION_TIMESTAMP_COL,
            "protocol_name",
            "origin",
        )
        .fillna({"origin": "existing"})
    )


def bronze_variant_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the raw table to VARIANT payloads and return the monthly reconciliation."""
    workspace = Workspace.create(spark)
    return raw_layer.migrate_to_variant(
        spark,
        raw_instances(spark, data_dir),
        target=workspace.table("instances"),
        quarantine=workspace.table("unparsable_instances"),
    )
