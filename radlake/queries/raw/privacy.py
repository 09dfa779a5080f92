"""Identifier detection and de-identification for raw payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from radlake.operators.privacy import identifier_exposure
from radlake.plans.exports import export_deidentified
from radlake.sources.dataset import raw_instances
from radlake.sources.tables import Workspace

ANALYST_REQUESTED_COLUMNS = (
    "modality",
    "body_part_examined",
    "patient_age",
    "patient_sex",
    "study_date",
    "patient_name",
    "patient_id",
    "accession_number",
    "protocol_name",
)


def deidentified_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export de-identified data for an analyst request that includes direct identifiers and free text."""
    target = Workspace.create(spark).table("analyst_export")
    return export_deidentified(
        spark, raw_instances(spark, data_dir), ANALYST_REQUESTED_COLUMNS, target
    ).table


def identifier_exposure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many payloads carry direct identifiers or repeat them in free text."""
    return identifier_exposure(raw_instances(spark, data_dir))
