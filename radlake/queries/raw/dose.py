"""Dose reports, and dose metrics available only in the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from radlake.operators import dose_reports
from radlake.plans import exports
from radlake.sources.dataset import raw_instances
from radlake.sources.tables import Workspace


def dose_report_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the reports in each study and identify CT studies missing a dose report."""
    return dose_reports.build_report_inventory(raw_instances(spark, data_dir))


def dose_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the irradiation events table."""
    target = Workspace.create(spark).table("dose_events")
    return exports.build_dose_events(spark, raw_instances(spark, data_dir), target)


def study_dose_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each study's header doses with its reported irradiation events."""
    return dose_reports.reconcile_study_doses(raw_instances(spark, data_dir))


def patient_cumulative_dose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cumulative dose by number of studies per patient, without exposing patient IDs."""
    return dose_reports.summarize_cumulative_dose(raw_instances(spark, data_dir))


def dose_registry_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export de-identified event records for a dose registry, flagging those that can be submitted."""
    target = Workspace.create(spark).table("registry_records")
    return exports.export_registry_records(
        spark, raw_instances(spark, data_dir), target
    )


def dose_other_modalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dose percentiles for mammography, X-ray and nuclear medicine."""
    return dose_reports.summarize_other_modality_doses(raw_instances(spark, data_dir))
