"""Vendor, region and age normalization, and rule-based series classification."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from radlake.fields import SERIES_KEY
from radlake.operators import rules, spellings, vendors
from radlake.sources.dataset import archive_series, load

log = logging.getLogger(__name__)


def manufacturer_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw manufacturer value to its canonical vendor using the built-in list."""
    return spellings.summarize_manufacturer_spellings(archive_series(spark, data_dir))


def manufacturer_config_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the manufacturer pattern table and use it to assign each series a vendor group."""
    config = vendors.VendorConfig(load(spark, data_dir, "manufacturer_config"))
    log.info(
        "Manufacturer configuration in use:\n%s", "\n".join(map(str, config.listing()))
    )
    return vendors.assign_manufacturer_groups(archive_series(spark, data_dir), config)


def body_part_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw body part value to its canonical region."""
    return spellings.summarize_body_part_spellings(archive_series(spark, data_dir))


def doubtful_normalizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find false-positive normalization matches, such as SCAPULA matching CAP."""
    return spellings.find_suspect_spellings(archive_series(spark, data_dir))


def patient_age_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct age string into years and days."""
    return spellings.summarize_age_spellings(archive_series(spark, data_dir))


def age_unit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count series per age unit to show what a years-only filter would exclude."""
    return spellings.count_series_by_age_unit(archive_series(spark, data_dir))


def series_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count series per type."""
    rule_set = rules.RuleSet(load(spark, data_dir, "series_type_rules"))
    return rules.count_series_by_type(archive_series(spark, data_dir), rule_set)


def series_type_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' type and the rule that assigned it, and log the series count per type."""
    series_df = archive_series(spark, data_dir)
    rule_set = rules.RuleSet(load(spark, data_dir, "series_type_rules"))
    type_counts = rules.count_series_by_type(series_df, rule_set).take(
        len(rule_set.rules) + 1
    )
    log.info("Series per type: %s", dict(type_counts))
    classified_df = rules.explain_classification(series_df, rule_set)
    return classified_df.select(*SERIES_KEY, "series_type", "rule_id", "matched_rules")


def series_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each rule matches and how often it determines the series type."""
    rule_set = rules.RuleSet(load(spark, data_dir, "series_type_rules"))
    return rules.audit_rules(archive_series(spark, data_dir), rule_set)
