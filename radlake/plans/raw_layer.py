"""Load, audit, verify, merge and migrate the raw table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from radlake.fields import (
    INGESTION_TIMESTAMP_COL,
    INSTANCE_UID_COL,
    PAYLOAD_COL,
    RAW_COLUMNS,
    get_fields,
)
from radlake.frames import evaluate_once, filter_by_keys, filter_by_bloom
from radlake.functions.payload import DECODED_TAGS_COL, Field, Payload
from radlake.functions.periods import period_start, utc_date
from radlake.operators import intake
from radlake.operators.extract import normalize_raw_schema, with_fields, with_tag_count
from radlake.operators.quality import raw_table_summary
from radlake.operators.versions import current_rows, without_old_versions
from radlake.plans import defaults
from radlake.sources.landing import read_landing
from radlake.sources.scratch import materialize, temporary
from radlake.sources.tables import Source, read_table, replace_table
from radlake.sources.upserts import UpsertTable

log = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    """The stored raw table, and the counts of lines read, dropped and loaded."""

    table: DataFrame
    counts: dict[str, int]


class MergeResult(NamedTuple):
    """The merged table, the ``origin`` (new or resent) of each incoming instance, and line counts."""

    table: DataFrame
    origins: DataFrame
    counts: dict[str, int]


def read_raw(
    spark: SparkSession, raw: Source, payload_column: str = PAYLOAD_COL
) -> DataFrame:
    """Read a raw table and normalize its schema. Raises an error if the payload column is missing."""
    return normalize_raw_schema(read_table(spark, raw), payload_column)


def log_line_counts(target: str, counts: dict[str, int]) -> None:
    """Log the ingestion line counts for ``target``, as a warning if any lines were dropped."""
    dropped_count = counts["line_count"] - counts["loaded_lines"]
    level = logging.WARNING if dropped_count else logging.INFO
    log.log(
        level,
        "%s: dropped %d of %d lines: %s",
        target,
        dropped_count,
        counts["line_count"],
        counts,
    )


def load_raw_table(
    spark: SparkSession,
    landing_path: str,
    target: str = defaults.RAW_TABLE,
    payload_format: str = "string",
) -> LoadResult:
    """Overwrite the raw table from the ``*.jsonl`` files in ``landing_path``.

    Lines missing any of the three IDs are dropped and counted in the same pass. The
    payload is stored as ``string`` or ``variant``. No shuffle is required.
    """
    observation = Observation()
    validated_df = intake.validate_lines(
        read_landing(spark, landing_path), payload_format
    )
    raw_df = intake.to_raw_rows(
        validated_df.observe(observation, *intake.build_line_count_aggs()),
        F.current_timestamp(),
    )
    table = replace_table(raw_df, target)
    counts = {**observation.get, "stored_rows": table.count()}
    log_line_counts(target, counts)
    return LoadResult(table, counts)


def audit_landing(
    lines_df: DataFrame, quarantine: str = defaults.DROPPED_LINES_TABLE
) -> DataFrame:
    """Quarantine dropped lines with their source file and reason, and return line counts per file."""
    line_status_df = materialize(
        intake.verdicts(intake.validate_lines(lines_df)), "verdicts"
    )
    replace_table(intake.dropped_lines(line_status_df), quarantine)
    return intake.audit_files(line_status_df)


def verify_raw_table(
    spark: SparkSession,
    raw: Source = defaults.RAW_TABLE,
    payload_column: str = PAYLOAD_COL,
) -> DataFrame:
    """Log a raw table's row count and schema, and return a summary per modality."""
    raw_df = read_table(spark, raw)
    log.info(
        "The raw table has %d rows of %s", raw_df.count(), raw_df.schema.simpleString()
    )
    return raw_table_summary(normalize_raw_schema(raw_df, payload_column))


def seed_merged_table(
    spark: SparkSession,
    raw: Source = defaults.RAW_TABLE,
    target: str = defaults.MERGED_RAW_TABLE,
) -> None:
    """Initialize the merged table from the latest versions in ``raw``, unless it already exists."""
    table = UpsertTable(spark, target, [INSTANCE_UID_COL])
    if not table.exists:
        table.upsert(without_old_versions(read_raw(spark, raw)), "seed")


def merge_landing(
    lines_df: DataFrame, target: str = defaults.MERGED_RAW_TABLE
) -> MergeResult:
    """Upsert landing lines into a table that holds only the latest version of each instance.

    Only incoming rows that are new or supersede the stored version are written. The merge
    is therefore idempotent and safe to rerun after an interruption or by mistake.
    """
    spark = lines_df.sparkSession
    table = UpsertTable(spark, target, [INSTANCE_UID_COL])
    is_variant = (
        table.exists and Payload.of(spark.table(target), PAYLOAD_COL).is_variant
    )
    line_observation = Observation()
    version_observation = Observation()
    validated_df = intake.validate_lines(
        lines_df, "variant" if is_variant else "string"
    )
    raw_df = intake.to_raw_rows(
        validated_df.observe(line_observation, *intake.build_line_count_aggs()),
        F.col("landed_at"),
    )
    with temporary(spark, raw_df, "arrivals") as incoming_df:
        incoming_times_df = incoming_df.groupBy(INSTANCE_UID_COL).agg(
            F.max(INGESTION_TIMESTAMP_COL).alias("arrived_at")
        )
        stored_df = (
            table.lookup(incoming_times_df, [INGESTION_TIMESTAMP_COL], exact=False)
            if table.exists
            else incoming_df.limit(0)
        )
        stored_times_df = stored_df.selectExpr(
            INSTANCE_UID_COL,
            f"{INGESTION_TIMESTAMP_COL} AS stored_at",
            "true AS is_known",
        )
        joined_df = incoming_times_df.join(
            stored_times_df, INSTANCE_UID_COL, "left"
        ).observe(
            version_observation,
            F.expr("count_if(arrived_at < stored_at) AS older"),
            F.expr("count_if(arrived_at = stored_at) AS tied"),
        )
        comparison_df = materialize(joined_df, "contests")
        table.upsert(
            _select_rows_to_upsert(
                incoming_df, comparison_df, version_observation.get, table
            ),
            "merge",
        )
    origins_df = comparison_df.selectExpr(
        INSTANCE_UID_COL, "IF(is_known, 'resent', 'new') AS origin"
    )
    log_line_counts(target, line_observation.get)
    return MergeResult(spark.table(target), origins_df, line_observation.get)


def read_merged(
    spark: SparkSession,
    fields: Sequence[Field],
    target: str = defaults.MERGED_RAW_TABLE,
    notes: DataFrame | None = None,
) -> DataFrame:
    """Read the merged table with ``fields`` extracted in place of the payloads, which are not shuffled.

    Optional per-instance ``notes``, such as a merge's ``origins``, are added without another shuffle of the table.
    """
    table = UpsertTable(spark, target, [INSTANCE_UID_COL])
    # Use temporary aliases because a field name may collide with the key column.
    fields_by_alias = {f"_field_{index}": field for index, field in enumerate(fields)}
    aliased_fields = [field.but(name=alias) for alias, field in fields_by_alias.items()]
    merged_df = table.read_as(
        lambda stored_df: with_fields(stored_df, aliased_fields), notes
    )
    return merged_df.withColumns(
        {field.name: F.col(alias) for alias, field in fields_by_alias.items()}
    ).drop(PAYLOAD_COL, DECODED_TAGS_COL, *fields_by_alias)


def _select_rows_to_upsert(
    incoming_df: DataFrame,
    comparison_df: DataFrame,
    version_counts: dict[str, int],
    table: UpsertTable,
) -> DataFrame:
    """Select the incoming rows to upsert by timestamp, reading stored payloads only to break ties."""
    candidate_keys_df = comparison_df.filter(
        "stored_at IS NULL OR arrived_at >= stored_at"
    )
    # Loaded lines have no null IDs, so the join and the ranking can share one shuffle of the payloads.
    candidates_df = filter_by_keys(
        incoming_df,
        candidate_keys_df,
        [INSTANCE_UID_COL],
        narrow=version_counts["older"] > 0,
        null_is_key=False,
    )
    candidates_df = candidates_df.withColumn("is_stored", F.lit(False))
    if version_counts["tied"]:
        tied_df = comparison_df.filter("arrived_at = stored_at")
        candidates_df = candidates_df.unionByName(
            table.lookup(tied_df).withColumn("is_stored", F.lit(True))
        )
    return (
        current_rows(candidates_df, F.desc("is_stored"))
        .filter("NOT is_stored")
        .select(*RAW_COLUMNS)
    )


def migrate_to_variant(
    spark: SparkSession,
    raw: Source,
    target: str,
    quarantine: str,
    payload_column: str = PAYLOAD_COL,
) -> DataFrame:
    """Copy a raw table, converting string payloads to VARIANT, and reconcile the two tables by month.

    Rows whose payload is not a JSON object are written to ``quarantine`` as strings. If the row
    counts differ, IDs are compared to find the instances with missing rows, and only those are
    parsed again. Payloads are not shuffled, and ``raw`` is not modified.
    """
    source_df = read_raw(spark, raw, payload_column)
    parsed_df = evaluate_once(
        source_df, "parsed", Payload.of(source_df, PAYLOAD_COL).variant()
    )
    converted_df = parsed_df.filter("parsed IS NOT NULL").withColumn(
        PAYLOAD_COL, F.col("parsed")
    )
    migrated_df = replace_table(converted_df.select(*RAW_COLUMNS), target)
    unparsable_df = (
        _find_rejected_rows(source_df, migrated_df)
        if migrated_df.count() < source_df.count()
        else source_df.limit(0)
    )
    rejected_df = replace_table(unparsable_df.select(*RAW_COLUMNS), quarantine)
    return _reconcile_migration(source_df, migrated_df, rejected_df)


def _find_rejected_rows(source_df: DataFrame, migrated_df: DataFrame) -> DataFrame:
    """Find unparsable rows among the instances that have fewer rows in ``migrated_df``."""
    hashed_source_df, hashed_migrated_df = (
        df.withColumn("id_hash", F.xxhash64(INSTANCE_UID_COL))
        for df in (source_df, migrated_df)
    )
    count_deltas_df = hashed_source_df.selectExpr("id_hash", "1 AS missing").union(
        hashed_migrated_df.selectExpr("id_hash", "-1")
    )
    missing_counts_df = (
        count_deltas_df.groupBy("id_hash")
        .agg(F.sum("missing").alias("missing"))
        .filter("missing > 0")
    )
    candidates_df = filter_by_bloom(
        hashed_source_df, materialize(missing_counts_df, "short-instances"), ["id_hash"]
    )
    return evaluate_once(
        candidates_df, "parsed", Payload.of(source_df, PAYLOAD_COL).variant()
    ).filter("parsed IS NULL")


def _reconcile_migration(
    source_df: DataFrame, migrated_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    has_thickness = "int(slice_thickness IS NOT NULL)"
    migrated_metrics_df = with_fields(
        with_tag_count(migrated_df), get_fields("slice_thickness")
    ).selectExpr(
        INGESTION_TIMESTAMP_COL,
        "1 AS migrated_rows",
        "tag_count AS tag_total",
        f"{has_thickness} AS rows_with_thickness",
    )
    metric_columns = (
        "source_rows",
        "migrated_rows",
        "rejected_rows",
        "tag_total",
        "rows_with_thickness",
    )
    return (
        source_df.selectExpr(INGESTION_TIMESTAMP_COL, "1 AS source_rows")
        .unionByName(migrated_metrics_df, allowMissingColumns=True)
        .unionByName(
            rejected_df.selectExpr(INGESTION_TIMESTAMP_COL, "1 AS rejected_rows"),
            allowMissingColumns=True,
        )
        .groupBy(
            period_start(utc_date(INGESTION_TIMESTAMP_COL), "month").alias(
                "ingestion_month"
            )
        )
        .agg(*(F.zeroifnull(F.sum(column)).alias(column) for column in metric_columns))
    )
