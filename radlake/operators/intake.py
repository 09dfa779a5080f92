"""Validate lines from landing files and split them into loadable and rejected lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radlake.fields import (
    ID_COLUMNS,
    INGESTION_TIMESTAMP_COL,
    INSTANCE_UID_COL,
    PAYLOAD_COL,
    UNTRIMMED_ID_FIELDS,
)
from radlake.frames import evaluate_once
from radlake.functions.payload import DECODED_TAGS_COL, Payload
from radlake.functions.sql import case_when
from radlake.operators.extract import with_fields
from radlake.sources.landing import LANDED_SUFFIX

PAYLOAD_FORMATS = ("string", "variant")
LINE_STATUSES = ("blank", "malformed", "missing_id", "loaded")


def validate_lines(lines_df: DataFrame, payload_format: str = "string") -> DataFrame:
    """Return the lines of ``*.jsonl`` files with their payload, untrimmed IDs and ``line_status``."""
    if payload_format.lower() not in PAYLOAD_FORMATS:
        raise ValueError(
            f"Unknown payload format {payload_format!r}; expected {PAYLOAD_FORMATS}"
        )
    landed_df = lines_df.filter(F.col("source_file").endswith(LANDED_SUFFIX))
    if payload_format.lower() == "variant":
        landed_df = evaluate_once(
            landed_df, PAYLOAD_COL, Payload.of(landed_df, "line_text").variant()
        )
    else:
        landed_df = landed_df.withColumn(PAYLOAD_COL, F.col("line_text"))
    status_expr = case_when(
        [
            ("trim(line_text) = ''", "'blank'"),
            (f"{PAYLOAD_COL} IS NULL OR {DECODED_TAGS_COL} IS NULL", "'malformed'"),
            (" OR ".join(f"{column} IS NULL" for column in ID_COLUMNS), "'missing_id'"),
        ],
        otherwise="'loaded'",
    )
    return with_fields(landed_df, UNTRIMMED_ID_FIELDS).withColumn(
        "line_status", F.expr(status_expr)
    )


def build_line_count_aggs() -> list[Column]:
    """Build aggregate expressions that count validated lines, in total and per status."""
    count_exprs = (
        f"count_if(line_status = '{status}') AS {status}_lines"
        for status in LINE_STATUSES
    )
    return [
        F.expr(count_expr) for count_expr in ("count(*) AS line_count", *count_exprs)
    ]


def to_raw_rows(
    validated_df: DataFrame, ingested_at: Column, *extra_cols: str
) -> DataFrame:
    """Convert valid lines to raw table rows with the timestamp ``ingested_at``, plus ``extra_cols``."""
    loadable_df = validated_df.filter("line_status = 'loaded'")
    return loadable_df.select(
        *ID_COLUMNS,
        PAYLOAD_COL,
        ingested_at.alias(INGESTION_TIMESTAMP_COL),
        *extra_cols,
    )


def verdicts(validated_df: DataFrame) -> DataFrame:
    """Select the audit columns from validated lines, retaining the text of rejected lines only."""
    line_text_expr = "IF(line_status = 'loaded', NULL, line_text) AS line_text"
    return validated_df.selectExpr(
        "source_file", "landed_at", "line_status", INSTANCE_UID_COL, line_text_expr
    )


def dropped_lines(validated_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their source file and rejection reason."""
    rejected_df = validated_df.filter("line_status != 'loaded'")
    return rejected_df.selectExpr(
        "source_file", "landed_at", "line_status AS reason", "line_text"
    )


def audit_files(validated_df: DataFrame) -> DataFrame:
    """Count lines by status and distinct loaded instances for each source file."""
    instance_count_expr = (
        f"count(DISTINCT IF(line_status = 'loaded', {INSTANCE_UID_COL}, NULL))"
    )
    return validated_df.groupBy("source_file").agg(
        *build_line_count_aggs(),
        F.expr(instance_count_expr).alias("distinct_instances"),
    )
