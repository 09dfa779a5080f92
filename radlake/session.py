"""Spark session creation and configuration."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # Payloads compress about 30x, so even a small file is worth splitting across several tasks.
    "spark.sql.files.openCostInBytes": "131072",
    # A duplicate key must not cause a VARIANT payload to lose all its other tags.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Payloads have hundreds of sparse keys: shredding doubles the cost of writes
    # and full-payload reads, with little benefit for single-tag reads.
    "spark.sql.variant.inferShreddingSchema": "false",
    # Placeholder IDs and factory-default station names produce heavily skewed join keys.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Extracting 30 fields generates a method that is too large for the JVM to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One sketch per tag fits in memory; by default the 129th would trigger sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``RUNTIME_DEFAULTS`` without overriding values already set on the session."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextlib.contextmanager
def overridden(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override one Spark config value for the duration of a ``with`` block."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("radlake")
    if master:
        builder = builder.master(master)
    builder = builder.config(map={**STARTUP_DEFAULTS, **(settings or {})})
    return apply_defaults(builder.getOrCreate())
