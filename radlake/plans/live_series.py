"""Incremental maintenance of a series table."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from radlake.fields import SERIES_KEY
from radlake.frames import filter_by_keys, join_null_safe
from radlake.operators import intake
from radlake.operators.rules import RuleSet, classify
from radlake.operators.series import (
    SOURCE_INSTANCE_IDS,
    merge_roll_ups,
    build_partial_roll_up,
)
from radlake.plans import defaults
from radlake.plans.raw_layer import log_line_counts, read_raw
from radlake.plans.series_table import CLUSTER_COLUMNS
from radlake.sources.scratch import temporary
from radlake.sources.tables import Source, cluster_by_range, read_table
from radlake.sources.upserts import BATCH_COLUMN, UpsertTable

log = logging.getLogger(__name__)

_WAS_STORED = "_was_stored"
_DELIVERY_KEY = ["source_file", "landed_at"]
_DELIVERIES = "deliveries"


class LiveSeriesTable:
    """An incrementally updated series table whose contents match a full rebuild.

    Readers see the standard 32 columns under ``name``. Internally, each value is
    stored with its source instance id, so new instances are merged into a
    series' existing row without rereading its earlier payloads.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str = defaults.LIVE_SERIES_TABLE,
        rules: Source = defaults.RULES_TABLE,
    ) -> None:
        self.spark = spark
        self.rules = RuleSet(read_table(spark, rules))
        self.table = UpsertTable(
            spark, name, SERIES_KEY, hidden=[SOURCE_INSTANCE_IDS, _WAS_STORED]
        )

    def seed(self, raw: Source = defaults.RAW_TABLE) -> None:
        """Load all rows of a raw table once; later calls are no-ops."""
        self.add_instances(read_raw(self.spark, raw), "seed")

    def add_instances(
        self, raw: DataFrame, source: str, offset: int | str = 0
    ) -> int | None:
        """Upsert and reclassify the series affected by ``raw``, and return the batch number.

        ``source`` and ``offset`` identify the input. Replaying the source's last applied offset is a no-op.
        """
        if self.table.has_applied(source, offset):
            return None
        incoming = build_partial_roll_up(raw).withColumn(_WAS_STORED, F.lit(False))
        with temporary(self.spark, incoming, "series") as updates:
            if self.table.exists:
                existing = self.table.lookup(updates).withColumn(
                    _WAS_STORED, F.lit(True)
                )
                partial_roll_ups = updates.unionByName(existing.drop("series_type"))
                series = merge_roll_ups(
                    partial_roll_ups, [F.bool_or(_WAS_STORED).alias(_WAS_STORED)]
                )
            else:
                series = cluster_by_range(updates, CLUSTER_COLUMNS)
            return self.table.upsert(classify(series, self.rules), source, offset)

    def refresh(self, lines: DataFrame) -> DataFrame:
        """Ingest the landed files that have not been processed yet.

        A file is identified by its name and landing time. A new manifest of all known files
        is written first, but takes effect only once the batch is committed.

        Returns:
            All series, each with ``refresh_action``: unchanged, inserted or updated.
        """
        manifest = lines.select(*_DELIVERY_KEY, F.lit(True).alias("is_new"))
        reader = self.spark.read.schema(manifest.schema)
        manifest_id = uuid.uuid4().hex
        if last_manifest_id := self.table.progress.get(_DELIVERIES):
            processed_files = reader.parquet(
                self._delivery_list(last_manifest_id)
            ).withColumn("is_new", F.lit(False))
            manifest = manifest.union(processed_files)
        manifest = manifest.groupBy(*_DELIVERY_KEY).agg(
            F.bool_and("is_new").alias("is_new")
        )
        manifest.write.parquet(self._delivery_list(manifest_id))
        new_files = reader.parquet(self._delivery_list(manifest_id)).filter("is_new")

        batch_id = None
        if new_files.isEmpty():
            log.info("%s: no new files", self.table.name)
        else:
            observation = Observation()
            validated_lines = intake.validate_lines(
                filter_by_keys(lines, new_files, _DELIVERY_KEY)
            )
            observed_lines = validated_lines.observe(
                observation, *intake.build_line_count_aggs()
            )
            batch_id = self.add_instances(
                intake.to_raw_rows(observed_lines, F.col("landed_at")),
                _DELIVERIES,
                manifest_id,
            )
            log_line_counts(self.table.name, observation.get)

        upsert_action = F.when(F.col(_WAS_STORED), "updated").otherwise("inserted")
        refresh_action = F.when(
            F.col(BATCH_COLUMN) == F.lit(batch_id), upsert_action
        ).otherwise("unchanged")
        return (
            self.table.read()
            .withColumn("refresh_action", refresh_action)
            .drop(*self.table.hidden)
        )

    def reclassify(self) -> DataFrame:
        """Apply updated rules, rewriting only the series whose type changes.

        Returns:
            All series as stored after the update, each with ``previous_type`` and ``is_changed``.
        """
        stale = self.table.read().filter(
            F.col("series_type") != self.rules.series_type()
        )
        self.table.upsert(classify(stale.drop(BATCH_COLUMN), self.rules), "rules")
        previous_types = stale.select(
            *SERIES_KEY, F.col("series_type").alias("previous_type")
        )
        change_cols = {
            "is_changed": F.isnotnull("previous_type"),
            "previous_type": F.coalesce("previous_type", "series_type"),
        }
        return join_null_safe(
            self.spark.table(self.table.name), previous_types, SERIES_KEY, "left"
        ).withColumns(change_cols)

    def compact(self) -> None:
        """Rewrite the table as a single batch, clustered for fast reads by modality and study."""
        self.table.compact(CLUSTER_COLUMNS)

    def _delivery_list(self, name: str) -> str:
        return f"{self.table.folder}/{_DELIVERIES}/{name}"
