"""Merge-on-read upserts on plain Parquet: a base batch, delta batches, and a view that merges them by key.

An upsert writes only the changed rows to a new folder, then commits them with
a small marker file. Data files are immutable, so a job can safely fail at any
point: a batch without a commit marker is not part of the table. The latest
marker holds the full table state. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radlake.frames import filter_by_keys, join_null_safe, filter_by_bloom
from radlake.functions.sql import identifier, is_in, literal, quote_qualified_name
from radlake.sources import files
from radlake.sources.tables import (
    cluster_by_range,
    get_current_version,
    get_table_folder,
)

BATCH_COLUMN = "_batch"

# Delta batches are compacted into one once this many have accumulated on top of the base.
MAX_OPEN_BATCHES = 32


class UpsertTable:
    """A table with one current row per key, exposed to readers as the view ``name``.

    The backing table ``<name>_batches`` has one partition per batch. Opening the table
    restores both from the latest commit marker if they are missing from the catalog.

    Args:
        spark: The Spark session.
        name: The view name; its schema is created if missing.
        keys: The key columns, compared with null-safe equality.
        hidden: Internal columns to exclude from the view.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        keys: Sequence[str],
        hidden: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.name = name
        self.keys = list(keys)
        self.hidden = [BATCH_COLUMN, *hidden]
        self.folder = get_table_folder(spark, name)
        self._batch_table = quote_qualified_name(f"{name}_batches")
        self._batches = f"{self.folder}/batches"
        self._markers = f"{self.folder}/commits"
        if get_current_version(spark, name):
            raise ValueError(
                f"{name} is replaced in full by another job and takes no upserts"
            )
        marker = _find_last_file(spark, self._markers)
        state = (
            json.loads(files.read_text(spark, marker))
            if marker
            else {"live": [], "progress": {}}
        )
        self._live: dict[int, str] = dict(state["live"])
        self.progress: dict[str, int | str] = state["progress"]
        if self.exists:
            self._publish()

    @property
    def exists(self) -> bool:
        """Whether any batch has been committed."""
        return bool(self._live)

    def has_applied(self, source: str, position: int | str = 0) -> bool:
        """Return whether ``position`` is the last committed offset for ``source``."""
        return self.progress.get(source) == position

    def read(self) -> DataFrame:
        """Return the current snapshot, including the hidden columns and each row's ``BATCH_COLUMN``."""
        return self.spark.sql(self._current_sql(self._live_batches()))

    def read_as(
        self,
        transform: Callable[[DataFrame], DataFrame],
        notes: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current rows with the columns added by ``transform``.

        The transform runs before batches are merged, so wide columns that only it needs are never shuffled.
        ``notes`` optionally supplies extra columns for some keys, one row per key, added in the same join.
        """
        batches = self._live_batches()
        live_df = self.spark.table(self._batch_table).filter(
            is_in(BATCH_COLUMN, batches)
        )
        df = transform(live_df)
        delta_df = live_df.filter(is_in(BATCH_COLUMN, batches[1:])).select(
            *self.keys, BATCH_COLUMN
        )
        if notes is None:
            delta_df = delta_df.groupBy(*self.keys).agg(
                F.max(BATCH_COLUMN).alias(BATCH_COLUMN)
            )
            current_df = df.alias("stored").join(
                delta_df.alias("later"), F.expr(self._is_replaced), "left_anti"
            )
        else:
            note_aggs = (
                F.max(identifier(name)).alias(name)
                for name in notes.columns
                if name not in self.keys
            )
            combined_df = delta_df.unionByName(notes, allowMissingColumns=True)
            per_key_df = combined_df.groupBy(*self.keys).agg(
                F.max(BATCH_COLUMN).alias("_last"), *note_aggs
            )
            current_df = (
                join_null_safe(df, per_key_df, self.keys, "left")
                .filter(f"_last IS NULL OR _last = {BATCH_COLUMN}")
                .drop("_last")
            )
        return current_df.drop(*self.hidden)

    def lookup(
        self,
        keys_df: DataFrame,
        columns: Sequence[str] | None = None,
        *,
        exact: bool = True,
    ) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, without merging or shuffling the rest.

        Pass ``columns`` to read only those columns and the keys. Callers that join the result to ``keys_df`` can
        set ``exact=False`` to save a scan and a join, at the cost of a few Bloom filter false positives.
        """
        live_df = self.spark.table(self._batch_table).filter(
            is_in(BATCH_COLUMN, self._live_batches())
        )
        if columns is not None:
            live_df = live_df.select(*self.keys, *columns, BATCH_COLUMN)
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(BATCH_COLUMN))
        )
        versions_df = (
            filter_by_keys(live_df, keys_df, self.keys)
            if exact
            else filter_by_bloom(live_df, keys_df, self.keys)
        )
        return (
            versions_df.withColumn("_place", row_number)
            .filter("_place = 1")
            .drop("_place", BATCH_COLUMN)
        )

    def upsert(
        self, rows: DataFrame, source: str = "rows", position: int | str = 0
    ) -> int:
        """Upsert ``rows``, which must have unique keys, and return the new batch ID.

        For idempotent writes, identify the input with ``source`` and its offset with
        ``position``, and check ``has_applied`` first. Both are committed with the rows.
        """
        if self.exists:
            table_dtypes = self.spark.table(self._batch_table).drop(BATCH_COLUMN).dtypes
            if schema_diff := set(rows.dtypes) ^ set(table_dtypes):
                raise ValueError(
                    f"The rows differ from {self.name} in the columns {sorted(schema_diff)}"
                )
            if len(delta_batches := self._live_batches()[1:]) >= MAX_OPEN_BATCHES:
                self._fold(delta_batches)
        return self._commit(rows, {**self.progress, source: position})

    def compact(self, cluster_by: Sequence[str] = ()) -> None:
        """Rewrite the current rows as a new base batch, so reads no longer need a join."""
        self._fold(self._live_batches(), cluster_by)

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted batch folders, which can be deleted once no reader needs them."""
        names = files.list_folder(self.spark, self._batches)
        return [
            f"{self._batches}/{name}"
            for name in names
            if name not in self._live.values()
        ]

    def _live_batches(self) -> list[int]:
        if not self.exists:
            raise ValueError(f"Nothing has been written to {self.name} yet")
        return sorted(self._live)

    def _fold(self, batches: Sequence[int], cluster_by: Sequence[str] = ()) -> None:
        df = self.spark.sql(self._current_sql(batches)).drop(BATCH_COLUMN)
        self._commit(
            cluster_by_range(df, cluster_by) if cluster_by else df,
            self.progress,
            replaced=batches,
        )

    def _commit(
        self,
        rows: DataFrame,
        progress: dict[str, int | str],
        replaced: Sequence[int] = (),
    ) -> int:
        batch_id = max(self._live, default=-1) + 1
        folder = uuid.uuid4().hex[:12]
        rows.write.parquet(f"{self._batches}/{folder}")
        live_batches = [
            *(entry for entry in self._live.items() if entry[0] not in replaced),
            (batch_id, folder),
        ]
        # Store at most 1,000 markers per folder, so finding the latest takes three small listings.
        marker = f"{self._markers}/{batch_id // 1_000_000:04d}/{batch_id // 1000 % 1000:03d}/{batch_id % 1000:03d}"
        files.create_marker(
            self.spark, marker, json.dumps({"live": live_batches, "progress": progress})
        )
        self._live, self.progress = dict(live_batches), progress
        self._publish()
        return batch_id

    def _publish(self) -> None:
        paths = {
            batch_id: f"{self._batches}/{folder}"
            for batch_id, folder in self._live.items()
        }
        if not self.spark.catalog.tableExists(self._batch_table):
            schema_ddl = self.spark.read.parquet(paths[max(paths)]).schema.toDDL()
            self.spark.sql(
                f"CREATE TABLE {self._batch_table} ({schema_ddl}, {BATCH_COLUMN} int) USING parquet"
                f" PARTITIONED BY ({BATCH_COLUMN}) LOCATION {literal(self._batches)}"
            )
        partitions = (
            f"PARTITION ({BATCH_COLUMN} = {batch_id}) LOCATION {literal(path)}"
            for batch_id, path in paths.items()
        )
        self.spark.sql(
            f"ALTER TABLE {self._batch_table} ADD IF NOT EXISTS {' '.join(partitions)}"
        )
        hidden = ", ".join(map(identifier, self.hidden))
        query = self._current_sql(self._live_batches())
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {quote_qualified_name(self.name)} AS SELECT * EXCEPT ({hidden}) FROM ({query})"
        )

    def _current_sql(self, batches: Sequence[int]) -> str:
        """Build SQL that selects the latest row per key by anti-joining against only the later batches' keys."""
        scan_sql = (
            f"SELECT * FROM {self._batch_table} WHERE {is_in(BATCH_COLUMN, batches)}"
        )
        if len(batches) == 1:
            return scan_sql
        keys = [identifier(key) for key in self.keys]
        return f"""
            SELECT * FROM ({scan_sql}) AS stored
            LEFT ANTI JOIN (
                SELECT {", ".join(keys)}, max({BATCH_COLUMN}) AS {BATCH_COLUMN}
                FROM {self._batch_table} WHERE {is_in(BATCH_COLUMN, batches[1:])} GROUP BY ALL
            ) AS later ON {self._is_replaced}
        """

    @property
    def _is_replaced(self) -> str:
        key_condition = " AND ".join(
            f"stored.{key} <=> later.{key}" for key in map(identifier, self.keys)
        )
        return f"{key_condition} AND stored.{BATCH_COLUMN} < later.{BATCH_COLUMN}"


def _find_last_file(spark: SparkSession, path: str) -> str | None:
    """Recursively find the lexicographically last file under ``path``, ignoring hidden entries."""
    if files.is_file(spark, path):
        return path
    names = (
        name
        for name in reversed(files.list_folder(spark, path))
        if not name.startswith(".")
    )
    return next(
        filter(None, (_find_last_file(spark, f"{path}/{name}") for name in names)), None
    )
