"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import contextlib
import functools
import shutil
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from radlake.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_RUN_FOLDER = f"radlake-{uuid.uuid4().hex}"
_folders_in_use: set[str] = set()


@functools.cache
def _get_local_root() -> str:
    folder = tempfile.mkdtemp(prefix="radlake-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"


def run_folder(spark: SparkSession) -> str:
    """This process's own folder below ``spark.checkpoint.dir``.

    Where that is unset, a local session gets a temporary folder. A cluster gets
    an error, because its executors could not see such a folder.
    """
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        root = _get_local_root()
    return f"{root.rstrip('/')}/{_RUN_FOLDER}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's scratch folder."""
    parent = run_folder(spark)
    _folders_in_use.add(parent)
    return f"{parent}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, truncating their lineage.

    This gives Spark accurate size statistics, so it can choose a broadcast join
    before shuffling the other side.
    """
    return _write_and_read_back(
        rows.sparkSession, rows, new_scratch_path(rows.sparkSession, label)
    )


@contextlib.contextmanager
def temporary(spark: SparkSession, rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` into the session ``spark`` and delete the files when the ``with`` block exits."""
    folder = new_scratch_path(spark, label)
    try:
        yield _write_and_read_back(spark, rows, folder)
    finally:
        _delete_run_folder(spark, folder)


def release(spark: SparkSession) -> None:
    """Delete this process's scratch folders, invalidating any DataFrames that still read from them."""
    while _folders_in_use:
        _delete_run_folder(spark, _folders_in_use.pop())


def _write_and_read_back(
    spark: SparkSession, rows: DataFrame, folder: str
) -> DataFrame:
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def _delete_run_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = files.get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)
