"""Hadoop FileSystem helpers that work on any storage Spark can access."""

from __future__ import annotations

import contextlib
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way everywhere."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate in the JVM to avoid a Py4J call per entry. The separator is safe as names contain no slashes.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString(
        separator := "\n///\n"
    )
    return sorted(path.rpartition("/")[2] for path in listing.split(separator) if path)


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a new marker file by renaming a hidden temp file, so readers never see a partial write."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    _, temp_path = get_fs_and_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    )
    with contextlib.closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Another job has written {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with contextlib.closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
