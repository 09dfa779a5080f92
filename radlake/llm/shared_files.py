"""Binary file I/O for tasks, on storage shared by all executors."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence
from urllib.parse import quote, urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from radlake.sources import files


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` and return its fully qualified URI. It must be new or empty: nothing is overwritten."""
    if files.list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.create_folder(spark, folder)
    return files.qualify_path(spark, folder)


def write(uri: str, chunks: Iterable[bytes | memoryview]) -> None:
    """Write to a hidden temporary file and rename it, so a failed task leaves no partial file at ``uri``.

    Task retries are idempotent: they write the same bytes to the same path.
    """
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(folder := path.rpartition("/")[0])
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
    filesystem.move(temp_path, path)


def read(uri: str) -> pa.Buffer:
    """Read a file needed only by this task: memory-map it on mounted storage, otherwise download it."""
    if _is_mounted(uri):
        return memory_map(uri)
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_file(path) as file:
        return file.read_buffer()


def distribute_if_small(
    spark: SparkSession, folders: Sequence[str], max_bytes: int
) -> bool:
    """Distribute fully written folders for ``memory_map`` if they total at most ``max_bytes``; return whether they do.

    Mounted storage is mapped in place. Otherwise Spark copies the folders to each executor,
    which requires their base names to be unique.
    """
    locations = (files.get_fs_and_path(spark, folder) for folder in folders)
    if (
        sum(
            filesystem.getContentSummary(path).getLength()
            for filesystem, path in locations
        )
        > max_bytes
    ):
        return False
    for folder in folders:
        if not _is_mounted(folder):
            spark.sparkContext.addFile(folder, recursive=True)
    return True


def memory_map(uri: str) -> pa.Buffer:
    """Memory-map a file so that workers on the same machine share its pages."""
    path = (
        _resolve_filesystem(uri)[1]
        if _is_mounted(uri)
        else SparkFiles.get("/".join(uri.split("/")[-2:]))
    )
    with pa.memory_map(path) as mapped:
        return mapped.read_buffer()


def _is_mounted(uri: str) -> bool:
    return urlparse(uri).scheme == "file"


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if _is_mounted(uri):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))
