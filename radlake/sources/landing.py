"""Readers for landed files: instances as JSON Lines, and the published attribute list."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radlake.sources import files

LANDED_SUFFIX = ".jsonl"

_LISTING_OPTIONS = {
    "pathGlobFilter": f"*{LANDED_SUFFIX}",
    "recursiveFileLookup": "true",
}

# Maps each attribute column to its key aliases in published attribute lists.
_ATTRIBUTE_KEYS = {
    "tag_text": ("tag", "tag_id_pretty"),
    "attribute_name": ("name", "tag_name"),
    "keyword": ("tag_keyword",),
    "value_representation": ("valueRepresentation", "vr"),
    "value_multiplicity": ("valueMultiplicity", "vm"),
    "retired": ("is_retired",),
}


def _as_lines(text_df: DataFrame) -> DataFrame:
    # Spark percent-encodes file names but leaves "+" literal, so escape it before decoding.
    return text_df.selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS source_file",
        "_metadata.file_modification_time AS landed_at",
        "value AS line_text",
    )


def _list_landed_paths(spark: SparkSession, folder: str) -> Iterator[list[str]]:
    """Recursively yield the relative path components of each ``*.jsonl`` file under ``folder``."""
    for name in files.list_folder(spark, folder):
        if name.endswith(LANDED_SUFFIX):
            yield [name]
        elif not files.is_file(spark, f"{folder}/{name}"):
            yield from (
                [name, *parts]
                for parts in _list_landed_paths(spark, f"{folder}/{name}")
            )


def reject_unreadable_files(spark: SparkSession, folder: str) -> None:
    """Raise a ``ValueError`` listing any landed files that Spark would skip or fail to open.

    Spark skips files and folders whose names start with ``.`` or ``_``, unless the latter name a
    partition, and it cannot open a local file whose name contains a colon.
    """
    is_local = files.qualify_path(spark, folder).startswith("file:")

    def is_unreadable(parts: list[str]) -> bool:
        is_hidden = any(
            part[0] == "." or (part[0] == "_" and "=" not in part) for part in parts
        )
        return is_hidden or (is_local and ":" in parts[-1])

    if unreadable_paths := [
        "/".join(parts)
        for parts in _list_landed_paths(spark, folder)
        if is_unreadable(parts)
    ]:
        raise ValueError(
            f"Spark cannot read these files in {folder}; rename them: {unreadable_paths}"
        )


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the lines of all ``*.jsonl`` files in ``folder``, after ``reject_unreadable_files``.

    Columns are ``source_file``, ``landed_at`` and ``line_text``.
    """
    reject_unreadable_files(spark, folder)
    return _as_lines(spark.read.options(**_LISTING_OPTIONS).text(folder))


def stream_landing(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream landed files as they arrive, with the same schema as ``read_landing``."""
    reject_unreadable_files(spark, folder)
    reader = spark.readStream.options(**_LISTING_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _as_lines(reader.text(folder))


def read_attribute_list(spark: SparkSession, path: str) -> DataFrame:
    """Read tag attributes from a JSON array file, mapping known key aliases to canonical columns."""
    keys_by_column = {
        column: (column, *aliases) for column, aliases in _ATTRIBUTE_KEYS.items()
    }
    schema = ", ".join(
        f"{key} string" for keys in keys_by_column.values() for key in keys
    )
    attributes_df = spark.read.json(
        path, schema=schema, multiLine=True, mode="FAILFAST"
    )
    attributes_df = attributes_df.replace("true", "Y", subset="is_retired")
    return attributes_df.select(
        *(F.coalesce(*keys).alias(column) for column, keys in keys_by_column.items())
    )
