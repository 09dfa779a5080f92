"""Building small payloads and tables. Every name, id and value here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from radlake.fields import FIELDS_BY_NAME, RAW_COLUMNS
from tests.support import data_dir

DOSE_REPORT = {"modality": "SR", "sop_class_uid": "1.2.840.10008.5.1.4.1.1.88.67"}
ENHANCED_CT = {"modality": "CT", "sop_class_uid": "1.2.840.10008.5.1.4.1.1.2.1"}
AXIAL = ["ORIGINAL", "PRIMARY", "AXIAL"]


def tag(*values, vr="LO") -> dict:
    return {"vr": vr, "Value": list(values)}


def sequence(*items) -> dict:
    return tag(*items, vr="SQ")


def payload(sop="i1", series="s1", study="t1", tags=None, **fields) -> str:
    """Build compact DICOM JSON from the three UIDs, known ``fields`` by name, and extra ``tags`` by ID."""
    uids = {
        "study_instance_uid": study,
        "series_instance_uid": series,
        "sop_instance_uid": sop,
    }
    known_tags = {
        FIELDS_BY_NAME[name].path: (
            tag(*value) if isinstance(value, list) else tag(value)
        )
        for name, value in {**uids, **fields}.items()
        if value is not None
    }
    return json.dumps(
        {**known_tags, **(tags or {})}, separators=(",", ":"), ensure_ascii=False
    )


def january_timestamp(day: int) -> dt.datetime:
    return dt.datetime(2025, 1, day, tzinfo=dt.UTC)


def instance(sop="i1", series="s1", study="t1", day=1, text=None, **content) -> dict:
    """Build a raw table row. The payload is ``text`` if given, otherwise it is built from ``content``."""
    text = payload(sop, series, study, **content) if text is None else text
    return dict(zip(RAW_COLUMNS, (study, series, sop, text, january_timestamp(day))))


def line(text: str, file="a.jsonl", day=2) -> dict:
    return {"source_file": file, "landed_at": january_timestamp(day), "line_text": text}


def series_row(series: str, study="t1", **columns) -> dict:
    """Build a series index row, defaulting to a non-scout CT series unless overridden by ``columns``."""
    uids = {"study_instance_uid": study, "series_instance_uid": series}
    return {**uids, "modality": "CT", "image_type": AXIAL, **columns}


def content_item(code, *children, number=None, meaning=None, scheme="DCM") -> dict:
    """Build an item for a dose report's content tree."""
    item = {"0040A043": sequence({"00080100": tag(code), "00080102": tag(scheme)})}
    if number is not None:
        item["0040A300"] = sequence({"0040A30A": tag(number, vr="DS")})
    if meaning is not None:
        item["0040A168"] = sequence({"00080104": tag(meaning)})
    if children:
        item["0040A730"] = sequence(*children)
    return item


def dose_report(sop: str, *items, **kwargs) -> dict:
    return instance(sop, tags={"0040A730": sequence(*items)}, **DOSE_REPORT, **kwargs)


def tube_current(milliamperes) -> dict:
    """Build a multi-frame functional group containing the tube current."""
    return {"00189321": sequence({"00189330": tag(milliamperes, vr="FD")})}


def referencing_instance(sop: str, referenced_sop: str, **kwargs) -> dict:
    return instance(
        sop, tags={"00081140": sequence({"00081155": tag(referenced_sop)})}, **kwargs
    )


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from ``rows`` with the schema of test table ``table_name``. Omitted columns are null."""
    return pa.Table.from_pylist(
        rows, pq.read_schema(f"{data_dir('sf0.001')}/{table_name}.parquet")
    )


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows))


def raw_table(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, "raw_instances", list(rows))


def series_table(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, "archive_series", list(rows))


def create_landing_lines_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, "landing_lines", list(rows))


def write_landing_file(landing_dir: Path, filename: str, *lines: str) -> None:
    """Write a text file to a landing directory."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    (landing_dir / filename).write_text("".join(f"{text}\n" for text in lines), "utf-8")
