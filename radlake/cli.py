"""Command-line interface with one subcommand per job and one for running predefined queries."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from radlake.fields import INSTANCE_UID_COL, PAYLOAD_COL
from radlake.functions.payload import Field
from radlake.operators.intake import PAYLOAD_FORMATS
from radlake.plans import defaults, exports, raw_layer, tag_view
from radlake.plans.lakehouse import LakehouseConfig, run_lakehouse
from radlake.plans.live_series import LiveSeriesTable
from radlake.plans.series_table import build_series_table, build_study_table
from radlake.queries.index import discover_queries
from radlake.session import create_session
from radlake.sources.landing import read_landing
from radlake.sources.tables import clean_up, replace_table
from radlake.sources.upserts import UpsertTable
from radlake.streaming.alerts import start_dose_alerts
from radlake.streaming.ingest import await_ingest, start_raw_ingest
from radlake.streaming.monitor import start_ingest_monitor
from radlake.streaming.runner import StreamSettings
from radlake.streaming.series import start_series_upsert

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], DataFrame | None]


def _parse_field(text: str) -> Field:
    try:
        name, path, kind = text.split(":")
        return Field(name, path, kind)
    except ValueError as exc:
        raise argparse.ArgumentTypeError(f"expected NAME:TAG:TYPE ({exc})") from exc


_OPTIONS = {
    "landing": {"required": True, "help": "folder of *.jsonl files"},
    "raw": {
        "default": defaults.RAW_TABLE,
        "help": "raw table, by name or Parquet path",
    },
    "series": {
        "default": defaults.SERIES_TABLE,
        "help": "extended series table, by name or path",
    },
    "payload-column": {
        "default": PAYLOAD_COL,
        "help": "the raw table's payload column",
    },
    "payload-format": {
        "default": "string",
        "choices": PAYLOAD_FORMATS,
        "help": "how to store it",
    },
    "rules": {
        "default": defaults.RULES_TABLE,
        "help": "classification rules, by name or path",
    },
    "attributes": {
        "required": True,
        "help": "attribute list: a .json file, table or path",
    },
    "keywords": {
        "default": defaults.KEYWORD_TABLE,
        "help": "keyword lookup table to write",
    },
    "quarantine": {"required": True, "help": "table for the rows that are set aside"},
    "schema": {"default": "imaging", "help": "schema for all outputs"},
    "location": {"help": "where to create the schema"},
    "run-id": {"help": "give the same id again to resume a stopped run"},
    "add": {
        "type": _parse_field,
        "action": "append",
        "default": [],
        "metavar": "NAME:TAG:TYPE",
    },
    "extended": {
        "action": "store_true",
        "help": "add dose, contrast, time and site columns",
    },
    "seed": {"help": "raw table to start from, the first time"},
    "reclassify": {
        "action": "store_true",
        "help": "first apply changed rules to all series",
    },
    "compact": {
        "action": "store_true",
        "help": "rewrite the table as one batch afterwards",
    },
    "columns": {"nargs": "+", "required": True, "help": "payload fields to export"},
    "allow-free-text": {
        "action": "store_true",
        "help": "release protocol names and notes",
    },
    "checkpoint": {"required": True, "help": "shared folder for the stream's progress"},
    "interval": {"help": "such as '1 minute'; by default stop when caught up"},
    "files-per-batch": {"type": int, "help": "the most files to take at once"},
    "data": {"required": True, "help": "folder of <table>.parquet"},
}


def _run_all(spark: SparkSession, args: Arguments) -> None:
    """Build raw table, series table, keyword lookup and tag view from landed files."""
    config = LakehouseConfig(
        args.landing,
        args.rules,
        args.attributes,
        args.schema,
        args.location,
        args.payload_format,
    )
    run_lakehouse(spark, config, args.run_id)


def _load(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the raw table with the landed files."""
    raw_layer.load_raw_table(spark, args.landing, args.target, args.payload_format)


def _audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reconcile line counts for landed files and store the dropped lines."""
    return raw_layer.audit_landing(read_landing(spark, args.landing), args.target)


def _verify(spark: SparkSession, args: Arguments) -> DataFrame:
    """Summarise a raw table per modality."""
    return raw_layer.verify_raw_table(spark, args.raw, args.payload_column)


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Upsert landed files into a table of current instances."""
    if args.seed:
        raw_layer.seed_merged_table(spark, args.seed, args.target)
    raw_layer.merge_landing(read_landing(spark, args.landing), args.target)
    if args.compact:
        UpsertTable(spark, args.target, [INSTANCE_UID_COL]).compact()


def _migrate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy a raw table, converting string payloads to VARIANT."""
    return raw_layer.migrate_to_variant(
        spark, args.raw, args.target, args.quarantine, args.payload_column
    )


def _build_series(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the classified series table."""
    build_series_table(
        spark,
        args.raw,
        args.payload_column,
        args.rules,
        args.target,
        args.add,
        args.extended,
    )


def _build_studies(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the study table (one row per study)."""
    build_study_table(spark, args.series, args.rules, args.target)


def _reclassify(spark: SparkSession, args: Arguments) -> DataFrame:
    """Apply changed rules to a refreshed or streamed series table."""
    return (
        LiveSeriesTable(spark, args.target, args.rules)
        .reclassify()
        .groupBy("previous_type", "series_type")
        .count()
    )


def _refresh_series(spark: SparkSession, args: Arguments) -> DataFrame:
    """Incrementally refresh the series affected by new files."""
    series_table = LiveSeriesTable(spark, args.target, args.rules)
    if args.seed:
        series_table.seed(args.seed)
    if args.reclassify:
        series_table.reclassify()
    refreshed_df = series_table.refresh(read_landing(spark, args.landing))
    if args.compact:
        series_table.compact()
    return refreshed_df.groupBy("refresh_action").count()


def _publish_tags(spark: SparkSession, args: Arguments) -> None:
    """Write the keyword lookup, then publish and validate the long-format tag view."""
    tag_view.load_keyword_lookup(spark, args.attributes, args.keywords)
    tag_view.publish_tag_view(
        spark, args.raw, args.keywords, args.target, args.payload_column
    )
    tag_view.check_tag_view(spark, args.target)


def _dose_events(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the table of irradiation events."""
    exports.build_dose_events(spark, args.raw, args.target)


def _private_values(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the table of resolved private tags."""
    exports.build_private_values(spark, args.raw, args.target)


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export de-identified series with generalised dates for analysts."""
    exports.export_deidentified(
        spark, args.raw, args.columns, args.target, args.allow_free_text
    )


def _stream_settings(args: Arguments) -> StreamSettings:
    return StreamSettings(args.checkpoint, args.interval, args.files_per_batch)


def _stream_ingest(spark: SparkSession, args: Arguments) -> None:
    """Append files to a raw table as they land."""
    query = start_raw_ingest(
        spark, args.landing, _stream_settings(args), args.target, args.payload_format
    )
    raw_layer.log_line_counts(args.target, await_ingest(spark, query, args.landing))


def _stream_series(spark: SparkSession, args: Arguments) -> None:
    """Stream new rows from a raw table and upsert the affected series."""
    start_series_upsert(
        spark, args.raw, _stream_settings(args), args.rules, args.target
    ).awaitTermination()


def _stream_monitor(spark: SparkSession, args: Arguments) -> None:
    """Track daily ingestion volume and latency."""
    start_ingest_monitor(
        spark, args.raw, _stream_settings(args), args.target
    ).awaitTermination()


def _stream_alerts(spark: SparkSession, args: Arguments) -> None:
    """Record CT series that exceed their dose reference level."""
    start_dose_alerts(
        spark, args.raw, _stream_settings(args), args.target
    ).awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query on a directory of tables."""
    result_df = discover_queries()[args.name](spark, args.data)
    return replace_table(result_df, args.target) if args.target else result_df


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand stores its handler in ``args.job``."""
    parser = argparse.ArgumentParser(prog="radlake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument(
        "--show", type=int, default=20, help="rows of a result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Job, options: str, default_target: str | None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=job.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        if default_target:
            subparser.add_argument(
                "--target", default=default_target, help="table to write"
            )
        return subparser

    upsert_opts = "landing seed compact"
    stream_opts = "checkpoint interval files-per-batch"
    add_command(
        "run-all",
        _run_all,
        "landing rules attributes schema location payload-format run-id",
        None,
    )
    add_command("load", _load, "landing payload-format", defaults.RAW_TABLE)
    add_command("audit", _audit, "landing", defaults.DROPPED_LINES_TABLE)
    add_command("verify", _verify, "raw payload-column", None)
    add_command("merge", _merge, upsert_opts, defaults.MERGED_RAW_TABLE)
    add_command(
        "migrate", _migrate, "raw payload-column quarantine", defaults.VARIANT_RAW_TABLE
    )
    add_command(
        "build-series",
        _build_series,
        "raw payload-column rules add extended",
        defaults.SERIES_TABLE,
    )
    add_command(
        "refresh-series",
        _refresh_series,
        f"{upsert_opts} rules reclassify",
        defaults.LIVE_SERIES_TABLE,
    )
    add_command("reclassify", _reclassify, "rules", defaults.LIVE_SERIES_TABLE)
    add_command("build-studies", _build_studies, "series rules", defaults.STUDY_TABLE)
    add_command(
        "publish-tags",
        _publish_tags,
        "raw payload-column attributes keywords",
        defaults.TAG_VIEW,
    )
    add_command("dose-events", _dose_events, "raw", defaults.DOSE_EVENTS_TABLE)
    add_command("private-values", _private_values, "raw", defaults.PRIVATE_VALUES_TABLE)
    add_command(
        "export", _export, "raw columns allow-free-text", defaults.ANALYST_EXPORT_TABLE
    )
    add_command(
        "stream-ingest",
        _stream_ingest,
        f"landing payload-format {stream_opts}",
        defaults.STREAMED_RAW_TABLE,
    )
    add_command(
        "stream-series",
        _stream_series,
        f"raw rules {stream_opts}",
        defaults.LIVE_SERIES_TABLE,
    )
    add_command(
        "stream-monitor",
        _stream_monitor,
        f"raw {stream_opts}",
        defaults.DAILY_INGEST_TABLE,
    )
    add_command(
        "stream-alerts",
        _stream_alerts,
        f"raw {stream_opts}",
        defaults.DOSE_ALERTS_TABLE,
    )
    query_parser = add_command("query", _query, "data", None)
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument("--target", help="store the whole result in this table")
    return parser


def run(spark: SparkSession, args: Arguments) -> None:
    """Run a parsed command and show the first rows of its result, if any."""
    result_df = args.job(spark, args)
    if result_df is not None:
        result_df.show(args.show, truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session, then clean up its temporary data."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("radlake").setLevel(logging.INFO)
    spark = create_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    try:
        run(spark, args)
    finally:
        clean_up(spark)
