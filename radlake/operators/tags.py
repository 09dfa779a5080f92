"""Series-level profiling of the tags in the raw layer and their values.

Unless a function says otherwise, keys are upper-cased, a series is identified by
a pair of trimmed payload ids, and its value for a tag is the first non-null first
element as untrimmed text. Scout series are included.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radlake.fields import (
    INSTANCE_UID_COL,
    PAYLOAD_COL,
    SERIES_UID_COL,
    SERIES_KEY,
    SERIES_KEY_FIELDS,
    STUDY_UID_COL,
    get_fields,
)
from radlake.frames import all_of, evaluate_once, join_null_safe, key_filter_sql
from radlake.functions.numbers import percent
from radlake.functions.payload import DECODED_TAGS_COL, Field, Payload, non_empty_tags
from radlake.functions.sql import identifier, is_in, literal, quote_qualified_name
from radlake.functions.values import READERS
from radlake.operators.dictionary import PREFERRED_ENTRY, get_tag_id, with_keywords
from radlake.operators.extract import explode_tags, with_all_tags, with_fields
from radlake.operators.privacy import IDENTIFIER_TAGS, reject_direct_identifiers
from radlake.operators.series import first_pick, first_non_null, roll_up

# Display name for tags that are missing from the dictionary.
UNKNOWN_TAG_NAME = "(unknown — possibly private/vendor tag)"

# Coded and numeric value representations (VRs), whose values are safe to list.
CODED_AND_NUMERIC_VRS = ("CS", "DS", "IS", "US", "FD", "FL")

# Maximum partitions per series: few enough for its ids to compress well, while still splitting up a large series.
_TAG_BUCKETS = 8

# Raw rows per tag sort task, so that the partition count scales with the table size.
_ROWS_PER_TASK = 250_000

# The most partitions a scan can write without buffering its output in memory. Leaves room for a view's table to grow.
_MIN_TASKS = 200


def estimate_sort_partitions(raw: DataFrame) -> int | None:
    """Count the rows and return the number of partitions for sorting their tags, or None if one is enough.

    By default Spark is capped at the session's shuffle partitions and coalesces them by compressed
    size, which is only a fraction of the memory needed to sort the tags.
    """
    required = math.ceil(raw.count() / _ROWS_PER_TASK)
    configured = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(required, configured, _MIN_TASKS) if required > 1 else None


def _build_series_values_sql(
    raw: str,
    payload: Payload,
    num_partitions: int | None,
    vrs: Sequence[str] | None = None,
) -> str:
    """Build a query returning a ``pick`` struct (instance id, value, VR) per series and populated tag.

    Among a series' instances with the same populated keys, only the smallest id can supply a value. The
    first scan finds those ids, usually one per series. The second selects their rows with a Bloom filter;
    false positives do not affect the minimum. Payloads are never sorted or shuffled, and tags are aggregated
    only after their shuffle, so no task holds the decompressed contents of a highly compressed file.
    That shuffle uses ``num_partitions`` partitions; None lets Spark choose.
    """
    word, bits = key_filter_sql([INSTANCE_UID_COL])
    partition_arg = "" if num_partitions is None else f"{num_partitions:d}, "
    return f"""
        WITH instances AS (
            SELECT summary.{STUDY_UID_COL} AS study_uid, summary.{SERIES_UID_COL} AS series_uid, {INSTANCE_UID_COL},
                   xxhash64(summary.keys) AS filled_keys
            FROM {raw}
            LATERAL VIEW explode(array({payload.fields_and_keys(SERIES_KEY_FIELDS, vrs)})) AS summary
        ), ranked AS (
            SELECT {INSTANCE_UID_COL}, row_number() OVER (
                PARTITION BY filled_keys, series_uid, study_uid ORDER BY {INSTANCE_UID_COL}
            ) AS place
            FROM instances
        ), words AS (
            SELECT {word} AS _word, bit_or({bits}) AS _bits FROM ranked WHERE place = 1 GROUP BY ALL
        ), givers AS (
            SELECT /*+ BROADCAST(words) */ {INSTANCE_UID_COL}, {identifier(payload.name)}
            FROM {raw} LEFT SEMI JOIN words ON {word} = _word AND (_bits & {bits}) = {bits}
        ), decoded AS (
            SELECT {INSTANCE_UID_COL}, {DECODED_TAGS_COL}, {", ".join(f"{payload.read(f)} AS {f.name}" for f in SERIES_KEY_FIELDS)}
            FROM givers LATERAL VIEW explode(array({payload.all_tags()})) AS {DECODED_TAGS_COL}
        ), offers AS (
            SELECT {STUDY_UID_COL} AS study_uid, {SERIES_UID_COL} AS series_uid, upper(key) AS tag_id,
                   {INSTANCE_UID_COL}, get(tag.Value, 0) AS value, tag.vr
            FROM decoded LATERAL VIEW explode({non_empty_tags(vrs)}) AS key, tag
        ), dealt AS (
            SELECT /*+ REPARTITION({partition_arg}series_uid, study_uid, lane) */ *, pmod(hash(tag_id), {_TAG_BUCKETS}) AS lane
            FROM offers
        )
        SELECT study_uid, series_uid, tag_id, min(struct({INSTANCE_UID_COL}, value, vr)) AS pick
        FROM dealt GROUP BY tag_id, series_uid, study_uid, lane
    """


def build_long_view_sql(
    raw_table: str,
    payload: Payload,
    lookup_table: str,
    num_partitions: int | None = None,
) -> str:
    """Build the long-format view query: one row per series and tag, with keyword, name and value.

    Returns SQL text so that it can be stored as a view. Direct identifiers keep their row, but their
    value is set to null. ``num_partitions`` comes from ``estimate_sort_partitions`` on the raw table.
    """
    return f"""
        WITH picks AS (
            {_build_series_values_sql(quote_qualified_name(raw_table), payload, num_partitions)}
        ), entries AS (
            SELECT tag_id, {PREFERRED_ENTRY} AS entry FROM {quote_qualified_name(lookup_table)} GROUP BY ALL
        )
        SELECT study_uid, series_uid, tag_id,
               coalesce(entry.tag_keyword, tag_id) AS tag_keyword,
               coalesce(entry.tag_name, {literal(UNKNOWN_TAG_NAME)}) AS tag_name,
               pick.vr,
               IF({is_in("tag_id", IDENTIFIER_TAGS)}, NULL, pick.value) AS value
        FROM picks LEFT JOIN entries USING (tag_id)
    """


def _extract_populated_keys(raw: DataFrame, fields: Sequence[Field] = ()) -> DataFrame:
    """Extract each row's instance id, series ids, ``fields`` and an array of its populated ``keys``."""
    summary_sql = Payload.of(raw, PAYLOAD_COL).fields_and_keys(
        [*SERIES_KEY_FIELDS, *fields]
    )
    return raw.selectExpr(INSTANCE_UID_COL, f"inline(array({summary_sql}))")


def build_tag_inventory(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """List every populated tag with the percentage of all series that have a value for it."""
    # Each series is also counted under a null key, which yields the total from the same shuffle.
    counts = (
        _extract_populated_keys(raw)
        .select(*SERIES_KEY, "keys")
        .distinct()
        .select(*SERIES_KEY, F.explode_outer("keys").alias("key"))
        .groupBy(*SERIES_KEY)
        .agg(F.collect_set(F.upper("key")).alias("tags"))
        .selectExpr("explode(array_append(tags, NULL)) AS key")
        .groupBy("key")
        .agg(F.count("*").alias("series_with_value"))
    )
    total_series = counts.agg(F.max("series_with_value")).scalar()
    coverage = (100.0 * F.col("series_with_value") / total_series).alias("coverage_pct")
    tags = evaluate_once(counts, "tag_id", "key").dropna(subset="tag_id")
    return with_keywords(tags, lookup).select(
        "tag_id", "tag_keyword", "series_with_value", coverage
    )


def find_modality_specific_tags(
    raw: DataFrame, lookup: DataFrame, modality: str, excluded_modality: str
) -> DataFrame:
    """Return the tag keywords that occur in ``modality`` series but in no ``excluded_modality`` series."""
    tags = (
        _extract_populated_keys(raw, get_fields("modality"))
        .groupBy(*SERIES_KEY, F.xxhash64("keys"))
        .agg(
            F.any_value("keys").alias("keys"),
            F.expr(first_pick("modality")).alias("pick"),
        )
        .select(*SERIES_KEY, "pick", F.explode_outer("keys").alias("key"))
        .groupBy(*SERIES_KEY)
        .agg(
            F.collect_set(F.upper("key")).alias("tags"),
            F.min("pick")["value"].alias("modality"),
        )
        .filter(F.col("modality").isin(modality, excluded_modality))
        .select(
            F.struct(*SERIES_KEY).alias("series"),
            "modality",
            F.explode("tags").alias("tag_id"),
        )
    )
    return (
        with_keywords(tags, lookup)
        .groupBy("tag_keyword")
        .agg(
            F.count_distinct("series").alias("series_count"),
            F.bool_or(F.col("modality") == excluded_modality).alias("shared"),
        )
        .filter("NOT shared")
        .drop("shared")
    )


def top_values(
    raw: DataFrame, limit: int = 20, vrs: Sequence[str] = CODED_AND_NUMERIC_VRS
) -> DataFrame:
    """Return the most frequent values and the distinct value count for each tag of the given VRs."""
    series_values_sql = _build_series_values_sql(
        "raw", Payload.of(raw, PAYLOAD_COL), estimate_sort_partitions(raw), vrs
    )
    query = series_values_sql.replace("{", "{{").replace("}", "}}")
    counts = (
        raw.sparkSession.sql(
            f"WITH raw AS (SELECT * FROM {{rows}}) SELECT * FROM ({query})", rows=raw
        )
        .groupBy("tag_id", F.col("pick.value").alias("raw_value"))
        .agg(F.count("*").alias("series_count"))
    )
    # Spark also applies the rank limit before the shuffle, so no task receives all values of a tag.
    rank_window = Window.partitionBy("tag_id").orderBy(
        F.desc("series_count"), "raw_value"
    )
    ranked = counts.withColumn("value_rank", F.row_number().over(rank_window))
    # Reading the same columns as the ranking lets Spark reuse the shuffle of the counts, so the tags are sorted once.
    distinct_counts = counts.groupBy("tag_id").agg(
        F.count_if(F.col("series_count") > 0).alias("distinct_values")
    )
    return join_null_safe(
        ranked.filter(F.col("value_rank") <= limit), distinct_counts, ["tag_id"]
    ).select("tag_id", "value_rank", "raw_value", "series_count", "distinct_values")


def count_values_by_modality(
    raw: DataFrame, lookup: DataFrame, keyword: str
) -> DataFrame:
    """Count series by modality and raw value of the tag identified by ``keyword``."""
    tag_id = get_tag_id(lookup, keyword)
    reject_direct_identifiers(tag_id)
    fields = [*SERIES_KEY_FIELDS, *get_fields("modality")]
    if tag_id and len(tag_id) == 8 and tag_id.isdecimal():
        # An all-digit id has no case variants, so it can be read without decoding the other tags.
        instances = with_fields(raw, [*fields, Field("raw_value", tag_id, "raw")])
    else:
        matching_tags_sql = f"map_filter({DECODED_TAGS_COL}, (key, tag) -> upper(key) = {literal(tag_id)})"
        value_sql = f"array_min(transform(map_values({matching_tags_sql}), tag -> get(tag.Value, 0)))"
        instances = with_all_tags(raw, fields).withColumn(
            "raw_value", F.expr(value_sql)
        )
    return (
        instances.groupBy(*SERIES_KEY)
        .agg(first_non_null("modality"), first_non_null("raw_value"))
        .filter("raw_value IS NOT NULL")
        .groupBy("modality", "raw_value")
        .agg(F.count("*").alias("occurrences"))
    )


def cross_tabulate(
    raw: DataFrame, fields: Sequence[Field], tag_filters: Mapping[str, str], limit: int
) -> DataFrame:
    """Return the most frequent combinations of tag values, using one roll-up instead of a join per tag.

    Args:
        raw: The raw table.
        fields: The tags to combine. A series must have all of them. Its raw text is
            selected first and then parsed as the field's type.
        tag_filters: Mapping of tag id to the exact text that a series must have for it.
        limit: Maximum number of combinations to return.
    """
    raw_fields = [field.but(kind="raw") for field in fields]
    field_filters = {
        Field(f"_tag_{tag_id}", tag_id, "raw"): text
        for tag_id, text in tag_filters.items()
    }
    reject_direct_identifiers(*fields, *field_filters)
    field_names = [field.name for field in fields]
    return (
        roll_up(raw, [*raw_fields, *field_filters])
        .filter(
            all_of(F.col(field.name) == text for field, text in field_filters.items())
        )
        .dropna(subset=field_names)
        .groupBy(
            *(F.expr(READERS[f.kind](identifier(f.name))).alias(f.name) for f in fields)
        )
        .agg(F.count("*").alias("series_count"))
        .orderBy(F.desc("series_count"), *map(F.asc_nulls_last, field_names))
        .limit(limit)
    )


def compute_tag_coverage(raw: DataFrame, tag_id: str) -> DataFrame:
    """Count, per modality, the rows that contain a tag key (case-sensitive) and those with a value for it.

    Series are counted by the id columns.
    """
    has_key = Payload.of(raw, PAYLOAD_COL).has_key(tag_id)
    series_with_value = F.when(F.isnotnull("value"), F.struct(*SERIES_KEY))
    return (
        with_fields(raw, [*get_fields("modality"), Field("value", tag_id, "raw")])
        .withColumn("has_key", F.expr(has_key))
        .groupBy("modality")
        .agg(
            F.count("*").alias("instance_count"),
            F.count_if("has_key").alias("rows_with_tag"),
            F.count("value").alias("rows_with_value"),
            F.count_distinct(series_with_value).alias("series_with_value"),
        )
        .withColumn("coverage_pct", percent("rows_with_tag", "instance_count"))
    )


def count_bulk_references(raw: DataFrame) -> DataFrame:
    """Count rows and instances that reference bulk data, per modality and tag. The bulk data is never read."""
    return (
        explode_tags(raw, get_fields("modality"))
        .filter("is_bulk")
        .groupBy("modality", "tag_id")
        .agg(
            F.count("*").alias("reference_count"),
            F.count_distinct(INSTANCE_UID_COL).alias("instance_count"),
        )
    )
