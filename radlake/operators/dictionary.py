"""Build and query the DICOM tag dictionary, a keyword and name lookup from the published attribute list."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radlake.frames import broadcast_if_small
from radlake.functions.payload import Field
from radlake.functions.values import KIND_OF_VR

# Aggregate that picks one lookup entry per tag id: the smallest keyword, then name, with null names last.
PREFERRED_ENTRY = "min(struct(tag_keyword, tag_name IS NULL, tag_name))"


def build_keyword_lookup(attributes: DataFrame) -> DataFrame:
    """Build the lookup table, with one row per attribute that has a parenthesized tag and a keyword."""
    return attributes.filter("contains(tag_text, '(') AND keyword != ''").selectExpr(
        "upper(translate(tag_text, '(),', '')) AS tag_id",
        "tag_text AS tag_id_pretty",
        "keyword AS tag_keyword",
        "attribute_name AS tag_name",
        "value_representation AS vr",
        "value_multiplicity AS vm",
        "retired <=> 'Y' AS is_retired",
    )


def deduplicate_lookup(lookup: DataFrame) -> DataFrame:
    """Keep one keyword and name per tag id to prevent join fan-out."""
    entries = lookup.groupBy("tag_id").agg(F.expr(f"{PREFERRED_ENTRY} AS entry"))
    return entries.select("tag_id", "entry.tag_keyword", "entry.tag_name")


def with_keywords(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the ``tag_keyword`` for each ``tag_id``, falling back to the id for unmatched tags."""
    joined = df.join(
        broadcast_if_small(deduplicate_lookup(lookup).drop("tag_name")),
        "tag_id",
        "left",
    )
    return joined.withColumn("tag_keyword", F.coalesce("tag_keyword", "tag_id"))


def filter_by_keywords(lookup: DataFrame, keywords: Iterable[str]) -> DataFrame:
    """Return the tag id, keyword, name and VR of every entry whose keyword is in ``keywords``."""
    matches = lookup.filter(F.col("tag_keyword").isin(list(keywords)))
    return matches.select("tag_id", "tag_keyword", "tag_name", "vr").orderBy(
        "tag_keyword", "tag_id"
    )


def get_tag_id(lookup: DataFrame, keyword: str) -> str | None:
    """Return the smallest tag id whose dictionary entry has ``keyword``, or None if there is no match."""
    entries = deduplicate_lookup(lookup).filter(F.col("tag_keyword") == keyword)
    return entries.agg(F.min("tag_id")).first()[0]


def build_field_for_keyword(lookup: DataFrame, keyword: str) -> Field:
    """Build the curated ``Field`` for ``keyword``, with a snake_case name and a type derived from its VR.

    Time values remain strings, as in the series table.
    """
    entry = (
        filter_by_keywords(lookup, [keyword])
        .orderBy("tag_id", F.asc_nulls_last("vr"))
        .first()
    )
    if entry is None:
        raise ValueError(f"The dictionary has no keyword {keyword!r}")
    if entry.vr in ("SQ", "PN"):
        raise ValueError(
            f"{keyword} holds a sequence or a person's name, which is never curated"
        )
    name = re.sub("(?<=[a-z0-9])(?=[A-Z])", "_", keyword).lower()
    return Field(
        name,
        entry.tag_id,
        "text" if entry.vr == "TM" else KIND_OF_VR.get(entry.vr, "text"),
    )
