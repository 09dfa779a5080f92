"""Analysis of tags nested in DICOM sequences and the object references they contain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radlake.fields import INSTANCE_UID_COL, PAYLOAD_COL, SERIES_KEY
from radlake.frames import join_salted
from radlake.functions.payload import Field, Payload
from radlake.functions.trees import nested_paths
from radlake.operators.extract import prefilter_by_substrings, with_fields
from radlake.operators.versions import current_fields
from radlake.sources.scratch import materialize

REFERENCED_STUDIES = "00081110"
REFERENCED_IMAGES = "00081140"
REFERENCED_CLASS = "00081150"
REFERENCED_INSTANCE = "00081155"


def referenced_studies(raw: DataFrame) -> DataFrame:
    """Count rows by series and first item of the referenced-study sequence."""
    fields = [
        Field(
            "referenced_sop_class_uid",
            f"{REFERENCED_STUDIES} > {REFERENCED_CLASS}",
            "raw",
        ),
        Field(
            "referenced_sop_instance_uid",
            f"{REFERENCED_STUDIES} > {REFERENCED_INSTANCE}",
            "raw",
        ),
    ]
    return (
        with_fields(prefilter_by_substrings(raw, REFERENCED_STUDIES), fields)
        .filter(Payload.of(raw, PAYLOAD_COL).has_key(REFERENCED_STUDIES))
        .groupBy(*SERIES_KEY, *(field.name for field in fields))
        .agg(F.count("*").alias("instance_rows"))
    )


def nested_tag_inventory(raw: DataFrame) -> DataFrame:
    """Count the occurrences of every tag path nested in sequences, at any depth."""
    paths = nested_paths(F.expr(Payload.of(raw, PAYLOAD_COL).text()))
    return (
        prefilter_by_substrings(raw, "SQ")
        .select(INSTANCE_UID_COL, F.inline(paths))
        .groupBy(F.upper("path").alias("tag_path"))
        .agg(
            F.max("depth").alias("nesting_depth"),
            F.sum("occurrences").alias("occurrences"),
            F.count_distinct(INSTANCE_UID_COL).alias("instance_count"),
        )
    )


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve each node's root by following ``node`` to ``parent`` edges, one per node.

    Pointer jumping doubles the distance covered per iteration, so a chain of n edges takes
    about log2(n) joins, and only unresolved chains are joined and materialized again. If an
    iteration resolves no chain, no longer chain can exist, so the remaining ones lead to cycles.

    Returns:
        ``node``, ``root`` and ``hops``; the last two are null if the chain leads to a cycle.
    """
    pending = edges.selectExpr("node", "parent AS root", "1L AS hops", "false AS ended")
    resolved = pending.limit(0)
    while True:
        ancestor_lookup = pending.unionByName(resolved).toDF(
            "root", "next_root", "next_hops", "next_ended"
        )
        extended_chains = materialize(
            join_salted(
                pending, ancestor_lookup, ["root"], ["node"], "left"
            ).selectExpr(
                "node",
                "coalesce(next_root, root) AS root",
                "hops + coalesce(next_hops, 0) AS hops",
                "coalesce(next_ended, true) AS ended",
            ),
            "chains",
        )
        pending = extended_chains.filter("NOT ended")
        resolved = resolved.unionByName(extended_chains.filter("ended"))
        if not extended_chains.selectExpr(
            "bool_or(ended) AND NOT bool_and(ended)"
        ).first()[0]:
            return resolved.drop("ended").unionByName(pending.select("node"), True)


def find_reference_roots(raw: DataFrame) -> DataFrame:
    """Find the root image for each instance whose current version references an image.

    ``chain_status`` is ``rooted``, ``dangling`` (the last id is not in the table) or ``cycle``.
    """
    parent_field = Field("parent", f"{REFERENCED_IMAGES} > {REFERENCED_INSTANCE}")
    edges = current_fields(
        raw, [parent_field], F.isnotnull("parent"), mentioning=[REFERENCED_IMAGES]
    )
    known_uids = raw.selectExpr(
        f"{INSTANCE_UID_COL} AS root", "true AS is_known"
    ).distinct()
    chains = resolve_roots(edges.selectExpr(f"{INSTANCE_UID_COL} AS node", "parent"))
    return join_salted(chains, known_uids, ["root"], ["node"], "left").select(
        F.col("node").alias(INSTANCE_UID_COL),
        F.when(F.isnull("root"), "cycle")
        .when(F.col("is_known"), "rooted")
        .otherwise("dangling")
        .alias("chain_status"),
        F.col("root").alias("root_uid"),
        F.col("hops").cast("int"),
    )
