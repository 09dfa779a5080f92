"""Series classification using a manually maintained table of prioritized rules.

The rules are inlined as an array literal that is filtered per series, so classification
needs no join or shuffle and can never duplicate or drop a series.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from radlake.functions.sql import (
    LIKE_FIELDS,
    bind_variable,
    matches_like_row,
    like_parts,
    rows_literal,
)
from radlake.functions.values import DECIMAL_PATTERN, INTEGER_PATTERN, finite_or_null

UNCLASSIFIED = "other"
VOLUMETRIC = "volumetric"

_LIMITS_PATTERN = re.compile(rf"({INTEGER_PATTERN})\|({DECIMAL_PATTERN})")

_RULE_SCHEMA = (
    "rule_id: bigint, series_type: string, test: int, listed: array<string>,"
    f" most_instances: double, thicker_than: double, {LIKE_FIELDS}"
)
_SIGNALS_EXPR = "struct(upper(get(image_type, 2)) AS image_class, upper(protocol_name) AS description)"

_CLASS_IN, _DESCRIPTION_LIKE, _MODALITY_IN, _MODALITY_NOT_IN, _FEW_AND_THICK = range(5)
_RULE_MATCH_EXPR = f"""CASE rule.test
    WHEN {_CLASS_IN} THEN array_contains(rule.listed, signals.image_class)
    WHEN {_DESCRIPTION_LIKE} THEN {matches_like_row("signals.description", "rule")}
    WHEN {_MODALITY_IN} THEN array_contains(rule.listed, modality)
    WHEN {_MODALITY_NOT_IN} THEN NOT array_contains(rule.listed, modality)
    WHEN {_FEW_AND_THICK} THEN
        instance_count <= rule.most_instances AND {finite_or_null("slice_thickness")} > rule.thicker_than
END"""


def _parse_condition(
    source: str | None, operator: str | None, value: str
) -> dict | None:
    """Parse a rule's condition into its type and arguments, or return ``None`` if it is invalid."""
    match source, operator:
        case "image_type_class", "equals" | "in":
            return {
                "test": _CLASS_IN,
                "listed": value.split(",") if operator == "in" else [value],
            }
        case "series_description", "like":
            return {"test": _DESCRIPTION_LIKE, **like_parts(value)}
        case "modality", "in" | "not_in":
            return {
                "test": _MODALITY_IN if operator == "in" else _MODALITY_NOT_IN,
                "listed": value.split(","),
            }
        case "image_count_thickness", "lt_and" if limits := _LIMITS_PATTERN.fullmatch(
            value
        ):
            count, thickness = map(float, limits.groups())
            if math.isfinite(count) and math.isfinite(thickness):
                return {
                    "test": _FEW_AND_THICK,
                    "most_instances": count,
                    "thicker_than": thickness,
                }
    return None


def _parse_rule(row: Row) -> dict | None:
    if None in (row.match_value, row.series_type, row.priority):
        return None
    condition = _parse_condition(row.signal_source, row.match_operator, row.match_value)
    return condition and {
        "priority": row.priority,
        "rule_id": row.rule_id,
        "series_type": row.series_type,
        **condition,
    }


class RuleSet:
    """The valid rules from a rule table, in priority order, exposed as expressions over a series table.

    The expressions read ``image_type``, ``protocol_name``, ``modality``, ``instance_count`` and
    ``slice_thickness``. Null signals and invalid rules never match.
    """

    def __init__(self, table: DataFrame) -> None:
        self.table = table
        valid_rules = filter(None, map(_parse_rule, table.collect()))
        self.rules = sorted(
            valid_rules, key=lambda rule: (rule["priority"], rule["rule_id"])
        )

    def matches(self) -> Column:
        """Return the matching rules, each with its ``rule_id`` and ``series_type``. The first takes precedence."""
        matches_expr = f"filter({rows_literal(self.rules, _RULE_SCHEMA)}, rule -> {_RULE_MATCH_EXPR})"
        return F.expr(bind_variable("signals", _SIGNALS_EXPR, matches_expr))

    def series_type(self) -> Column:
        """Return the series type of the first matching rule, or ``other`` if none matches."""
        return _resolve_series_type(self.matches())

    def is_volumetric(self) -> Column:
        """Return whether a series is a volumetric slice stack, not a scout (labelled or not) or a reformat."""
        return self.series_type() == VOLUMETRIC


def _resolve_series_type(matches: Column) -> Column:
    return F.coalesce(F.get(matches, 0)["series_type"], F.lit(UNCLASSIFIED))


def classify(series: DataFrame, rules: RuleSet) -> DataFrame:
    """Add or replace ``series_type``."""
    return series.withColumn("series_type", rules.series_type())


def explain_classification(series: DataFrame, rules: RuleSet) -> DataFrame:
    """Add ``series_type``, the first matching ``rule_id`` and the number of ``matched_rules``."""
    detail_columns = {
        "series_type": _resolve_series_type(F.col("_matches")),
        "rule_id": F.get("_matches", 0)["rule_id"],
        "matched_rules": F.size("_matches"),
    }
    return (
        series.withColumn("_matches", rules.matches())
        .withColumns(detail_columns)
        .drop("_matches")
    )


def count_series_by_type(series: DataFrame, rules: RuleSet) -> DataFrame:
    """Count the series of each type."""
    return (
        classify(series, rules)
        .groupBy("series_type")
        .agg(F.count("*").alias("series_count"))
    )


def audit_rules(series: DataFrame, rules: RuleSet) -> DataFrame:
    """Count how often each rule matches and is the first match, to expose unused and invalid rules."""
    match_counts = (
        series.select(
            F.posexplode(rules.matches()["rule_id"]).alias("place", "rule_id")
        )
        .groupBy("rule_id")
        .agg(F.count("*").alias("matched"), F.expr("count_if(place = 0) AS won"))
    )
    return (
        rules.table.join(match_counts, "rule_id", "left")
        .select(
            "rule_id",
            "priority",
            "series_type",
            F.col("rule_id")
            .isin([rule["rule_id"] for rule in rules.rules])
            .alias("is_valid"),
            F.zeroifnull("matched").alias("matched_series"),
            F.zeroifnull("won").alias("won_series"),
        )
        .orderBy("priority", "rule_id")
    )
