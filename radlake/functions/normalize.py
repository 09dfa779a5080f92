"""Normalize free-text manufacturers and body parts to canonical vendors and body regions.

A vocabulary maps canonical names to match patterns, in priority order. A name
applies if the upper-cased text matches any of its patterns. Each is either a
LIKE pattern or a tuple of LIKE patterns that must all match.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from radlake.functions.sql import case_when, matches_like, identifier, literal

MatchPattern = str | tuple[str, ...]
Vocabulary = Mapping[str, Sequence[MatchPattern]]

# Major scanner manufacturers. Toshiba maps to Canon, which acquired its scanner business.
VENDORS: Vocabulary = {
    "GE": ["%GE%"],
    "SIEMENS": ["%SIEMENS%"],
    "PHILIPS": ["%PHILIPS%"],
    "CANON": ["%CANON%", "%TOSHIBA%"],
    "HITACHI": ["%HITACHI%"],
    "FUJIFILM": ["%FUJI%"],
}

# Combined regions are distinct exam types, so they are matched before the individual regions.
BODY_REGIONS: Vocabulary = {
    "CHEST_ABDOMEN_PELVIS": [("%CHEST%", "%ABDOMEN%", "%PELVIS%"), "%CAP%"],
    "ABDOMEN_PELVIS": [("%ABDOMEN%", "%PELVIS%"), "ABD%PEL%"],
    "CHEST": ["%CHEST%", "%THORAX%"],
    "ABDOMEN": ["%ABDOMEN%", "ABD%"],
    "PELVIS": ["%PELVIS%"],
    "HEAD": ["%HEAD%", "%BRAIN%", "CRANIUM"],
    "NECK": ["%NECK%", "%CERVICAL%"],
    "SPINE": ["%SPINE%", "%LUMBAR%", "%THORACIC%"],
    "KNEE": ["%KNEE%"],
    "SHOULDER": ["%SHOULDER%"],
    "LIVER": ["%LIVER%"],
    "HEART": ["%HEART%", "%CARDIAC%"],
}

# Subset of regions used to compare CT doses with reference levels.
DOSE_REGIONS: Vocabulary = {
    "CHEST_ABDOMEN_PELVIS": BODY_REGIONS["CHEST_ABDOMEN_PELVIS"],
    "ABDOMEN_PELVIS": BODY_REGIONS["ABDOMEN_PELVIS"],
    "CHEST": BODY_REGIONS["CHEST"],
    "ABDOMEN": ["%ABDOMEN%"],
    "HEAD": ["%HEAD%", "%BRAIN%"],
}

# Spine levels used to refine NECK and SPINE.
SPINE_LEVELS: Vocabulary = {
    "CERVICAL_SPINE": ["%CERVICAL%"],
    "THORACIC_SPINE": ["%THORACIC%"],
    "LUMBAR_SPINE": ["%LUMBAR%"],
}

_ABBREVIATION = re.compile("%([A-Z]{2,3})%")


def _case_branches(
    text: str, vocabulary: Vocabulary, strict: bool
) -> list[tuple[str, str]]:
    """Return a (SQL condition, canonical name) pair for each entry of ``vocabulary``."""

    def build_condition(pattern: MatchPattern) -> str:
        if not isinstance(pattern, str):
            return "(" + " AND ".join(map(build_condition, pattern)) + ")"
        abbreviation = _ABBREVIATION.fullmatch(pattern) if strict else None
        return (
            f"{text} RLIKE '(?<![A-Z]){abbreviation[1]}(?![A-Z])'"
            if abbreviation
            else matches_like(text, pattern)
        )

    return [
        (" OR ".join(map(build_condition, patterns)), name)
        for name, patterns in vocabulary.items()
    ]


def _canonical_name_sql(
    text: str, vocabulary: Vocabulary, strict: bool, otherwise: str
) -> str:
    branches = _case_branches(text, vocabulary, strict)
    return case_when(
        ((condition, literal(name)) for condition, name in branches), otherwise
    )


def vendor(
    manufacturer: str = "manufacturer",
    vocabulary: Vocabulary = VENDORS,
    strict: bool = False,
) -> Column:
    """Return the canonical vendor, or the manufacturer unchanged if nothing matches.

    With ``strict``, abbreviations match only as whole words, so
    "Image Labs" does not match GE.
    """
    manufacturer_sql = identifier(manufacturer)
    return F.expr(
        _canonical_name_sql(
            f"upper({manufacturer_sql})", vocabulary, strict, manufacturer_sql
        )
    )


def body_region(
    body_part: str = "body_part_examined",
    vocabulary: Vocabulary = BODY_REGIONS,
    spine_levels: bool = False,
    strict: bool = False,
) -> Column:
    """Return the canonical body region, or the upper-cased text if nothing matches.

    With ``spine_levels``, NECK and SPINE are refined to the level named in the
    text. With ``strict``, abbreviations match only as whole words, so
    "SCAPULA" does not match CAP.
    """
    text = f"upper({identifier(body_part)})"

    def build_region_sql(name: str) -> str:
        should_refine = spine_levels and name in ("NECK", "SPINE")
        return (
            _canonical_name_sql(text, SPINE_LEVELS, strict, literal(name))
            if should_refine
            else literal(name)
        )

    branches = _case_branches(text, vocabulary, strict)
    return F.expr(
        case_when(
            ((condition, build_region_sql(name)) for condition, name in branches), text
        )
    )


def contains_any(column: str, substrings: Iterable[str]) -> Column:
    """Check whether the column contains any of ``substrings``, ignoring case; null for null input."""
    text = f"upper({identifier(column)})"
    conditions = [
        f"contains({text}, upper({literal(substring)}))" for substring in substrings
    ]
    return F.expr(" OR ".join(conditions) or "false")
