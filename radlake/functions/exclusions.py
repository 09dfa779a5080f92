"""Predicates on ``image_type`` for excluding scout and post-processed images from statistics.

A scout's slice thickness is its whole scan range, so parameter, dose
and cohort analyses exclude scouts. Volume, coverage and timing
analyses include them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from radlake.functions.sql import identifier, literal

# ``image_type`` values that identify scout images, and post-processed or phantom images.
SCOUT_LABELS = ("LOCALIZER", "SCOUT")
DERIVED_LABELS = ("DERIVED", "SECONDARY", "PHANTOM")


def _labels_overlap_sql(labels: Iterable[str], image_type: str) -> str:
    return f"arrays_overlap({identifier(image_type)}, array({', '.join(map(literal, labels))}))"


def has_label(
    labels: Iterable[str] = SCOUT_LABELS, image_type: str = "image_type"
) -> Column:
    """Check whether the array contains any of ``labels``; never null."""
    return F.expr(f"{_labels_overlap_sql(labels, image_type)} IS TRUE")


def has_no_labels(labels: Iterable[str], image_type: str = "image_type") -> Column:
    """Check whether the array contains none of ``labels``; false if the array or any element is null."""
    return F.expr(f"{_labels_overlap_sql(labels, image_type)} IS FALSE")


def scout_free(image_type: str = "image_type") -> Column:
    """Check whether the series has no scout label. Unlike ``~has_label()``, this rejects nulls."""
    return has_no_labels(SCOUT_LABELS, image_type)
