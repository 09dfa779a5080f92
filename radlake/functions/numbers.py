"""Percentages and comparisons."""

from __future__ import annotations

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from radlake.functions.sql import identifier

# Differences within this tolerance are floating-point error, not threshold violations.
TOLERANCE = 1e-9

Threshold = float | tuple[float, float]

COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "=": operator.eq,
    "!=": operator.ne,
    "between": lambda column, bounds: column.between(*bounds),
}


def percent(numerator: str, denominator: str) -> Column:
    """Return the ratio of two counts as a percentage, rounded half up to 2 decimals; null if ``denominator`` is 0.

    Integer arithmetic prevents a result such as 1.005 from being rounded down.
    """
    numerator = identifier(numerator)
    denominator = identifier(denominator)
    return F.expr(
        f"((20000L * {numerator} + {denominator}) div nullif(2L * {denominator}, 0)) / 100D"
    )


def compare(column: str, comparison: str, threshold: Threshold) -> Column:
    """Compare a column with a threshold. ``between`` takes a pair of inclusive bounds."""
    if comparison not in COMPARISONS:
        raise ValueError(
            f"Unknown comparison {comparison!r}; expected one of {list(COMPARISONS)}"
        )
    if (comparison == "between") != isinstance(threshold, (tuple, list)):
        raise ValueError(
            f"Threshold {threshold!r} does not suit the comparison {comparison!r}"
        )
    return COMPARISONS[comparison](F.col(column), threshold)
