"""Filtering and grouping helpers shared by most queries on a series table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radlake.frames import require_columns
from radlake.functions.normalize import body_region, vendor
from radlake.functions.sql import identifier, is_in
from radlake.functions.values import finite_or_null

Modalities = str | Sequence[str] | None

# Derived columns that a query can group by in addition to the table's own columns.
DERIVED_GROUPINGS = {"vendor": vendor, "region": body_region}


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite doubles with null, since they represent missing values in these tables."""
    double_columns = (
        identifier(name) for name, dtype in df.dtypes if dtype == "double"
    )
    cleaned_exprs = {
        column: f"{finite_or_null(column)} AS {column}" for column in double_columns
    }
    return df.selectExpr(
        *(cleaned_exprs.get(column, column) for column in map(identifier, df.columns))
    )


def select_series(
    series: DataFrame,
    modalities: Modalities = None,
    since: dt.date | None = None,
    until: dt.date | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Return the series that match all given filters, with ``nullify_non_finite`` applied.

    Args:
        series: A series table.
        modalities: One or more modalities.
        since: The earliest study date, inclusive.
        until: The latest study date, inclusive.
        where: An additional predicate, which must reject null numeric values. It is also
            applied to the stored values, so that it is pushed down to the Parquet scan.
    """
    if modalities is not None:
        modality_list = [modalities] if isinstance(modalities, str) else modalities
        series = series.filter(is_in("modality", modality_list))
    if since is not None:
        series = series.filter(F.col("study_date") >= since)
    if until is not None:
        series = series.filter(F.col("study_date") <= until)
    if where is None:
        return nullify_non_finite(series)
    return nullify_non_finite(series.filter(where)).filter(where)


def with_groupings(series: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Ensure that every ``group_by`` column exists, deriving ``vendor`` and ``region`` if missing."""
    missing = [name for name in group_by if name not in series.columns]
    require_columns(series, (name for name in missing if name not in DERIVED_GROUPINGS))
    return series.withColumns({name: DERIVED_GROUPINGS[name]() for name in missing})
