"""Calendar period and date/time helpers that are independent of the session time zone."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from radlake.functions.sql import identifier
from radlake.functions.values import SECONDS_PER_DAY, as_time, combine_date_time

GRAINS = ("day", "week", "month", "quarter", "year")


def period_start(date: Column | str, grain: str) -> Column:
    """Truncate ``date`` to the first day of its period. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(f"Unknown grain {grain!r}; expected one of {GRAINS}")
    return F.to_date(date) if grain == "day" else F.trunc(date, grain)


def months_before(date: dt.date, months: int) -> dt.date:
    """Subtract ``months`` from ``date``, clamping to the last day of the resulting month."""
    year, month = divmod(date.year * 12 + date.month - 1 - months, 12)
    return dt.date(
        year, month + 1, min(date.day, calendar.monthrange(year, month + 1)[1])
    )


def epoch_day(seconds: Column) -> Column:
    """Convert epoch seconds to days since the Unix epoch."""
    return F.floor(seconds / SECONDS_PER_DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(epoch_day(F.unix_seconds(timestamp)))


def local_epoch_seconds(date_col: str, time_col: str) -> Column:
    """Combine a date column and a time string column into whole epoch seconds, treating local time as UTC."""
    return F.expr(
        f"unix_seconds({combine_date_time(identifier(date_col), as_time(identifier(time_col)))})"
    )


def offset_seconds(offset_col: str) -> Column:
    """Convert a ``+HHMM`` or ``-HHMM`` UTC offset to seconds; return null for any other string."""
    offset = identifier(offset_col)
    abs_seconds = (
        f"int(substr({offset}, 2, 2)) * 3600 + int(substr({offset}, 4, 2)) * 60"
    )
    signed_seconds = f"IF(startswith({offset}, '-'), -1, 1) * ({abs_seconds})"
    return F.expr(
        rf"IF({offset} RLIKE r'^[+-](0[0-9]|1[0-4])[0-5][0-9]\z', {signed_seconds}, NULL)"
    )
