"""Parse typed values from tag strings.

Every reader maps a SQL expression of type string to a SQL expression. Malformed
input yields null and never fails a job, regardless of the session's ANSI mode.
Results are independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Callable

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_FRACTION = r"(\.[0-9]{1,6})?"
_TIME_PATTERN = r"([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]" + _FRACTION

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite doubles with null."""
    return f"IF(abs({number}) < double('inf'), {number}, NULL)"


def as_text(text: str) -> str:
    """Trim leading and trailing spaces."""
    return f"trim({text})"


def as_double(text: str) -> str:
    """Parse a decimal number with an optional exponent. Values like ``1.25mm`` and ``2,0`` yield null."""
    number = finite_or_null(f"try_cast({text} AS DOUBLE)")
    return rf"IF({text} RLIKE r'^ *{DECIMAL_PATTERN} *\z', {number}, NULL)"


def as_int(text: str) -> str:
    """Parse a 32-bit integer with an optional sign."""
    return (
        rf"IF({text} RLIKE r'^ *{INTEGER_PATTERN} *\z', try_cast({text} AS INT), NULL)"
    )


def as_date(text: str) -> str:
    """Parse a valid yyyyMMdd date, ignoring any ``.``, ``-`` and ``/``."""
    digits = f"translate(trim({text}), '.-/', '')"
    validated = rf"regexp_extract({digits}, r'^(?!0000)[0-9]{{8}}\z', 0)"
    return (
        f"try_cast(regexp_replace({validated}, '(....)(..)(..)', '$1-$2-$3') AS DATE)"
    )


def as_time(text: str) -> str:
    """Parse HHmmss[.ffffff] into microseconds since midnight, ignoring colons and spaces."""
    time_str = f"replace(replace({text}, ':'), ' ')"
    minutes = (
        f"bigint(substr({time_str}, 1, 2)) * 60 + bigint(substr({time_str}, 3, 2))"
    )
    seconds = f"({minutes}) * 60 + bigint(substr({time_str}, 5, 2))"
    micros = f"({seconds}) * {MICROS_PER_SECOND} + bigint(rpad(substr({time_str}, 8), 6, '0'))"
    return rf"IF({time_str} RLIKE r'^{_TIME_PATTERN}\z', {micros}, NULL)"


def combine_date_time(date: str, micros: str) -> str:
    """Build a timestamp from ``date`` and ``micros`` since midnight, interpreted as UTC."""
    micros_per_day = SECONDS_PER_DAY * MICROS_PER_SECOND
    return f"timestamp_micros(unix_date({date}) * {micros_per_day}L + {micros})"


def as_datetime(text: str) -> str:
    """Parse a valid yyyyMMddHHmmss[.ffffff] timestamp, interpreted as UTC."""
    trimmed = as_text(text)
    timestamp = combine_date_time(
        as_date(f"left({trimmed}, 8)"), as_time(f"substr({trimmed}, 9)")
    )
    return rf"IF({trimmed} RLIKE r'^[0-9]{{14}}{_FRACTION}\z', {timestamp}, NULL)"


def as_person_name(element: str) -> str:
    """Extract and trim the ``Alphabetic`` component of a person name element."""
    return as_text(f"get_json_object({element}, '$.Alphabetic')")


READERS: dict[str, Callable[[str], str]] = {
    "raw": str,
    "text": as_text,
    "double": as_double,
    "int": as_int,
    "date": as_date,
    "time": as_time,
    "datetime": as_datetime,
    "person_name": as_person_name,
}

# Maps each non-text value representation (VR) to its key in READERS.
KIND_OF_VR = {
    "DS": "double",
    "FD": "double",
    "FL": "double",
    "IS": "int",
    "US": "int",
    "DA": "date",
    "TM": "time",
    "DT": "datetime",
}
