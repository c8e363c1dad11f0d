"""Timestamp and date helpers. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    date_format,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    lpad,
    pmod,
    regexp_substr,
    to_date,
    unix_micros,
    unix_seconds,
)

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400

# Timestamp format used by the search service and the raw files: 2024-05-01 10:00:00+02:00
_TIME_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}\z"


def parse_timestamp(text: Column | str) -> Column:
    """Parse a timestamp with a UTC offset. Return null for other formats or invalid dates."""
    return regexp_substr(text, lit(_TIME_WITH_OFFSET)).try_cast("timestamp")


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``parse_timestamp`` expects it, truncated to seconds."""
    second_of_day = pmod(epoch_period_index(timestamp, 1), lit(_SECONDS_PER_DAY))
    time_parts = (
        floor(second_of_day / 3600),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    return concat(
        format_day(utc_day(timestamp)),
        lit(" "),
        concat_ws(":", *(lpad(part.cast("string"), 2, "0") for part in time_parts)),
        lit("+00:00"),
    )


def epoch_period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods since the Unix epoch; negative for earlier timestamps."""
    micros = unix_micros(timestamp)
    period_micros = lit(period_seconds * _MICROS_PER_SECOND)
    return call_function("div", micros - pmod(micros, period_micros), period_micros)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        epoch_period_index(timestamp, _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of a timestamp as ``yyyy-MM``."""
    return format_month(utc_day(timestamp))


def format_day(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return date_format(day, "yyyy-MM-dd")


def format_month(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(day, "yyyy-MM")


def previous_day(day: Column | str) -> Column:
    """Return the day before a ``yyyy-MM-dd`` date, in the same format."""
    return format_day(date_sub(to_date(day), 1))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds, truncating both to whole seconds first."""
    return unix_seconds(end) - unix_seconds(start)


def build_search_query(keyword: Column | str, day: Column | str) -> Column:
    """Build the search query for posts with a keyword before a date: ``<keyword> until:<day>``."""
    return concat(keyword, lit(" until:"), day)
