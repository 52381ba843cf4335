"""Arithmetic on timestamps without a time zone (`timestamp_ntz`).

Spark's `date_trunc`, `unix_timestamp` and `timestamp_diff` convert through the session time zone, which shifts
times around daylight saving transitions. These expressions are independent of the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    floor,
    hour,
    lit,
    trunc,
    unix_date,
)

from rackledger.functions.text import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def timestamp_literal(value: date) -> Column:
    """Convert a date or datetime to a `timestamp_ntz` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def seconds_interval(seconds: Column | int) -> Column:
    """Return an interval of the given number of seconds."""
    return expr("INTERVAL 1 SECOND") * seconds


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return call_function(
        "div", as_column(end) - as_column(start), expr("INTERVAL 1 MICROSECOND")
    )


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from `start` to `end`, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("bigint")


def time_bucket(timestamp: ColumnOrName, width_s: int) -> Column:
    """Return the index of the `width_s`-second tumbling window containing a timestamp. Indexes increase with time."""
    second_of_day = whole_seconds_between(
        truncate_to_date(timestamp).cast("timestamp_ntz"), timestamp
    )
    return floor(
        (
            unix_date(truncate_to_date(timestamp)).cast("bigint") * SECONDS_PER_DAY
            + second_of_day
        )
        / width_s
    )


def truncate_to_date(timestamp: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(truncate_to_date(timestamp), "month")


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return truncate_to_date(timestamp).cast("timestamp_ntz") + seconds_interval(
        hour(timestamp) * SECONDS_PER_HOUR
    )
