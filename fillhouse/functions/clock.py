"""Convert epoch seconds to UTC timestamps, dates and weeks, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    regexp_replace,
    trunc,
    try_multiply,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 3_600
DAY = 86_400

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def utc_time(epoch_seconds: Column | str = "block_timestamp") -> Column:
    """Convert epoch seconds to a UTC `timestamp_ntz`, or null if the input is null or out of range."""
    return expr(_EPOCH) + try_multiply(expr("interval 1 second"), epoch_seconds)


def utc_day(epoch_seconds: Column | str = "block_timestamp") -> Column:
    return utc_time(epoch_seconds).cast("date")


def utc_week(epoch_seconds: Column | str = "block_timestamp") -> Column:
    """Return the start date (Monday) of the UTC week."""
    return trunc(utc_day(epoch_seconds), "week")


def period_start(period_seconds: int, epoch_seconds: str = "block_timestamp") -> Column:
    """Floor epoch seconds to the start of a period of length `period_seconds`, such as an hour or a day."""
    return expr(f"{epoch_seconds} - pmod({epoch_seconds}, {period_seconds})")


def utc_now() -> Column:
    return expr(f"{_EPOCH} + interval 1 microsecond * unix_micros(current_timestamp())")


def iso_to_epoch_seconds(column: str) -> Column:
    """Parse an ISO date or timestamp to epoch seconds, or null if invalid. The time zone defaults to UTC."""
    iso = regexp_replace(column, r"\A(\d{4}-\d\d-\d\d)\z", "$1T00:00:00")
    iso_with_tz = when(iso.rlike(r"(?:Z|:\d\d(?:\.\d+)?[+-][\d:]+)\z"), iso).otherwise(
        concat(iso, lit("Z"))
    )
    return unix_seconds(iso_with_tz.try_cast("timestamp_ltz"))
