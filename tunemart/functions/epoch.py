"""UTC calendar arithmetic on epoch milliseconds.

Everything is derived by integer division, so results do not depend on the session time zone.
Values outside the timestamp range return null so that a bad device clock cannot fail a load.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    dayofmonth,
    lit,
    month,
    pmod,
    timestamp_millis,
    timestamp_seconds,
    trunc,
    weekday,
    when,
    year,
)

from tunemart.functions.columns import ColumnOrName, as_column, flag

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

DATE_PARTS = ("year", "month", "day")

# Spark stores timestamps as 64-bit microseconds.
_MAX_EPOCH_MS = 9_000_000_000_000_000
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_millis(dt: datetime) -> int:
    """Convert a datetime to epoch milliseconds, treating naive values as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - _EPOCH) // timedelta(milliseconds=1)


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide and round towards negative infinity. Exact over the full 64-bit range."""
    value = as_column(value)
    return call_function("div", value, lit(divisor)) - flag(value % divisor < 0)


def epoch_second(millis: ColumnOrName) -> Column:
    """Return whole seconds since the Unix epoch."""
    return floor_div(millis, SECOND_MS)


def epoch_day(millis: ColumnOrName) -> Column:
    """Return whole days since the Unix epoch."""
    return floor_div(millis, DAY_MS)


def millis_to_timestamp(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp, preserving fractional seconds."""
    return timestamp_millis(_null_if_out_of_range(millis))


def truncate_to_second(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to the second."""
    return timestamp_seconds(epoch_second(_null_if_out_of_range(millis)))


def utc_day(millis: ColumnOrName) -> Column:
    """Return the UTC date."""
    return date_from_unix_date(epoch_day(_null_if_out_of_range(millis)).cast("int"))


def utc_week(millis: ColumnOrName) -> Column:
    """Return the start date (Monday) of the UTC week."""
    return trunc(utc_day(millis), "week")


def utc_weekday(millis: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(utc_day(millis)) + 1


def utc_hour(millis: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return _clock_part(millis, HOUR_MS, DAY_MS)


def date_parts(millis: ColumnOrName) -> dict[str, Column]:
    """Return year, month and day columns, keyed by name."""
    day = utc_day(millis)
    return {"year": year(day), "month": month(day), "day": dayofmonth(day)}


def date_time_parts(millis: ColumnOrName) -> dict[str, Column]:
    """Return year, month, day, hour, minute and second columns, keyed by name."""
    return {
        **date_parts(millis),
        "hour": utc_hour(millis),
        "minute": _clock_part(millis, MINUTE_MS, HOUR_MS),
        "second": _clock_part(millis, SECOND_MS, MINUTE_MS),
    }


def _clock_part(millis: ColumnOrName, unit_ms: int, period_ms: int) -> Column:
    return (pmod(millis, lit(period_ms)) / unit_ms).cast("int")


def _null_if_out_of_range(millis: ColumnOrName) -> Column:
    millis = as_column(millis)
    return when(millis.between(-_MAX_EPOCH_MS, _MAX_EPOCH_MS), millis)
