"""Time expressions for `timestamp_ntz` columns in UTC. All are independent of the session time zone."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    floor,
    hour,
    lit,
    pmod,
    regexp_extract,
    when,
)

from hazecast.feature_sets import CALENDAR

MICROS_PER_HOUR = 3_600_000_000
EPOCH = datetime(1970, 1, 1)

_ISO_TIME = (
    r"^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
)
_END_OF_YEAR_9999 = 253_402_300_800

_CALENDAR_SQL = {
    "hour": "hour({time})",
    "day": "dayofmonth({time})",
    "month": "month({time})",
    "day_of_week": "weekday({time})",
    "is_weekend": "int(weekday({time}) >= 5)",
    "hour_sin": "sin(2 * pi() * hour({time}) / 24)",
    "hour_cos": "cos(2 * pi() * hour({time}) / 24)",
    "month_sin": "sin(2 * pi() * month({time}) / 12)",
    "month_cos": "cos(2 * pi() * month({time}) / 12)",
}


def as_utc(value: datetime) -> datetime:
    """Convert `value` to a naive UTC datetime. Naive inputs are assumed to be in UTC already."""
    return (
        value
        if value.utcoffset() is None
        else value.replace(tzinfo=None) - value.utcoffset()
    )


def timestamp_literal(value: datetime) -> Column:
    """Return `value` as a `timestamp_ntz` literal in UTC."""
    return expr(f"timestamp_ntz'{as_utc(value).isoformat()}'")


def parse_wall_clock(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with optional seconds, ignoring any UTC offset. Invalid input yields null."""
    return regexp_extract(text, _ISO_TIME, 1).try_cast("timestamp_ntz")


def hours_interval(hours: Column | int) -> Column:
    """Return an interval of the given number of hours."""
    return expr("interval 1 hour") * hours


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact duration from `start` to `end` in microseconds."""
    return call_function("div", end - start, expr("interval 1 microsecond"))


def hours_between(start: Column, end: Column) -> Column:
    """Return the duration from `start` to `end` in fractional hours."""
    return micros_between(start, end) / MICROS_PER_HOUR


def whole_hours_between(start: Column, end: Column) -> Column:
    """Return the number of full hours from `start` to `end`."""
    return call_function("div", end - start, expr("interval 1 hour"))


def floor_day(time: Column) -> Column:
    return time.cast("date").cast("timestamp_ntz")


def floor_hour(time: Column) -> Column:
    return floor_day(time) + hours_interval(hour(time))


def ceil_hour(time: Column) -> Column:
    return floor_hour(time + expr("interval '59:59.999999' minute to second"))


def epoch_micros(time: Column) -> Column:
    return micros_between(timestamp_literal(EPOCH), time)


def from_epoch_micros(micros: Column) -> Column:
    return timestamp_literal(EPOCH) + expr("interval 1 microsecond") * micros


def time_bucket_index(time: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains `time`. Bucket 0 starts at the epoch."""
    micros = epoch_micros(time)
    width_micros = lit(width // timedelta.resolution)
    return call_function("div", micros - pmod(micros, width_micros), width_micros)


def epoch_seconds(time: Column) -> Column:
    return epoch_micros(time) / 1_000_000


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp floored to the second, or null outside the years 1970 to 9999."""
    in_range = (seconds >= 0) & (seconds < _END_OF_YEAR_9999)
    return when(
        in_range, timestamp_literal(EPOCH) + expr("interval 1 second") * floor(seconds)
    )


def calendar_sql(time_column: str, names: Sequence[str] = CALENDAR) -> dict[str, str]:
    return {name: _CALENDAR_SQL[name].format(time=time_column) for name in names}


def calendar_features(
    time_column: str, names: Sequence[str] = CALENDAR
) -> dict[str, Column]:
    """Return calendar fields (Monday is 0) and their cyclical sine and cosine encodings, keyed by name."""
    return {name: expr(sql) for name, sql in calendar_sql(time_column, names).items()}
