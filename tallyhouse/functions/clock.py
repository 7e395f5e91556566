"""UTC date and time helpers that are independent of the session time zone."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    lit,
    month,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
    year,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_now() -> datetime:
    """Return the current UTC time."""
    return datetime.now(UTC)


def days_between(start: date, end: date) -> list[date]:
    """Return the dates from `start` (inclusive) to `end` (exclusive)."""
    return [start + DAY * offset for offset in range((end - start).days)]


def start_of_day(day: date) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime.combine(day, time(), UTC)


def to_micros(dt: datetime) -> int:
    """Return microseconds since the epoch. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - _EPOCH) // timedelta(microseconds=1)


def timestamp_lit(dt: datetime) -> Column:
    """Return a timestamp literal."""
    return timestamp_micros(lit(to_micros(dt)))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = floor(unix_seconds(timestamp) / DAY.total_seconds())
    return date_from_unix_date(epoch_days.cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def window_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of a timestamp's tumbling UTC window. `duration` is truncated to seconds."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(
        seconds - pmod(seconds, lit(int(duration.total_seconds())))
    )


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration, regardless of daylight saving time."""
    return timestamp_micros(
        unix_micros(timestamp) + duration // timedelta(microseconds=1)
    )


def to_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ holding its UTC wall-clock time."""
    return expr(_EPOCH_NTZ) + lit(timedelta(microseconds=1)) * unix_micros(timestamp)


def ntz_to_utc(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to a timestamp, interpreting it as UTC."""
    return timestamp_seconds((timestamp_ntz - expr(_EPOCH_NTZ)).cast("decimal(20,6)"))


def within_days(timestamp: str, start: date, end: date) -> Column:
    """Check whether a timestamp's UTC date is in [start, end). Supports predicate pushdown."""
    column = col(timestamp)
    return (column >= timestamp_lit(start_of_day(start))) & (
        column < timestamp_lit(start_of_day(end))
    )


def date_key(day: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def latest_on_or_before(day: Column, candidates: Sequence[date]) -> Column:
    """Binary search the sorted `candidates` for the latest date on or before `day`, or null."""

    def search(best_match: date | None, remaining: Sequence[date]) -> Column:
        if not remaining:
            return lit(best_match).cast("date")
        mid = len(remaining) // 2
        right_match = search(remaining[mid], remaining[mid + 1 :])
        return when(day >= lit(remaining[mid]), right_match).otherwise(
            search(best_match, remaining[:mid])
        )

    return search(None, candidates)
