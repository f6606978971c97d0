"""Calendar and duration arithmetic in UTC, independent of the session time zone."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    next_day,
    pmod,
    signum,
    timestamp_micros,
    trunc,
    try_multiply,
    unix_micros,
    when,
)

# Unit lengths in microseconds. Durations are formatted using 30-day months and 12-month years.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MICROS_PER_MONTH = 30 * MICROS_PER_DAY
MICROS_PER_YEAR = 12 * MICROS_PER_MONTH

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def epoch_ms(dt: datetime) -> int:
    return (to_utc(dt) - EPOCH) // timedelta(milliseconds=1)


@dataclass(frozen=True)
class Days:
    """A UTC date range from `first` (inclusive) to `end` (exclusive, or unbounded if None)."""

    first: date
    end: date | None = None

    @classmethod
    def past(
        cls, num_days: int, as_of: datetime, include_today: bool = False
    ) -> "Days":
        """Return the `num_days` full days before the `as_of` date, optionally plus that date."""
        today = to_utc(as_of).date()
        return cls(today - timedelta(num_days), today + timedelta(include_today))

    def contain(self, timestamp: str) -> Column:
        """Return a simple range predicate on the column, eligible for Parquet filter pushdown."""
        lower_bound = col(timestamp) >= _utc_midnight(self.first)
        return (
            lower_bound & (col(timestamp) < _utc_midnight(self.end))
            if self.end
            else lower_bound
        )


def _utc_midnight(day: date) -> Column:
    return lit(datetime.combine(day, time(), timezone.utc))


def utc_date(timestamp: Column | str) -> Column:
    micros = unix_micros(timestamp)
    return date_from_unix_date(
        ((micros - pmod(micros, lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int")
    )


def week_start_monday(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return next_day(date_sub(day, 7), "Monday")


def week_start_sunday(day: Column | str) -> Column:
    """Return the Sunday on or before a date."""
    return next_day(date_sub(day, 7), "Sunday")


def week_of(timestamp: Column | str) -> Column:
    """Return the Sunday that starts a timestamp's reporting week."""
    return week_start_sunday(utc_date(timestamp))


def month_of(timestamp: Column | str) -> Column:
    return trunc(utc_date(timestamp), "month")


def from_epoch_ms(milliseconds: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null on overflow."""
    return timestamp_micros(try_multiply(milliseconds, lit(1000)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` in microseconds, as a double so that sums cannot overflow."""
    return (unix_micros(end) - unix_micros(start)).cast("double")


def adjust_to_calendar_years(micros: Column) -> Column:
    """Count each full 360 days of a duration as a calendar year of 365.25 days."""
    return micros + signum(micros) * floor(F.abs(micros) / MICROS_PER_YEAR) * (
        5.25 * MICROS_PER_DAY
    )


def format_duration(micros: Column) -> Column:
    """A duration in words, such as '1 days 3 minutes'; null and zero give an empty string.

    Seconds are rounded and never carried, so '60 seconds' can occur.
    """
    remainder = F.abs(micros)
    amounts = {}
    units = {
        "years": MICROS_PER_YEAR,
        "months": MICROS_PER_MONTH,
        "days": MICROS_PER_DAY,
        "hours": MICROS_PER_HOUR,
        "minutes": MICROS_PER_MINUTE,
    }
    for unit, unit_micros in units.items():
        amounts[unit] = floor(remainder / unit_micros)
        remainder = remainder % unit_micros
    amounts["seconds"] = F.round(remainder / MICROS_PER_SECOND).cast("bigint")
    sign = when(micros < 0, "-").otherwise("")
    parts = [
        when(amount > 0, concat(sign, amount.cast("string"), lit(f" {unit}")))
        for unit, amount in amounts.items()
    ]
    return concat_ws(" ", *parts)
