"""Date keys, calendar attributes and timestamp arithmetic, independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in audit columns."""
    return datetime.now(UTC).replace(tzinfo=None)


def date_to_id(day: date) -> int:
    """Convert a Python date to a yyyyMMdd date key."""
    return day.year * 10_000 + day.month * 100 + day.day


def day_of(date_id: int) -> date:
    """Convert a yyyyMMdd date key to a Python date."""
    return date(date_id // 10_000, date_id // 100 % 100, date_id % 100)


def to_date_id(day: Column) -> Column:
    """Convert a date or timestamp column to a yyyyMMdd date key."""
    return (F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)).cast(
        "bigint"
    )


def full_date(date_id: str | Column = "date_id") -> Column:
    """Convert a yyyyMMdd date key to a date, avoiding a join to the date dimension."""
    date_key = (F.col(date_id) if isinstance(date_id, str) else date_id).cast("int")
    return F.make_date(
        (date_key / 10_000).cast("int"),
        (date_key / 100).cast("int") % 100,
        date_key % 100,
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd string; return null if the format or date is invalid."""
    return F.when(text.rlike(rf"^{ISO_DATE}\z"), text.try_cast("date"))


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing `day`."""
    return F.date_sub(day, F.weekday(day))


def calendar_columns(day: Column) -> list[Column]:
    """Return the date dimension columns. Weekdays (Monday is 1) and weeks follow ISO 8601."""
    return [
        to_date_id(day).alias("date_id"),
        day.alias("full_date"),
        (F.weekday(day) + 1).alias("day_of_week"),
        F.weekofyear(day).alias("week_num"),
        F.month(day).alias("month_num"),
        F.quarter(day).alias("quarter"),
    ]


def timestamp_ntz_literal(ts: datetime) -> Column:
    """Return a `timestamp_ntz` literal for the datetime."""
    return F.lit(ts.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(ts: Column) -> Column:
    """Convert a timezone-aware timestamp to `timestamp_ntz` in UTC."""
    return timestamp_ntz_literal(datetime(1970, 1, 1)) + F.make_dt_interval(
        secs=F.unix_micros(ts).cast("decimal(20,0)") / 1_000_000
    )


def hour_start(ts: Column) -> Column:
    """Truncate to the hour. `date_trunc` would skip the hour in a daylight saving gap."""
    return ts.cast("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from `start` to `end`, including fractional seconds."""
    return (end - start).cast("decimal(20,6)")


def second_boundaries_between(start: Column, end: Column) -> Column:
    """Count the second boundaries between two timestamps: 00:00:00.9 to 00:00:01.1 gives 1."""
    epoch = timestamp_ntz_literal(datetime(1970, 1, 1))
    boundary_count = F.floor(seconds_between(epoch, end)) - F.floor(
        seconds_between(epoch, start)
    )
    return boundary_count.cast("bigint")
