"""UTC time arithmetic.

Spark's date functions use the session time zone, in which a day may last 23 or 25 hours.
These helpers use epoch microseconds instead, so results do not depend on the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
FIRST_MONDAY = datetime(1970, 1, 5, tzinfo=UTC)

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HALF_HOUR = timedelta(minutes=30)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def as_utc(dt: datetime) -> datetime:
    """Convert to UTC, raising ValueError for a naive datetime."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt.isoformat()} has no time zone")
    return dt.astimezone(UTC)


def to_micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a datetime to epoch microseconds."""
    return (
        as_utc(value) - EPOCH if isinstance(value, datetime) else value
    ) // MICROSECOND


def from_micros(count: int | None) -> datetime | None:
    """Return the UTC datetime `count` microseconds after the epoch."""
    return None if count is None else EPOCH + count * MICROSECOND


def timestamp_literal(dt: datetime | None) -> Column:
    """Create a nullable timestamp literal."""
    return F.timestamp_micros(F.lit(None if dt is None else to_micros(dt)).cast("long"))


def is_between(ts: Column, since: datetime | None, until: datetime | None) -> Column:
    """Check whether `ts` is within the inclusive bounds. A bound of None is ignored."""
    meets_lower_bound = F.lit(True) if since is None else ts >= timestamp_literal(since)
    return (
        meets_lower_bound
        if until is None
        else meets_lower_bound & (ts <= timestamp_literal(until))
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(offset))


def floor_to_period(
    ts: Column | str, length: timedelta, origin: datetime = EPOCH
) -> Column:
    """Round `ts` down to the start of its period, with periods of `length` aligned to `origin`."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros - to_micros(origin), to_micros(length))
    )


def period_number(
    ts: Column | str, length: timedelta, origin: datetime = EPOCH
) -> Column:
    """Return the index of the period containing `ts`: zero at `origin` and negative before it."""
    return floor_div(F.unix_micros(ts) - to_micros(origin), to_micros(length))


def period_start(
    period_index: Column, length: timedelta, origin: datetime = EPOCH
) -> Column:
    """Return the start timestamp of a period; the inverse of `period_number`."""
    return F.timestamp_micros(
        period_index.cast("long") * to_micros(length) + to_micros(origin)
    )


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(ts, DAY).cast("int"))


def utc_week(ts: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week, as a date."""
    return week_start_date(utc_day(ts))


def week_start_date(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def month_start_date(day: Column | str) -> Column:
    """Return the first day of a date's month."""
    return F.date_sub(day, F.dayofmonth(day) - 1)


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at which a UTC date begins."""
    return period_start(F.unix_date(day), DAY)


def format_iso_timestamp(ts: Column | str) -> Column:
    """Format as ISO-8601, e.g. 2024-03-01T10:30:00Z, with three or six fractional digits only when needed."""
    epoch_micros = F.unix_micros(ts)
    utc_ntz = F.timestamp_add(
        "MICROSECOND", epoch_micros, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    text = F.replace(utc_ntz.cast("string"), F.lit(" "), F.lit("T"))
    # The cast strips trailing zeros from the fractional seconds; pad back to three or six digits.
    last_digit_group = F.when(epoch_micros % 1000 != 0, epoch_micros % 1000).otherwise(
        floor_div(epoch_micros, 1000) % 1000
    )
    suffix = (
        F.when(last_digit_group == 0, "Z")
        .when(last_digit_group % 100 == 0, "00Z")
        .when(last_digit_group % 10 == 0, "0Z")
        .otherwise("Z")
    )
    return F.concat(text, suffix)
