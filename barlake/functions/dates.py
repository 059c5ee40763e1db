"""Conversions between dates, ``yyyyMMdd`` keys and UTC timestamps.

All conversions are independent of the session time zone.
"""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    datediff,
    dayofmonth,
    floor,
    hour,
    lit,
    make_date,
    minute,
    month,
    timestamp_add,
    unix_date,
    unix_micros,
    when,
    year,
)

from barlake.schemas import BIGINT, INT, UTC_TIME

_ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d{2}:?\d{2})"


def to_date_key(day: date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def to_date(key: int) -> date:
    try:
        return datetime.strptime(f"{key:08}", "%Y%m%d").date()
    except ValueError:
        raise ValueError(f"{key} is not a date written as yyyyMMdd") from None


def run_date_or_today(key: int | None) -> int:
    """Validate and return the date key, defaulting to the current UTC date if it is None."""
    return to_date_key(
        datetime.now(timezone.utc).date() if key is None else to_date(key)
    )


def shift_date_key(key: int, days: int) -> int:
    return to_date_key(to_date(key) + timedelta(days=days))


def date_keys_between(start_key: int, end_key: int) -> list[int]:
    """Return the key of every calendar date from ``start_key`` to ``end_key``, inclusive."""
    return [
        shift_date_key(start_key, n)
        for n in range((to_date(end_key) - to_date(start_key)).days + 1)
    ]


def date_key(day: Column) -> Column:
    """Return the ``yyyyMMdd`` key of a date or a timestamp without time zone."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def month_key(key: Column) -> Column:
    """Return the ``yyyyMM`` month of a date key."""
    return (key / 100).cast(INT)


def date_from_key(key: Column) -> Column:
    return make_date((key / 10000).cast(INT), month_key(key) % 100, key % 100)


def days_between(start_key: Column, end_key: Column) -> Column:
    """Return the number of calendar days from ``start_key`` to ``end_key``."""
    return datediff(date_from_key(end_key), date_from_key(start_key))


def utc_midnight(day: date) -> Column:
    return lit(day.isoformat()).cast(UTC_TIME)


def period_number(utc_time: Column, minutes: int) -> Column:
    """Return the index of the tumbling window of the given length, counted from the Unix epoch."""
    epoch_hours = unix_date(utc_time.cast("date")).cast(BIGINT) * 24 + hour(utc_time)
    return floor((epoch_hours * 60 + minute(utc_time)) / minutes)


def hour_start(utc_time: Column) -> Column:
    midnight = utc_time.cast("date").cast(UTC_TIME)
    return timestamp_add("HOUR", hour(utc_time), midnight)


def parse_utc(text: Column) -> Column:
    """Parse an ISO 8601 timestamp to UTC, or null if invalid. A missing offset means UTC."""
    with_offset = when(
        text.rlike(rf"{_ISO_TIMESTAMP_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text
    ).when(text.rlike(rf"{_ISO_TIMESTAMP_PATTERN}\z"), concat(text, lit("Z")))
    micros = unix_micros(with_offset.try_cast("timestamp"))
    return timestamp_add("MICROSECOND", micros, utc_midnight(date(1970, 1, 1)))
