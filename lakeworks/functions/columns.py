"""Money, time and ordering expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
UTC = _dt.timezone.utc


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents_to_usd(cents: str | Column) -> Column:
    """Dollars as a double: integer cents divided once by 100."""
    return col(cents).cast("double") / F.lit(100.0)


def round_half_up_cents(total_cents: Column, count: Column) -> Column:
    """``total_cents / count`` rounded half up to whole cents, exactly.

    Integer arithmetic avoids the binary rounding of doubles: for
    non-negative totals, floor((2 * total + count) / (2 * count)).
    """
    t = total_cents.cast("long")
    n = count.cast("long")
    up = F.call_function("div", t * 2 + n, n * 2)
    down = -F.call_function("div", -t * 2 + n, n * 2)
    return F.when(t >= 0, up).otherwise(down)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_start(ts: str | Column) -> Column:
    """The instant at midnight UTC that starts the day of ``ts``."""
    micros = F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)) * F.lit(MICROS_PER_DAY)
    return F.timestamp_micros(micros.cast("long"))


def hours_between(end: str | Column, start: str | Column) -> Column:
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))).cast("double") / F.lit(
        float(MICROS_PER_HOUR))


def to_instant(value) -> _dt.datetime:
    """Accept a datetime, a date or ISO text and return an aware UTC datetime."""
    if isinstance(value, _dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day, tzinfo=UTC)
    text = str(value).strip().replace("Z", "+00:00")
    parsed = _dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def ts_lit(value) -> Column:
    """A timestamp literal for an instant given as datetime, date or text."""
    return F.lit(to_instant(value)).cast("timestamp")


def is_blank_id(c: str | Column) -> Column:
    """True for a null or empty identifier; space-padded ids are not blank."""
    return col(c).isNull() | (col(c) == F.lit(""))
