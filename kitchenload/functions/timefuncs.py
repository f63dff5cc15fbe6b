"""Time functions on zone-less timestamps and the business clock.

A business day runs past midnight: items rung between 00:00 and 04:00
(inclusive) belong to the previous business date, and on the business clock
their hour is counted as 24 and later (00:15 -> 24.25, 04:00 -> 28.0).
Timestamps are counted in microseconds and arithmetic is done on these numbers, so no
session time zone is involved and no calendar is consulted for each row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark asks for a format here; it is used for text only, and a timestamp keeps its clock time.
_FORMAT = "yyyy-MM-dd HH:mm:ss"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
SLOT_MINUTES = 15


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp."""
    return F.unix_micros(F.to_timestamp_ltz(_c(ts), F.lit(_FORMAT)))


def from_epoch_micros(us: str | Column) -> Column:
    """Zone-less timestamp from microseconds since 1970-01-01."""
    return F.to_timestamp_ntz(F.timestamp_micros(_c(us)), F.lit(_FORMAT))


def add_micros(ts: str | Column, us: str | Column) -> Column:
    return from_epoch_micros(epoch_micros(ts) + _c(us))


def add_minutes(ts: str | Column, minutes: str | Column | int) -> Column:
    m = F.lit(minutes) if isinstance(minutes, int) else _c(minutes)
    return add_micros(ts, (m * F.lit(MICROS_PER_MINUTE).cast("long")).cast("long"))


def micros_between(start: str | Column, end: str | Column) -> Column:
    return epoch_micros(end) - epoch_micros(start)


def signed_seconds(start: str | Column, end: str | Column) -> Column:
    """end - start in whole seconds, fractions truncated toward zero."""
    us = micros_between(start, end)
    return ((us - us % F.lit(MICROS_PER_SECOND)) / F.lit(MICROS_PER_SECOND)).cast("long")


def seconds_between_truncated(start: str | Column, end: str | Column) -> Column:
    """Whole seconds between the two timestamps after truncating each to the second."""
    s = F.floor(epoch_micros(start) / MICROS_PER_SECOND)
    e = F.floor(epoch_micros(end) / MICROS_PER_SECOND)
    return (e - s).cast("long")


def round_to_minute(ts: str | Column) -> Column:
    """Nearest minute; exact half minutes go to the even minute."""
    minutes = F.rint(epoch_micros(ts) / F.lit(float(MICROS_PER_MINUTE)))
    return from_epoch_micros((minutes * MICROS_PER_MINUTE).cast("long"))


def truncate_to_minute(ts: str | Column) -> Column:
    us = epoch_micros(ts)
    return from_epoch_micros(us - F.pmod(us, F.lit(MICROS_PER_MINUTE)))


def order_minute(ts: str | Column, mode: str = "round") -> Column:
    """The minute an order is keyed by: nearest minute (ties to even) or truncated."""
    if mode == "round":
        return round_to_minute(ts)
    if mode == "truncate":
        return truncate_to_minute(ts)
    raise ValueError(f"unknown minute mode {mode!r}")


def floor_to_slot(ts: str | Column, minutes: int = SLOT_MINUTES) -> Column:
    """Start of the ``minutes``-wide slot holding ``ts``."""
    width = minutes * MICROS_PER_MINUTE
    us = epoch_micros(ts)
    return from_epoch_micros(us - F.pmod(us, F.lit(width)))


def business_clock(hour: Column, minute: Column) -> Column:
    """Clock value h + m/60, plus 24 when the time is at or before 04:00."""
    base = hour.cast("double") + minute.cast("double") / 60.0
    past_midnight = (hour < 4) | ((hour == 4) & (minute == 0))
    return F.when(past_midnight, base + 24.0).otherwise(base)


def ts_business_clock(ts: str | Column) -> Column:
    """Business clock of a timestamp, using its hour and minute."""
    return business_clock(F.hour(_c(ts)), F.minute(_c(ts)))


def floor_half(x: Column) -> Column:
    return F.floor(x * 2.0) / 2.0


def weekday(date: str | Column) -> Column:
    """Monday 0 .. Sunday 6."""
    return F.weekday(_c(date))


def mon_fri(date: str | Column) -> Column:
    return F.when(F.weekday(_c(date)) < 5, 1).otherwise(0)


def hhmm_label(ts: str | Column) -> Column:
    """'HH:MM' of a timestamp."""
    return F.date_format(_c(ts), "HH:mm")


def holiday_flag(desc: str | Column) -> Column:
    """1 when the calendar description is not a plain MM/dd/y date, 0 otherwise (null is 0)."""
    d = _c(desc)
    return F.when(d.isNull(), 0).when(d.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]"), 0).otherwise(1)


def hour_from_label(label: str | Column) -> Column:
    """'12 AM' -> 0, '1 AM' -> 1, '12 PM' -> 12, '11 PM' -> 23; other labels give null."""
    lab = F.trim(_c(label))
    parts = F.regexp_extract(lab, r"^([0-9]{1,2}) (AM|PM)$", 1)
    ampm = F.regexp_extract(lab, r"^([0-9]{1,2}) (AM|PM)$", 2)
    h = F.when(parts == "", None).otherwise(parts.try_cast("int"))
    valid = (h >= 1) & (h <= 12)
    return F.when(valid & (ampm == "AM"), F.pmod(h, F.lit(12))).when(
        valid & (ampm == "PM"), F.pmod(h, F.lit(12)) + 12
    ).cast("int")
