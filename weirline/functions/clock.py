"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
FIRST_CALENDAR_MS = -62_135_596_800_000
LAST_CALENDAR_MS = 253_402_300_799_999


def micros(span: timedelta) -> int:
    return span // timedelta(microseconds=1)


def interval_text(span: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{micros(span)} microseconds"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def shifted(time: Column | str, span: timedelta) -> Column:
    """Add ``span`` to ``time``, independent of daylight saving time."""
    return F.timestamp_micros(F.unix_micros(time) + micros(span))


def floor_time(
    time: Column | str, step: timedelta, offset: timedelta = timedelta(0)
) -> Column:
    """Round ``time`` down to the nearest boundary at a multiple of ``step`` plus ``offset``."""
    epoch_us = F.unix_micros(time)
    return F.timestamp_micros(
        epoch_us - F.pmod(epoch_us - micros(offset), F.lit(micros(step)))
    )


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded toward negative infinity."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), 1000)


def utc_date(time: Column | str) -> Column:
    return F.date_from_unix_date(
        floor_div(F.unix_micros(time), micros(DAY)).cast("int")
    )


def utc_hour(time: Column | str) -> Column:
    return F.pmod(floor_div(F.unix_micros(time), micros(HOUR)), F.lit(24)).cast("int")


def from_epoch_millis(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside the years 1 to 9999."""
    in_range = epoch_ms.between(FIRST_CALENDAR_MS, LAST_CALENDAR_MS)
    return F.timestamp_millis(F.when(in_range, epoch_ms))


def date_to_epoch_millis(date: Column | str) -> Column:
    """Convert a date to epoch milliseconds at midnight UTC."""
    return F.unix_date(date).cast("long") * (micros(DAY) // 1000)
