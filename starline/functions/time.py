"""Time expressions for epoch-millisecond logs.

All results are ``timestamp_ntz`` holding UTC wall time, built by adding
seconds to the epoch so that they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Weekday numbering conventions used by the star variants.
MONDAY_0 = "monday0"  # Monday 0 .. Sunday 6
SUNDAY_0 = "sunday0"  # Sunday 0 .. Saturday 6
SUNDAY_1 = "sunday1"  # Sunday 1 .. Saturday 7


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c, divisor: int) -> Column:
    """Exact integer floor division of a long (also for negative values)."""
    c = _col(c)
    return ((c - F.pmod(c, F.lit(divisor))) / F.lit(divisor)).cast("long")


def from_epoch_ms(c) -> Column:
    """Epoch milliseconds to a UTC ``timestamp_ntz``, millisecond fraction kept."""
    return F.timestamp_add("MILLISECOND", _col(c).cast("long"), F.expr(_EPOCH_NTZ))


def from_epoch_ms_seconds(c) -> Column:
    """Epoch milliseconds floored to whole seconds, as UTC ``timestamp_ntz``.

    This is the grain of ``start_time`` in every star table. Times before
    1970 floor towards the past, like a calendar would.
    """
    return F.timestamp_add("SECOND", floor_div(c, 1000), F.expr(_EPOCH_NTZ))


def format_timestamp(c) -> Column:
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")


def weekday_number(c, convention: str) -> Column:
    c = _col(c)
    if convention == MONDAY_0:
        return F.weekday(c)
    if convention == SUNDAY_0:
        return F.dayofweek(c) - 1
    if convention == SUNDAY_1:
        return F.dayofweek(c)
    raise ValueError(f"unknown weekday convention: {convention!r}")


def calendar_columns(c, convention: str) -> list[Column]:
    """hour, day, ISO week, month, calendar year and weekday of a timestamp."""
    c = _col(c)
    return [
        F.hour(c).alias("hour"),
        F.dayofmonth(c).alias("day"),
        F.weekofyear(c).alias("week"),
        F.month(c).alias("month"),
        F.year(c).alias("year"),
        weekday_number(c, convention).cast("int").alias("weekday"),
    ]
