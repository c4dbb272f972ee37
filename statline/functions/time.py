"""Time helpers for ``timestamp_ntz`` columns (wall-clock times without a zone).

Differences use ``timestampdiff`` in microseconds, which is exact for
``timestamp_ntz`` and does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_between(start, end) -> Column:
    """``end - start`` in (fractional) seconds."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / 1e6


def iso_weekday(ts) -> Column:
    """Day of week, 1 = Monday ... 7 = Sunday."""
    return (F.weekday(_col(ts)) + 1).cast("int")


def month_start(ts) -> Column:
    """First day of the month as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def week_monday(ts) -> Column:
    """Monday of the ISO week as a date."""
    d = F.to_date(_col(ts))
    return F.date_sub(d, F.weekday(d))


def hour_floor(ts) -> Column:
    """Timestamp truncated to the hour, kept as ``timestamp_ntz``."""
    return F.date_trunc("hour", _col(ts)).cast("timestamp_ntz")


def minute_floor(ts) -> Column:
    return F.date_trunc("minute", _col(ts)).cast("timestamp_ntz")
