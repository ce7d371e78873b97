"""Epoch conversion and calendar parts, independent of the session time zone.

Event instants arrive as epoch milliseconds.  The warehouse keeps whole seconds
as a timestamp *without* time zone: the epoch plus ``ts div 1000`` seconds, so
the fraction is dropped toward zero (1764547199999 gives 2025-11-30 23:59:59).
``timestamp_seconds`` would follow the session zone, so it is not used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ts: Column | str) -> Column:
    """Epoch milliseconds (bigint) to a timestamp_ntz of whole seconds."""
    seconds = F.call_function("div", _col(ts), F.lit(1000))
    return F.expr(EPOCH_NTZ) + F.expr("INTERVAL 1 SECOND") * seconds


def hour_start(ts: Column | str) -> Column:
    """Start of the hour (timestamp_ntz) holding an epoch-millisecond instant, by arithmetic
    on epoch seconds, so no session time zone is involved."""
    seconds = F.call_function("div", _col(ts), F.lit(1000))
    return F.expr(EPOCH_NTZ) + F.expr("INTERVAL 1 SECOND") * (seconds - F.pmod(seconds, F.lit(3600)))


def event_date(ts: Column | str) -> Column:
    """Calendar date of the start time of an epoch-millisecond instant."""
    return epoch_ms_to_timestamp(ts).cast("date")


def iso_week(start_time: Column | str) -> Column:
    """ISO 8601 week number: weeks start on Monday; week 1 holds the first Thursday."""
    return F.weekofyear(_col(start_time))


def weekday_sunday0(start_time: Column | str) -> Column:
    """Day of the week from 0 for Sunday to 6 for Saturday."""
    return F.dayofweek(_col(start_time)) - 1


def calendar_parts(start_time: Column | str) -> list[Column]:
    """hour, day, week, month, year and weekday of a timestamp_ntz, as ints.

    ``year`` is the calendar year, not the ISO week-year, so 2025-12-31 has
    week 1 and year 2025.
    """
    st = _col(start_time)
    return [
        F.hour(st).alias("hour"),
        F.dayofmonth(st).alias("day"),
        iso_week(st).alias("week"),
        F.month(st).alias("month"),
        F.year(st).alias("year"),
        weekday_sunday0(st).alias("weekday"),
    ]
