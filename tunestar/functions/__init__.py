"""Column expressions shared by the builds, loaders and reports."""

from tunestar.functions.dates import (
    calendar_parts,
    epoch_ms_to_timestamp,
    event_date,
    hour_start,
    iso_week,
    weekday_sunday0,
)
from tunestar.functions.values import byte_length, to_decimal0, to_double, to_whole

__all__ = [
    "byte_length",
    "calendar_parts",
    "epoch_ms_to_timestamp",
    "event_date",
    "hour_start",
    "iso_week",
    "to_decimal0",
    "to_double",
    "to_whole",
    "weekday_sunday0",
]
