"""Date arithmetic on dates and TIMESTAMP_NTZ values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(column: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return F.trunc(F.to_date(column), "week")


def month_start(column: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(column), "month")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which converts through the session time zone."""
    return timestamp_at(F.to_date(timestamp), F.hour(timestamp) * 3600)


def time_slot(timestamp: Column | str, slot_minutes: int) -> Column:
    """Return the index of the `slot_minutes`-long time bucket containing `timestamp`. Indices increase with time."""
    epoch_min = (
        F.unix_date(F.to_date(timestamp)).cast("bigint") * 1440
        + F.hour(timestamp) * 60
        + F.minute(timestamp)
    )
    return F.floor(epoch_min / slot_minutes)


def timestamp_at(date: Column, seconds: Column) -> Column:
    """Return the timestamp `seconds` after the start of `date`."""
    return date.cast("timestamp_ntz") + seconds * F.expr("INTERVAL 1 SECOND")


def date_sequence(start: Column, end: Column, step: int = 1) -> Column:
    """Return the dates from `start` to `end` inclusive, `step` days apart, or null if `start` is after `end`."""
    offsets = F.sequence(F.lit(0), F.datediff(end, start), F.lit(step))
    return F.when(
        start <= end, F.transform(offsets, lambda offset: F.date_add(start, offset))
    )
