"""Date and TIMESTAMP_NTZ helpers. All results are independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    expr,
    floor,
    hour,
    lit,
    lpad,
    minute,
    month,
    second,
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def to_epoch_millis(day: date) -> int:
    """Return the epoch milliseconds at midnight UTC on the given date."""
    return (day - date(1970, 1, 1)) // timedelta(milliseconds=1)


def day_start(day: Column | date) -> Column:
    """Return the timestamp at the start of the given date."""
    return lit(day).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    """Convert a duration to an interval literal in whole seconds."""
    return expr(f"INTERVAL {duration // timedelta(seconds=1)} SECONDS")


def _to_epoch_seconds(moment: Column) -> Column:
    return (moment - expr(_EPOCH)).cast("decimal(18,6)")


def epoch_millis(moment: Column) -> Column:
    """Convert a timestamp, interpreted as UTC, to whole epoch milliseconds."""
    return floor(_to_epoch_seconds(moment) * 1000).cast("long")


def time_bucket(moment: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp."""
    return floor(floor(_to_epoch_seconds(moment)).cast("long") / width.total_seconds())


def time_bucket_start(bucket: Column, width: timedelta) -> Column:
    """Return the start timestamp of a bucket from :func:`time_bucket`."""
    return expr(_EPOCH) + interval(width) * bucket


def format_month_day(day: Column) -> Column:
    """Format a date as MMdd."""
    return lpad((month(day) * 100 + dayofmonth(day)).cast("string"), 4, "0")


def month_to_second(moment: Column) -> Column:
    """Format a timestamp as MMddHHmmss."""
    time_of_day = hour(moment) * 10000 + minute(moment) * 100 + second(moment)
    return concat(
        format_month_day(moment.cast("date")), lpad(time_of_day.cast("string"), 6, "0")
    )
