"""Time buckets: floor an event time to its bucket, label it, bound a lookback.

Buckets are floored within the calendar day, so with a length that divides a
day every date has the same slots 0 .. slots_per_day - 1. All expressions are
built-in Spark functions and stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwatch.settings import MINUTES_PER_DAY


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slot_of(t, bucket_minutes: int = 15) -> Column:
    """Index of the bucket within its day, 0 .. 1440 / bucket_minutes - 1."""
    t = _col(t)
    minute_of_day = F.hour(t) * 60 + F.minute(t)
    return F.floor(minute_of_day / F.lit(bucket_minutes)).cast("int")


def day_start(t) -> Column:
    """Midnight of the date of t, as a timestamp without zone."""
    return F.to_date(_col(t)).cast("timestamp_ntz")


def bucket_start(t, bucket_minutes: int = 15) -> Column:
    """t floored to a whole multiple of bucket_minutes within its day."""
    t = _col(t)
    return F.timestamp_add("MINUTE", slot_of(t, bucket_minutes) * bucket_minutes, day_start(t))


def hm_label(ts) -> Column:
    """Time of day as 'HH:MM' on a 24-hour clock."""
    return F.date_format(_col(ts), "HH:mm")


def slot_label(slot, bucket_minutes: int = 15) -> Column:
    """'HH:MM' of a slot number."""
    minutes = _col(slot) * bucket_minutes
    return F.format_string("%02d:%02d", F.floor(minutes / 60).cast("int"), (minutes % 60).cast("int"))


def with_labels(df: DataFrame, bucket_minutes: int = 15) -> DataFrame:
    """Add event_date, hm and slot for the bucket start ts."""
    return df.withColumns(
        {"event_date": F.to_date("ts"), "hm": hm_label("ts"), "slot": slot_of("ts", bucket_minutes)}
    )


def with_bucket(df: DataFrame, bucket_minutes: int = 15, time_col: str = "time") -> DataFrame:
    """Add ts, event_date, hm and slot for the event time column."""
    return with_labels(df.withColumn("ts", bucket_start(time_col, bucket_minutes)), bucket_minutes)


def parse_moment(value) -> dt.datetime:
    """Accept a datetime or an ISO string; return a naive datetime."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value)).replace(tzinfo=None)


def parse_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def floor_moment(moment: dt.datetime, bucket_minutes: int = 15) -> dt.datetime:
    """Start of the bucket holding a moment (driver-side scalar)."""
    midnight = dt.datetime(moment.year, moment.month, moment.day)
    minute_of_day = moment.hour * 60 + moment.minute
    return midnight + dt.timedelta(minutes=minute_of_day // bucket_minutes * bucket_minutes)


def lookback_range(as_of, bucket_minutes: int = 15, lookback_days: int = 14) -> tuple[dt.datetime, dt.datetime]:
    """Event-time range a check at as_of reads: [midnight of date(as_of) - lookback, bucket start of as_of).

    It is a calendar range, not a rolling number of hours.
    """
    moment = parse_moment(as_of)
    midnight = dt.datetime(moment.year, moment.month, moment.day)
    return midnight - dt.timedelta(days=lookback_days), floor_moment(moment, bucket_minutes)


def in_range(t, start: dt.datetime, end: dt.datetime) -> Column:
    """start <= t < end with literal bounds, so the predicate reaches the Parquet scan."""
    t = _col(t)
    return (t >= F.lit(start).cast("timestamp_ntz")) & (t < F.lit(end).cast("timestamp_ntz"))


def check_slots_per_day(bucket_minutes: int) -> int:
    if bucket_minutes <= 0 or MINUTES_PER_DAY % bucket_minutes:
        raise ValueError("bucket_minutes must divide 1440")
    return MINUTES_PER_DAY // bucket_minutes
