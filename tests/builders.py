"""Small hand-built inputs for the tests (all values are invented for the tests)."""

import datetime as dt

from slotwatch.sources import schemas


def t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def feed_df(spark, rows):
    """rows: (time, user_id, action) tuples; other columns get fixed values."""
    full = [
        (None if r[0] is None else t(r[0]), r[1], r[2], 1, "Android", "ads", "Russia", "Moscow",
         t(r[3]) if len(r) > 3 else (None if r[0] is None else t(r[0]) + dt.timedelta(seconds=2)))
        for r in rows
    ]
    return spark.createDataFrame(full, schemas.FEED_ACTIONS)


def message_df(spark, rows):
    """rows: (time, user_id) tuples."""
    full = [
        (None if r[0] is None else t(r[0]), r[1], 7, "iOS", "organic", "Russia", "Moscow",
         t(r[2]) if len(r) > 2 else (None if r[0] is None else t(r[0]) + dt.timedelta(seconds=2)))
        for r in rows
    ]
    return spark.createDataFrame(full, schemas.MESSAGE_ACTIONS)


def daily_views(start_day: str, counts, hm: str = "10:45", user_base: int = 1000):
    """Feed rows giving `counts[i]` views at hm on consecutive dates from start_day."""
    day0 = dt.date.fromisoformat(start_day)
    rows = []
    for i, c in enumerate(counts):
        when = dt.datetime.combine(day0 + dt.timedelta(days=i), dt.time.fromisoformat(hm)) + dt.timedelta(minutes=1)
        for j in range(c):
            rows.append((when.isoformat(sep=" "), user_base + j, "view"))
    return rows
