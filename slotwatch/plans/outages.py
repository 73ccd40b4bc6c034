"""Silent slices: buckets in which a slice that usually has rows has none.

The detectors only score buckets that hold rows, so a slice that falls silent
never alerts. Absence is derived from the rows around it: between two
dates on which a slice has rows at a time of day, and for ``lookback_days``
after the last one, it is missing. No grid of slices and buckets is built.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwatch.functions.buckets import parse_moment, slot_of
from slotwatch.settings import SLICE_KEYS
from slotwatch.sources.logs import read_feed_actions, read_message_actions

# Reference SQL (DuckDB dialect): every slice on every date and time of day it could be missing, looked up one by one.
SLICE_MISSING_BUCKETS_SQL = """
WITH r AS (
    SELECT 'feed' AS log, os, source, country, time_bucket(INTERVAL 15 MINUTE, time) AS ts FROM feed_actions WHERE time IS NOT NULL
    UNION ALL
    SELECT 'messages', os, source, country, time_bucket(INTERVAL 15 MINUTE, time) FROM message_actions WHERE time IS NOT NULL),
c AS (SELECT log, os, source, country, ts, COUNT(*) AS n FROM r GROUP BY ALL),
possible AS (
    SELECT log, os, source, country, ts + k * INTERVAL 1 DAY AS ts, SUM(n) AS usual_rows
    FROM c, range(1, 15) AS g(k) GROUP BY ALL)
SELECT p.log, p.os, p.source, p.country, p.ts, CAST(p.usual_rows AS BIGINT) AS usual_rows
FROM possible p
WHERE EXISTS (SELECT 1 FROM c WHERE c.log = p.log AND c.ts = p.ts)
  AND NOT EXISTS (SELECT 1 FROM c WHERE c.log = p.log AND c.ts = p.ts AND c.os IS NOT DISTINCT FROM p.os
                  AND c.source IS NOT DISTINCT FROM p.source AND c.country IS NOT DISTINCT FROM p.country)
"""


def slice_missing_buckets(
    spark: SparkSession, data_dir: str, start=None, end=None, bucket_minutes: int = 15, lookback_days: int = 14
) -> DataFrame:
    """Buckets of [start, end) without a row of a slice that had some at that time of day on the dates before.

    Each log is taken on its own, and only buckets in which it has other rows
    count. `usual_rows` adds up the slice's rows on those dates.
    """
    seen = F.col("time").isNotNull()
    if start is not None:
        midnight = dt.datetime.combine(parse_moment(start).date(), dt.time()) - dt.timedelta(days=lookback_days)
        seen = seen & (F.col("time") >= F.lit(midnight).cast("timestamp_ntz"))
    if end is not None:
        seen = seen & (F.col("time") < F.lit(parse_moment(end)).cast("timestamp_ntz"))
    day, slot = F.unix_date(F.to_date("time")), slot_of("time", bucket_minutes)
    logs = {"feed": read_feed_actions(spark, data_dir), "messages": read_message_actions(spark, data_dir)}
    feed, messages = (
        rows.where(seen).select(F.lit(log).alias("log"), *SLICE_KEYS, day.alias("day"), slot.alias("slot")) for log, rows in logs.items()
    )
    counts = feed.unionByName(messages).groupBy("log", *SLICE_KEYS, "slot", "day").agg(F.count("*").alias("n"))

    same_time = Window.partitionBy("log", *SLICE_KEYS, "slot").orderBy("day")
    recent = F.collect_list(F.struct("day", "n")).over(same_time.rangeBetween(1 - lookback_days, 0))
    last = F.col("day") + lookback_days
    until = F.least(F.coalesce(F.lead("day").over(same_time) - 1, last), last)
    gaps = counts.select("*", recent.alias("recent"), until.alias("until")).where("until > day")
    missing = gaps.select("log", *SLICE_KEYS, "slot", "recent", F.explode(F.sequence(F.col("day") + 1, F.col("until"))).alias("day"))
    in_reach = F.filter("recent", lambda x: x["day"] >= F.col("day") - lookback_days)
    usual = F.aggregate(in_reach, F.lit(0).cast("long"), lambda total, x: total + x["n"])

    busy = counts.select("log", "day", "slot").distinct()
    ts = F.timestamp_add("MINUTE", F.col("slot") * bucket_minutes, F.date_from_unix_date("day").cast("timestamp_ntz"))
    found = missing.join(busy, ["log", "day", "slot"], "left_semi").select("log", *SLICE_KEYS, ts.alias("ts"), usual.alias("usual_rows"))
    return found if start is None else found.where(F.col("ts") >= F.lit(parse_moment(start)).cast("timestamp_ntz"))
