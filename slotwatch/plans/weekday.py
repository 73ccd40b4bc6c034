"""The mean detector on the current bucket's own weekday.

Traffic has a weekly rhythm that a band over the last 14 dates averages away.
Here the sample is the same time of day exactly one, two, … weeks earlier. Only
those buckets and the current one are read from the logs.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.functions.buckets import floor_moment, in_range, lookback_range
from slotwatch.functions.numeric import ordered_mean, ordered_std, sorted_sample
from slotwatch.functions.verdicts import verdict_columns
from slotwatch.operators import rollup
from slotwatch.operators.detectors import Series, with_bands
from slotwatch.plans.metrics import metrics_long_sql
from slotwatch.plans.snapshot import CHECK_RANGE_SQL, resolve_as_of
from slotwatch.settings import DetectorSettings
from slotwatch.sources.logs import read_feed_actions, read_message_actions

# Reference SQL (DuckDB dialect) with the default two weeks, as of the newest arrival.
WEEKDAY_MEAN_BAND_SQL = f"""
WITH {CHECK_RANGE_SQL},
lng AS ({metrics_long_sql()}),
cur AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, MAX(time)) AS c
    FROM (SELECT time FROM frows UNION ALL SELECT time FROM mrows)),
smp AS (
    SELECT l.metric, ANY_VALUE(cur.c) AS ts, MAX(l.value) FILTER (WHERE l.ts = cur.c) AS value,
           COUNT(l.value) FILTER (WHERE l.ts < cur.c) AS n, AVG(l.value) FILTER (WHERE l.ts < cur.c) AS mean,
           STDDEV_SAMP(l.value) FILTER (WHERE l.ts < cur.c) AS std
    FROM lng l JOIN cur ON l.ts IN (cur.c, cur.c - INTERVAL 7 DAY, cur.c - INTERVAL 14 DAY)
    GROUP BY l.metric),
band AS (
    SELECT *, round_even((mean - std - 0.05::DOUBLE * mean) * 10, 0) / 10 + 0.0 AS low,
           round_even((mean + std + 0.05::DOUBLE * mean) * 10, 0) / 10 + 0.0 AS up
    FROM smp),
judged AS (
    SELECT *, CASE WHEN value IS NULL THEN 'no_value' WHEN low IS NULL THEN 'no_baseline' ELSE 'ok' END AS status,
           round_even(value * 10, 0) / 10 BETWEEN low AND up AS inside
    FROM band),
placed AS (
    SELECT *, CASE WHEN status = 'ok' AND NOT inside THEN CASE WHEN value < low THEN 'lower' ELSE 'upper' END END AS side,
           CASE WHEN status <> 'ok' THEN NULL WHEN inside THEN 0.0::DOUBLE
                WHEN value < low THEN (low - value) / nullif(low, 0) ELSE (value - up) / nullif(up, 0) END AS deviation
    FROM judged)
SELECT metric, ts, value, n, mean, std, low, up, side, deviation,
       side IS NOT NULL AND coalesce(deviation > 0.05::DOUBLE, TRUE) AS is_alert, status
FROM placed
"""


def weekday_mean_band(spark: SparkSession, data_dir: str, as_of=None, weeks: int = 2) -> DataFrame:
    """Mean band and verdict of the current bucket from the same weekday and time of the last `weeks` weeks.

    An empty bucket gives no value and nothing takes its place. No rows when the
    range of the check holds none.
    """
    if weeks < 1:
        raise ValueError("weeks must be at least 1")
    settings = DetectorSettings()
    start, end = lookback_range(resolve_as_of(spark, data_dir, as_of), settings.bucket_minutes, settings.lookback_days)
    feed, messages = read_feed_actions(spark, data_dir), read_message_actions(spark, data_dir)
    checked = feed.select("time").unionAll(messages.select("time")).where(in_range("time", start, end))
    newest = checked.agg(F.max("time")).first()[0]
    if newest is None:
        current, wanted = start, F.lit(False)
    else:
        current, length = floor_moment(newest, settings.bucket_minutes), dt.timedelta(minutes=settings.bucket_minutes)
        begins = [current - dt.timedelta(weeks=k) for k in range(weeks + 1)]
        wanted = reduce(or_, (in_range("time", begin, begin + length) for begin in begins))
    series = rollup.to_long(rollup.merged_metrics(feed.where(wanted), messages.where(wanted), settings.bucket_minutes))
    now = F.lit(current).cast("timestamp_ntz")
    samples = series.groupBy("metric").agg(
        F.max(F.when(F.col("ts") == now, F.col("value"))).alias("value"),
        sorted_sample(F.when(F.col("ts") < now, F.col("value"))).alias("xs"),
    )
    statistics = samples.withColumn("mean", ordered_mean("xs")).select(
        "metric", now.alias("ts"), "value", F.size("xs").cast("long").alias("n"), "mean", ordered_std("xs", "mean").alias("std")
    )
    banded = with_bands(statistics, Series(series, settings=settings), ["mean"]).withColumnsRenamed({"mean_low": "low", "mean_up": "up"})
    verdict = verdict_columns(tolerance=settings.tolerance)
    return banded.select("*", *[verdict[name].alias(name) for name in ("side", "deviation", "is_alert", "status")])
