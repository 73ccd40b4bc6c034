"""Metric tables: buckets, roll-ups, the wide and long tables, slices and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.functions.buckets import bucket_start, with_bucket
from slotwatch.functions.numeric import interpolated_quantile, ordered_mean, ordered_std, sorted_sample
from slotwatch.operators import rollup
from slotwatch.settings import FEED_METRICS, MESSAGE_METRICS, METRICS, SLICE_KEYS
from slotwatch.sources.logs import read_feed_actions, read_message_actions

FEED_COLS = ("ts", "event_date", "hm", *FEED_METRICS)
MESSAGE_COLS = ("ts", "event_date", "hm", *MESSAGE_METRICS)

# Reference SQL (DuckDB dialect, tables as views under their own names) stating
# what the roll-up jobs below return; the tests compare each job with it.
_BUCKET_SQL = "CAST(time AS DATE) + to_minutes(CAST((hour(time) * 60 + minute(time)) // 15 * 15 AS BIGINT))"
_SLOT_SQL = "CAST((hour(time) * 60 + minute(time)) // 15 AS INTEGER)"

TIME_BUCKETS_SQL = f"""
SELECT time, user_id, action, {_BUCKET_SQL} AS ts, CAST(time AS DATE) AS event_date,
       strftime({_BUCKET_SQL}, '%H:%M') AS hm, {_SLOT_SQL} AS slot
FROM feed_actions
WHERE time IS NOT NULL
"""


def feed_rollup_sql(source: str = "feed_actions") -> str:
    """Reference SQL of the feed roll-up over a table or parenthesised query."""
    return f"""
    SELECT ts, CAST(ts AS DATE) AS event_date, strftime(ts, '%H:%M') AS hm, feed_users, views, likes,
           CASE WHEN views > 0 THEN CAST(likes AS DOUBLE) * 100 / views END AS ctr
    FROM (SELECT {_BUCKET_SQL} AS ts,
                 COUNT(DISTINCT user_id) AS feed_users,
                 COUNT(*) FILTER (WHERE action = 'view') AS views,
                 COUNT(*) FILTER (WHERE action = 'like') AS likes
          FROM {source} WHERE time IS NOT NULL GROUP BY 1)
    """


def message_rollup_sql(source: str = "message_actions") -> str:
    """Reference SQL of the message roll-up over a table or parenthesised query."""
    return f"""
    SELECT ts, CAST(ts AS DATE) AS event_date, strftime(ts, '%H:%M') AS hm, msg_users, sent_msgs
    FROM (SELECT {_BUCKET_SQL} AS ts, COUNT(DISTINCT user_id) AS msg_users, COUNT(user_id) AS sent_msgs
          FROM {source} WHERE time IS NOT NULL GROUP BY 1)
    """


def merged_metrics_sql(feed: str = "feed_actions", messages: str = "message_actions") -> str:
    """Reference SQL of the wide table: outer join of the two roll-ups on the bucket."""
    return f"""
    WITH f AS ({feed_rollup_sql(feed)}), m AS ({message_rollup_sql(messages)})
    SELECT COALESCE(f.ts, m.ts) AS ts, COALESCE(f.event_date, m.event_date) AS event_date,
           COALESCE(f.hm, m.hm) AS hm, f.feed_users, f.views, f.likes, f.ctr, m.msg_users, m.sent_msgs
    FROM f FULL OUTER JOIN m ON f.ts = m.ts
    """


def metrics_long_sql(feed: str = "feed_actions", messages: str = "message_actions") -> str:
    """Reference SQL of the long table: six rows per bucket, NULL values kept."""
    return f"""
    WITH w AS (
        SELECT *, CAST((hour(ts) * 60 + minute(ts)) // 15 AS INTEGER) AS slot
        FROM ({merged_metrics_sql(feed, messages)}))
    SELECT ts, event_date, hm, slot, 'feed_users' AS metric, CAST(feed_users AS DOUBLE) AS value FROM w
    UNION ALL SELECT ts, event_date, hm, slot, 'views', CAST(views AS DOUBLE) FROM w
    UNION ALL SELECT ts, event_date, hm, slot, 'likes', CAST(likes AS DOUBLE) FROM w
    UNION ALL SELECT ts, event_date, hm, slot, 'ctr', ctr FROM w
    UNION ALL SELECT ts, event_date, hm, slot, 'msg_users', CAST(msg_users AS DOUBLE) FROM w
    UNION ALL SELECT ts, event_date, hm, slot, 'sent_msgs', CAST(sent_msgs AS DOUBLE) FROM w
    """


FEED_METRICS_SQL = feed_rollup_sql()
MESSAGE_METRICS_SQL = message_rollup_sql()
MERGED_METRICS_SQL = merged_metrics_sql()
METRICS_LONG_SQL = metrics_long_sql()

FEED_SLICE_METRICS_SQL = f"""
SELECT ts, os, source, country, feed_users, views, likes,
       CASE WHEN views > 0 THEN CAST(likes AS DOUBLE) * 100 / views END AS ctr
FROM (SELECT {_BUCKET_SQL} AS ts, os, source, country,
             COUNT(DISTINCT user_id) AS feed_users,
             COUNT(*) FILTER (WHERE action = 'view') AS views,
             COUNT(*) FILTER (WHERE action = 'like') AS likes
      FROM feed_actions WHERE time IS NOT NULL GROUP BY 1, 2, 3, 4)
"""

MESSAGE_SLICE_METRICS_SQL = f"""
SELECT {_BUCKET_SQL} AS ts, os, source, country,
       COUNT(DISTINCT user_id) AS msg_users, COUNT(user_id) AS sent_msgs
FROM message_actions WHERE time IS NOT NULL GROUP BY 1, 2, 3, 4
"""

DAILY_METRIC_SUMMARY_SQL = """
WITH f AS (
    SELECT CAST(time AS DATE) AS event_date, COUNT(DISTINCT user_id) AS feed_users,
           COUNT(*) FILTER (WHERE action = 'view') AS views,
           COUNT(*) FILTER (WHERE action = 'like') AS likes
    FROM feed_actions WHERE time IS NOT NULL GROUP BY 1),
m AS (
    SELECT CAST(time AS DATE) AS event_date, COUNT(DISTINCT user_id) AS msg_users, COUNT(user_id) AS sent_msgs
    FROM message_actions WHERE time IS NOT NULL GROUP BY 1)
SELECT COALESCE(f.event_date, m.event_date) AS event_date, f.feed_users, f.views, f.likes,
       CASE WHEN f.views > 0 THEN CAST(f.likes AS DOUBLE) * 100 / f.views END AS ctr,
       m.msg_users, m.sent_msgs
FROM f FULL OUTER JOIN m ON f.event_date = m.event_date
"""

# Without bounds, the period runs from the first to the last bucket holding a row of either log.
MISSING_BUCKETS_SQL = f"""
WITH present AS (
    SELECT DISTINCT 'feed' AS log, {_BUCKET_SQL} AS ts FROM feed_actions WHERE time IS NOT NULL
    UNION
    SELECT DISTINCT 'messages' AS log, {_BUCKET_SQL} AS ts FROM message_actions WHERE time IS NOT NULL),
grid AS (
    SELECT unnest(generate_series(MIN(ts), MAX(ts), INTERVAL 15 MINUTE)) AS ts FROM present),
logs AS (SELECT * FROM (VALUES ('feed'), ('messages')) AS t(log))
SELECT logs.log, grid.ts
FROM logs JOIN grid ON TRUE
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.log = logs.log AND p.ts = grid.ts)
"""

# Over every date of the logs (no from_date / to_date).
SEASONAL_PROFILE_SQL = f"""
WITH long AS ({METRICS_LONG_SQL})
SELECT metric, hm, slot, COUNT(*) AS days, AVG(value) AS mean, STDDEV_SAMP(value) AS std,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
       MIN(value) AS min_value, MAX(value) AS max_value
FROM long WHERE value IS NOT NULL
GROUP BY metric, hm, slot
"""


def time_buckets(spark: SparkSession, data_dir: str, bucket_minutes: int = 15) -> DataFrame:
    """Each feed event with its bucket start, calendar date, 'HH:MM' label and slot."""
    feed = read_feed_actions(spark, data_dir).select("time", "user_id", "action")
    return with_bucket(feed.where(F.col("time").isNotNull()), bucket_minutes)


def feed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users, views, likes and CTR per 15-minute bucket."""
    return rollup.feed_rollup(read_feed_actions(spark, data_dir)).select(*FEED_COLS)


def message_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active senders and messages sent per 15-minute bucket."""
    return rollup.message_rollup(read_message_actions(spark, data_dir)).select(*MESSAGE_COLS)


def wide_metrics(spark: SparkSession, data_dir: str, bucket_minutes: int = 15) -> DataFrame:
    feed, msgs = read_feed_actions(spark, data_dir), read_message_actions(spark, data_dir)
    return rollup.merged_metrics(feed, msgs, bucket_minutes)


def merged_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table: six metrics per bucket, NULL for a log without rows in the bucket."""
    return wide_metrics(spark, data_dir).select(*rollup.WIDE_COLS)


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per bucket and metric."""
    return rollup.to_long(wide_metrics(spark, data_dir)).select("ts", "event_date", "hm", "slot", "metric", "value")


def feed_slice_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed metrics per bucket and (os, source, country) slice."""
    m = rollup.feed_rollup(read_feed_actions(spark, data_dir), keys=SLICE_KEYS)
    return m.select("ts", *SLICE_KEYS, *FEED_METRICS)


def message_slice_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message metrics per bucket and sender slice."""
    m = rollup.message_rollup(read_message_actions(spark, data_dir), keys=SLICE_KEYS)
    return m.select("ts", *SLICE_KEYS, *MESSAGE_METRICS)


def approx_feed_users(spark: SparkSession, data_dir: str, lg_registers: int = 14) -> DataFrame:
    """Active feed users per bucket and slice from a HyperLogLog sketch.

    The sketch grows with its group up to a fixed size and is near exact for
    small groups. It stays cheap when slices are too many for exact distinct
    counts, which shuffle every (group, user) pair.
    """
    feed = read_feed_actions(spark, data_dir).where(F.col("time").isNotNull())
    return (
        feed.withColumn("ts", bucket_start("time"))
        .groupBy("ts", *SLICE_KEYS)
        .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(lg_registers))), F.lit(0)).cast("double").alias("users_est"))
    )


def daily_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six metrics over whole dates (distinct users per day, not sums of buckets)."""
    feed = read_feed_actions(spark, data_dir).where(F.col("time").isNotNull())
    msgs = read_message_actions(spark, data_dir).where(F.col("time").isNotNull())
    f = feed.groupBy(F.to_date("time").alias("event_date")).agg(
        F.count_distinct("user_id").alias("feed_users"),
        F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "like").alias("likes"),
    )
    f = f.withColumn("ctr", F.try_divide(F.col("likes") * 100.0, F.col("views").cast("double")))
    m = msgs.groupBy(F.to_date("time").alias("event_date")).agg(
        F.count_distinct("user_id").alias("msg_users"), F.count("user_id").alias("sent_msgs")
    )
    f_side = f.select("event_date", *FEED_METRICS, *[F.lit(None).cast("long").alias(c) for c in MESSAGE_METRICS])
    m_side = m.select(
        "event_date",
        *[F.lit(None).cast("double" if c == "ctr" else "long").alias(c) for c in FEED_METRICS],
        *MESSAGE_METRICS,
    )
    return f_side.unionByName(m_side).groupBy("event_date").agg(*[F.max(c).alias(c) for c in METRICS])


def missing_buckets(spark: SparkSession, data_dir: str, start=None, end=None, bucket_minutes: int = 15) -> DataFrame:
    """Buckets of [start, end) in which a log has no row at all (a total outage).

    Without bounds the period runs from the first to the last bucket holding a
    row of either log. The bucket grid is generated from the period, so its
    size depends on the period's length, not on the number of events.
    """
    logs = {
        "feed": read_feed_actions(spark, data_dir),
        "messages": read_message_actions(spark, data_dir),
    }
    present = None
    for name, df in logs.items():
        if start is not None and end is not None:
            # Rows of a bucket that starts before `end` can be up to a bucket later.
            last = F.timestamp_add("MINUTE", F.lit(bucket_minutes), F.lit(end).cast("timestamp_ntz"))
            df = df.where((F.col("time") >= F.lit(start).cast("timestamp_ntz")) & (F.col("time") < last))
        p = df.where(F.col("time").isNotNull()).select(F.lit(name).alias("log"), bucket_start("time", bucket_minutes).alias("ts"))
        present = p if present is None else present.unionByName(p)
    present = present.distinct()
    step = F.expr(f"INTERVAL {bucket_minutes} MINUTES")
    if start is not None and end is not None:
        span = spark.range(1).select(
            F.lit(start).cast("timestamp_ntz").alias("first"),
            F.timestamp_add("MINUTE", F.lit(-bucket_minutes), F.lit(end).cast("timestamp_ntz")).alias("last"),
        )
    else:
        span = present.agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
        if start is not None:
            span = span.withColumn("first", F.lit(start).cast("timestamp_ntz"))
        if end is not None:
            span = span.withColumn("last", F.timestamp_add("MINUTE", F.lit(-bucket_minutes), F.lit(end).cast("timestamp_ntz")))
    grid = span.where(F.col("first") <= F.col("last")).select(
        F.explode(F.sequence("first", "last", step)).alias("ts")
    )
    grid = grid.withColumn("log", F.explode(F.array(*[F.lit(n) for n in logs])))
    return grid.join(present, ["log", "ts"], "left_anti").select("log", "ts")


def seasonal_profile(spark: SparkSession, data_dir: str, from_date=None, to_date=None) -> DataFrame:
    """Typical value of each metric at each time of day over [from_date, to_date).

    A group holds one value per date, so its size is bounded by the length of
    the span, whatever the event volume.
    """
    long = rollup.to_long(wide_metrics(spark, data_dir)).where(F.col("value").isNotNull())
    if from_date is not None:
        long = long.where(F.col("event_date") >= F.lit(str(from_date)).cast("date"))
    if to_date is not None:
        long = long.where(F.col("event_date") < F.lit(str(to_date)).cast("date"))
    prof = long.groupBy("metric", "hm", "slot").agg(sorted_sample("value").alias("xs"))
    return prof.select(
        "metric",
        "hm",
        "slot",
        F.size("xs").cast("long").alias("days"),
        ordered_mean("xs").alias("mean"),
        ordered_std("xs", ordered_mean("xs")).alias("std"),
        interpolated_quantile("xs", 0.25).alias("q1"),
        interpolated_quantile("xs", 0.75).alias("q3"),
        F.array_min("xs").alias("min_value"),
        F.array_max("xs").alias("max_value"),
    )


def arrival_lag_profile(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """How late rows arrive, per log and event date: exact count and maximum, sketched percentiles."""
    out = None
    for name, df in (("feed", read_feed_actions(spark, data_dir)), ("messages", read_message_actions(spark, data_dir))):
        lag = F.timestamp_diff("MICROSECOND", F.col("time"), F.col("received_at")) / 1e6
        p = (
            df.where(F.col("time").isNotNull())
            .select(F.lit(name).alias("log"), F.to_date("time").alias("event_date"), lag.alias("lag"))
            .groupBy("log", "event_date")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.max("lag").alias("max_lag"),
                F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy).alias("p"),
            )
            .select("log", "event_date", "rows", "max_lag", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"), F.col("p")[2].alias("p99"))
        )
        out = p if out is None else out.unionByName(p)
    return out
