"""Alert delivery: the outbox, the delivery log and what still has to be sent.

The outbox holds one row per (bucket, metric) with the alert text and its
chart points; it is only ever appended to, and only with keys it lacks, so a
retried or repeated check never sends an alert twice. The delivery log
records what the chat actually received (with retries and an old spelling of
metric codes); these jobs clean it, compare it with recomputed alerts and
merge it with new ones.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.functions.buckets import parse_moment
from slotwatch.plans.replay import ALERT_COLS, ALERT_REPLAY_SQL, Replay, with_island
from slotwatch.plans.snapshot import Check, newest_arrival, resolve_as_of, with_messages
from slotwatch.session import fresh_dir, shared
from slotwatch.settings import SLICE_KEYS
from slotwatch.sinks.tables import append_unique, overwrite, read_if_exists, update_by_key
from slotwatch.sources.logs import read_alert_log, read_metric_catalog

OUTBOX_COLS = ALERT_COLS + ("message", "chart")

# Reference SQL (DuckDB dialect) for the delivery-log reports.
ALERT_LOG_DEDUP_SQL = r"""
WITH l AS (
    SELECT alert_ts, lower(regexp_replace(metric, '^\s+|\s+$', '', 'g')) AS metric,
           detector, side, value, deviation, chat, sent_at
    FROM alert_log),
r AS (
    SELECT *, ROW_NUMBER() OVER (
                  PARTITION BY alert_ts, metric
                  ORDER BY sent_at, detector NULLS FIRST, side NULLS FIRST, value NULLS FIRST,
                           deviation NULLS FIRST, chat NULLS FIRST) AS rn,
              COUNT(*) OVER (PARTITION BY alert_ts, metric) AS deliveries
    FROM l),
g AS (
    SELECT alert_ts, metric, COUNT(DISTINCT sent_at) - 1 AS retries FROM l GROUP BY alert_ts, metric)
SELECT r.alert_ts, r.metric, detector, side, value, deviation, chat, sent_at AS first_sent_at,
       deliveries, retries
FROM r JOIN g ON r.alert_ts = g.alert_ts AND r.metric = g.metric
WHERE rn = 1
"""

DELIVERY_LATENCY_SQL = f"""
WITH d AS ({ALERT_LOG_DEDUP_SQL}),
x AS (
    SELECT CAST(alert_ts AS DATE) AS event_date, chat, retries,
           (epoch_us(first_sent_at) - epoch_us(alert_ts + INTERVAL 15 MINUTE)) / 1e6 AS delay_s
    FROM d)
SELECT event_date, chat, COUNT(*) AS alerts, MIN(delay_s) AS min_delay_s, MAX(delay_s) AS max_delay_s,
       AVG(delay_s) AS avg_delay_s, COUNT(*) FILTER (WHERE retries > 0) AS retried
FROM x GROUP BY event_date, chat
"""


# Reference SQL of the reconciliation over the whole table: the cleaned
# delivery log against the replay, matched on (ts, metric).
ALERT_LOG_RECONCILIATION_SQL = f"""
WITH d AS ({ALERT_LOG_DEDUP_SQL}), r AS ({ALERT_REPLAY_SQL})
SELECT COALESCE(d.alert_ts, r.ts) AS ts, COALESCE(d.metric, r.metric) AS metric,
       CASE WHEN d.deliveries IS NOT NULL AND r.detector IS NOT NULL THEN 'both'
            WHEN d.deliveries IS NOT NULL THEN 'log_only' ELSE 'replay_only' END AS status,
       d.value AS log_value, r.value AS replay_value,
       CASE WHEN d.deliveries IS NOT NULL AND r.detector IS NOT NULL THEN d.detector = r.detector END AS same_detector
FROM d FULL OUTER JOIN r ON d.alert_ts IS NOT DISTINCT FROM r.ts AND d.metric IS NOT DISTINCT FROM r.metric
"""

def normalized_metric(c="metric"):
    """Metric code trimmed of surrounding white space and lower-cased ('CTR' is 'ctr')."""
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def outbox_rows(check: Check) -> DataFrame:
    """Alerts of one check with message and chart points (newest first).

    The alerts (a few rows per slice) are stored once, so that the message and
    the chart branches do not each score the check again.
    """
    alerts = shared(check.alerts)
    msgs = check.messages_for(alerts)
    own = [*check.keys, "metric"]
    pts = check.chart_points(alerts).groupBy(*[F.col(c).alias(f"c_{c}") for c in own]).agg(
        F.sort_array(F.collect_list(F.struct("ts", "value")), asc=False).alias("chart")
    )
    same = reduce(and_, [msgs[c].eqNullSafe(pts[f"c_{c}"]) for c in own])
    return msgs.join(pts, same, "left").select(*check.keys, *OUTBOX_COLS)


def scheduled_alert_run(spark: SparkSession, data_dir: str, as_of=None, outbox: str | None = None) -> DataFrame:
    """The 15-minute check: score the newest bucket, append new alerts to the outbox, return the alerts."""
    check = Check(spark, data_dir, as_of)
    # stored once: the append and the returned alerts read the same rows
    rows = shared(outbox_rows(check))
    append_unique(spark, rows, outbox or fresh_dir(spark, "alert_outbox"))
    return rows.select(*ALERT_COLS, "message")


def default_run_moments(spark: SparkSession, data_dir: str) -> list[dt.datetime]:
    """The last few scheduled moments before the newest arrival, with a retry and one out of order."""
    last = newest_arrival(spark, data_dir)
    step = dt.timedelta(minutes=15)
    return [last - 2 * step, last, last - step, last, last - 2 * step]


def alert_outbox(spark: SparkSession, data_dir: str, as_of_list: Sequence | None = None, outbox: str | None = None) -> DataFrame:
    """Run the check at each moment in turn, appending to one outbox; return the outbox."""
    path = outbox or fresh_dir(spark, "alert_outbox")
    moments = [resolve_as_of(spark, data_dir, m) for m in as_of_list] if as_of_list else default_run_moments(spark, data_dir)
    for moment in moments:
        append_unique(spark, outbox_rows(Check(spark, data_dir, moment)), path)
    out = read_if_exists(spark, path)
    if out is None:
        return outbox_rows(Check(spark, data_dir, moments[0])).limit(0)
    return out.select(*OUTBOX_COLS)


def slice_alert_outbox(spark: SparkSession, data_dir: str, as_of_list: Sequence | None = None, outbox: str | None = None) -> DataFrame:
    """Run the check of every slice at each moment, appending to one outbox whose messages and charts are the slice's own.

    An alert is known by slice, bucket and metric; NULL is a slice value like any other.
    """
    path = outbox or fresh_dir(spark, "slice_alert_outbox")
    moments = [resolve_as_of(spark, data_dir, m) for m in as_of_list] if as_of_list else default_run_moments(spark, data_dir)
    rows = None
    for moment in moments:
        rows = outbox_rows(Check(spark, data_dir, moment, keys=SLICE_KEYS))
        append_unique(spark, rows, path, key=(*SLICE_KEYS, "ts", "metric"))
    return spark.read.schema(rows.schema).parquet(path)


EPISODE_COLS = ("metric", "start_ts", "end_ts", "buckets", "max_deviation", "value", "detector", "side", "deviation", "message")
EPISODE_SCHEMA = (
    "metric string, start_ts timestamp_ntz, end_ts timestamp_ntz, buckets long, max_deviation double, value double, "
    "detector string, side string, deviation double, message string, start_date date"
)


def update_episode_outbox(alerts: DataFrame, catalog: DataFrame, outbox: str) -> None:
    """Bring the incident outbox up to the given alerts, all those of a period so far.

    An incident's message is that of its first alert and stays as sent; later
    alerts only move the end, the number of buckets and the greatest deviation.
    An outbox that already knows more of an incident keeps what it has.
    """
    spark = alerts.sparkSession
    opening = F.min(F.struct("ts", "value", "detector", "side", "deviation")).alias("o")
    found = with_island(alerts).groupBy("metric", "island").agg(
        opening, F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("buckets"), F.max("deviation").alias("max_deviation")
    )
    told = with_messages(found.select("metric", "o.*", "end_ts", "buckets", "max_deviation"), catalog)
    rows = told.withColumnRenamed("ts", "start_ts").select(*EPISODE_COLS, F.to_date("start_ts").alias("start_date"))
    stored = read_if_exists(spark, outbox, EPISODE_SCHEMA)
    if stored is not None:
        later = stored.select("metric", "start_ts", F.col("end_ts").alias("known_end"))
        rows = rows.join(later, ["metric", "start_ts"], "left").where("known_end IS NULL OR end_ts > known_end").drop("known_end")
    update_by_key(spark, rows, outbox, ("metric", "start_ts"), ("end_ts", "buckets", "max_deviation"), "start_date")


def alert_episode_outbox(
    spark: SparkSession, data_dir: str, start=None, run_times: Sequence | None = None, outbox: str | None = None
) -> DataFrame:
    """One message per incident: update the outbox at each run time in turn, then return it.

    The alerts of a bucket don't depend on later ones, so all runs share one
    replay and each reads what was there at its time. Run times may repeat or go
    back. By default the whole logs are read, and the outbox is brought up to six
    hours before the last alert, then to the last alert, then to both again.
    """
    path = outbox or fresh_dir(spark, "alert_episode_outbox")
    run_times = [parse_moment(t) for t in run_times] if run_times else []
    alerts = shared(Replay(spark, data_dir, start, max(run_times, default=None)).alerts.select(*ALERT_COLS))
    last = None if run_times else alerts.agg(F.max("ts")).first()[0]
    if last is not None:
        run_times = [last + dt.timedelta(minutes=15) - dt.timedelta(hours=6 * k) for k in (1, 0, 1, 0)]
    catalog = read_metric_catalog(spark, data_dir)
    for time in run_times:
        update_episode_outbox(alerts.where(F.col("ts") < F.lit(time).cast("timestamp_ntz")), catalog, path)
    stored = read_if_exists(spark, path, EPISODE_SCHEMA)
    return stored.select(*EPISODE_COLS) if stored is not None else spark.createDataFrame([], EPISODE_SCHEMA).select(*EPISODE_COLS)


def alert_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery log cleaned to one row per (alert_ts, metric) with delivery counts."""
    log = read_alert_log(spark, data_dir).withColumn("metric", normalized_metric())
    # The earliest delivery; should two rows share that sent_at, the smallest
    # (NULLs first) of them, so that reruns pick the same row.
    first = F.min(F.struct(F.col("sent_at").alias("first_sent_at"), "detector", "side", "value", "deviation", "chat"))
    return (
        log.groupBy("alert_ts", "metric")
        .agg(
            first.alias("f"),
            F.count(F.lit(1)).alias("deliveries"),
            (F.count_distinct("sent_at") - 1).alias("retries"),
        )
        .select("alert_ts", "metric", "f.detector", "f.side", "f.value", "f.deviation", "f.chat", "f.first_sent_at", "deliveries", "retries")
    )


def delivery_latency(spark: SparkSession, data_dir: str, bucket_minutes: int = 15) -> DataFrame:
    """Seconds from bucket close to first delivery, per date and chat."""
    d = alert_log_dedup(spark, data_dir)
    closed = F.timestamp_add("MINUTE", F.lit(bucket_minutes), F.col("alert_ts"))
    delay = F.timestamp_diff("MICROSECOND", closed, F.col("first_sent_at")) / 1e6
    return (
        d.withColumn("delay_s", delay)
        .groupBy(F.to_date("alert_ts").alias("event_date"), "chat")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.min("delay_s").alias("min_delay_s"),
            F.max("delay_s").alias("max_delay_s"),
            F.avg("delay_s").alias("avg_delay_s"),
            F.count_if(F.col("retries") > 0).alias("retried"),
        )
    )


def _in_period(c, start, end):
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(c) >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (F.col(c) < F.lit(end).cast("timestamp_ntz"))
    return cond


def alert_log_reconciliation(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Delivered alerts against alerts recomputed from today's logs, matched on (ts, metric)."""
    replay = Replay(spark, data_dir, start, end)
    delivered = alert_log_dedup(spark, data_dir).where(_in_period("alert_ts", replay.start, replay.end))
    log_side = delivered.select(
        F.col("alert_ts").alias("ts"),
        "metric",
        F.col("value").alias("log_value"),
        F.col("detector").alias("log_detector"),
        F.lit(True).alias("in_log"),
        F.lit(None).cast("double").alias("replay_value"),
        F.lit(None).cast("string").alias("replay_detector"),
        F.lit(False).alias("in_replay"),
    )
    replay_side = replay.alerts.select(
        "ts",
        "metric",
        F.lit(None).cast("double").alias("log_value"),
        F.lit(None).cast("string").alias("log_detector"),
        F.lit(False).alias("in_log"),
        F.col("value").alias("replay_value"),
        F.col("detector").alias("replay_detector"),
        F.lit(True).alias("in_replay"),
    )
    both = log_side.unionByName(replay_side).groupBy("ts", "metric").agg(
        F.max("log_value").alias("log_value"),
        F.max("log_detector").alias("log_detector"),
        F.bool_or("in_log").alias("in_log"),
        F.max("replay_value").alias("replay_value"),
        F.max("replay_detector").alias("replay_detector"),
        F.bool_or("in_replay").alias("in_replay"),
    )
    status = (
        F.when(F.col("in_log") & F.col("in_replay"), F.lit("both"))
        .when(F.col("in_log"), F.lit("log_only"))
        .otherwise(F.lit("replay_only"))
    )
    same = F.when(F.col("in_log") & F.col("in_replay"), F.col("log_detector") == F.col("replay_detector"))
    return both.select("ts", "metric", status.alias("status"), "log_value", "replay_value", same.alias("same_detector"))


def alert_delivery_queue(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Replayed alerts the chat has not received yet, with their text: the next delivery batch."""
    alerts = Replay(spark, data_dir, start, end).alerts
    sent = read_alert_log(spark, data_dir).select(
        F.col("alert_ts").alias("s_ts"), normalized_metric().alias("s_metric")
    ).distinct()
    pending = alerts.join(
        sent, (alerts["ts"] == sent["s_ts"]) & (alerts["metric"] == sent["s_metric"]), "left_anti"
    )
    return with_messages(pending, read_metric_catalog(spark, data_dir)).select(*ALERT_COLS, "message")


UPSERT_COLS = ("ts", "metric", "detector", "side", "value", "deviation", "sent_at", "origin")


def alert_outbox_upsert(spark: SparkSession, data_dir: str, start=None, end=None, outbox: str | None = None) -> DataFrame:
    """Merge new alerts of a period into an outbox whose prior state is the delivery log.

    The first run seeds the outbox with the deduplicated log (origin 'log');
    every run then appends the replayed alerts whose (ts, metric) it lacks
    (origin 'new'). Prior rows are never overwritten, so a rerun changes nothing.
    """
    path = outbox or fresh_dir(spark, "alert_outbox_upsert")
    if read_if_exists(spark, path) is None:
        prior = alert_log_dedup(spark, data_dir).select(
            F.col("alert_ts").alias("ts"),
            "metric",
            "detector",
            "side",
            "value",
            "deviation",
            F.col("first_sent_at").alias("sent_at"),
            F.lit("log").alias("origin"),
        )
        overwrite(prior, path)
    new = Replay(spark, data_dir, start, end).alerts.select(
        "ts",
        "metric",
        "detector",
        "side",
        "value",
        "deviation",
        F.lit(None).cast("timestamp_ntz").alias("sent_at"),
        F.lit("new").alias("origin"),
    )
    append_unique(spark, new, path)
    return spark.read.parquet(path).select(*UPSERT_COLS)
