"""Which slices drove an alert: each slice's value against its usual value.

For every alert of a count metric, each (os, source, country) slice of the
metric's own log is compared with the slice's average at the same time of
day on the dates the mean detector sampled (a date on which the slice had
no rows counts as 0). Slices are ranked by the size of their change. A CTR alert
is split into slices that click differently and a shift of traffic between slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwatch.operators import rollup, scoring
from slotwatch.plans.metrics import merged_metrics_sql, metrics_long_sql
from slotwatch.plans.replay import Replay, alerts_from_verdicts_sql, replay_steps_sql
from slotwatch.session import shared
from slotwatch.settings import COUNT_METRICS, FEED_METRICS, MESSAGE_METRICS, SLICE_KEYS

SLICE = list(SLICE_KEYS)

# Reference SQL (DuckDB dialect) of the drill-down into CTR alerts, over the whole table.
CTR_ALERT_DRILLDOWN_SQL = f"""
WITH a AS (SELECT ts FROM ({replay_steps_sql(metrics_long_sql())} {alerts_from_verdicts_sql()}) WHERE metric = 'ctr'),
c AS (SELECT ts, ctr FROM ({merged_metrics_sql()}) WHERE ctr IS NOT NULL),
d AS (
    SELECT a.ts, c.ts AS at FROM a JOIN c
      ON CAST(c.ts AS TIME) = CAST(a.ts AS TIME) AND CAST(c.ts AS DATE) < CAST(a.ts AS DATE)
         AND CAST(c.ts AS DATE) >= CAST(a.ts + INTERVAL 15 MINUTE AS DATE) - 14
    UNION ALL SELECT ts, ts FROM a),
s AS (
    SELECT d.ts, f.os, f.source, f.country,
           COUNT(*) FILTER (WHERE action = 'view' AND d.at = d.ts) AS views,
           COUNT(*) FILTER (WHERE action = 'like' AND d.at = d.ts) AS likes,
           COUNT(*) FILTER (WHERE action = 'view' AND d.at < d.ts) AS usual_views,
           COUNT(*) FILTER (WHERE action = 'like' AND d.at < d.ts) AS usual_likes
    FROM d JOIN feed_actions f ON time_bucket(INTERVAL 15 MINUTE, f.time) = d.at GROUP BY ALL),
t AS (
    SELECT ts, SUM(views)::DOUBLE AS v, nullif(SUM(usual_views), 0)::DOUBLE AS uv, SUM(usual_likes) / nullif(SUM(usual_views), 0)::DOUBLE AS r
    FROM s GROUP BY ts),
o AS (SELECT s.*, t.v, t.uv, t.r, CASE WHEN usual_views > 0 THEN usual_likes / usual_views::DOUBLE ELSE t.r END AS own FROM s JOIN t USING (ts))
SELECT ts, os, source, country, views, likes, usual_views, usual_likes, 100 * (likes - views * own) / v AS rate_effect,
       100 * (views * (own - r) / v - (usual_likes - usual_views * r) / uv) AS mix_effect
FROM o
"""


def slice_series(replay: Replay) -> DataFrame:
    """Count metrics per (slice, bucket) in long form, each from its own log."""
    feed = rollup.feed_rollup(replay.feed, replay.settings.bucket_minutes, SLICE)
    msgs = rollup.message_rollup(replay.messages, replay.settings.bucket_minutes, SLICE)
    f = rollup.to_long(feed, SLICE, [m for m in FEED_METRICS if m in COUNT_METRICS])
    m = rollup.to_long(msgs, SLICE, list(MESSAGE_METRICS))
    return f.unionByName(m).select(*SLICE, "ts", "metric", "value")


def usual_dates(replay: Replay, alerts: DataFrame) -> DataFrame:
    """(a_ts, metric, s_ts): the buckets at each alert's time of day that its mean band was made from."""
    rows = scoring.sample_rows(replay.long, replay.with_history_start(alerts), (), replay.settings)
    return rows.where(F.col("offset") == 0).select(F.col("ts").alias("a_ts"), "metric", F.col("h_ts").alias("s_ts"))


def alert_slice_drilldown(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Per count-metric alert and slice: value at the alert, baseline, change and rank."""
    replay = Replay(spark, data_dir, start, end)
    alerts = replay.alerts.where(F.col("metric").isin(*COUNT_METRICS))
    alerts = shared(alerts.select("metric", "ts", "event_date", "slot", "value"))  # scored once for three uses
    samples = usual_dates(replay, alerts)
    n_dates = samples.groupBy("a_ts", "metric").agg(F.count(F.lit(1)).alias("n_dates"))
    series = slice_series(replay)
    cur = series.join(alerts.select("metric", "ts"), ["metric", "ts"]).select(
        *SLICE, F.col("ts").alias("a_ts"), "metric", F.col("value").alias("cur"), F.lit(0.0).alias("past")
    )
    past = series.join(samples, (series["metric"] == samples["metric"]) & (series["ts"] == samples["s_ts"])).select(
        *SLICE, "a_ts", series["metric"], F.lit(0.0).alias("cur"), F.col("value").alias("past")
    )
    per_slice = (
        cur.unionByName(past)
        .groupBy("a_ts", "metric", *SLICE)
        .agg(F.sum("cur").alias("value"), F.sum("past").alias("past_sum"))
        .join(n_dates, ["a_ts", "metric"], "left")
    )
    baseline = F.when(F.col("n_dates") > 0, F.col("past_sum") / F.col("n_dates"))
    ranked = per_slice.withColumn("baseline", baseline).withColumn("change", F.col("value") - F.col("baseline"))
    w = Window.partitionBy("a_ts", "metric").orderBy(
        F.abs("change").desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in SLICE]
    )
    return ranked.select(
        F.col("a_ts").alias("ts"), "metric", *SLICE, "value", "baseline", "change", F.row_number().over(w).alias("rank")
    )


def ctr_alert_drilldown(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Per CTR alert and slice, how much of the change comes from other clicking and how much from other traffic.

    `rate_effect` is what the slice's own click rate moved the CTR by,
    `mix_effect` what its share of the views did. Over the slices of an alert both add
    up to the CTR less its usual value, that of all views on the sampled dates.
    A slice without usual views is taken to click as usual.
    """
    replay = Replay(spark, data_dir, start, end)
    alerts = shared(replay.alerts.where(F.col("metric") == "ctr").select("metric", "ts", "event_date", "slot", "value"))
    slices = rollup.feed_rollup(replay.feed, replay.settings.bucket_minutes, SLICE).select(*SLICE, "ts", "views", "likes")
    none = F.lit(0)
    now = slices.join(alerts.select("ts"), "ts").select(
        *SLICE, "ts", "views", "likes", none.alias("usual_views"), none.alias("usual_likes")
    )
    sampled = usual_dates(replay, alerts).select("a_ts", F.col("s_ts").alias("ts"))
    past = slices.join(sampled, "ts").select(
        *SLICE, F.col("a_ts").alias("ts"), none.alias("views"), none.alias("likes"),
        F.col("views").alias("usual_views"), F.col("likes").alias("usual_likes"),
    )
    counts = ("views", "likes", "usual_views", "usual_likes")
    moved = now.unionByName(past).groupBy("ts", *SLICE).agg(*[F.sum(c).alias(c) for c in counts])
    views, likes, usual_views, usual_likes = map(F.col, counts)
    alert = Window.partitionBy("ts")
    all_views, all_usual = F.sum("views").over(alert), F.sum("usual_views").over(alert)
    usual_rate = F.try_divide(F.sum("usual_likes").over(alert), all_usual)
    own_rate = F.coalesce(F.try_divide(usual_likes, usual_views), usual_rate)
    rated = moved.withColumns({"all_views": all_views, "all_usual": all_usual, "usual_rate": usual_rate, "own_rate": own_rate})
    mix_now = F.try_divide(views * (F.col("own_rate") - F.col("usual_rate")), F.col("all_views"))
    mix_usual = F.try_divide(usual_likes - usual_views * F.col("usual_rate"), F.col("all_usual"))
    return rated.select(
        "ts",
        *SLICE,
        *counts,
        (100 * F.try_divide(likes - views * F.col("own_rate"), F.col("all_views"))).alias("rate_effect"),
        (100 * (mix_now - mix_usual)).alias("mix_effect"),
    )
