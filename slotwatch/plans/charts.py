"""The table behind the live chart that an alert links to."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.functions.buckets import parse_date
from slotwatch.plans.history import data_dates
from slotwatch.plans.metrics import metrics_long_sql
from slotwatch.plans.replay import Replay, replay_steps_sql
from slotwatch.session import fresh_dir
from slotwatch.settings import METRICS, MINUTES_PER_DAY, DetectorSettings
from slotwatch.sinks.tables import replace_partitions

CHART_COLS = ("event_date", "ts", "metric", "value", "day_ago", "week_ago", "mean_low", "mean_up", "iqr_low", "iqr_up", "is_alert")

# Reference SQL (DuckDB dialect) for all dates that hold rows, first to last.
LIVE_CHART_TABLE_SQL = replay_steps_sql(metrics_long_sql()) + """,
days AS (SELECT MIN(event_date) AS first, MAX(event_date) + 1 AS last FROM lng),
grid AS (
    SELECT ts, metric FROM (SELECT DISTINCT metric FROM lng),
           (SELECT unnest(generate_series(CAST(first AS TIMESTAMP), last - INTERVAL 15 MINUTE, INTERVAL 15 MINUTE)) AS ts FROM days)),
wide AS (
    SELECT ts, metric, MAX(low) FILTER (WHERE detector = 'mean') AS mean_low, MAX(up) FILTER (WHERE detector = 'mean') AS mean_up,
           MAX(low) FILTER (WHERE detector = 'iqr') AS iqr_low, MAX(up) FILTER (WHERE detector = 'iqr') AS iqr_up,
           bool_or(is_alert) AS is_alert
    FROM verdicts GROUP BY ALL)
SELECT CAST(g.ts AS DATE) AS event_date, g.ts, g.metric, v.value, d.value AS day_ago, w.value AS week_ago,
       mean_low, mean_up, iqr_low, iqr_up, coalesce(is_alert, FALSE) AS is_alert
FROM grid g
LEFT JOIN lng v ON v.ts = g.ts AND v.metric = g.metric
LEFT JOIN lng d ON d.ts = g.ts - INTERVAL 1 DAY AND d.metric = g.metric
LEFT JOIN lng w ON w.ts = g.ts - INTERVAL 7 DAY AND w.metric = g.metric
LEFT JOIN wide ON wide.ts = g.ts AND wide.metric = g.metric
"""


def chart_rows(
    spark: SparkSession, data_dir: str, from_date: dt.date, to_date: dt.date, settings: DetectorSettings = DetectorSettings()
) -> DataFrame:
    """One row for each metric and bucket of the dates, empty buckets included.

    Every known value is sent to the buckets that show it: its own, the one a
    day later and the one a week later. These rows, the bands and the empty grid
    then meet in one aggregation.
    """
    replay = Replay(spark, data_dir, dt.datetime.combine(from_date, dt.time()), dt.datetime.combine(to_date, dt.time()), settings)
    minutes = F.col("id") * settings.bucket_minutes
    buckets = spark.range((to_date - from_date).days * MINUTES_PER_DAY // settings.bucket_minutes)
    grid = buckets.select(
        F.timestamp_add("MINUTE", minutes, F.lit(replay.start).cast("timestamp_ntz")).alias("ts"),
        F.explode(F.array(*map(F.lit, METRICS))).alias("metric"),
    )
    shown_after = F.explode(F.array(F.lit(0), F.lit(1), F.lit(7))).alias("days")
    values = replay.long.select("ts", "metric", "value", shown_after).select(
        F.timestamp_add("DAY", F.col("days"), F.col("ts")).alias("ts"),
        "metric",
        *[F.when(F.col("days") == days, F.col("value")).alias(name) for name, days in (("value", 0), ("day_ago", 1), ("week_ago", 7))],
    )
    bands = ["mean_low", "mean_up", "iqr_low", "iqr_up"]
    scored = replay.scored.select("ts", "metric", *bands, (F.col("mean_is_alert") | F.col("iqr_is_alert")).alias("is_alert"))
    parts = grid.unionByName(values.where(replay.in_period()), True).unionByName(scored, True)
    merged = parts.groupBy("ts", "metric").agg(*[F.max(c).alias(c) for c in CHART_COLS[3:]])
    return merged.withColumns({"event_date": F.to_date("ts"), "is_alert": F.coalesce("is_alert", F.lit(False))}).select(*CHART_COLS)


def live_chart_table(spark: SparkSession, data_dir: str, from_date=None, to_date=None, table: str | None = None) -> DataFrame:
    """Write the chart's rows for [from_date, to_date) into its table, replacing those dates only; return them.

    Without dates, all that hold rows are written.
    """
    path = table or fresh_dir(spark, "live_chart")
    if from_date is None or to_date is None:
        first, last = data_dates(spark, data_dir)
        from_date, to_date = from_date or first, to_date or last
    from_date, to_date = parse_date(from_date), parse_date(to_date)
    replace_partitions(chart_rows(spark, data_dir, from_date, to_date).hint("rebalance", "event_date"), path)
    dates = F.col("event_date").between(F.lit(from_date), F.lit(to_date - dt.timedelta(days=1)))
    return spark.read.parquet(path).where(dates).select(*CHART_COLS)
