"""Ingest the raw logs: quarantine rows that cannot be placed, drop repeats,
write clean tables partitioned by event date, and report ingest defects.

A row cannot be placed when its event time is missing, when (feed only) its
action is missing, or when the device clock was ahead (time later than
received_at). Such rows go to a quarantine table with the first reason that
applies. Good rows identical in every column collapse to one; a redelivery
(same row, later received_at) is kept, since it differs in a column.

Clean and quarantine tables are rewritten whole on every run, so a rerun
replaces rather than appends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.session import fresh_dir
from slotwatch.sinks.tables import overwrite
from slotwatch.sources.logs import read_feed_actions, read_message_actions

QUARANTINE_COLS = (
    "log", "reason", "time", "user_id", "receiver_id", "action", "post_id",
    "os", "source", "country", "city", "received_at",
)


def _quality_sql(log: str, table: str, unknown_action: str) -> str:
    return f"""
    SELECT a.log, a.date, a.rows, a.null_time, a.clock_ahead,
           a.rows - d1.n AS exact_repeats, d1.n - d2.n AS redeliveries, a.null_user, a.unknown_action
    FROM (SELECT '{log}' AS log, CAST(received_at AS DATE) AS date, COUNT(*) AS rows,
                 COUNT(*) FILTER (WHERE time IS NULL) AS null_time,
                 COUNT(*) FILTER (WHERE time > received_at) AS clock_ahead,
                 COUNT(*) FILTER (WHERE user_id IS NULL) AS null_user,
                 COUNT(*) FILTER (WHERE {unknown_action}) AS unknown_action
          FROM {table} GROUP BY 2) a
    JOIN (SELECT date, COUNT(*) AS n
          FROM (SELECT DISTINCT CAST(received_at AS DATE) AS date, * FROM {table}) GROUP BY date) d1
      ON a.date = d1.date
    JOIN (SELECT date, COUNT(*) AS n
          FROM (SELECT DISTINCT CAST(received_at AS DATE) AS date, * EXCLUDE (received_at) FROM {table})
          GROUP BY date) d2
      ON a.date = d2.date
    """


# Reference SQL (DuckDB dialect) for the ingest defect report.
INGEST_QUALITY_REPORT_SQL = (
    _quality_sql("feed", "feed_actions", "action IS NOT NULL AND action NOT IN ('view', 'like')")
    + "UNION ALL"
    + _quality_sql("messages", "message_actions", "FALSE")
)


# Reference SQL (DuckDB dialect) of the clean tables and the quarantine. A
# clock-ahead test with a NULL received_at is unknown, so such rows are kept.
FEED_LOG_INGEST_SQL = """
SELECT DISTINCT time, user_id, action, post_id, os, source, country, city, received_at, CAST(time AS DATE) AS event_date
FROM feed_actions
WHERE time IS NOT NULL AND action IS NOT NULL AND NOT coalesce(time > received_at, FALSE)
"""

MESSAGE_LOG_INGEST_SQL = """
SELECT DISTINCT time, user_id, receiver_id, os, source, country, city, received_at, CAST(time AS DATE) AS event_date
FROM message_actions
WHERE time IS NOT NULL AND NOT coalesce(time > received_at, FALSE)
"""

INGEST_QUARANTINE_SQL = """
SELECT 'feed' AS log,
       CASE WHEN time IS NULL THEN 'null_time' WHEN action IS NULL THEN 'null_action' ELSE 'clock_ahead' END AS reason,
       time, user_id, CAST(NULL AS BIGINT) AS receiver_id, action, post_id, os, source, country, city, received_at
FROM feed_actions
WHERE time IS NULL OR action IS NULL OR time > received_at
UNION ALL
SELECT 'messages' AS log, CASE WHEN time IS NULL THEN 'null_time' ELSE 'clock_ahead' END AS reason,
       time, user_id, receiver_id, CAST(NULL AS VARCHAR) AS action, CAST(NULL AS BIGINT) AS post_id,
       os, source, country, city, received_at
FROM message_actions
WHERE time IS NULL OR time > received_at
"""

def reject_reason(log: str) -> Column:
    """First matching reason a row is set aside, or NULL for a good row."""
    reason = F.when(F.col("time").isNull(), F.lit("null_time"))
    if log == "feed":
        reason = reason.when(F.col("action").isNull(), F.lit("null_action"))
    return reason.when(F.col("time") > F.col("received_at"), F.lit("clock_ahead"))


def clean_rows(raw: DataFrame, log: str) -> DataFrame:
    """Good rows, exact repeats collapsed, with event_date."""
    good = raw.where(reject_reason(log).isNull())
    return good.dropDuplicates(raw.columns).withColumn("event_date", F.to_date("time"))


def quarantined_rows(raw: DataFrame, log: str) -> DataFrame:
    """Rejected rows with log and reason, in the shared quarantine layout."""
    bad = raw.withColumn("reason", reject_reason(log)).where(F.col("reason").isNotNull())
    cols = []
    for c in QUARANTINE_COLS:
        if c == "log":
            cols.append(F.lit(log).alias("log"))
        elif c in bad.columns:
            cols.append(F.col(c))
        else:
            dtype = "string" if c == "action" else "long"
            cols.append(F.lit(None).cast(dtype).alias(c))
    return bad.select(*cols)


def _ingest(spark: SparkSession, raw: DataFrame, log: str, out: str | None, quarantine: str | None) -> DataFrame:
    clean_path = out or fresh_dir(spark, f"{log}_clean")
    overwrite(clean_rows(raw, log), clean_path, partition_col="event_date")
    overwrite(quarantined_rows(raw, log), quarantine or fresh_dir(spark, f"{log}_quarantine"))
    cols = [f.name for f in raw.schema.fields] + ["event_date"]
    return spark.read.parquet(clean_path).select(*cols)


def feed_log_ingest(spark: SparkSession, data_dir: str, out: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Clean feed table partitioned by event_date (returned); bad rows to quarantine."""
    return _ingest(spark, read_feed_actions(spark, data_dir), "feed", out, quarantine)


def message_log_ingest(spark: SparkSession, data_dir: str, out: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Clean message table partitioned by event_date (returned); bad rows to quarantine."""
    return _ingest(spark, read_message_actions(spark, data_dir), "messages", out, quarantine)


def ingest_quarantine(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every rejected row of both logs with its reason, written as one table (returned)."""
    rows = quarantined_rows(read_feed_actions(spark, data_dir), "feed").unionByName(
        quarantined_rows(read_message_actions(spark, data_dir), "messages")
    )
    path = out or fresh_dir(spark, "ingest_quarantine")
    overwrite(rows, path)
    return spark.read.parquet(path).select(*QUARANTINE_COLS)


def _quality(raw: DataFrame, log: str) -> DataFrame:
    """Defect counts per received date, from two levels of grouping.

    Level 1 groups identical rows (all columns) and counts copies; level 2
    groups rows that differ at most in received_at. Both levels shrink the
    data before the per-date totals, and NULLs group together, so rows with
    NULLs still count as repeats.
    """
    cols = raw.columns
    no_recv = [c for c in cols if c != "received_at"]
    day = F.to_date("received_at").alias("date")
    level1 = raw.groupBy(day, *cols).agg(F.count(F.lit(1)).alias("copies")).withColumn(
        "ahead", F.when(F.col("time") > F.col("received_at"), F.col("copies")).otherwise(0)
    )
    if log == "feed":
        unknown = F.col("action").isNotNull() & ~F.col("action").isin("view", "like")
    else:
        unknown = F.lit(False)
    level2 = level1.groupBy("date", *no_recv).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum("ahead").alias("clock_ahead"),
    )
    level2 = level2.select(
        "date",
        "rows",
        "distinct_rows",
        "clock_ahead",
        F.when(F.col("time").isNull(), F.col("rows")).otherwise(0).alias("null_time"),
        F.when(F.col("user_id").isNull(), F.col("rows")).otherwise(0).alias("null_user"),
        F.when(unknown, F.col("rows")).otherwise(0).alias("unknown_action"),
    )
    return (
        level2.groupBy("date")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("distinct_rows").alias("distinct_rows"),
            F.count(F.lit(1)).alias("distinct_wo_received"),
            F.sum("null_time").alias("null_time"),
            F.sum("clock_ahead").alias("clock_ahead"),
            F.sum("null_user").alias("null_user"),
            F.sum("unknown_action").alias("unknown_action"),
        )
        .select(
            F.lit(log).alias("log"),
            "date",
            F.col("rows").cast("long"),
            F.col("null_time").cast("long"),
            F.col("clock_ahead").cast("long"),
            (F.col("rows") - F.col("distinct_rows")).cast("long").alias("exact_repeats"),
            (F.col("distinct_rows") - F.col("distinct_wo_received")).cast("long").alias("redeliveries"),
            F.col("null_user").cast("long"),
            F.col("unknown_action").cast("long"),
        )
    )


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log and received date: bad rows by reason, exact repeats, redeliveries, missing users, unknown actions."""
    return _quality(read_feed_actions(spark, data_dir), "feed").unionByName(
        _quality(read_message_actions(spark, data_dir), "messages")
    )

