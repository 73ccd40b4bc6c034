"""Score each bucket the metric stream closes and append its alerts to the outbox.

The stream keeps no history in state: every micro-batch first stores its
closed buckets in the metric history table, then scores them against that
table with the replay code (so a backlog of several buckets in one trigger
is scored bucket by bucket, each with its own history), and appends alerts
whose (ts, metric) the outbox lacks. Both writes are keyed, so a retried
batch or a restart from the checkpoint adds nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.operators import rollup, scoring
from slotwatch.plans.replay import ALERT_COLS
from slotwatch.settings import DetectorSettings
from slotwatch.sinks.tables import append_unique, read_if_exists
from slotwatch.sources import schemas
from slotwatch.streaming.metrics import STORED_COLS, closed_bucket_metrics, read_log_stream, start_stream


def score_closed_buckets(
    spark: SparkSession, batch: DataFrame, history_table: str, outbox: str, settings: DetectorSettings
) -> None:
    """Store a batch of closed buckets, score them against stored history, append alerts.

    The history table is partitioned by date; only the batch's dates and the lookback before them are read.
    The buckets to score are read from there too: a query on the batch itself would run with
    the stream's fixed number of tasks for every shuffle, one on the table takes as many as its rows need.
    """
    first, last = batch.agg(F.min("event_date"), F.max("event_date")).first()
    on_batch_dates = F.col("event_date").between(F.lit(first), F.lit(last))
    append_unique(spark, batch.select(*STORED_COLS), history_table, ("ts",), on_batch_dates, "event_date")
    in_reach = F.col("event_date").between(F.lit(first - dt.timedelta(days=settings.lookback_days)), F.lit(last))
    stored = spark.read.parquet(history_table).where(in_reach).select(*STORED_COLS)
    history, closed = rollup.to_long(stored), rollup.to_long(stored.join(batch.select("ts"), "ts", "left_semi"))
    scored_at = F.timestamp_add("MINUTE", F.lit(settings.bucket_minutes), F.col("ts"))
    targets = closed.withColumn("history_from", F.date_sub(F.to_date(scored_at), settings.lookback_days))
    alerts = scoring.alert_rows(scoring.score(history, targets, (), settings)).select(*ALERT_COLS)
    append_unique(spark, alerts, outbox, ("ts", "metric"), F.col("ts") >= F.lit(first).cast("timestamp_ntz"))


def stream_alerts_to_outbox(
    spark: SparkSession,
    feed_dir: str,
    message_dir: str,
    history_table: str,
    outbox: str,
    checkpoint: str,
    delay: str = "3 days",
    settings: DetectorSettings = DetectorSettings(),
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Run the alerting stream over everything available; return the outbox."""
    feed = read_log_stream(spark, feed_dir, schemas.FEED_ACTIONS, max_files_per_trigger)
    msgs = read_log_stream(spark, message_dir, schemas.MESSAGE_ACTIONS, max_files_per_trigger)
    closed = closed_bucket_metrics(feed, msgs, delay, settings.bucket_minutes)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.repartition(1).persist()  # few rows, spread over all parts of the stream's state
        if not batch.isEmpty():
            score_closed_buckets(spark, batch, history_table, outbox, settings)
        batch.unpersist()

    writer = closed.writeStream.outputMode("append").foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    query = start_stream(spark, writer)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    alerts = read_if_exists(spark, outbox)
    if alerts is not None:
        return alerts.select(*ALERT_COLS)
    return spark.createDataFrame([], "ts timestamp_ntz, metric string, value double, detector string, side string, deviation double")
