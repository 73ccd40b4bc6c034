"""Late rows: what the 15-minute check saw when it ran, against what it sees now.

A row of bucket h is visible to the check of bucket t (run at t + bucket)
when it was received before t + bucket, i.e. when the bucket of its
received_at is at most t.

* ``late_arrival_revisions``: per bucket and metric, the value the bucket's
  own check saw against today's value.
* ``late_alert_changes``: alerts that would differ had the check waited for
  late rows. What a check saw, of its own bucket and of earlier ones, are the
  versions valid when it ran (see slotwatch.plans.versions).
* ``late_rows_report``: rows a streaming roll-up with a given watermark delay
  could drop.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwatch.functions.buckets import bucket_start
from slotwatch.operators import rollup, scoring
from slotwatch.plans.replay import Replay
from slotwatch.plans.versions import bucket_versions, counted_logs
from slotwatch.session import shared
from slotwatch.settings import FEED_METRICS, MESSAGE_METRICS
from slotwatch.sources.logs import read_feed_actions, read_message_actions

EPOCH = dt.datetime(1970, 1, 1)


def _seen_and_final(log: DataFrame, users: str, counts: dict[str, Column], bucket_minutes: int) -> DataFrame:
    """Per bucket, each metric as its own check saw it (seen_...) and from all rows, with the number of later rows.

    One scan of the log: rows are added up per bucket and user first, which also counts users once. Without any
    row in time, what the check saw is NULL.
    """
    ts = bucket_start("time", bucket_minutes)
    in_time = F.col("received_at") < F.timestamp_add("MINUTE", F.lit(bucket_minutes), F.col("ts"))
    per_user = log.where(F.col("time").isNotNull()).withColumn("ts", ts).groupBy("ts", "user_id").agg(
        F.count_if(in_time).alias("seen_rows"),
        F.count_if(~in_time).alias("late_rows"),
        *[F.count_if(found).alias(name) for name, found in counts.items()],
        *[F.count_if(found & in_time).alias(f"seen_{name}") for name, found in counts.items()],
    )
    known = F.col("user_id").isNotNull()
    sums = ["seen_rows", "late_rows", *counts, *[f"seen_{name}" for name in counts]]
    per_bucket = per_user.groupBy("ts").agg(
        F.count_if(known).alias(users),
        F.count_if(known & (F.col("seen_rows") > 0)).alias(f"seen_{users}"),
        *[F.sum(name).alias(name) for name in sums],
    )
    seen = {f"seen_{name}": F.when(F.col("seen_rows") > 0, F.col(f"seen_{name}")) for name in (users, *counts)}
    return per_bucket.withColumns(seen)


def _revised(buckets: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """One row per bucket and metric whose value is no longer what the check saw."""
    values = [
        F.struct(
            F.lit(m).alias("metric"),
            F.col(f"seen_{m}").cast("double").alias("seen_value"),
            F.col(m).cast("double").alias("final_value"),
        )
        for m in metrics
    ]
    long = buckets.select("ts", F.inline(F.array(*values)), "late_rows")
    return long.where(~F.col("seen_value").eqNullSafe(F.col("final_value")))


def late_arrival_revisions(spark: SparkSession, data_dir: str, bucket_minutes: int = 15) -> DataFrame:
    """Bucket metrics that changed after the bucket's check had run."""
    actions = {"views": F.col("action") == "view", "likes": F.col("action") == "like"}
    feed = _seen_and_final(read_feed_actions(spark, data_dir), "feed_users", actions, bucket_minutes).withColumns(
        {"ctr": rollup.click_rate("likes", "views"), "seen_ctr": rollup.click_rate("seen_likes", "seen_views")}
    )
    sent = {"sent_msgs": F.col("user_id").isNotNull()}
    messages = _seen_and_final(read_message_actions(spark, data_dir), "msg_users", sent, bucket_minutes)
    return _revised(feed, FEED_METRICS).unionByName(_revised(messages, MESSAGE_METRICS)).select(
        "ts", "metric", "seen_value", "final_value", "late_rows"
    )


def seen_alerts(replay: Replay, versions: DataFrame) -> DataFrame:
    """Alerts each check would have raised from the rows it had received when it ran.

    versions: what the checks saw of each bucket, as in slotwatch.plans.versions.
    """
    s = replay.settings
    own_check = F.timestamp_add("MINUTE", F.lit(s.bucket_minutes), F.col("ts"))
    targets = (
        rollup.to_long(versions.where((F.col("valid_from") == own_check) & replay.in_period()))
        .withColumn("history_from", F.date_sub(F.to_date(own_check), s.lookback_days))
    )
    # Checks read history of earlier dates only: versions replaced before the next date's first check are never read.
    next_day = F.timestamp_add("MINUTE", F.lit(s.bucket_minutes), F.date_add("event_date", 1).cast("timestamp_ntz"))
    # A version is chosen by the bucket that is judged, one bucket before its check.
    of_bucket = {c: F.timestamp_add("MINUTE", F.lit(-s.bucket_minutes), F.col(c)) for c in ("valid_from", "valid_to")}
    read_later = versions.where(F.col("valid_to").isNull() | (F.col("valid_to") > next_day)).withColumns(of_bucket)
    history = rollup.to_long(read_later, keys=("valid_from", "valid_to"))
    return scoring.alert_rows(scoring.score(history, targets, (), s))


def late_alert_changes(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Alerts sent but not justified by today's rows ('dropped'), missed ('added') or reported differently ('changed')."""
    replay = Replay(spark, data_dir, start, end)
    bucket_minutes = replay.settings.bucket_minutes
    versions = shared(bucket_versions(*counted_logs(replay.feed, replay.messages, bucket_minutes), bucket_minutes))
    seen = seen_alerts(replay, versions).select(
        "ts", "metric", F.col("value").alias("seen_value"), F.col("detector").alias("seen_detector"),
        F.col("side").alias("seen_side"), F.lit(True).alias("in_seen"),
    )
    final = replay.alerts.select(
        "ts", "metric", F.col("value").alias("final_value"), F.col("detector").alias("final_detector"),
        F.col("side").alias("final_side"), F.lit(True).alias("in_final"),
    )
    both = seen.join(final, ["ts", "metric"], "full")
    change = (
        F.when(F.col("in_final").isNull(), F.lit("dropped"))
        .when(F.col("in_seen").isNull(), F.lit("added"))
        .when(
            (F.col("seen_detector") != F.col("final_detector")) | (F.col("seen_side") != F.col("final_side")),
            F.lit("changed"),
        )
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "ts", "metric", "change", "seen_value", "final_value", "seen_detector", "final_detector"
    )


def _latest_before(seconds: DataFrame) -> DataFrame:
    """Rows (second, latest) -> (second, before): the greatest `latest` of all earlier seconds."""
    minutes = seconds.groupBy(F.date_trunc("minute", "second").alias("minute")).agg(F.max("latest").alias("latest"))
    hours = minutes.groupBy(F.date_trunc("hour", "minute").alias("hour")).agg(F.max("latest").alias("latest"))

    def earlier(order: str, *group: str) -> Column:
        return F.max("latest").over(Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))

    by_hour = hours.select("hour", earlier("hour").alias("before_hour"))  # one row per hour of the log
    by_minute = (
        minutes.withColumn("hour", F.date_trunc("hour", "minute"))
        .withColumn("in_hour", earlier("minute", "hour"))
        .join(by_hour, "hour")
        .select("minute", F.greatest("in_hour", "before_hour").alias("before_minute"))
    )
    return (
        seconds.withColumn("minute", F.date_trunc("minute", "second"))
        .withColumn("in_minute", earlier("second", "minute"))
        .join(by_minute, "minute")
        .select("second", F.greatest("in_minute", "before_minute").alias("before"))
    )


def late_rows_report(spark: SparkSession, data_dir: str, delay_minutes: int = 3 * 24 * 60, bucket_minutes: int = 15) -> DataFrame:
    """Rows a streaming roll-up with this watermark delay could discard as too late.

    A row's mark is the greatest event time received strictly before it,
    minus the delay. Rows whose device clock is ahead of their arrival set no mark. The running maximum is computed in levels, so that no task
    sorts more than the rows received in one second: the maxima per hour, minute
    and second are small tables, each turned into the maximum of all that came
    before.
    """
    def part(df: DataFrame, log: str) -> DataFrame:
        return df.where(F.col("time").isNotNull()).select(F.lit(log).alias("log"), "time", "received_at", "user_id")

    rows = part(read_feed_actions(spark, data_dir), "feed").unionByName(part(read_message_actions(spark, data_dir), "messages"))
    recv_us = F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col("received_at"))
    rows = rows.withColumn("recv_us", recv_us).withColumn("second", F.date_trunc("second", F.col("received_at")))
    on_time = F.when(F.col("time") <= F.col("received_at"), F.col("time"))
    seconds = rows.groupBy("second").agg(F.max(on_time).alias("latest"))
    within = Window.partitionBy("second").orderBy("recv_us").rangeBetween(Window.unboundedPreceding, -1)
    marked = rows.withColumn("in_second", F.max(on_time).over(within)).join(_latest_before(seconds), "second", "left")
    seen_max = F.greatest(F.col("in_second"), F.col("before"))
    mark = F.timestamp_add("MINUTE", F.lit(-delay_minutes), seen_max)
    ts = bucket_start("time", bucket_minutes)
    bucket_end = F.timestamp_add("MINUTE", F.lit(bucket_minutes), ts)
    return marked.withColumn("mark", mark).where(bucket_end <= F.col("mark")).select(
        "log",
        "time",
        "received_at",
        "user_id",
        ts.alias("ts"),
        (F.timestamp_diff("MICROSECOND", F.col("time"), F.col("mark")) / 1e6).alias("behind"),
    )

