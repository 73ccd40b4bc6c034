"""Roll the event logs up into per-bucket metrics.

Each log is aggregated on its own (one scan, one hash aggregate with a single
distinct count, so no Expand), and only the small per-bucket results meet in
the outer merge. Empty buckets are absent, never zero, and a bucket present in
one log only carries NULL for the other log's metrics.

``keys`` optionally adds slice columns (for example os, source, country) to
every grouping; NULL is a slice value of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwatch.functions.buckets import bucket_start, with_labels
from slotwatch.settings import METRICS

BUCKET_COLS = ("ts", "event_date", "hm", "slot")
WIDE_COLS = ("ts", "event_date", "hm") + METRICS


def click_rate(likes: str, views: str) -> Column:
    """Likes per 100 views, NULL without views."""
    return F.try_divide(F.col(likes) * 100.0, F.col(views).cast("double"))


def _in_buckets(log: DataFrame, bucket_minutes: int) -> DataFrame:
    return log.where(F.col("time").isNotNull()).withColumn("ts", bucket_start("time", bucket_minutes))


def _labelled(metrics: DataFrame, bucket_minutes: int, keys: Sequence[str]) -> DataFrame:
    """Label the few buckets after the roll-up, so that no event is labelled and no label is shuffled."""
    values = [c for c in metrics.columns if c not in (*keys, "ts")]
    return with_labels(metrics, bucket_minutes).select(*keys, *BUCKET_COLS, *values)


def _feed_counts(feed: DataFrame, bucket_minutes: int, keys: Sequence[str]) -> DataFrame:
    return (
        _in_buckets(feed, bucket_minutes)
        .groupBy(*keys, "ts")
        .agg(
            F.count_distinct("user_id").alias("feed_users"),
            F.count_if(F.col("action") == "view").alias("views"),
            F.count_if(F.col("action") == "like").alias("likes"),
        )
        .withColumn("ctr", click_rate("likes", "views"))
    )


def _message_counts(messages: DataFrame, bucket_minutes: int, keys: Sequence[str]) -> DataFrame:
    return (
        _in_buckets(messages, bucket_minutes)
        .groupBy(*keys, "ts")
        .agg(F.count_distinct("user_id").alias("msg_users"), F.count("user_id").alias("sent_msgs"))
    )


def feed_rollup(feed: DataFrame, bucket_minutes: int = 15, keys: Sequence[str] = ()) -> DataFrame:
    """Active users, views, likes and CTR per bucket.

    feed_users counts distinct non-NULL users whatever their action; views and
    likes count rows whose action is exactly 'view' or 'like'; ctr is
    100 * likes / views, NULL without views.
    """
    return _labelled(_feed_counts(feed, bucket_minutes, keys), bucket_minutes, keys)


def message_rollup(messages: DataFrame, bucket_minutes: int = 15, keys: Sequence[str] = ()) -> DataFrame:
    """Active senders and messages sent per bucket (rows with a non-NULL sender)."""
    return _labelled(_message_counts(messages, bucket_minutes, keys), bucket_minutes, keys)


def merged_metrics(
    feed: DataFrame, messages: DataFrame, bucket_minutes: int = 15, keys: Sequence[str] = ()
) -> DataFrame:
    """Wide table: one row per non-empty bucket (and slice) with the six metrics.

    The outer merge is a union followed by one aggregation: every bucket has at
    most one row per side, so max() picks that side's value, NULL keys group
    together, and only one shuffle of the small per-bucket tables is needed.
    """
    sides = _feed_counts(feed, bucket_minutes, keys).unionByName(
        _message_counts(messages, bucket_minutes, keys), allowMissingColumns=True
    )
    merged = sides.groupBy(*keys, "ts").agg(*[F.max(m).alias(m) for m in METRICS])
    return _labelled(merged, bucket_minutes, keys)


def to_long(wide: DataFrame, keys: Sequence[str] = (), metrics: Sequence[str] = METRICS) -> DataFrame:
    """One row per bucket and metric, value as double; NULL values stay as rows."""
    ids = [*keys, *BUCKET_COLS]
    return wide.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        ids, list(metrics), "metric", "value"
    )
