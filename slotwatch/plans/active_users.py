"""Active users over any period, from stored summaries instead of the logs.

Every load of rows adds one sketch of its users for each log and 15-minute
bucket. A period's sketches are merged, so a user active in several buckets, or
loaded twice, counts once. Sketches of 2**14 registers are off by 0.7% as a rule.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.functions.buckets import bucket_start, floor_moment, parse_moment
from slotwatch.plans.snapshot import newest_arrival
from slotwatch.session import fresh_dir
from slotwatch.sources.logs import read_feed_actions, read_message_actions

REGISTERS_LOG2 = 14
LOGS = {"feed": read_feed_actions, "messages": read_message_actions}


def add_user_summaries(spark: SparkSession, data_dir: str, table: str, received_from=None, received_to=None) -> None:
    """Append the summaries of the rows received in [received_from, received_to) to the table."""
    arrived = F.col("time").isNotNull() & F.col("user_id").isNotNull()
    if received_from is not None:
        arrived = arrived & (F.col("received_at") >= F.lit(parse_moment(received_from)).cast("timestamp_ntz"))
    if received_to is not None:
        arrived = arrived & (F.col("received_at") < F.lit(parse_moment(received_to)).cast("timestamp_ntz"))
    feed, messages = (
        read(spark, data_dir).where(arrived).select(F.lit(log).alias("log"), bucket_start("time").alias("ts"), "user_id")
        for log, read in LOGS.items()
    )
    users = F.hll_sketch_agg("user_id", F.lit(REGISTERS_LOG2)).alias("users")
    rows = feed.unionByName(messages).groupBy("log", "ts").agg(users).withColumn("event_date", F.to_date("ts"))
    rows.hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(table)


def users_in_periods(spark: SparkSession, table: str, periods: Sequence[tuple]) -> DataFrame:
    """Estimated active users of each log in each period [start, end), read from the stored summaries alone."""
    bounds = sorted({(parse_moment(start), parse_moment(end)) for start, end in periods})
    asked = spark.createDataFrame(bounds, "period_start timestamp_ntz, period_end timestamp_ntz")
    first, last = min(start for start, _ in bounds), max(end for _, end in bounds)
    within = F.col("event_date").between(F.lit(first.date()), F.lit(last.date()))
    stored = spark.read.schema("log string, ts timestamp_ntz, users binary, event_date date").parquet(table).where(within)
    inside = (F.col("ts") >= F.col("period_start")) & (F.col("ts") < F.col("period_end"))
    merged = (
        stored.join(F.broadcast(asked), inside)
        .groupBy("log", "period_start", "period_end")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("users_est"))
    )
    every = asked.withColumn("log", F.explode(F.array(*map(F.lit, LOGS))))
    return every.join(merged, ["log", "period_start", "period_end"], "left").fillna(0.0, ["users_est"]).select(*merged.columns)


def active_users_by_period(spark: SparkSession, data_dir: str, periods: Sequence[tuple] | None = None, table: str | None = None) -> DataFrame:
    """Active users per log and period; by default the last day, week and 30 days before the newest arrival.

    Without a table of summaries one is built here, in two loads: all but the last day's arrivals, then these.
    """
    newest = floor_moment(newest_arrival(spark, data_dir)) if periods is None or table is None else None
    if table is None:
        table, cut = fresh_dir(spark, "user_summaries"), newest - dt.timedelta(days=1)
        add_user_summaries(spark, data_dir, table, None, cut)
        add_user_summaries(spark, data_dir, table, cut, None)
    periods = periods if periods is not None else [(newest - dt.timedelta(days=n), newest) for n in (1, 7, 30)]
    return users_in_periods(spark, table, periods)
