"""Stored history: the wide metric table and backfilled alerts, kept by date.

* ``metric_history_store`` recomputes the buckets of a date range from all
  current rows and replaces exactly those date partitions.
* ``metric_history_upsert`` recomputes, at each delivery cut-off, only the
  dates touched by rows that arrived since the previous one.
* ``alert_history_backfill`` replays alerts for a long period batch by batch,
  each batch committed as whole date partitions, and records finished dates
  so that a restart skips them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.functions.buckets import parse_date, parse_moment
from slotwatch.operators import rollup
from slotwatch.plans.replay import ALERT_COLS, Replay
from slotwatch.session import fresh_dir
from slotwatch.sinks.tables import read_if_exists, replace_partitions
from slotwatch.sources.logs import read_feed_actions, read_message_actions

WIDE_COLS = rollup.WIDE_COLS


def _in_dates(c: str, from_date, to_date) -> Column:
    """A date column, or the date of a time, in [from_date, to_date); a range on the column itself, so it reaches the scan."""
    kind = "date" if c == "event_date" else "timestamp_ntz"
    cond = F.col(c).isNotNull()
    if from_date is not None:
        cond = cond & (F.col(c) >= F.lit(parse_date(from_date)).cast(kind))
    if to_date is not None:
        cond = cond & (F.col(c) < F.lit(parse_date(to_date)).cast(kind))
    return cond


def on_dates(dates: Sequence[dt.date], c: str = "time") -> Column:
    """Times on the given dates, as one range for each run of neighbouring dates."""
    day, runs = dt.timedelta(days=1), []
    for date in sorted(dates):
        if runs and runs[-1][1] == date:
            runs[-1][1] = date + day
        else:
            runs.append([date, date + day])
    return reduce(or_, [_in_dates(c, first, end) for first, end in runs], F.lit(False))


def received_before(df: DataFrame, cutoff: dt.datetime) -> DataFrame:
    return df.where(F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz"))


def touched_dates(feed: DataFrame, messages: DataFrame, received_from, received_to) -> list[dt.date]:
    """Dates with rows received in [received_from, received_to): as many as the logs have days, at most."""
    arrived = feed.select("time", "received_at").unionByName(messages.select("time", "received_at")).where("time IS NOT NULL")
    if received_from is not None:
        arrived = arrived.where(F.col("received_at") >= F.lit(parse_moment(received_from)).cast("timestamp_ntz"))
    return [r[0] for r in received_before(arrived, parse_moment(received_to)).select(F.to_date("time")).distinct().collect()]


def store_dates(spark: SparkSession, data_dir: str, table: str, from_date=None, to_date=None) -> None:
    """Recompute the buckets of [from_date, to_date) and replace those date partitions, also where no rows are left."""
    feed, msgs = (read(spark, data_dir).where(_in_dates("time", from_date, to_date)) for read in (read_feed_actions, read_message_actions))
    rows = rollup.merged_metrics(feed, msgs).select(*WIDE_COLS)
    replace_partitions(rows, table, covered=_in_dates("event_date", from_date, to_date))


def metric_history_store(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[tuple] | None = None,
    table: str | None = None,
) -> DataFrame:
    """Run store_dates for each (from_date, to_date) in turn; return the table.

    By default the whole span is stored, then its last week is recomputed
    again, as a daily job correcting recent dates would do.
    """
    path = table or fresh_dir(spark, "metric_history")
    if runs is None:
        store_dates(spark, data_dir, path)
        last = spark.read.parquet(path).agg(F.max("event_date")).first()[0]
        runs = [(last - dt.timedelta(days=6), last + dt.timedelta(days=1))] if last else []
    for from_date, to_date in runs:
        store_dates(spark, data_dir, path, from_date, to_date)
    return spark.read.parquet(path).select(*WIDE_COLS)


def upsert_cutoff(spark: SparkSession, data_dir: str, table: str, cutoff, previous=None) -> None:
    """Bring the stored table from one cut-off to another.

    The dates of all rows received between the two are computed anew from the
    rows received before `cutoff`, and their partitions replaced; no other date is
    read or written. A cut-off before the previous one takes rows back.
    """
    cutoff = parse_moment(cutoff)
    feed, msgs = read_feed_actions(spark, data_dir), read_message_actions(spark, data_dir)
    bounds = (None, cutoff) if previous is None else sorted((parse_moment(previous), cutoff))
    dates = touched_dates(feed, msgs, *bounds)
    fresh = rollup.merged_metrics(*(received_before(log.where(on_dates(dates)), cutoff) for log in (feed, msgs)))
    replace_partitions(fresh.select(*WIDE_COLS), table, covered=on_dates(dates, "event_date"))


def default_cutoffs(spark: SparkSession, data_dir: str, runs: int = 4) -> list[dt.datetime]:
    """Evenly spaced delivery cut-offs over the arrival span; the last one follows the newest arrival."""
    span = (
        read_feed_actions(spark, data_dir).select("received_at")
        .unionByName(read_message_actions(spark, data_dir).select("received_at"))
        .agg(F.min("received_at"), F.max("received_at"))
        .first()
    )
    first, last = span
    step = (last - first) / runs
    return [first + step * (i + 1) for i in range(runs - 1)] + [last + dt.timedelta(microseconds=1)]


def metric_history_upsert(
    spark: SparkSession, data_dir: str, cutoffs: Sequence | None = None, table: str | None = None
) -> DataFrame:
    """Apply upsert_cutoff for each cut-off in turn; return the stored table."""
    path = table or fresh_dir(spark, "metric_history_upsert")
    cutoffs = list(cutoffs) if cutoffs is not None else default_cutoffs(spark, data_dir)
    previous = None
    for cutoff in cutoffs:
        upsert_cutoff(spark, data_dir, path, cutoff, previous)
        previous = cutoff
    return spark.read.parquet(path).select(*WIDE_COLS)


def data_dates(spark: SparkSession, data_dir: str) -> tuple[dt.date, dt.date]:
    span = (
        read_feed_actions(spark, data_dir).select("time")
        .unionByName(read_message_actions(spark, data_dir).select("time"))
        .agg(F.min(F.to_date("time")), F.max(F.to_date("time")))
        .first()
    )
    return span[0], span[1] + dt.timedelta(days=1)


def alert_history_backfill(
    spark: SparkSession,
    data_dir: str,
    from_date=None,
    to_date=None,
    table: str | None = None,
    batch_days: int = 16,
) -> DataFrame:
    """Replayed alerts of [from_date, to_date) in a date-partitioned table, resumable.

    Dates are processed in batches; each batch is one job whose date
    partitions are committed together, then its dates are recorded in a
    ``_finished`` table next to it. A restart skips recorded dates, and a
    full rerun finds every date finished and leaves the table unchanged.
    """
    path = table or fresh_dir(spark, "alert_history")
    done_path = path.rstrip("/") + "_finished"
    if from_date is None or to_date is None:
        lo, hi = data_dates(spark, data_dir)
        from_date = from_date or lo
        to_date = to_date or hi
    from_date, to_date = parse_date(from_date), parse_date(to_date)
    done = read_if_exists(spark, done_path)
    finished = {r[0] for r in done.collect()} if done is not None else set()
    todo = [from_date + dt.timedelta(days=i) for i in range((to_date - from_date).days)]
    todo = [d for d in todo if d not in finished]
    for i in range(0, len(todo), batch_days):
        batch = todo[i : i + batch_days]
        first, last = batch[0], batch[-1] + dt.timedelta(days=1)
        replay = Replay(spark, data_dir, dt.datetime.combine(first, dt.time()), dt.datetime.combine(last, dt.time()))
        rows = replay.alerts.where(F.col("event_date").isin(batch)).select(*ALERT_COLS, "event_date")
        replace_partitions(rows, path, covered=F.col("event_date").isin(batch))
        spark.createDataFrame([(d,) for d in batch], "event_date date").write.mode("append").parquet(done_path)
    out = read_if_exists(spark, path)
    if out is None:
        return spark.createDataFrame([], "ts timestamp_ntz, metric string, value double, detector string, side string, deviation double")
    return out.select(*ALERT_COLS)
