"""Jobs that write tables: outbox, ingest, history store, backfill; and the smoothing kernel."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import feed_df, message_df
from slotwatch import session
from slotwatch.operators import forecast as smoothing
from slotwatch.operators import rollup
from slotwatch.plans import delivery, history, ingest, metrics, replay, versions


def _rows(df, cols=None):
    return sorted(map(tuple, (df.select(*cols) if cols else df).collect()), key=repr)


def test_outbox_never_holds_a_key_twice(spark, small_dir, scratch_dir):
    outbox = os.path.join(scratch_dir, "outbox")
    first = delivery.scheduled_alert_run(spark, small_dir, "2025-01-14 23:35:00", outbox).collect()
    assert first, "the chosen moment alerts"
    delivery.scheduled_alert_run(spark, small_dir, "2025-01-14 23:35:00", outbox).collect()
    delivery.scheduled_alert_run(spark, small_dir, "2025-01-14 23:20:00", outbox).collect()
    stored = spark.read.parquet(outbox)
    assert stored.count() == stored.select("ts", "metric").distinct().count()
    keys = {(r.ts, r.metric) for r in stored.collect()}
    assert {(r.ts, r.metric) for r in first} <= keys
    chart = stored.where(F.col("ts") == first[0].ts).select("chart").first()[0]
    assert chart[0].ts == first[0].ts


def test_ingest_rerun_and_quarantine_law(spark, small_dir, scratch_dir):
    out, quarantine = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "q")
    once = _rows(ingest.feed_log_ingest(spark, small_dir, out, quarantine))
    twice = _rows(ingest.feed_log_ingest(spark, small_dir, out, quarantine))
    assert once == twice
    raw = spark.read.parquet(os.path.join(small_dir, "feed_actions.parquet"))
    bad = spark.read.parquet(quarantine)
    # every raw row is quarantined or (up to exact repeats) clean, never both
    assert raw.count() == bad.count() + raw.exceptAll(bad.drop("log", "reason", "receiver_id")).count()
    assert len(once) == raw.subtract(bad.select(*raw.columns)).count()
    reasons = {r.reason for r in bad.collect()}
    assert reasons <= {"null_time", "null_action", "clock_ahead"}


def test_history_store_replaces_only_recomputed_dates(spark, small_dir, scratch_dir):
    table = os.path.join(scratch_dir, "history")
    full = _rows(history.metric_history_store(spark, small_dir, [(None, None)], table))
    again = _rows(history.metric_history_store(spark, small_dir, [("2024-12-10", "2024-12-12"), ("2025-01-01", "2025-01-03")], table))
    assert full == again == _rows(metrics.merged_metrics(spark, small_dir))


def test_upsert_matches_merged_metrics_whatever_the_cutoffs(spark, small_dir, scratch_dir):
    table = os.path.join(scratch_dir, "upsert")
    cutoffs = history.default_cutoffs(spark, small_dir, runs=3)
    got = history.metric_history_upsert(spark, small_dir, cutoffs + [cutoffs[-1]], table)
    assert _rows(got) == _rows(metrics.merged_metrics(spark, small_dir))


def test_a_falling_cutoff_takes_rows_back(spark, small_dir, scratch_dir):
    cutoffs = history.default_cutoffs(spark, small_dir, runs=4)
    table = os.path.join(scratch_dir, "falling")
    got = _rows(history.metric_history_upsert(spark, small_dir, [cutoffs[3], cutoffs[0], cutoffs[1], cutoffs[0]], table))
    assert got == _rows(history.metric_history_upsert(spark, small_dir, [cutoffs[0]]))


def test_a_date_left_without_rows_is_emptied(spark, small_dir, scratch_dir):
    """The second folder of logs, made for the test, lacks one date that the first has."""
    table, fewer = (os.path.join(scratch_dir, name) for name in ("history", "fewer"))
    full = _rows(history.metric_history_store(spark, small_dir, [(None, None)], table))
    day = dt.date(2024, 12, 20)
    for log in ("feed_actions", "message_actions"):
        rows = spark.read.parquet(os.path.join(small_dir, f"{log}.parquet"))
        rows.where(F.to_date("time") != F.lit(day)).write.parquet(os.path.join(fewer, f"{log}.parquet"))
    again = _rows(history.metric_history_store(spark, fewer, [("2024-12-19", "2024-12-22")], table))
    assert again == [r for r in full if r[1] != day] != full


def test_versions_show_what_each_check_saw(spark, small_dir, scratch_dir):
    """Whatever the loads, the versions valid at a check are the metrics of the rows received before it."""
    loads = history.default_cutoffs(spark, small_dir, runs=3)
    table = os.path.join(scratch_dir, "versions")
    got = _rows(versions.metric_versions(spark, small_dir, loads, table))
    assert got == _rows(versions.metric_versions(spark, small_dir, loads[-1:]))
    versions.load_versions(spark, small_dir, table, None, loads[0])
    stored = spark.read.parquet(table).select(*versions.VERSION_COLS)
    assert _rows(stored) == got
    wide = metrics.merged_metrics(spark, small_dir)
    last = stored.where("valid_to IS NULL").select("ts", *versions.METRICS)
    assert _rows(last) == _rows(wide.select("ts", *versions.METRICS))
    for moment in (dt.datetime(2024, 12, 15, 9, 15), dt.datetime(2025, 1, 3)):
        at = F.lit(moment).cast("timestamp_ntz")
        seen = stored.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        logs = [spark.read.parquet(os.path.join(small_dir, f"{log}.parquet")).where(F.col("received_at") < at) for log in ("feed_actions", "message_actions")]
        closed = rollup.merged_metrics(*logs).where(F.timestamp_add("MINUTE", F.lit(15), F.col("ts")) <= at)
        assert _rows(seen.select("ts", *versions.METRICS)) == _rows(closed.select("ts", *versions.METRICS))


def test_loads_that_share_one_reading_of_the_logs_equal_separate_ones(spark, scratch_dir, monkeypatch):
    """Two cut-offs fall between the same two checks; users come again after a cut-off; some values are missing (made-up rows)."""
    feed = [
        ("2024-03-01 10:01", 1, "view", "2024-03-01 10:02"), ("2024-03-01 10:01", 1, "view", "2024-03-01 10:02"),
        ("2024-03-01 10:03", 1, "like", "2024-03-01 10:21"), ("2024-03-01 10:04", 2, "view", "2024-03-01 10:26"),
        ("2024-03-01 10:05", 2, None, "2024-03-01 10:29"), ("2024-03-01 10:06", None, "view", "2024-03-02 09:00"),
        ("2024-03-02 10:06", 3, "view", "2024-03-02 09:00"), (None, 4, "view", "2024-03-02 09:00"), ("2024-03-02 11:00", 5, "like", "2024-03-03 00:00"),
    ]
    messages = [("2024-03-01 10:01", 1, "2024-03-01 10:24"), ("2024-03-01 10:02", None, "2024-03-01 10:28"), ("2024-03-02 10:00", 1)]
    feed_df(spark, feed).write.parquet(os.path.join(scratch_dir, "feed_actions.parquet"))
    message_df(spark, messages).write.parquet(os.path.join(scratch_dir, "message_actions.parquet"))
    cutoffs = [dt.datetime(2024, 3, 1, 10, 22), dt.datetime(2024, 3, 1, 10, 27), dt.datetime(2024, 3, 2, 12)]
    together, apart = (os.path.join(scratch_dir, name) for name in ("together", "apart"))
    readings, read = [], versions.read_feed_actions
    for i, cutoff in enumerate(cutoffs):
        versions.load_versions(spark, scratch_dir, apart, cutoffs[i - 1] if i else None, cutoff)
        with monkeypatch.context() as patched:
            patched.setattr(versions, "read_feed_actions", lambda *a: readings.append(a) or read(*a))
            got = _rows(versions.metric_versions(spark, scratch_dir, cutoffs[: i + 1], together))
        assert got == _rows(spark.read.parquet(apart).select(*versions.VERSION_COLS))
        assert len(readings) == i + 1
    assert _rows(versions.metric_versions(spark, scratch_dir, cutoffs[:1], together)) == got  # an older load again


def test_a_user_counts_from_the_first_check_without_a_sort(spark):
    """The second user's like has no arrival, so it is seen as soon as the bucket closes (made-up rows)."""
    arrivals = [(1, "view", "10:40"), (1, "view", "10:20"), (None, "view", "10:20"), (2, "like", "10:40"), (2, "view", "10:40")]
    feed = feed_df(spark, [("2024-03-01 10:01", user, action, f"2024-03-01 {at}") for user, action, at in arrivals])
    feed = feed.withColumn("received_at", F.when(F.col("action") == "view", F.col("received_at")))
    counted = versions.counted_logs(feed, message_df(spark, []))[0]
    assert "Window" not in counted._jdf.queryExecution().executedPlan().toString()
    users = counted.groupBy(F.date_format("seen", "HH:mm")).agg(F.sum("feed_rows"), F.sum("feed_users"))
    assert _rows(users) == [("10:15", 1, 1), ("10:30", 2, 1), ("10:45", 2, None)]


def test_a_table_stored_with_every_task_leaves_the_setting_as_it_was(spark):
    usual = spark.conf.get(session.MERGE_TASKS)
    stored = session.shared(spark.range(100).groupBy((F.col("id") % 7).alias("k")).count(), every_task=True)
    assert sum(r["count"] for r in stored.collect()) == 100
    assert spark.conf.get(session.MERGE_TASKS) == usual


def test_backfill_resumes_without_redoing_dates(spark, small_dir, scratch_dir):
    table = os.path.join(scratch_dir, "backfill")
    part = _rows(history.alert_history_backfill(spark, small_dir, "2024-12-01", "2024-12-20", table, batch_days=10))
    full = _rows(history.alert_history_backfill(spark, small_dir, "2024-12-01", "2025-01-16", table, batch_days=20))
    want = replay.alert_replay(spark, small_dir, "2024-12-01", "2025-01-16")
    assert full == _rows(want)
    assert set(part) <= set(full)
    done = spark.read.parquet(table + "_finished")
    assert done.count() == done.distinct().count() == (dt.date(2025, 1, 16) - dt.date(2024, 12, 1)).days


def test_exact_season_forecast():
    y = np.array([10.0, 20.0, 30.0] * 4)
    pred, sse = smoothing.forward_pass(y, 3)
    j, fc, s, sigma = smoothing.fit_at(pred, sse, len(y), 3)
    assert (fc, s, sigma) == (10.0, 0.0, 0.0)
    assert smoothing.usable_prefix(np.array([1.0, 2.0, np.nan, 3.0])) == 2
    assert smoothing.usable_prefix(np.array([1.0, 0.0, 3.0])) == 1


def test_grid_tie_break_prefers_smaller_alpha_then_gamma():
    y = np.array([10.0, 20.0, 30.0] * 4)
    pred, sse = smoothing.forward_pass(y, 3)
    alphas, gammas = smoothing.grid_pairs()
    j = int(np.argmin(sse[len(y)]))
    assert (alphas[j], gammas[j]) == (0.1, 0.1)


@pytest.mark.parametrize("query", ["alert_log_dedup", "delivery_latency"])
def test_delivery_log_jobs_one_row_per_key(spark, small_dir, query):
    df = getattr(delivery, query)(spark, small_dir)
    key = ["alert_ts", "metric"] if query == "alert_log_dedup" else ["event_date", "chat"]
    assert df.count() == df.select(*key).distinct().count()
    if query == "alert_log_dedup":
        assert df.where(F.col("metric") != F.lower(F.trim("metric"))).count() == 0
