"""Settings as data, silent slices over part of the time, the chart table's dates, and active users of periods."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from slotwatch.plans import active_users, charts, outages, settings_review
from slotwatch.plans.replay import ALERT_COLS, Replay
from slotwatch.settings import DetectorSettings
from slotwatch.sources.logs import read_feed_actions, read_message_actions, read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def reconciled(spark, mid_dir):
    return settings_review.alert_settings_reconciliation(spark, mid_dir).collect()


def test_each_settings_row_equals_its_own_replay(spark, mid_dir, reconciled):
    settings = read_table(spark, mid_dir, "alert_settings")
    together = {}
    for r in settings_review.alerts_under_settings(spark, mid_dir, settings).collect():
        together.setdefault(r.settings_id, []).append(tuple(r)[1:])
    for s in settings.collect():
        if 1440 % s.bucket_minutes:
            assert s.settings_id not in together
            continue
        own = DetectorSettings(s.bucket_minutes, mean_margin=s.mean_margin, iqr_multiplier=s.iqr_multiplier, tolerance=s.tolerance)
        alone = _rows(Replay(spark, mid_dir, s.valid_from, s.valid_to, own).alerts.select(*ALERT_COLS))
        assert sorted(together.get(s.settings_id, []), key=repr) == alone
        found = {(r.ts, r.metric): r.replay_value for r in reconciled if r.settings_id == s.settings_id and r.status != "log_only"}
        assert found == {(a[0], a[1]): a[2] for a in alone}


def test_every_delivery_is_matched_once(spark, mid_dir, reconciled):
    first = {}
    for d in read_table(spark, mid_dir, "alert_deliveries").collect():
        key = (d.settings_id, d.alert_ts, d.metric.strip().lower())
        first[key] = min(first.get(key, (dt.datetime.max, 0)), (d.sent_at, -d.value))
    logged = {(r.settings_id, r.ts, r.metric): r.log_value for r in reconciled if r.status != "replay_only"}
    assert logged == {key: -less for key, (_, less) in first.items()}
    assert {r.status for r in reconciled} == {"both", "log_only", "replay_only"}
    assert all((r.log_value is None, r.replay_value is None) == (r.status == "replay_only", r.status == "log_only") for r in reconciled)


def test_silent_slices_of_a_period_are_those_of_the_whole(spark, mid_dir):
    start, end = dt.datetime(2025, 1, 3, 9, 15), dt.datetime(2025, 1, 3, 21)
    whole = outages.slice_missing_buckets(spark, mid_dir).where(F.col("ts").between(start, end - dt.timedelta(minutes=1)))
    part = _rows(outages.slice_missing_buckets(spark, mid_dir, start, end))
    assert part and part == _rows(whole)


def test_a_chart_run_replaces_its_dates_only(spark, small_dir, scratch_dir):
    table = os.path.join(scratch_dir, "chart")
    whole = _rows(charts.live_chart_table(spark, small_dir, "2024-12-20", "2025-01-06", table))
    part = _rows(charts.live_chart_table(spark, small_dir, "2024-12-24", "2024-12-26", table))
    assert len(part) == 2 * 96 * 6 and set(part) < set(whole)
    assert _rows(spark.read.parquet(table).select(*charts.CHART_COLS)) == whole


def test_user_estimates_stay_close_however_often_rows_are_loaded(spark, mid_dir, scratch_dir):
    table = os.path.join(scratch_dir, "users")
    day = lambda n: dt.datetime(2024, 12, n)
    periods = [(day(2), day(9)), (day(2), day(9)), (day(5), day(30)), (day(7), day(7) + dt.timedelta(minutes=15)), (dt.datetime(2031, 1, 1), dt.datetime(2031, 1, 2))]
    active_users.add_user_summaries(spark, mid_dir, table, None, day(12))
    early = {(r.log, r.period_start, r.period_end): r.users_est for r in active_users.users_in_periods(spark, table, periods).collect()}
    for bounds in ((day(12), None), (day(4), day(20))):
        active_users.add_user_summaries(spark, mid_dir, table, *bounds)
    got = active_users.active_users_by_period(spark, mid_dir, periods, table).collect()
    assert len(got) == 2 * 4
    for r in got:
        log = read_feed_actions(spark, mid_dir) if r.log == "feed" else read_message_actions(spark, mid_dir)
        exact = log.where((F.col("time") >= r.period_start) & (F.col("time") < r.period_end)).agg(F.count_distinct("user_id")).first()[0]
        assert abs(r.users_est - exact) <= 0.05 * exact
        assert r.period_end > day(12) or early[r.log, r.period_start, r.period_end] <= r.users_est * 1.05
