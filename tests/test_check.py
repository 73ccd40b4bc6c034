"""Roll-ups and the point-in-time check on hand-built logs."""

import datetime as dt

import pytest

from builders import daily_views, feed_df, message_df
from slotwatch.operators import rollup
from slotwatch.plans.snapshot import Check
from slotwatch.settings import DetectorSettings


def test_feed_rollup_counts(spark):
    rows = [
        ("2024-01-17 10:46:00", 1, "view"),
        ("2024-01-17 10:47:00", 1, "view"),
        ("2024-01-17 10:48:00", 1, "like"),
        ("2024-01-17 10:49:00", 2, "view"),
        ("2024-01-17 10:50:00", 2, "view"),
        ("2024-01-17 10:51:00", 3, "share"),
        ("2024-01-17 10:52:00", None, " view"),
        ("2024-01-17 11:01:00", 4, "like"),
        (None, 5, "view"),
    ]
    got = {r.ts: r for r in rollup.feed_rollup(feed_df(spark, rows)).collect()}
    a = got[dt.datetime(2024, 1, 17, 10, 45)]
    assert (a.feed_users, a.views, a.likes, a.ctr, a.hm) == (3, 4, 1, 25.0, "10:45")
    b = got[dt.datetime(2024, 1, 17, 11, 0)]
    assert (b.views, b.likes, b.ctr) == (0, 1, None)
    assert len(got) == 2


def test_message_rollup_and_outer_merge(spark):
    msgs = message_df(spark, [("2024-01-17 10:46:00", 1), ("2024-01-17 10:47:00", 1), ("2024-01-17 10:48:00", 2), ("2024-01-17 10:49:00", None), ("2024-01-17 12:00:00", None)])
    m = {r.ts: r for r in rollup.message_rollup(msgs).collect()}
    assert (m[dt.datetime(2024, 1, 17, 10, 45)].msg_users, m[dt.datetime(2024, 1, 17, 10, 45)].sent_msgs) == (2, 3)
    assert (m[dt.datetime(2024, 1, 17, 12, 0)].msg_users, m[dt.datetime(2024, 1, 17, 12, 0)].sent_msgs) == (0, 0)
    feed = feed_df(spark, [("2024-01-17 10:46:00", 1, "view")])
    wide = {r.ts: r for r in rollup.merged_metrics(feed, msgs).collect()}
    assert wide[dt.datetime(2024, 1, 17, 12, 0)].views is None
    assert wide[dt.datetime(2024, 1, 17, 10, 45)].views == 1
    long = rollup.to_long(rollup.merged_metrics(feed, msgs)).collect()
    assert len(long) == 12


def _check(spark, feed_rows, as_of, msg_rows=(), settings=DetectorSettings()):
    feed = feed_df(spark, feed_rows)
    msgs = message_df(spark, list(msg_rows) or [("2000-01-01 00:00:00", 1)])
    return Check(spark, None, as_of, settings, feed=feed, messages=msgs)


def _scored(check, metric="views"):
    return {r.metric: r for r in check.scored.collect()}[metric]


def test_mean_and_iqr_band_hand_cases(spark):
    # history 10, 20, 30, 40 at 10:45 on four dates; value 95 today
    rows = daily_views("2024-01-13", [10, 20, 30, 40, 95])
    r = _scored(_check(spark, rows, "2024-01-17 11:07:00"))
    assert (r.iqr_n, r.q1, r.q3, r.iqr_low, r.iqr_up) == (4, 17.5, 32.5, 2.5, 47.5)
    assert r.mean_up == 39.2
    assert r.mean_is_alert and r.iqr_is_alert
    alert = {a.metric: a for a in _check(spark, rows, "2024-01-17 11:07:00").alerts.collect()}["views"]
    assert (alert.detector, alert.side, alert.fired) == ("iqr", "upper", 2)
    assert alert.deviation == pytest.approx(1.0)


def test_one_sample_and_zero_band(spark):
    r = _scored(_check(spark, daily_views("2024-01-16", [10, 20]), "2024-01-17 11:07:00"))
    assert (r.mean_status, r.mean_is_alert) == ("no_baseline", False)
    assert (r.iqr_low, r.iqr_up, r.iqr_is_alert) == (10.0, 10.0, True)
    # history 0, 0, 0 is impossible for a count of rows, so use a ratio: likes without views
    rows = []
    for i, day in enumerate(["2024-01-14", "2024-01-15", "2024-01-16"]):
        rows += [(f"{day} 10:46:00", 1, "view")]
    rows += [("2024-01-17 10:46:00", 1, "view"), ("2024-01-17 10:47:00", 2, "like")]
    c = _scored(_check(spark, rows, "2024-01-17 11:07:00"), "ctr")
    assert (c.mean_low, c.mean_up, c.iqr_low, c.iqr_up) == (0.0, 0.0, 0.0, 0.0)
    assert (c.iqr_side, c.iqr_deviation, c.iqr_is_alert) == ("upper", None, True)


def test_iqr_alone(spark):
    rows = daily_views("2024-01-08", [90, 100, 100, 100, 100, 100, 100, 100, 110, 108])
    r = _scored(_check(spark, rows, "2024-01-17 11:07:00"))
    assert (r.mean_low, r.mean_up) == (90.0, 110.0)
    assert (r.iqr_low, r.iqr_up) == (100.0, 100.0)
    assert (r.mean_is_alert, r.iqr_is_alert) == (False, True)


def test_midnight_wrap_counts_yesterdays_late_slots(spark):
    # current bucket 00:00 on the 17th; yesterday's 23:45 is in the IQR sample, not today's
    rows = daily_views("2024-01-10", [5] * 7, hm="23:45") + daily_views("2024-01-10", [5] * 8, hm="00:00")
    check = _check(spark, rows, "2024-01-17 00:20:00")
    r = _scored(check)
    assert r.ts == dt.datetime(2024, 1, 17, 0, 0)
    assert r.mean_n == 7
    assert r.iqr_n == 14


def test_last_slot_has_one_date_fewer(spark):
    rows = []
    for d in range(20):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=d)
        for slot in range(96):
            when = dt.datetime.combine(day, dt.time()) + dt.timedelta(minutes=15 * slot + 1)
            rows.append((when.isoformat(sep=" "), 1, "view"))
    check = _check(spark, rows, "2024-01-21 00:05:00")
    r = _scored(check)
    assert r.ts == dt.datetime(2024, 1, 20, 23, 45)
    assert (r.mean_n, r.iqr_n) == (13, 117)


def test_outage_scores_an_older_bucket_and_empty_range_gives_nothing(spark):
    rows = daily_views("2024-01-10", [3] * 8)
    check = _check(spark, rows, "2024-01-17 15:07:00")
    assert {r.ts for r in check.current.collect()} == {dt.datetime(2024, 1, 17, 10, 45)}
    empty = _check(spark, rows, "2025-06-01 00:07:00")
    assert empty.current.count() == 0 and empty.alerts.count() == 0


def test_future_rows_never_change_the_check(spark):
    rows = daily_views("2024-01-10", [3, 4, 5, 3, 4, 5, 3, 9])
    base = sorted(map(tuple, _check(spark, rows, "2024-01-17 11:07:00").scored.select("metric", "mean_low", "mean_up", "iqr_low", "iqr_up").collect()))
    later = rows + [("2024-01-17 11:01:00", 77, "view"), ("2024-01-18 10:46:00", 78, "view")]
    again = sorted(map(tuple, _check(spark, later, "2024-01-17 11:07:00").scored.select("metric", "mean_low", "mean_up", "iqr_low", "iqr_up").collect()))
    assert base == again
