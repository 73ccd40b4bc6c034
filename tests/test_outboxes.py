"""Outboxes that name slices or incidents, and the writer that updates rows by key."""

import datetime as dt
import os

from pyspark.sql import functions as F

from slotwatch.plans import delivery, replay, snapshot
from slotwatch.sinks.tables import update_by_key


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_updates_change_only_the_named_columns_and_touched_partitions(spark, scratch_dir):
    table = os.path.join(scratch_dir, "table")
    columns = "k string, day int, seen int, text string"

    def write(*rows):
        update_by_key(spark, spark.createDataFrame(rows, columns), table, ("k", "day"), ("seen",), "day")
        files = {name: os.stat(os.path.join(top, name)).st_mtime_ns for top, _, names in os.walk(table) for name in names if name.endswith("parquet")}
        return _rows(spark.read.parquet(table).select("k", "day", "seen", "text")), files

    write(("a", 1, 1, "first"), (None, 1, 1, "nameless"), ("b", 2, 1, "other day"))
    rows, before = write(("a", 1, 5, "ignored"), (None, 1, None, "ignored"), ("c", 1, 1, "new"))
    assert rows == sorted([("a", 1, 5, "first"), (None, 1, None, "nameless"), ("b", 2, 1, "other day"), ("c", 1, 1, "new")], key=repr)
    again, after = write(("a", 1, 5, "ignored"), ("b", 2, 1, "ignored"))
    assert (again, after) == (rows, before)
    _, later = write(("b", 2, 2, "ignored"))
    assert len(set(before) - set(later)) == 1, "only the day of b is written anew"


def test_one_message_per_incident_whatever_the_runs(spark, small_dir, scratch_dir):
    day, hours = dt.datetime(2025, 1, 10), lambda h: dt.datetime(2025, 1, 10) + dt.timedelta(hours=h)
    runs = [hours(6), hours(9), hours(9), hours(3), hours(20), hours(12), hours(48)]
    outbox = os.path.join(scratch_dir, "incidents")
    got = _rows(delivery.alert_episode_outbox(spark, small_dir, day, runs, outbox))
    want = replay.alert_episodes(spark, small_dir, day, hours(48)).select("metric", "start_ts", "end_ts", "buckets", "max_deviation")
    assert [r[:5] for r in got] == _rows(want)
    assert any(r[3] > 1 for r in got)
    alerts = {(r.metric, r.ts): r for r in replay.alert_replay(spark, small_dir, day, hours(48)).collect()}
    for metric, start, *_, value, detector, side, deviation, message in got:
        first = alerts[metric, start]
        assert (value, detector, side, deviation) == (first.value, first.detector, first.side, first.deviation)
        assert start.strftime("%d.%m.%Y %H:%M") in message and f"{detector} band, {side} side" in message
    assert _rows(delivery.alert_episode_outbox(spark, small_dir, day, runs[::-1], outbox)) == got
    assert _rows(delivery.alert_episode_outbox(spark, small_dir, day, [hours(48)])) == got


def test_slices_have_their_own_messages_and_charts(spark, small_dir, scratch_dir):
    moments = ["2025-01-10 20:05", "2025-01-10 21:00", "2025-01-10 20:05"]
    outbox = os.path.join(scratch_dir, "slices")
    got = delivery.slice_alert_outbox(spark, small_dir, moments, outbox).collect()
    keys = ("os", "source", "country", "ts", "metric")
    found = {tuple(r[k] for k in keys): r for r in got}
    assert len(found) == len(got)
    want = {}
    for moment in moments:
        for r in snapshot.slice_current_alerts(spark, small_dir, moment).collect():
            want.setdefault(tuple(r[k] for k in keys), (moment, r))
    assert set(want) == set(found) and want
    long = {}
    for moment in moments[:2]:
        check = snapshot.Check(spark, small_dir, moment, keys=("os", "source", "country"))
        for r in check.long.collect():
            long.setdefault((moment, r.os, r.source, r.country, r.metric, r.hm), []).append((r.ts, r.value))
    names = {r.metric: r.display_name for r in spark.read.parquet(os.path.join(small_dir, "metric_catalog.parquet")).collect()}
    for key, row in found.items():
        moment, alert = want[key]
        assert (row.value, row.detector, row.side, row.deviation) == (alert.value, alert.detector, alert.side, alert.deviation)
        points = long[(moment, row.os, row.source, row.country, row.metric, row.ts.strftime("%H:%M"))]
        assert [tuple(p) for p in row.chart] == sorted(points, reverse=True)
        for text in (names[row.metric], row.os or "unknown", row.source or "unknown", row.country or "unknown", row.ts.strftime("%d.%m.%Y %H:%M")):
            assert text in row.message
    assert _rows(delivery.slice_alert_outbox(spark, small_dir, moments[1:], outbox)) == sorted(map(tuple, got), key=repr)
