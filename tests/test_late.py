"""Late-arrival jobs against their definitions, recomputed the slow way."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from slotwatch.plans import late
from slotwatch.plans.snapshot import Check


def _received_before(spark, data_dir, moment):
    feed = spark.read.parquet(os.path.join(data_dir, "feed_actions.parquet"))
    msgs = spark.read.parquet(os.path.join(data_dir, "message_actions.parquet"))
    cut = F.lit(moment).cast("timestamp_ntz")
    return feed.where(F.col("received_at") < cut), msgs.where(F.col("received_at") < cut)


def test_late_alert_changes_match_checks_on_rows_received_in_time(spark, small_dir):
    changes = late.late_alert_changes(spark, small_dir).collect()
    assert changes
    picked = {}
    for r in sorted(changes, key=lambda r: (r.change, r.ts, r.metric)):
        picked.setdefault(r.change, [])
        if len(picked[r.change]) < 3:
            picked[r.change].append(r)
    for rows in picked.values():
        for r in rows:
            as_of = r.ts + dt.timedelta(minutes=15)
            feed, msgs = _received_before(spark, small_dir, as_of)
            check = Check(spark, None, as_of, feed=feed, messages=msgs)
            seen = {(a.ts, a.metric): a for a in check.alerts.collect()}
            hit = seen.get((r.ts, r.metric))
            if r.change == "added":
                assert hit is None
            else:
                assert hit is not None and hit.detector == r.seen_detector and hit.value == r.seen_value


def _bucket_metrics(rows: pd.DataFrame, log: str) -> dict:
    """Metrics of one log by (bucket, metric), counted with pandas."""
    found = {}
    for ts, bucket in rows.groupby(rows["time"].dt.floor("15min")):
        users = bucket["user_id"].nunique()
        if log == "message_actions":
            values = {"msg_users": users, "sent_msgs": bucket["user_id"].count()}
        else:
            views, likes = ((bucket["action"] == action).sum() for action in ("view", "like"))
            values = {"feed_users": users, "views": views, "likes": likes, "ctr": likes * 100.0 / views if views else None}
        found |= {(ts, metric): None if value is None else float(value) for metric, value in values.items()}
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_late_arrival_revisions_are_all_changes_and_no_others(spark, data_root, folder):
    want = set()
    for log in ("feed_actions", "message_actions"):
        rows = pd.read_parquet(os.path.join(data_root, folder, f"{log}.parquet")).dropna(subset=["time"])
        bucket = rows["time"].dt.floor("15min")
        late_row = rows["received_at"] >= bucket + pd.Timedelta(minutes=15)
        late_rows = late_row.groupby(bucket).sum()
        seen, final = _bucket_metrics(rows[~late_row], log), _bucket_metrics(rows, log)
        want |= {
            (ts, metric, seen.get((ts, metric)), value, late_rows[ts])
            for (ts, metric), value in final.items()
            if seen.get((ts, metric)) != value
        }
    found = late.late_arrival_revisions(spark, os.path.join(data_root, folder)).collect()
    assert want and len(found) == len(want) and {tuple(r) for r in found} == want


def test_late_rows_report_equals_a_running_maximum(spark, small_dir):
    logs = [
        pd.read_parquet(os.path.join(small_dir, f"{table}.parquet"), columns=["time", "received_at"]).assign(log=log)
        for log, table in (("feed", "feed_actions"), ("messages", "message_actions"))
    ]
    rows = pd.concat(logs).dropna(subset=["time"])
    on_time = rows["time"].where(rows["time"] <= rows["received_at"])
    before = on_time.groupby(rows["received_at"]).max().cummax().ffill().shift(1)
    mark = rows["received_at"].map(before) - pd.Timedelta(minutes=60)
    late_rows = rows[rows["time"].dt.floor("15min") + pd.Timedelta(minutes=15) <= mark]
    want = sorted(zip(late_rows["log"], late_rows["time"], late_rows["received_at"]))
    found = late.late_rows_report(spark, small_dir, delay_minutes=60).collect()
    assert want and sorted((r.log, r.time, r.received_at) for r in found) == want
    assert all(r.behind > 0 for r in found)
