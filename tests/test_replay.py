"""The replay against a brute-force reading of its definition, and mode agreement."""

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest

from slotwatch.plans import replay as replay_plan
from slotwatch.plans import snapshot
from slotwatch.settings import METRICS


def _wide(data_dir):
    feed = pd.read_parquet(os.path.join(data_dir, "feed_actions.parquet"), columns=["time", "user_id", "action"])
    msgs = pd.read_parquet(os.path.join(data_dir, "message_actions.parquet"), columns=["time", "user_id"])
    feed = feed[feed.time.notna()].copy()
    msgs = msgs[msgs.time.notna()].copy()
    feed["ts"] = feed.time.dt.floor("15min")
    msgs["ts"] = msgs.time.dt.floor("15min")
    f = feed.groupby("ts").agg(
        feed_users=("user_id", "nunique"),
        views=("action", lambda a: int((a == "view").sum())),
        likes=("action", lambda a: int((a == "like").sum())),
    )
    f["ctr"] = [l * 100.0 / v if v else None for l, v in zip(f.likes, f.views)]
    m = msgs.groupby("ts").agg(msg_users=("user_id", "nunique"), sent_msgs=("user_id", "count"))
    return f.join(m, how="outer")


def _round1(x):
    return float(np.rint(x * 10.0) / 10.0) + 0.0


def _quantile(xs, p):
    h = (len(xs) - 1) * p
    lo = math.floor(h)
    hi = min(lo + 1, len(xs) - 1)
    return xs[lo] + (h - lo) * (xs[hi] - xs[lo])


def _verdict(value, low, up, tol=0.05):
    if value is None or (isinstance(value, float) and math.isnan(value)) or low is None or up is None:
        return None
    if low <= _round1(value) <= up:
        return None
    if value < low:
        side, diff, bound = "lower", low - value, low
    else:
        side, diff, bound = "upper", value - up, up
    if bound == 0:
        return side, None
    dev = diff / bound
    return (side, dev) if dev > tol else None


def brute_force_replay(data_dir):
    wide = _wide(data_dir)
    out = {}
    for m in METRICS:
        by_hm = {}
        values = {}
        for t, v in wide[m].items():
            t = t.to_pydatetime()
            values[t] = None if pd.isna(v) else float(v)
            if values[t] is not None:
                by_hm.setdefault(t.strftime("%H:%M"), []).append((t.date(), values[t]))
        for ts, value in values.items():
            first = (ts + dt.timedelta(minutes=15)).date() - dt.timedelta(days=14)
            labels = {(ts + dt.timedelta(minutes=15 * k)).strftime("%H:%M") for k in range(-4, 5)}

            def sample(hms):
                return sorted(v for hm in hms for d, v in by_hm.get(hm, []) if first <= d < ts.date())

            same, near = sample([ts.strftime("%H:%M")]), sample(labels)
            mean_v = iqr_v = None
            if len(same) >= 2:
                mean = sum(same) / len(same)
                std = math.sqrt(sum((x - mean) * (x - mean) for x in same) / (len(same) - 1))
                mean_v = _verdict(value, _round1(mean - std - 0.05 * mean), _round1(mean + std + 0.05 * mean))
            if near:
                q1, q3 = _quantile(near, 0.25), _quantile(near, 0.75)
                iqr_v = _verdict(value, _round1(q1 - (q3 - q1)), _round1(q3 + (q3 - q1)))
            if iqr_v:
                out[(ts, m)] = ("iqr",) + iqr_v
            elif mean_v:
                out[(ts, m)] = ("mean",) + mean_v
    return out


def test_replay_matches_brute_force(spark, small_dir):
    expected = brute_force_replay(small_dir)
    got = {
        (r.ts, r.metric): (r.detector, r.side, r.deviation)
        for r in replay_plan.alert_replay(spark, small_dir).collect()
    }
    assert set(got) == set(expected)
    for key, (det, side, dev) in expected.items():
        assert got[key][:2] == (det, side)
        if dev is None:
            assert got[key][2] is None
        else:
            assert got[key][2] == pytest.approx(dev, rel=1e-12)


def test_replay_equals_check_at_next_bucket(spark, small_dir):
    rows = replay_plan.verdict_replay(spark, small_dir).collect()
    some_ts = sorted({r.ts for r in rows})[-3:] + [t for t in sorted({r.ts for r in rows}) if t.hour == 0 and t.minute == 0][:1]
    for ts in some_ts:
        want = sorted((r.metric, r.detector, r.low, r.up, r.is_alert, r.status) for r in rows if r.ts == ts)
        check = snapshot.band_verdicts(spark, small_dir, ts + dt.timedelta(minutes=15))
        have = sorted((r.metric, r.detector, r.low, r.up, r.is_alert, r.status) for r in check.collect())
        assert have == want, ts
