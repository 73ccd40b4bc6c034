"""The slices behind an alert against the alert's own value and history."""

import datetime as dt

import pandas as pd
import pytest

from slotwatch.plans import drilldown, metrics, replay

ADDITIVE = ["views", "likes", "sent_msgs"]


def test_slices_add_up_to_the_alert_and_its_usual_value(spark, small_dir):
    found = drilldown.alert_slice_drilldown(spark, small_dir).toPandas()
    alerts = replay.alert_replay(spark, small_dir).toPandas()
    series = metrics.metrics_long(spark, small_dir).toPandas()
    checked = 0
    for alert in alerts[alerts["metric"].isin(ADDITIVE)].itertuples():
        slices = found[(found["ts"] == alert.ts) & (found["metric"] == alert.metric)]
        assert slices["value"].sum() == alert.value
        assert sorted(slices["rank"]) == list(range(1, len(slices) + 1))
        midnight = (alert.ts + dt.timedelta(minutes=15)).normalize() - dt.timedelta(days=14)
        past = series[(series["metric"] == alert.metric) & (series["ts"] >= midnight) & (series["ts"] < alert.ts.normalize())]
        usual = past[past["ts"].dt.time == alert.ts.time()]["value"].dropna().mean()
        if pd.notna(usual):
            assert slices["baseline"].sum() == pytest.approx(usual)
            checked += 1
    assert checked
