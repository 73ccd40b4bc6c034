"""Exchangeable detectors: the standard ones, the forecast and detectors defined by the caller."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotwatch.operators import detectors
from slotwatch.plans import forecast, replay, snapshot
from slotwatch.settings import DetectorSettings


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_standard_detectors_give_the_usual_alerts(spark, small_dir):
    voted = replay.custom_detector_replay(spark, small_dir, detectors=("mean", "iqr"))
    assert _rows(voted.drop("fired")) == _rows(replay.alert_replay(spark, small_dir))
    assert {tuple(r.fired) for r in voted.collect()} == {("mean",), ("iqr",), ("mean", "iqr")}


def test_extremes_are_those_of_the_same_time_of_day(spark, small_dir):
    """Also for the day's last bucket, which is checked after midnight and so reads one date less."""
    job = replay.Replay(spark, small_dir, "2024-12-18", detectors=("extremes",))
    scored = {(r.ts, r.metric): r for r in job.scored.collect()}
    moments = ["2024-12-30 11:07", "2024-12-25 00:00", "2025-01-08 23:50"]
    for moment in moments:
        values = {}
        for r in snapshot.same_slot_history(spark, small_dir, moment).collect():
            values.setdefault(r.metric, []).append(r.value)
        for now in snapshot.current_bucket(spark, small_dir, moment).collect():
            sample = values.get(now.metric)
            row = scored[now.ts, now.metric]
            want = (None, None) if not sample else tuple(np.rint(f(sample) * 10) / 10 for f in (np.min, np.max))
            assert (row.extremes_low, row.extremes_up) == want


def test_a_detector_defined_by_the_caller_votes(spark, small_dir):
    """Any view count above 2 is out of its band; all other series have no band."""

    @detectors.detector("few views")
    def few_views(targets, series):
        views = F.col("metric") == "views"
        return targets.withColumns({"low": F.when(views, 0.0), "up": F.when(views, 2.0)})

    usual = {(r.ts, r.metric): r for r in replay.custom_detector_replay(spark, small_dir, detectors=("mean", "iqr")).collect()}
    voted = {(r.ts, r.metric): r for r in replay.custom_detector_replay(spark, small_dir, detectors=("mean", "few views", "iqr")).collect()}
    many = {(r.ts, r.metric): r.value for r in replay.Replay(spark, small_dir).long.where("metric = 'views' AND value > 2").collect()}
    assert many and set(voted) == set(usual) | set(many)
    for key, row in voted.items():
        names = [*usual[key].fired] if key in usual else []
        if key in many:
            names.insert(names.index("iqr") if "iqr" in names else len(names), "few views")
        assert (row.fired, row.detector) == (names, names[-1])
        if row.detector == "few views":
            assert (row.side, row.deviation) == ("upper", pytest.approx((row.value - 2) / 2))


def test_the_forecast_can_be_listed_and_never_removes_an_alert(spark, small_dir):
    """With four-hour buckets, since shorter ones have gaps in this table."""
    job = replay.Replay(spark, small_dir, settings=DetectorSettings(bucket_minutes=240), detectors=("holt_winters", "mean"))
    rows = job.alerts.collect()
    third = forecast.holt_winters_alert_replay(spark, small_dir, bucket_minutes=240).collect()
    by_forecast = {(r.ts, r.metric) for r in rows if "holt_winters" in r.fired_names}
    assert by_forecast and by_forecast == {(r.ts, r.metric) for r in third if r.detector == "holt_winters"}
    assert all(r.detector == "mean" for r in rows if "mean" in r.fired_names)


def test_unknown_and_repeated_names_are_refused(spark, small_dir):
    for names in (("mean", "typo"), ("mean", "mean")):
        with pytest.raises(ValueError):
            replay.custom_detector_replay(spark, small_dir, detectors=names)
