"""Training series, forecast band, display names and alert text against values worked out by hand."""

import datetime as dt

import pytest

from builders import feed_df, message_df
from slotwatch.plans import forecast
from slotwatch.plans.snapshot import Check, with_messages
from slotwatch.settings import DetectorSettings


def test_training_series_is_regular_and_ends_before_the_current_bucket(spark):
    """Made-up views in 12-hour buckets: 2, none, 1, then 3 in the current one; one message in the empty bucket's place is a gap too."""
    feed = feed_df(spark, [("2024-05-01 01:00", 1, "view"), ("2024-05-01 02:00", 2, "view"), ("2024-05-02 03:00", 1, "view")] + [("2024-05-02 13:00", u, "view") for u in (1, 2, 3)])
    check = Check(spark, None, "2024-05-03 00:10", DetectorSettings(bucket_minutes=720), feed=feed, messages=message_df(spark, [("2024-05-01 14:00", 9)]))
    rows = forecast.training_frame(check).where("metric IN ('views', 'sent_msgs')").collect()
    at = lambda day, hour: dt.datetime(2024, 5, day, hour)
    assert sorted(map(tuple, rows)) == [
        ("sent_msgs", at(1, 0), 0, None, True),
        ("sent_msgs", at(1, 12), 1, 1.0, False),
        ("sent_msgs", at(2, 0), 2, None, True),
        ("views", at(1, 0), 0, 2.0, False),
        ("views", at(1, 12), 1, None, True),
        ("views", at(2, 0), 2, 1.0, False),
    ]


def test_forecast_band_is_the_outer_quantiles_of_its_draws(spark):
    """Without noise both bounds are the forecast; with noise they widen in proportion to sigma, and reruns agree."""
    rows = [("a", dt.datetime(2024, 5, 1), 12.34, 0.0), ("b", dt.datetime(2024, 5, 1), None, None)]
    rows += [(f"s{i}", dt.datetime(2024, 5, 1), 100.0, 10.0) for i in range(300)]
    fits = spark.createDataFrame(rows, "metric string, ts timestamp_ntz, forecast double, sigma double")
    band = {r.metric: (r.hw_low, r.hw_up) for r in forecast.with_forecast_band(fits, ()).collect()}
    assert band["a"] == (12.3, 12.3) and band["b"] == (None, None)
    lows, ups = zip(*(band[f"s{i}"] for i in range(300)))
    # expected outer quantiles of ten standard normal draws, interpolated: about -1.42 and 1.42
    assert sum(lows) / 300 == pytest.approx(100 - 14.2, abs=1) and sum(ups) / 300 == pytest.approx(100 + 14.2, abs=1)
    assert band == {r.metric: (r.hw_low, r.hw_up) for r in forecast.with_forecast_band(fits.repartition(5), ()).collect()}


def test_alert_text_names_metric_and_slice(spark):
    """A metric missing from the catalog appears under its code; a zero bound has no percent."""
    alerts = spark.createDataFrame(
        [("ctr", dt.datetime(2024, 5, 1, 9, 45), 12.25, "iqr", "upper", 0.125, None), ("new", dt.datetime(2024, 5, 1), 7.0, "mean", "lower", None, "iOS")],
        "metric string, ts timestamp_ntz, value double, detector string, side string, deviation double, os string",
    )
    catalog = spark.createDataFrame([("ctr", "Click rate", 1)], "metric string, display_name string, decimals int")
    text = {r.metric: r.message for r in with_messages(alerts, catalog, ["os"]).collect()}
    assert text["ctr"] == "<b>Metric Click rate</b>\nSlice: os: unknown\nTime: 01.05.2024 09:45\nCurrent value: 12.2\nDetector: iqr band, upper side\nDeviation: 12%"
    assert text["new"] == "<b>Metric new</b>\nSlice: os: iOS\nTime: 01.05.2024 00:00\nCurrent value: 7\nDetector: mean band, lower side\nDeviation: n/a"
    assert "Slice" not in with_messages(alerts, catalog).first().message
