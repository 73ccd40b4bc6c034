import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from slotwatch.functions.buckets import bucket_start, hm_label, lookback_range, slot_label, slot_of
from slotwatch.functions.numeric import interpolated_quantile, ordered_mean, ordered_std, round1
from slotwatch.functions.text import percent_text, value_text
from slotwatch.functions.verdicts import verdict_columns
from slotwatch.settings import DetectorSettings


def test_round1_ties_to_even_and_no_negative_zero(spark):
    df = spark.createDataFrame([(0.25,), (0.75,), (-0.02,), (1.05,), (None,)], "x double")
    got = [r[0] for r in df.select(round1("x")).collect()]
    assert got[:3] == [0.2, 0.8, 0.0]
    assert math.copysign(1.0, got[2]) == 1.0
    assert got[3] == 1.0
    assert got[4] is None


def test_percent_and_value_text(spark):
    df = spark.createDataFrame([(0.125, 12.25, 1), (0.5, 7.0, 0), (None, None, 0)], "d double, v double, k int")
    got = df.select(percent_text("d"), value_text("v", F.col("k"))).collect()
    assert [tuple(r) for r in got] == [("12%", "12.2"), ("50%", "7"), ("n/a", "n/a")]


@pytest.mark.parametrize(
    "value, side, deviation, alert",
    [
        (100.0, None, 0.0, False),
        (100.04, None, 0.0, False),
        (100.06, "upper", 0.0006, False),
        (105.0, "upper", 0.05, False),
        (106.0, "upper", 0.06, True),
        (76.0, "lower", 0.05, False),
        (60.0, "lower", 0.25, True),
    ],
)
def test_verdict_against_band_80_100(spark, value, side, deviation, alert):
    df = spark.createDataFrame([(value, 80.0, 100.0)], "value double, low double, up double")
    r = df.select(*[c.alias(n) for n, c in verdict_columns().items()]).first()
    assert r.side == side
    assert r.deviation == pytest.approx(deviation, abs=1e-12)
    assert r.is_alert is alert
    assert r.status == "ok"


def test_verdict_missing_value_zero_bound_and_no_baseline(spark):
    rows = [(None, 80.0, 100.0), (float("nan"), 80.0, 100.0), (1.0, 0.0, 0.0), (5.0, None, None)]
    df = spark.createDataFrame(rows, "value double, low double, up double")
    got = df.select(*[c.alias(n) for n, c in verdict_columns().items()]).collect()
    assert [(r.status, r.is_alert, r.side, r.deviation) for r in got] == [
        ("no_value", False, None, None),
        ("no_value", False, None, None),
        ("ok", True, "upper", None),
        ("no_baseline", False, None, None),
    ]


def test_ordered_statistics_and_quantiles(spark):
    df = spark.createDataFrame([([90.0, 100.0, 110.0], [10.0, 20.0, 30.0, 40.0])], "a array<double>, b array<double>")
    r = df.select(
        ordered_mean("a").alias("m"),
        ordered_std("a", ordered_mean("a")).alias("s"),
        interpolated_quantile("b", 0.25).alias("q1"),
        interpolated_quantile("b", 0.75).alias("q3"),
    ).first()
    assert r.m == 100.0 and r.s == 10.0
    assert (r.q1, r.q3) == (17.5, 32.5)
    low = round1(F.lit(r.m - r.s - 0.05 * r.m))
    assert spark.range(1).select(low).first()[0] == 85.0


def test_single_value_quantile_and_empty(spark):
    df = spark.createDataFrame([([10.0],), ([],)], "a array<double>")
    got = df.select(interpolated_quantile("a", 0.25), ordered_std("a", ordered_mean("a"))).collect()
    assert tuple(got[0]) == (10.0, None)
    assert tuple(got[1]) == (None, None)


def test_bucket_functions(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 17, 10, 59, 59, 999999),), (dt.datetime(2024, 1, 17, 0, 0),)], "t timestamp_ntz")
    got = df.select(bucket_start("t"), hm_label(bucket_start("t")), slot_of("t"), slot_label(slot_of("t"))).collect()
    assert tuple(got[0]) == (dt.datetime(2024, 1, 17, 10, 45), "10:45", 43, "10:45")
    assert tuple(got[1]) == (dt.datetime(2024, 1, 17, 0, 0), "00:00", 0, "00:00")
    hourly = df.select(bucket_start("t", 60)).first()[0]
    assert hourly == dt.datetime(2024, 1, 17, 10, 0)


def test_lookback_range_is_calendar_days():
    start, end = lookback_range("2024-01-17 11:07:00")
    assert start == dt.datetime(2024, 1, 3) and end == dt.datetime(2024, 1, 17, 11, 0)


def test_neighbor_offsets_distinct_when_few_slots():
    assert DetectorSettings().neighbor_offsets() == [-4, -3, -2, -1, 0, 1, 2, 3, 4]
    assert DetectorSettings(bucket_minutes=240).neighbor_offsets() == [-4, -3, -2, -1, 0, 1]
    with pytest.raises(ValueError):
        DetectorSettings(bucket_minutes=7)
