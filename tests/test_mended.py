"""Replays that end inside a bucket, reruns that replace a table, and estimates of distinct users."""

import os

from pyspark.sql import functions as F

from slotwatch.plans import forecast, metrics, replay, snapshot
from slotwatch.sinks.tables import overwrite


def test_replay_scores_its_last_bucket_on_all_rows(spark, mid_dir):
    got = replay.verdict_replay(spark, mid_dir, "2025-01-10 18:00", "2025-01-10 18:05").select("metric", "detector", "value", "is_alert")
    want = snapshot.band_verdicts(spark, mid_dir, "2025-01-10 18:15").select("metric", "detector", "value", "is_alert")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_overwrite_leaves_no_old_partition(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        overwrite(spark.createDataFrame([(1, "a"), (2, "b")], "v int, d string"), path, "d")
        overwrite(spark.createDataFrame([(3, "b")], "v int, d string"), path, "d")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(3, "b")]


def test_estimated_users_stay_within_15_percent(spark, mid_dir):
    keys = ["ts", "os", "source", "country"]
    exact = metrics.feed_slice_metrics(spark, mid_dir).select(*keys, "feed_users").alias("e")
    near = metrics.approx_feed_users(spark, mid_dir).alias("n")
    both = exact.join(near, [F.col(f"e.{k}").eqNullSafe(F.col(f"n.{k}")) for k in keys])
    assert both.count() == exact.count()
    assert both.where(F.abs(F.col("users_est") - F.col("feed_users")) > 0.15 * F.greatest("feed_users", F.lit(1))).isEmpty()


def test_forecast_has_a_row_for_every_metric_without_history(spark, mid_dir):
    rows = forecast.holt_winters_forecast(spark, mid_dir, as_of="2024-12-01 00:20").collect()
    assert len(rows) == 6 and {(r["n"], r["status"]) for r in rows} == {(None, "no_baseline")}
