"""Delivered alerts against alerts recomputed under the settings each was found with."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.operators import scoring
from slotwatch.operators.detectors import Series, with_bands
from slotwatch.plans.delivery import normalized_metric
from slotwatch.plans.replay import ALERT_COLS, Replay
from slotwatch.settings import MINUTES_PER_DAY, DetectorSettings
from slotwatch.sources.logs import read_table

PERIOD = ("settings_id", "valid_from", "valid_to")
TUNED = ("mean_margin", "iqr_multiplier", "tolerance")


def alerts_under_settings(spark: SparkSession, data_dir: str, settings: DataFrame) -> DataFrame:
    """The alerts that each row of settings gives over its own period (settings_id and the alert's columns).

    Settings differ in what they make of a bucket's samples, not in the samples,
    unless the bucket length differs. So the logs are rolled up and sampled once
    for each length (a day has 36 divisors), and each bucket is then judged under
    all settings in force at its start. Lengths that don't divide a day give
    nothing. Settings are written by people; their rows are read to the driver.
    """
    rows = [r for r in settings.collect() if r.bucket_minutes > 0 and MINUTES_PER_DAY % r.bucket_minutes == 0]
    found = [spark.createDataFrame([], "settings_id long, ts timestamp_ntz, metric string, value double, detector string, side string, deviation double")]
    for minutes in sorted({r.bucket_minutes for r in rows}):
        own = [r for r in rows if r.bucket_minutes == minutes]
        ends = [r.valid_to for r in own]
        replay = Replay(spark, data_dir, min(r.valid_from for r in own), None if None in ends else max(ends), DetectorSettings(minutes))
        known = spark.createDataFrame([tuple(r[c] for c in PERIOD + TUNED) for r in own], settings.select(*PERIOD, *TUNED).schema)
        in_force = (F.col("ts") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("ts") < F.col("valid_to")))
        samples = replay.samples.join(F.broadcast(known), in_force)
        tuned = replay.settings.with_(**{name: F.col(name) for name in TUNED})
        judged = scoring.with_verdicts(with_bands(samples, Series(replay.long, settings=tuned)), tuned)
        found.append(scoring.alert_rows(judged, ["settings_id"]).select("settings_id", *ALERT_COLS))
    return reduce(DataFrame.unionByName, found)


def alert_settings_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered or recomputed alert of each settings row: in both, only in the log or only recomputed.

    Of an alert delivered several times the first delivery counts. Deliveries
    outside their settings' period, or with unknown settings, are in the log only.
    """
    first = F.min(F.struct("sent_at", (-F.col("value")).alias("less")))
    delivered = (
        read_table(spark, data_dir, "alert_deliveries")
        .groupBy("settings_id", F.col("alert_ts").alias("ts"), normalized_metric().alias("metric"))
        .agg((-first["less"]).alias("log_value"))
        .withColumn("logged", F.lit(True))
    )
    again = alerts_under_settings(spark, data_dir, read_table(spark, data_dir, "alert_settings")).select(
        "settings_id", "ts", "metric", F.col("value").alias("replay_value"), F.lit(True).alias("replayed")
    )
    both = delivered.join(again, ["settings_id", "ts", "metric"], "full")
    status = F.when(F.col("replayed").isNull(), "log_only").when(F.col("logged").isNull(), "replay_only").otherwise("both")
    return both.select("settings_id", "ts", "metric", status.alias("status"), "log_value", "replay_value")
