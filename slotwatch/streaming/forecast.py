"""Forecast every bucket while the logs stream in, from a level and a season kept in the stream's state.

Each metric is smoothed on its own, bucket by bucket, with fixed parameters, as
``slotwatch.operators.forecast`` does over a stored series. An empty bucket, a
missing value or one that isn't positive ends a stretch; the next starts afresh.
State is one season of values per metric.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from slotwatch.operators.forecast import Smoothing
from slotwatch.settings import METRICS, MINUTES_PER_DAY
from slotwatch.sources import schemas
from slotwatch.streaming.metrics import closed_bucket_metrics, read_log_stream, run_to_table

FORECAST_SCHEMA = "metric string, ts timestamp, actual double, forecast double"
STATE_SCHEMA = "ts timestamp, seen long, level double, season array<double>"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class BucketForecaster(StatefulProcessor):
    """Takes a metric's closed buckets in order and gives those from the third season of a stretch on with their forecast."""

    def __init__(self, bucket_minutes: int, alpha: float, gamma: float):
        self.step = pd.Timedelta(minutes=bucket_minutes)
        self.parameters = (MINUTES_PER_DAY // bucket_minutes, alpha, gamma)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("smoothing", STATE_SCHEMA)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        smoothing, last = Smoothing(*self.parameters), None
        if self.state.exists():
            last, smoothing.seen, smoothing.level, season = self.state.get()
            smoothing.season = list(season)
        found = []
        for ts, value in pd.concat(rows).sort_values("ts")[["ts", "value"]].itertuples(index=False):
            if last is None or ts - pd.Timestamp(last) != self.step or not value > 0:
                smoothing = Smoothing(*self.parameters)
            last = ts
            if value > 0:
                forecast = smoothing.take(value)
                if forecast is not None:
                    found.append((key[0], ts, value, forecast))
        self.state.update((pd.Timestamp(last).to_pydatetime(), smoothing.seen, smoothing.level, smoothing.season))
        yield pd.DataFrame(found, columns=["metric", "ts", "actual", "forecast"])

    def close(self) -> None:
        pass


def stream_forecast_to_table(
    spark: SparkSession,
    feed_dir: str,
    message_dir: str,
    table: str,
    checkpoint: str,
    delay: str = "3 days",
    bucket_minutes: int = 15,
    alpha: float = 0.3,
    gamma: float = 0.3,
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Run the forecasting stream over everything available; return all forecasts so far (metric, ts, actual, forecast)."""
    feed = read_log_stream(spark, feed_dir, schemas.FEED_ACTIONS, max_files_per_trigger)
    messages = read_log_stream(spark, message_dir, schemas.MESSAGE_ACTIONS, max_files_per_trigger)
    wide = closed_bucket_metrics(feed, messages, delay, bucket_minutes)
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRICS]))
    series = wide.select(F.col("ts").cast("timestamp").alias("ts"), values.alias("v")).select("ts", "v.*")
    forecasts = series.groupBy("metric").transformWithStateInPandas(
        BucketForecaster(bucket_minutes, alpha, gamma), FORECAST_SCHEMA, outputMode="append", timeMode="none"
    )
    only_store = {STATE_STORE: ROCKSDB}  # others don't keep this kind of state
    run_to_table(forecasts, table, checkpoint, partition_col=None, settings=only_store)
    stored = spark.read.schema(FORECAST_SCHEMA).parquet(table)
    return stored.withColumn("ts", F.col("ts").cast("timestamp_ntz")).select("metric", "ts", "actual", "forecast")
