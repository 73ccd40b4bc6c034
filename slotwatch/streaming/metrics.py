"""Tumbling 15-minute metrics from the two logs as streams.

Both logs are tagged and unioned before one event-time watermark is set, so
a silent log cannot hold the other back. Streams cannot count distinct
values, so the roll-up aggregates twice: per (bucket, log, group of users) it
collects the set of users, then per bucket it adds up the sizes of these sets,
which share no user. State is at most USER_GROUPS rows per log and open bucket
(and slice), with eight bytes for each user. In append mode a bucket is emitted
once the watermark passes its end; rows behind the watermark are dropped (and
can be listed with the late-rows report).

The clock behind the watermark ignores rows whose device clock is ahead of
their arrival; they count in their bucket like any other.

Watermarks need a zoned timestamp, so event time is cast from
TIMESTAMP_NTZ to TIMESTAMP (run the session in UTC) and back on output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from slotwatch.functions.buckets import hm_label, slot_of
from slotwatch.settings import FEED_METRICS, MESSAGE_METRICS

WIDE_COLS = ("ts", "event_date", "hm", *FEED_METRICS, *MESSAGE_METRICS)
STORED_COLS = ("ts", "event_date", "hm", "slot", *FEED_METRICS, *MESSAGE_METRICS)
USER_GROUPS = 16
SHUFFLE_TASKS = "spark.sql.shuffle.partitions"


def read_log_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files as a stream, with the declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def tagged_events(feed: DataFrame | None, messages: DataFrame | None, keys: Sequence[str] = ()) -> DataFrame:
    """Both logs (or either) in one stream with a log tag and a zoned event-time column."""
    parts = []
    if feed is not None:
        parts.append(feed.select("time", "received_at", "user_id", "action", *keys, F.lit("feed").alias("log")))
    if messages is not None:
        parts.append(
            messages.select("time", "received_at", "user_id", F.lit(None).cast("string").alias("action"), *keys, F.lit("messages").alias("log"))
        )
    events = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return events.where(F.col("time").isNotNull()).withColumn("event_time", F.col("time").cast("timestamp"))


def with_steady_watermark(events: DataFrame, delay: str) -> DataFrame:
    """Make event_time the stream's event time, with a watermark that rows from a fast device clock don't move.

    The watermark is set on a clock column, where such rows stand at the epoch;
    event_time then takes over that column's role.
    """
    on_time = F.when(F.col("time") <= F.col("received_at"), F.col("event_time"))
    clock = F.coalesce(on_time, F.lit("1970-01-01 00:00:00").cast("timestamp"))
    marked = events.withColumn("clock", clock).withWatermark("clock", delay)
    event_time = F.col("event_time").alias("event_time", metadata=marked.schema["clock"].metadata)
    return marked.select(*[c for c in events.columns if c != "event_time"], event_time)


def closed_bucket_metrics(
    feed: DataFrame | None,
    messages: DataFrame | None,
    delay: str,
    bucket_minutes: int = 15,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Streaming wide metrics per bucket (and slice), emitted when the bucket closes."""
    events = with_steady_watermark(tagged_events(feed, messages, keys), delay)
    bucket = F.window("event_time", f"{bucket_minutes} minutes").alias("bucket")
    user_group = F.pmod(F.hash("user_id"), F.lit(USER_GROUPS)).alias("user_group")
    per_group = events.groupBy(bucket, *keys, "log", user_group).agg(
        F.collect_set("user_id").alias("users"),
        F.count("user_id").alias("n"),
        F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "like").alias("likes"),
    )
    feed_row = F.col("log") == "feed"
    msg_row = F.col("log") == "messages"
    per_bucket = per_group.groupBy("bucket", *keys).agg(
        F.bool_or(feed_row).alias("has_feed"),
        F.bool_or(msg_row).alias("has_msgs"),
        F.sum(F.when(feed_row, F.size("users")).otherwise(0)).alias("feed_users"),
        F.sum(F.when(feed_row, F.col("views")).otherwise(0)).alias("views"),
        F.sum(F.when(feed_row, F.col("likes")).otherwise(0)).alias("likes"),
        F.sum(F.when(msg_row, F.size("users")).otherwise(0)).alias("msg_users"),
        F.sum(F.when(msg_row, F.col("n")).otherwise(0)).alias("sent_msgs"),
    )
    ts = F.col("bucket.start").cast("timestamp_ntz")
    on_feed, on_msgs = F.col("has_feed"), F.col("has_msgs")
    return per_bucket.select(
        *keys,
        ts.alias("ts"),
        F.to_date(ts).alias("event_date"),
        hm_label(ts).alias("hm"),
        slot_of(ts, bucket_minutes).alias("slot"),
        F.when(on_feed, F.col("feed_users")).alias("feed_users"),
        F.when(on_feed, F.col("views")).cast("long").alias("views"),
        F.when(on_feed, F.col("likes")).cast("long").alias("likes"),
        F.when(on_feed, F.try_divide(F.col("likes") * 100.0, F.col("views").cast("double"))).alias("ctr"),
        F.when(on_msgs, F.col("msg_users")).alias("msg_users"),
        F.when(on_msgs, F.col("sent_msgs")).cast("long").alias("sent_msgs"),
    )


def start_stream(spark: SparkSession, writer: DataStreamWriter, table: str | None = None, settings: dict[str, str] = {}) -> StreamingQuery:
    """Start a stream over everything available, its state in no more parts than the cluster has cores.

    Every batch opens and commits each part of the state, also those without rows.
    The session's number of shuffle tasks suits whole tables; as a number of parts, it
    would cost more time than the rows. A restart keeps the number in its checkpoint.

    A stream takes over the session's settings when it starts, so they, and any given here, are set back at once.
    """
    parts = min(int(spark.conf.get(SHUFFLE_TASKS)), spark.sparkContext.defaultParallelism)
    settings = {SHUFFLE_TASKS: str(parts)} | settings
    usual = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return writer.trigger(availableNow=True).start(table)
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)


def run_to_table(stream: DataFrame, table: str, checkpoint: str, partition_col: str | None = "event_date", settings: dict[str, str] = {}) -> None:
    """Append the stream to a Parquet table (exactly once via the checkpoint) until the input is consumed."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_col:
        writer = writer.partitionBy(partition_col)
    query = start_stream(stream.sparkSession, writer, table, settings)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_metrics_to_table(
    spark: SparkSession,
    feed_dir: str,
    message_dir: str,
    table: str,
    checkpoint: str,
    delay: str = "3 days",
    bucket_minutes: int = 15,
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Run the metric stream over everything available; return the stored closed buckets."""
    from slotwatch.sources import schemas

    feed = read_log_stream(spark, feed_dir, schemas.FEED_ACTIONS, max_files_per_trigger)
    msgs = read_log_stream(spark, message_dir, schemas.MESSAGE_ACTIONS, max_files_per_trigger)
    run_to_table(closed_bucket_metrics(feed, msgs, delay, bucket_minutes), table, checkpoint)
    return spark.read.parquet(table).select(*WIDE_COLS)


def stream_slice_metrics_to_table(
    spark: SparkSession,
    feed_dir: str,
    table: str,
    checkpoint: str,
    delay: str = "3 days",
    keys: Sequence[str] = ("os", "source", "country"),
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Feed metrics per bucket and slice from the feed stream; return the stored closed buckets."""
    from slotwatch.sources import schemas

    feed = read_log_stream(spark, feed_dir, schemas.FEED_ACTIONS, max_files_per_trigger)
    wide = closed_bucket_metrics(feed, None, delay, 15, keys)
    run_to_table(wide, table, checkpoint)
    return spark.read.parquet(table).select("ts", *keys, *FEED_METRICS)
