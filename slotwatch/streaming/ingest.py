"""Streaming ingest: quarantine bad rows, drop exact repeats, append clean rows.

Two queries share one source: the clean query drops exact repeats with a
watermark on received_at (copies carry the same received_at, so a short
delay suffices and the de-duplication state stays small, whatever the batch
boundaries) and appends to a table partitioned by event date; the
quarantine query appends rejected rows with their reason. Both use file
sinks, which commit each micro-batch exactly once through their checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.plans.ingest import quarantined_rows, reject_reason
from slotwatch.sources import schemas
from slotwatch.streaming.metrics import read_log_stream, start_stream

SCHEMAS = {"feed": schemas.FEED_ACTIONS, "messages": schemas.MESSAGE_ACTIONS}


def clean_stream(raw: DataFrame, log: str, dedup_delay: str = "10 minutes") -> DataFrame:
    cols = raw.columns
    good = raw.where(reject_reason(log).isNull()).withColumn("_received", F.col("received_at").cast("timestamp"))
    unique = good.withWatermark("_received", dedup_delay).dropDuplicates([*cols, "_received"])
    return unique.drop("_received").withColumn("event_date", F.to_date("time"))


def stream_ingest(
    spark: SparkSession,
    source_dir: str,
    log: str,
    clean_table: str,
    quarantine_table: str,
    checkpoint_dir: str,
    dedup_delay: str = "10 minutes",
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Run both ingest queries over everything available; return the clean table."""
    schema = SCHEMAS[log]
    raw = read_log_stream(spark, source_dir, schema, max_files_per_trigger)
    clean = clean_stream(raw, log, dedup_delay).writeStream.format("parquet").outputMode("append").partitionBy("event_date")
    bad = quarantined_rows(raw, log).writeStream.format("parquet").outputMode("append")
    started = [
        start_stream(spark, clean.option("checkpointLocation", f"{checkpoint_dir}/clean"), clean_table),
        start_stream(spark, bad.option("checkpointLocation", f"{checkpoint_dir}/quarantine"), quarantine_table),
    ]
    for q in started:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    cols = [f.name for f in schema.fields] + ["event_date"]
    return spark.read.parquet(clean_table).select(*cols)

