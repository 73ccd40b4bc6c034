"""Declared schemas of the job's input tables.

Reading with a declared schema (instead of inferring one) keeps a job from
silently changing types when the collector changes its files.
"""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FEED_ACTIONS = StructType(
    [
        StructField("time", TimestampNTZType()),
        StructField("user_id", LongType()),
        StructField("action", StringType()),
        StructField("post_id", LongType()),
        StructField("os", StringType()),
        StructField("source", StringType()),
        StructField("country", StringType()),
        StructField("city", StringType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

MESSAGE_ACTIONS = StructType(
    [
        StructField("time", TimestampNTZType()),
        StructField("user_id", LongType()),
        StructField("receiver_id", LongType()),
        StructField("os", StringType()),
        StructField("source", StringType()),
        StructField("country", StringType()),
        StructField("city", StringType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

METRIC_CATALOG = StructType(
    [
        StructField("metric", StringType()),
        StructField("display_name", StringType()),
        StructField("source_log", StringType()),
        StructField("decimals", IntegerType()),
        StructField("enabled", BooleanType()),
        StructField("sort_order", IntegerType()),
    ]
)

ALERT_LOG = StructType(
    [
        StructField("alert_ts", TimestampNTZType()),
        StructField("metric", StringType()),
        StructField("detector", StringType()),
        StructField("side", StringType()),
        StructField("value", DoubleType()),
        StructField("deviation", DoubleType()),
        StructField("sent_at", TimestampNTZType()),
        StructField("chat", StringType()),
        StructField("message", StringType()),
    ]
)

ALERT_SETTINGS = StructType(
    [
        StructField("settings_id", LongType()),
        StructField("valid_from", TimestampNTZType()),
        StructField("valid_to", TimestampNTZType()),
        StructField("bucket_minutes", IntegerType()),
        StructField("mean_margin", DoubleType()),
        StructField("iqr_multiplier", DoubleType()),
        StructField("tolerance", DoubleType()),
    ]
)

ALERT_DELIVERIES = StructType(
    [
        StructField("alert_ts", TimestampNTZType()),
        StructField("metric", StringType()),
        StructField("settings_id", LongType()),
        StructField("detector", StringType()),
        StructField("side", StringType()),
        StructField("value", DoubleType()),
        StructField("deviation", DoubleType()),
        StructField("sent_at", TimestampNTZType()),
    ]
)

TABLES = {
    "feed_actions": FEED_ACTIONS,
    "message_actions": MESSAGE_ACTIONS,
    "metric_catalog": METRIC_CATALOG,
    "alert_log": ALERT_LOG,
    "alert_settings": ALERT_SETTINGS,
    "alert_deliveries": ALERT_DELIVERIES,
}
