"""Batch readers for the input tables.

Every reader takes the folder that holds the tables and reads one Parquet
table with its declared schema. Filters and projections applied afterwards
are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from slotwatch.sources import schemas

# Reference SQL (DuckDB dialect) for the two column-pruned scans.
FEED_EVENTS_SQL = "SELECT time, user_id, action FROM feed_actions"
MESSAGE_EVENTS_SQL = "SELECT time, user_id FROM message_actions"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_feed_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_actions")


def read_message_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "message_actions")


def read_metric_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_catalog")


def read_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_log")


def feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three feed columns the roll-up reads: time, user_id, action."""
    return read_feed_actions(spark, data_dir).select("time", "user_id", "action")


def message_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two message columns the roll-up reads: time and the sender."""
    return read_message_actions(spark, data_dir).select("time", "user_id")
