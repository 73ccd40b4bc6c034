"""What every 15-minute check could see of each bucket, kept in versions with validity times.

A check at T sees the rows received before T of buckets that have closed by then.
Late rows give a bucket new versions: each holds from the first check that sees
its values to the first that sees others.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwatch.functions.buckets import bucket_start, hm_label, parse_moment, slot_of
from slotwatch.plans.history import default_cutoffs, on_dates, received_before, touched_dates
from slotwatch.session import fresh_dir, shared
from slotwatch.settings import METRICS
from slotwatch.sinks.tables import read_if_exists, replace_partitions
from slotwatch.sources.logs import read_feed_actions, read_message_actions

TOTALS = ("feed_rows", "feed_users", "views", "likes", "message_rows", "msg_users", "sent_msgs")


def counted_logs(feed: DataFrame, messages: DataFrame, bucket_minutes: int = 15, cutoffs: Sequence[dt.datetime] = ()) -> list[DataFrame]:
    """Each log counted by bucket (`time` is its start) and first check that sees the row.

    A user counts from the first check that sees one of the user's rows. Ascending
    cut-offs divide the counts further: `received_at` is then the last moment before the
    first cut-off after the row, so that counts can be picked up to any cut-off, as rows
    can. Rows received after the last one are left out.
    """
    closes = F.timestamp_add("MINUTE", F.lit(bucket_minutes), bucket_start("time", bucket_minutes))
    next_check = F.timestamp_add("MINUTE", F.lit(bucket_minutes), bucket_start("received_at", bucket_minutes))
    moments = [(F.lit(c).cast("timestamp_ntz"), F.lit(c - dt.timedelta(microseconds=1)).cast("timestamp_ntz")) for c in cutoffs]
    taken_in = F.coalesce(*[F.when(F.col("received_at") < c, before) for c, before in moments], F.lit(None).cast("timestamp_ntz"))
    keys = {"time": bucket_start("time", bucket_minutes), "seen": F.greatest(closes, next_check), "received_at": taken_in}

    def counted(log: DataFrame, name: str, users: str, counts: dict) -> DataFrame:
        log = received_before(log, cutoffs[-1]) if cutoffs else log
        rows = log.where(F.col("time").isNotNull()).withColumns(keys)
        added = rows.groupBy(*keys).agg(F.count("*").alias(name), *[c.alias(n) for n, c in counts.items()])
        # neither falls from one arrival to the next, so the least of each belong to the user's first row
        first = rows.where(F.col("user_id").isNotNull()).groupBy("time", "user_id").agg(*[F.min(c).alias(c) for c in ("seen", "received_at")])
        return added.unionByName(first.groupBy(*keys).agg(F.count("*").alias(users)), True)

    views, likes = (F.count_if(F.col("action") == action) for action in ("view", "like"))
    return [
        counted(feed, "feed_rows", "feed_users", {"views": views, "likes": likes}),
        counted(messages, "message_rows", "msg_users", {"sent_msgs": F.count("user_id")}),
    ]


def bucket_versions(feed: DataFrame, messages: DataFrame, bucket_minutes: int = 15) -> DataFrame:
    """The six metrics of every bucket in versions (valid_from, valid_to; NULL = the last one), from counted logs.

    Running totals over the checks give what each of them saw.
    """
    added = feed.unionByName(messages, True).groupBy(F.col("time").alias("ts"), "seen").agg(*[F.sum(c).alias(c) for c in TOTALS])
    checks = Window.partitionBy("ts").orderBy("seen")
    so_far = added.select("ts", "seen", *[F.coalesce(F.sum(c).over(checks), F.lit(0)).alias(c) for c in TOTALS])

    ctr = F.try_divide(F.col("likes") * 100.0, F.col("views").cast("double"))
    values = {m: F.when(F.col("message_rows" if m in ("msg_users", "sent_msgs") else "feed_rows") > 0, ctr if m == "ctr" else F.col(m)) for m in METRICS}
    seen_values = so_far.select("ts", "seen", F.struct(*[c.alias(m) for m, c in values.items()]).alias("now"))
    before = F.lag("now").over(checks)
    changed = seen_values.withColumn("same", before.isNotNull() & before.eqNullSafe(F.col("now"))).where("NOT same")
    return changed.select(
        "ts",
        F.to_date("ts").alias("event_date"),
        hm_label("ts").alias("hm"),
        slot_of("ts", bucket_minutes).alias("slot"),
        F.col("seen").alias("valid_from"),
        F.lead("seen").over(checks).alias("valid_to"),
        "now.*",
    )


VERSION_COLS = ("ts", "valid_from", "valid_to", *METRICS)


def loaded_until(spark: SparkSession, table: str) -> dt.datetime | None:
    """The end of the newest load that a table of versions has taken in."""
    loaded = read_if_exists(spark, loads_of(table))
    return loaded.agg(F.max("received_to")).first()[0] if loaded is not None else None


def loads_of(table: str) -> str:
    return table.rstrip("/") + "_loaded"


def load_versions(
    spark: SparkSession, data_dir: str, table: str, received_from=None, received_to=None, counted: Sequence[DataFrame] | None = None
) -> None:
    """Take the rows received in [received_from, received_to) into the table of versions.

    Only dates with such rows are read and written again. The end of the newest
    load is noted beside the table, so that repeating an older load takes nothing back.

    Several loads can share the counted logs, if each load's end and the newest one noted are among their cut-offs.
    """
    logs = counted or (read_feed_actions(spark, data_dir), read_message_actions(spark, data_dir))
    end = parse_moment(received_to) if received_to is not None else dt.datetime(9999, 1, 1)
    known = loaded_until(spark, table)
    dates = touched_dates(*logs, received_from, end)
    newest = max(end, known) if known else end
    arrived = [received_before(log.where(on_dates(dates)), newest) for log in logs]
    versions = bucket_versions(*(arrived if counted else counted_logs(*arrived))).select(*VERSION_COLS, "event_date")
    replace_partitions(versions.hint("rebalance", "event_date"), table)
    if newest != known:
        spark.createDataFrame([(newest,)], "received_to timestamp_ntz").coalesce(1).write.mode("append").parquet(loads_of(table))


def metric_versions(spark: SparkSession, data_dir: str, cutoffs: Sequence | None = None, table: str | None = None) -> DataFrame:
    """Load the logs by arrival, one load up to each cut-off, and return the table of versions.

    The logs are counted once for all loads; the counts grow with the buckets and the checks that saw late rows, not with the users.
    """
    path = table or fresh_dir(spark, "metric_versions")
    cutoffs = sorted(map(parse_moment, cutoffs)) if cutoffs is not None else default_cutoffs(spark, data_dir)
    known = loaded_until(spark, path)
    ends = sorted({*cutoffs, known} - {None})
    logs = counted_logs(read_feed_actions(spark, data_dir), read_message_actions(spark, data_dir), cutoffs=ends)
    counted = [shared(log, every_task=True) for log in logs]
    for since, cutoff in zip([None, *cutoffs], cutoffs):
        load_versions(spark, data_dir, path, since, cutoff, counted)
    return spark.read.parquet(path).select(*VERSION_COLS)
