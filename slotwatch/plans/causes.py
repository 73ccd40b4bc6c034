"""Alerts that one group of users accounts for.

For every operating system, traffic source and country, the check is repeated on
the rows that remain without it. Where no alert remains, that group alone made
the metric unusual.

The remaining rows are never aggregated group by group. Each log is rolled up once
per slice and once per user; what a group contributes is then taken off the
totals. A user counts as gone only if all their rows of the bucket are in the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.functions.buckets import with_bucket
from slotwatch.operators import rollup, scoring
from slotwatch.operators.detectors import Series, with_bands
from slotwatch.plans.metrics import metrics_long_sql
from slotwatch.plans.replay import Replay, alerts_from_verdicts_sql, replay_steps_sql, slice_metrics_long_sql
from slotwatch.session import shared
from slotwatch.settings import FEED_METRICS, MESSAGE_METRICS, SLICE_KEYS

GROUP = ("dimension", "slice_value")

# Reference SQL (DuckDB dialect) over the whole table: the replay once more for every group, on copies of the
# logs without its rows.
_GROUPS_SQL = " UNION ".join(
    f"SELECT '{c}' AS dimension, {c} AS slice_value FROM {log}" for c in SLICE_KEYS for log in ("feed_actions", "message_actions")
)
_WITHOUT_GROUP_SQL = "(SELECT * FROM {} r JOIN groups g ON CASE g.dimension " + "".join(
    f"WHEN '{c}' THEN r.{c} " for c in SLICE_KEYS
) + "END IS DISTINCT FROM g.slice_value)"
_REST_SQL = slice_metrics_long_sql(GROUP, _WITHOUT_GROUP_SQL.format("feed_actions"), _WITHOUT_GROUP_SQL.format("message_actions"))
ALERT_CAUSE_SLICES_SQL = f"""
WITH groups AS ({_GROUPS_SQL}),
rest AS MATERIALIZED ({_REST_SQL}),
alerts AS ({replay_steps_sql(metrics_long_sql())} {alerts_from_verdicts_sql()}),
remaining AS ({replay_steps_sql("SELECT * FROM rest", GROUP)} {alerts_from_verdicts_sql(GROUP)})
SELECT a.ts, a.metric, g.dimension, g.slice_value, a.value, r.value AS rest_value
FROM alerts a CROSS JOIN groups g
LEFT JOIN rest r ON r.ts = a.ts AND r.metric = a.metric AND r.dimension = g.dimension AND r.slice_value IS NOT DISTINCT FROM g.slice_value
WHERE NOT EXISTS (
    SELECT 1 FROM remaining x
    WHERE x.ts = a.ts AND x.metric = a.metric AND x.dimension = g.dimension AND x.slice_value IS NOT DISTINCT FROM g.slice_value)
"""


def _each_dimension(columns: Sequence[str | Column]) -> Column:
    """One row per dimension: its name and the value of its column."""
    return F.inline(F.array(*[F.struct(F.lit(k).alias("dimension"), c.alias("slice_value")) for k, c in zip(SLICE_KEYS, columns)]))


def group_shares(log: DataFrame, counts: dict[str, Column], users: str, bucket_minutes: int) -> DataFrame:
    """What each group adds to each bucket: `events`, the counts, and as `users` those seen in no other group."""
    rows = with_bucket(log.where(F.col("time").isNotNull()), bucket_minutes)
    sums = {"events": F.count("*")} | counts
    by_slice = rows.groupBy("ts", *SLICE_KEYS).agg(*[c.alias(name) for name, c in sums.items()])
    counted = by_slice.select("ts", *sums, _each_dimension([F.col(k) for k in SLICE_KEYS])).withColumn(users, F.lit(0))

    # A struct keeps a NULL as a value of its own.
    ends = [f(F.struct(F.col(k).alias("only"))).alias(f"{name}_{k}") for k in SLICE_KEYS for name, f in (("least", F.min), ("most", F.max))]
    by_user = rows.where("user_id IS NOT NULL").groupBy("ts", "user_id").agg(*ends)
    only = [F.when(F.col(f"least_{k}") == F.col(f"most_{k}"), F.col(f"least_{k}")) for k in SLICE_KEYS]
    loyal = by_user.select("ts", _each_dimension(only)).where("slice_value IS NOT NULL")
    loyal = loyal.select("ts", "dimension", F.col("slice_value.only").alias("slice_value"), *[F.lit(0).alias(c) for c in sums], F.lit(1).alias(users))
    return counted.unionByName(loyal).groupBy("ts", *GROUP).agg(*[F.sum(c).alias(c) for c in (*sums, users)])


def remaining_series(wide: DataFrame, shares: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Every group's series of a log's metrics over the rows that are not in the group; NULL where no row is left."""
    shares = shared(shares)
    events = shares.where(F.col("dimension") == SLICE_KEYS[0]).groupBy("ts").agg(F.sum("events").alias("all_events"))
    buckets = wide.join(events, "ts").withColumn("dimension", F.explode(F.array(*map(F.lit, SLICE_KEYS))))
    groups = shares.select(*GROUP).distinct()  # one row per operating system, source and country
    taken = shares.select(F.col("ts").alias("at"), *[F.col(k).alias(f"of_{k}") for k in GROUP], *[F.col(c).alias(f"less_{c}") for c in shares.columns[3:]])
    every = buckets.join(groups, "dimension")
    same = (F.col("ts") == F.col("at")) & (F.col("dimension") == F.col("of_dimension")) & F.col("slice_value").eqNullSafe(F.col("of_slice_value"))

    def left_over(total: str, less: str) -> Column:
        return F.col(total) - F.coalesce(F.col(f"less_{less}"), F.lit(0))

    some = left_over("all_events", "events") > 0
    rest = every.join(taken, same, "left").withColumns({m: F.when(some, left_over(m, m)) for m in metrics if m != "ctr"})
    if "ctr" in metrics:
        rest = rest.withColumn("ctr", rollup.click_rate("likes", "views"))
    return rollup.to_long(rest, GROUP, metrics)


def alert_cause_slices(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Alerts of [start, end) with each group of users without whose rows, now and in the past, there is no alert.

    `rest_value` is the metric over the remaining rows, NULL when there are none
    or it is undefined. An alert may have several such groups, or none.
    """
    replay = Replay(spark, data_dir, start, end)
    settings = replay.settings
    alerts = shared(replay.alerts.select("ts", "metric", F.col("value").alias("alert_value")))
    views, likes = (F.count_if(F.col("action") == action) for action in ("view", "like"))
    feed = group_shares(replay.feed, {"views": views, "likes": likes}, "feed_users", settings.bucket_minutes)
    messages = group_shares(replay.messages, {"sent_msgs": F.count("user_id")}, "msg_users", settings.bucket_minutes)
    series = shared(
        remaining_series(replay.wide, feed, FEED_METRICS).unionByName(remaining_series(replay.wide, messages, MESSAGE_METRICS))
    )
    targets = replay.with_history_start(series.join(alerts.select("ts", "metric"), ["ts", "metric"]))
    samples = scoring.grouped_sample_statistics(series, targets, GROUP, settings)
    judged = scoring.with_verdicts(with_bands(samples, Series(series, GROUP, settings)), settings)
    normal = judged.where(~F.col("mean_is_alert") & ~F.col("iqr_is_alert")).withColumnRenamed("value", "rest_value")
    return normal.join(alerts, ["ts", "metric"]).select("ts", "metric", *GROUP, F.col("alert_value").alias("value"), "rest_value")
