"""What the alerts can miss: how far a metric must move from its usual value before a check reports it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.plans.metrics import metrics_long_sql
from slotwatch.plans.replay import Replay, replay_steps_sql

# Reference SQL (DuckDB dialect) over the whole table.
DETECTABLE_CHANGE_SQL = replay_steps_sql(metrics_long_sql()) + """,
b AS (
    SELECT b.metric, strftime(b.ts, '%H:%M') AS hm, q.mean AS usual, least(b.m_up, b.i_up) AS up,
           greatest(CASE WHEN b.m_low > 0 THEN b.m_low END, CASE WHEN b.i_low > 0 THEN b.i_low END) AS low
    FROM bands b JOIN quart q ON q.metric = b.metric AND q.ts = b.ts
    WHERE q.mean > 0)
SELECT metric, hm, COUNT(*) AS buckets, COUNT(*) FILTER (WHERE low IS NULL) AS silent_drops,
       AVG(1 - 0.95::DOUBLE * low / usual) AS avg_drop, AVG(1.05::DOUBLE * up / usual - 1) AS avg_rise
FROM b GROUP BY ALL
"""


def detectable_change(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Per metric and time of day, the average relative drop and rise from the usual value that first raise an alert.

    The usual value is the mean of the same time of day on earlier dates; buckets
    without one above zero are left out. `silent_drops` counts buckets where even a
    fall to zero stays silent, as no lower bound is above zero. A negative number
    says that the usual value itself would alert.
    """
    replay = Replay(spark, data_dir, start, end)
    tolerance, usual = replay.settings.tolerance, F.col("mean")
    low = F.greatest(*[F.when(F.col(c) > 0, F.col(c)) for c in ("mean_low", "iqr_low")])
    bounds = replay.scored.where(usual > 0).select(
        "metric",
        "hm",
        (1 - (1 - tolerance) * low / usual).alias("drop"),
        ((1 + tolerance) * F.least("mean_up", "iqr_up") / usual - 1).alias("rise"),
    )
    return bounds.groupBy("metric", "hm").agg(
        F.count("*").alias("buckets"),
        F.count_if(F.col("drop").isNull()).alias("silent_drops"),
        F.avg("drop").alias("avg_drop"),
        F.avg("rise").alias("avg_rise"),
    )
