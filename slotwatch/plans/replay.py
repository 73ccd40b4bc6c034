"""Replay the 15-minute check for every bucket of a period in one job.

Every non-empty bucket ``ts`` in [start, end) is scored exactly as the check
at ``as_of = ts + bucket`` would score it: history starts at midnight of
``date(ts + bucket) - lookback_days`` (so the day's last bucket, checked after
midnight, sees one date fewer) and rows of later buckets never count. Instead
of running the check once per bucket, all buckets are targets of one
join-and-aggregate (see ``slotwatch.operators.scoring``).

``start`` and ``end`` default to the whole table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwatch.functions.buckets import parse_moment, slot_of
from slotwatch.operators import rollup, scoring
from slotwatch.operators.detectors import STANDARD, Series, with_bands
from slotwatch.plans.metrics import metrics_long_sql
from slotwatch.session import shared
from slotwatch.settings import METRICS, SLICE_KEYS, DetectorSettings
from slotwatch.sources.logs import read_feed_actions, read_message_actions

ALERT_COLS = ("ts", "metric", "value", "detector", "side", "deviation")


# Reference SQL (DuckDB dialect) of the replay over the whole table with the
# default settings: every non-empty bucket scored as the check at ts + 15
# minutes would score it. History dates run from midnight of
# date(ts + 15 minutes) - 14 to the day before the bucket's date; the IQR
# sample takes the nine slots within an hour, wrapping at midnight. With slice
# keys every slice is its own set of series (NULL is a slice value).
def replay_steps_sql(
    long_sql: str,
    keys: Sequence[str] = (),
    tolerance: float = 0.05,
    iqr_multiplier: float = 1.0,
    prelude: str = "",
    current_only: bool = False,
) -> str:
    """The named steps up to the verdicts; ``prelude`` adds CTEs the long table reads.

    With ``current_only`` the long table holds one check's range and only each
    slice's newest bucket is scored, against every earlier date of the range.
    """
    k = "".join(f"{c}, " for c in keys)
    tk_ = "".join(f"t.{c}, " for c in keys)
    same_h = "".join(f" AND h.{c} IS NOT DISTINCT FROM t.{c}" for c in keys)
    same_b = "".join(f" AND b.{c} IS NOT DISTINCT FROM t.{c}" for c in keys)
    if current_only:
        newest = "".join(f" AND n.{c} IS NOT DISTINCT FROM l.{c}" for c in keys)
        group = f"GROUP BY {', '.join(keys)}" if keys else ""
        targets = f"""
    SELECT {"".join(f"l.{c}, " for c in keys)}l.ts, l.event_date, l.slot, l.metric, l.value,
           DATE '0001-01-01' AS hist_from
    FROM lng l JOIN (SELECT {k}MAX(ts) AS n_ts FROM lng {group}) n ON l.ts = n.n_ts{newest}"""
    else:
        targets = f"""
    SELECT {k}ts, event_date, slot, metric, value, CAST(ts + INTERVAL 15 MINUTE AS DATE) - 14 AS hist_from
    FROM lng"""
    start = f"WITH {prelude},\nlng" if prelude else "WITH lng"
    return f"""
{start} AS ({long_sql}),
tg AS ({targets}),
tk AS (
    SELECT tg.*, k, CAST(((slot + k) % 96 + 96) % 96 AS INTEGER) AS n_slot FROM tg, range(-4, 5) AS r(k)),
pairs AS (
    SELECT {tk_}t.metric, t.ts, t.k, h.value AS hv
    FROM tk t LEFT JOIN lng h
      ON h.metric = t.metric AND h.slot = t.n_slot AND h.value IS NOT NULL{same_h}
         AND h.event_date >= t.hist_from AND h.event_date < t.event_date),
smp AS (
    SELECT {k}metric, ts,
           COUNT(hv) FILTER (WHERE k = 0) AS mn,
           list_sort(list(hv) FILTER (WHERE k = 0 AND hv IS NOT NULL)) AS mxs,
           COUNT(hv) AS qn,
           list_sort(list(hv) FILTER (WHERE hv IS NOT NULL)) AS qxs
    FROM pairs GROUP BY ALL),
mmean AS (SELECT *, CASE WHEN mn > 0 THEN list_reduce(mxs, lambda a, b: a + b) / mn END AS mean FROM smp),
stats AS (
    SELECT *,
           CASE WHEN mn >= 2 THEN sqrt(list_reduce(list_transform(mxs, lambda x: (x - mean) * (x - mean)),
                                                   lambda a, b: a + b) / (mn - 1)) END AS std,
           CAST(qn - 1 AS DOUBLE) * 0.25 AS h1, CAST(qn - 1 AS DOUBLE) * 0.75 AS h3
    FROM mmean),
quart AS (
    SELECT *,
           CASE WHEN qn > 0 THEN qxs[CAST(floor(h1) AS BIGINT) + 1] + (h1 - floor(h1))
                * (coalesce(qxs[CAST(floor(h1) AS BIGINT) + 2], qxs[CAST(floor(h1) AS BIGINT) + 1])
                   - qxs[CAST(floor(h1) AS BIGINT) + 1]) END AS q1,
           CASE WHEN qn > 0 THEN qxs[CAST(floor(h3) AS BIGINT) + 1] + (h3 - floor(h3))
                * (coalesce(qxs[CAST(floor(h3) AS BIGINT) + 2], qxs[CAST(floor(h3) AS BIGINT) + 1])
                   - qxs[CAST(floor(h3) AS BIGINT) + 1]) END AS q3
    FROM stats),
bands AS (
    SELECT {k}metric, ts,
           round_even((mean - std - 0.05::DOUBLE * mean) * 10, 0) / 10 + 0.0 AS m_low,
           round_even((mean + std + 0.05::DOUBLE * mean) * 10, 0) / 10 + 0.0 AS m_up,
           round_even((q1 - {float(iqr_multiplier)!r}::DOUBLE * (q3 - q1)) * 10, 0) / 10 + 0.0 AS i_low,
           round_even((q3 + {float(iqr_multiplier)!r}::DOUBLE * (q3 - q1)) * 10, 0) / 10 + 0.0 AS i_up
    FROM quart),
vin AS (
    SELECT {tk_}t.ts, t.metric, 'mean' AS detector, t.value, b.m_low AS low, b.m_up AS up
    FROM tg t JOIN bands b ON b.metric = t.metric AND b.ts = t.ts{same_b}
    UNION ALL
    SELECT {tk_}t.ts, t.metric, 'iqr' AS detector, t.value, b.i_low AS low, b.i_up AS up
    FROM tg t JOIN bands b ON b.metric = t.metric AND b.ts = t.ts{same_b}),
vstate AS (
    SELECT *,
           CASE WHEN value IS NULL OR isnan(value) THEN 'no_value'
                WHEN low IS NULL OR up IS NULL THEN 'no_baseline' ELSE 'ok' END AS status,
           low <= round_even(value * 10, 0) / 10 + 0.0 AND round_even(value * 10, 0) / 10 + 0.0 <= up AS inside,
           CASE WHEN value < low THEN low ELSE up END AS bound
    FROM vin),
vdiff AS (
    SELECT *,
           CASE WHEN status = 'ok' THEN CASE WHEN inside THEN 0.0::DOUBLE WHEN value < low THEN low - value
                                             ELSE value - up END END AS diff
    FROM vstate),
verdicts AS (
    SELECT {k}ts, metric, detector, value, low, up,
           CASE WHEN status = 'ok' AND NOT inside THEN CASE WHEN value < low THEN 'lower' ELSE 'upper' END END AS side,
           CASE WHEN status = 'ok' THEN CASE WHEN inside THEN 0.0::DOUBLE WHEN bound <> 0 THEN diff / bound END END
               AS deviation,
           coalesce(status = 'ok' AND NOT inside
                    AND (bound = 0 OR diff / nullif(bound, 0) > {float(tolerance)!r}::DOUBLE), FALSE) AS is_alert,
           status
    FROM vdiff)
"""


def alerts_from_verdicts_sql(keys: Sequence[str] = ()) -> str:
    """The vote over the verdicts of replay_steps_sql: the IQR detector is reported when it fired."""
    mk = "".join(f"m.{c}, " for c in keys)
    same = "".join(f" AND m.{c} IS NOT DISTINCT FROM i.{c}" for c in keys)
    return f"""
SELECT {mk}m.ts, m.metric, m.value,
       CASE WHEN i.is_alert THEN 'iqr' ELSE 'mean' END AS detector,
       CASE WHEN i.is_alert THEN i.side ELSE m.side END AS side,
       CASE WHEN i.is_alert THEN i.deviation ELSE m.deviation END AS deviation
FROM verdicts m JOIN verdicts i
  ON m.ts = i.ts AND m.metric = i.metric AND m.detector = 'mean' AND i.detector = 'iqr'{same}
WHERE m.is_alert OR i.is_alert
"""


def slice_metrics_long_sql(
    keys: Sequence[str] = SLICE_KEYS, feed: str = "feed_actions", messages: str = "message_actions"
) -> str:
    """Reference SQL of the long table per slice: both logs rolled up per (slice, bucket), merged."""
    k = ", ".join(keys)
    merged_keys = ", ".join(f"COALESCE(f.{c}, m.{c}) AS {c}" for c in keys)
    same = "".join(f" AND f.{c} IS NOT DISTINCT FROM m.{c}" for c in keys)
    return f"""
    WITH f AS (
        SELECT {k}, time_bucket(INTERVAL 15 MINUTE, time) AS ts, COUNT(DISTINCT user_id) AS feed_users,
               COUNT(*) FILTER (WHERE action = 'view') AS views, COUNT(*) FILTER (WHERE action = 'like') AS likes
        FROM {feed} WHERE time IS NOT NULL GROUP BY ALL),
    m AS (
        SELECT {k}, time_bucket(INTERVAL 15 MINUTE, time) AS ts, COUNT(DISTINCT user_id) AS msg_users,
               COUNT(user_id) AS sent_msgs
        FROM {messages} WHERE time IS NOT NULL GROUP BY ALL),
    w AS (
        SELECT {merged_keys}, COALESCE(f.ts, m.ts) AS ts, f.feed_users, f.views, f.likes,
               CASE WHEN f.views > 0 THEN CAST(f.likes AS DOUBLE) * 100 / f.views END AS ctr, m.msg_users, m.sent_msgs
        FROM f FULL OUTER JOIN m ON f.ts = m.ts{same}),
    b AS (
        SELECT *, CAST(ts AS DATE) AS event_date, CAST((hour(ts) * 60 + minute(ts)) // 15 AS INTEGER) AS slot FROM w)
    SELECT {k}, ts, event_date, slot, 'feed_users' AS metric, CAST(feed_users AS DOUBLE) AS value FROM b
    UNION ALL SELECT {k}, ts, event_date, slot, 'views', CAST(views AS DOUBLE) FROM b
    UNION ALL SELECT {k}, ts, event_date, slot, 'likes', CAST(likes AS DOUBLE) FROM b
    UNION ALL SELECT {k}, ts, event_date, slot, 'ctr', ctr FROM b
    UNION ALL SELECT {k}, ts, event_date, slot, 'msg_users', CAST(msg_users AS DOUBLE) FROM b
    UNION ALL SELECT {k}, ts, event_date, slot, 'sent_msgs', CAST(sent_msgs AS DOUBLE) FROM b
    """


VERDICT_REPLAY_SQL = replay_steps_sql(metrics_long_sql()) + (
    "SELECT ts, metric, detector, value, low, up, side, deviation, is_alert, status FROM verdicts"
)
ALERT_REPLAY_SQL = replay_steps_sql(metrics_long_sql()) + alerts_from_verdicts_sql()
SLICE_ALERT_REPLAY_SQL = replay_steps_sql(slice_metrics_long_sql(), SLICE_KEYS) + alerts_from_verdicts_sql(SLICE_KEYS)

# Reference SQL of the reports on top of the replay (whole table).
_REPLAY_ALERTS_SQL = replay_steps_sql(metrics_long_sql()) + f", a AS ({alerts_from_verdicts_sql()})\n"

ALERT_DAILY_SUMMARY_SQL = _REPLAY_ALERTS_SQL + """
SELECT CAST(ts AS DATE) AS event_date, metric, detector, COUNT(*) AS alerts,
       COUNT(*) FILTER (WHERE side = 'upper') AS "upper", COUNT(*) FILTER (WHERE side = 'lower') AS "lower",
       MAX(deviation) AS max_deviation
FROM a GROUP BY ALL
"""

DETECTOR_AGREEMENT_SQL = replay_steps_sql(metrics_long_sql()) + """,
p AS (
    SELECT ts, metric,
           MAX(status) FILTER (WHERE detector = 'mean') AS m_status, MAX(status) FILTER (WHERE detector = 'iqr') AS i_status,
           bool_or(is_alert) FILTER (WHERE detector = 'mean') AS m_alert,
           bool_or(is_alert) FILTER (WHERE detector = 'iqr') AS i_alert
    FROM verdicts GROUP BY ts, metric)
SELECT metric,
       COUNT(*) FILTER (WHERE m_status = 'ok' AND i_status = 'ok') AS scored,
       COUNT(*) FILTER (WHERE m_status = 'no_value') AS no_value,
       COUNT(*) FILTER (WHERE m_alert) AS mean_fires, COUNT(*) FILTER (WHERE i_alert) AS iqr_fires,
       COUNT(*) FILTER (WHERE m_alert AND i_alert) AS both_fire, COUNT(*) FILTER (WHERE m_alert OR i_alert) AS alerts
FROM p GROUP BY metric
"""

TOP_ALERTS_PER_DAY_SQL = _REPLAY_ALERTS_SQL + """,
r AS (
    SELECT CAST(ts AS DATE) AS event_date,
           CAST(ROW_NUMBER() OVER (PARTITION BY CAST(ts AS DATE) ORDER BY deviation DESC NULLS FIRST, ts, metric)
                AS INTEGER) AS "rank",
           ts, metric, value, detector, side, deviation
    FROM a)
SELECT * FROM r WHERE "rank" <= 5
"""

ALERT_EPISODES_SQL = _REPLAY_ALERTS_SQL + """,
i AS (
    SELECT *, CAST(epoch(ts) AS BIGINT) // 900 - ROW_NUMBER() OVER (PARTITION BY metric ORDER BY ts) AS island FROM a)
SELECT metric, MIN(ts) AS start_ts, MAX(ts) AS end_ts, COUNT(*) AS buckets,
       CASE WHEN COUNT(DISTINCT side) = 1 THEN MIN(side) ELSE 'mixed' END AS sides,
       MAX(deviation) AS max_deviation,
       CASE WHEN COUNT(DISTINCT detector) = 1 THEN MIN(detector) ELSE 'both' END AS detectors
FROM i GROUP BY metric, island
"""

ALERT_SLOT_PROFILE_SQL = _REPLAY_ALERTS_SQL + """,
sc AS (SELECT strftime(ts, '%H:%M') AS hm, COUNT(*) AS scored FROM (SELECT DISTINCT ts FROM lng) GROUP BY 1),
g AS (
    SELECT m.metric, sc.hm, sc.scored
    FROM sc, (VALUES ('feed_users'), ('views'), ('likes'), ('ctr'), ('msg_users'), ('sent_msgs')) AS m(metric)),
ac AS (SELECT metric, strftime(ts, '%H:%M') AS hm, COUNT(*) AS alerts FROM a GROUP BY ALL)
SELECT g.metric, g.hm, g.scored, COALESCE(ac.alerts, 0) AS alerts, CAST(COALESCE(ac.alerts, 0) AS DOUBLE) / g.scored AS rate
FROM g LEFT JOIN ac ON ac.metric = g.metric AND ac.hm = g.hm
"""

def threshold_sweep_sql(tolerances: Sequence[float], multipliers: Sequence[float]) -> str:
    """Reference SQL of the sweep: the whole-table replay once per (tolerance, multiplier) pair."""
    parts = []
    for t in tolerances:
        for m in multipliers:
            steps = replay_steps_sql(metrics_long_sql(), tolerance=t, iqr_multiplier=m)
            parts.append(f"""
SELECT {float(t)!r}::DOUBLE AS tolerance, {float(m)!r}::DOUBLE AS iqr_multiplier, metric,
       COUNT(*) FILTER (WHERE alert) AS alerts
FROM ({steps}
      SELECT metric, bool_or(is_alert) AS alert FROM verdicts GROUP BY ts, metric)
GROUP BY metric""")
    return "\nUNION ALL\n".join(parts)


def _time_filter(
    df: DataFrame, start: dt.datetime | None, end: dt.datetime | None, lookback_days: int, bucket_minutes: int
) -> DataFrame:
    """Keep the rows the replay can use: history from lookback_days before start, and all of the last bucket that starts before end."""
    cond = F.col("time").isNotNull()
    if start is not None:
        first = dt.datetime(start.year, start.month, start.day) - dt.timedelta(days=lookback_days)
        cond = cond & (F.col("time") >= F.lit(first).cast("timestamp_ntz"))
    if end is not None:
        midnight = dt.datetime(end.year, end.month, end.day)
        buckets = -(-(end - midnight) // dt.timedelta(minutes=bucket_minutes))
        end = midnight + buckets * dt.timedelta(minutes=bucket_minutes)
        cond = cond & (F.col("time") < F.lit(end).cast("timestamp_ntz"))
    return df.where(cond)


class Replay:
    """Scored targets of a period, built lazily and shared by the replay reports."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None,
        start=None,
        end=None,
        settings: DetectorSettings = DetectorSettings(),
        keys: Sequence[str] = (),
        feed: DataFrame | None = None,
        messages: DataFrame | None = None,
        detectors: Sequence[str] = STANDARD,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        self.detectors = tuple(detectors)
        self.keys = tuple(keys)
        self.start = parse_moment(start) if start is not None else None
        self.end = parse_moment(end) if end is not None else None
        self._feed = feed
        self._messages = messages

    @cached_property
    def feed(self) -> DataFrame:
        src = self._feed if self._feed is not None else read_feed_actions(self.spark, self.data_dir)
        return _time_filter(src, self.start, self.end, self.settings.lookback_days + 1, self.settings.bucket_minutes)

    @cached_property
    def messages(self) -> DataFrame:
        src = self._messages if self._messages is not None else read_message_actions(self.spark, self.data_dir)
        return _time_filter(src, self.start, self.end, self.settings.lookback_days + 1, self.settings.bucket_minutes)

    @cached_property
    def wide(self) -> DataFrame:
        # Targets, samples and the current bucket all read the small rolled-up
        # table: compute it once and cut the lineage (reliable checkpoint).
        return shared(rollup.merged_metrics(self.feed, self.messages, self.settings.bucket_minutes, self.keys))

    @cached_property
    def long(self) -> DataFrame:
        return rollup.to_long(self.wide, self.keys)

    def in_period(self, ts="ts"):
        cond = F.lit(True)
        if self.start is not None:
            cond = cond & (F.col(ts) >= F.lit(self.start).cast("timestamp_ntz"))
        if self.end is not None:
            cond = cond & (F.col(ts) < F.lit(self.end).cast("timestamp_ntz"))
        return cond

    def with_history_start(self, buckets: DataFrame) -> DataFrame:
        """Add `history_from`, the first date the check of each bucket reads."""
        s = self.settings
        scored_at = F.timestamp_add("MINUTE", F.lit(s.bucket_minutes), F.col("ts"))
        return buckets.withColumn("history_from", F.date_sub(F.to_date(scored_at), s.lookback_days))

    @cached_property
    def targets(self) -> DataFrame:
        return self.with_history_start(self.long.where(self.in_period()))

    @cached_property
    def samples(self) -> DataFrame:
        return scoring.grouped_sample_statistics(self.long, self.targets, self.keys, self.settings)

    @cached_property
    def scored(self) -> DataFrame:
        banded = with_bands(self.samples, Series(self.long, self.keys, self.settings), self.detectors)
        return scoring.with_verdicts(banded, self.settings, self.detectors)

    @cached_property
    def alerts(self) -> DataFrame:
        return scoring.alert_rows(self.scored, self.keys, self.detectors)

    def verdicts(self) -> DataFrame:
        return scoring.verdict_rows(self.scored, self.keys, self.detectors)

    @cached_property
    def scored_buckets(self) -> DataFrame:
        """Distinct non-empty buckets of the period (per slice)."""
        return self.wide.where(self.in_period()).select(*self.keys, "ts", "event_date", "hm")


# ---------------------------------------------------------------------------
# Query functions: (spark, data_dir, start=None, end=None) -> DataFrame
# ---------------------------------------------------------------------------


def alert_replay(spark: SparkSession, data_dir: str, start=None, end=None, bucket_minutes: int = 15) -> DataFrame:
    """Every alert the scheduled check would have sent for the buckets of [start, end)."""
    replay = Replay(spark, data_dir, start, end, DetectorSettings(bucket_minutes=bucket_minutes))
    return replay.alerts.select(*ALERT_COLS)


def custom_detector_replay(
    spark: SparkSession, data_dir: str, start=None, end=None, detectors: Sequence[str] = (*STANDARD, "extremes")
) -> DataFrame:
    """The replay with any registered detectors voting; `fired` names those that alert, in the order listed."""
    alerts = Replay(spark, data_dir, start, end, detectors=detectors).alerts
    return alerts.select(*ALERT_COLS, F.col("fired_names").alias("fired"))


def verdict_replay(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Every verdict of both detectors for every bucket of [start, end), alerting or not."""
    return Replay(spark, data_dir, start, end).verdicts().select(
        "ts", "metric", "detector", "value", "low", "up", "side", "deviation", "is_alert", "status"
    )


def slice_alert_replay(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """The replay run separately for every (os, source, country) slice."""
    replay = Replay(spark, data_dir, start, end, keys=SLICE_KEYS)
    return replay.alerts.select(*SLICE_KEYS, *ALERT_COLS)


def alert_daily_summary(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Replayed alerts per date, metric and reported detector."""
    a = Replay(spark, data_dir, start, end).alerts
    return a.groupBy("event_date", "metric", "detector").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("side") == "upper").alias("upper"),
        F.count_if(F.col("side") == "lower").alias("lower"),
        F.max("deviation").alias("max_deviation"),
    )


def detector_agreement(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Per metric: buckets scored, without value, fired by each detector, by both, and alerts."""
    s = Replay(spark, data_dir, start, end).scored
    mean, iqr = F.col("mean_is_alert"), F.col("iqr_is_alert")
    return s.groupBy("metric").agg(
        F.count_if((F.col("mean_status") == "ok") & (F.col("iqr_status") == "ok")).alias("scored"),
        F.count_if(F.col("mean_status") == "no_value").alias("no_value"),
        F.count_if(mean).alias("mean_fires"),
        F.count_if(iqr).alias("iqr_fires"),
        F.count_if(mean & iqr).alias("both_fire"),
        F.count_if(mean | iqr).alias("alerts"),
    )


def with_island(alerts: DataFrame, settings: DetectorSettings = DetectorSettings()) -> DataFrame:
    """Add `island`, the same for a metric's alerts in consecutive buckets and for no others.

    Consecutive buckets have consecutive numbers since the epoch, so the number
    less the alert's row number is constant within an incident.
    """
    bucket_no = F.unix_date(F.to_date("ts")).cast("long") * settings.slots_per_day + slot_of("ts", settings.bucket_minutes)
    return alerts.withColumn("island", bucket_no - F.row_number().over(Window.partitionBy("metric").orderBy("ts")))


def alert_episodes(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Alerts of consecutive buckets merged into incidents (gaps and islands per metric)."""
    return with_island(Replay(spark, data_dir, start, end).alerts).groupBy("metric", "island").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("buckets"),
        F.when(F.count_distinct("side") == 1, F.first("side")).otherwise(F.lit("mixed")).alias("sides"),
        F.max("deviation").alias("max_deviation"),
        F.when(F.count_distinct("detector") == 1, F.first("detector")).otherwise(F.lit("both")).alias("detectors"),
    ).drop("island")


def alert_slot_profile(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Alert rate per metric and time of day over scored buckets."""
    replay = Replay(spark, data_dir, start, end)
    scored = replay.scored_buckets.groupBy("hm").agg(F.count(F.lit(1)).alias("scored"))
    grid = scored.withColumn("metric", F.explode(F.array(*[F.lit(m) for m in METRICS])))
    counts = replay.alerts.groupBy("metric", "hm").agg(F.count(F.lit(1)).alias("alerts"))
    return (
        grid.join(counts, ["metric", "hm"], "left")
        .withColumn("alerts", F.coalesce(F.col("alerts"), F.lit(0)).cast("long"))
        .withColumn("rate", F.col("alerts") / F.col("scored"))
        .select("metric", "hm", "scored", "alerts", "rate")
    )


def top_alerts_per_day(spark: SparkSession, data_dir: str, start=None, end=None, k: int = 5) -> DataFrame:
    """The k most severe alerts of each date (a NULL deviation is infinitely far, so first)."""
    a = Replay(spark, data_dir, start, end).alerts
    w = Window.partitionBy("event_date").orderBy(
        F.col("deviation").desc_nulls_first(), F.col("ts").asc(), F.col("metric").asc()
    )
    return (
        a.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("event_date", "rank", *ALERT_COLS)
    )


SWEEP_TOLERANCES = (0.0, 0.05, 0.1, 0.2)
SWEEP_MULTIPLIERS = (1.0, 1.5, 3.0)
THRESHOLD_SWEEP_SQL = threshold_sweep_sql(SWEEP_TOLERANCES, SWEEP_MULTIPLIERS)


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    start=None,
    end=None,
    tolerances: Sequence[float] = SWEEP_TOLERANCES,
    multipliers: Sequence[float] = SWEEP_MULTIPLIERS,
) -> DataFrame:
    """Alert counts per metric under every (tolerance, IQR multiplier) pair.

    Samples are built once; the parameter grid is exploded onto the per-target
    sample arrays, so each pair costs only column arithmetic.
    """
    replay = Replay(spark, data_dir, start, end)
    grid = F.array(
        *[
            F.struct(F.lit(float(t)).alias("tolerance"), F.lit(float(m)).alias("iqr_multiplier"))
            for t in tolerances
            for m in multipliers
        ]
    )
    samples = replay.samples.withColumn("g", F.explode(grid)).select("*", "g.*").drop("g")
    swept = replay.settings.with_(iqr_multiplier=F.col("iqr_multiplier"), tolerance=F.col("tolerance"))
    judged = scoring.with_verdicts(with_bands(samples, Series(replay.long, settings=swept)), swept)
    return judged.groupBy("tolerance", "iqr_multiplier", "metric").agg(
        F.count_if(F.col("mean_is_alert") | F.col("iqr_is_alert")).alias("alerts")
    )
