"""The 15-minute check at one moment (``as_of``) and its intermediate results.

A check at ``as_of`` reads both logs from midnight ``lookback_days`` before
as_of's date up to the start of the still-open bucket, rolls them up, takes
the newest non-empty bucket as current, builds the mean and IQR bands from
the same times of day on earlier dates and alerts when a band is missed by
more than the tolerance.

When ``as_of`` is omitted the check runs as of the newest arrival in the
logs, i.e. the check that would have run right after the last delivery.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from slotwatch.functions.buckets import in_range, lookback_range, parse_moment, slot_label
from slotwatch.functions.numeric import round1
from slotwatch.functions.text import alert_message, percent_text, time_text, value_text
from slotwatch.operators import rollup, scoring
from slotwatch.plans.metrics import metrics_long_sql
from slotwatch.plans.replay import alerts_from_verdicts_sql, replay_steps_sql, slice_metrics_long_sql
from slotwatch.session import shared
from slotwatch.settings import SLICE_KEYS, DetectorSettings
from slotwatch.sources.logs import read_feed_actions, read_message_actions, read_metric_catalog


# Reference SQL (DuckDB dialect) of the check run as of the newest arrival, with
# the default settings: 15-minute buckets, 14 dates, 5% mean margin, nine
# neighbouring slots, IQR multiplier 1 and 5% tolerance. One chain of named
# steps; each query below selects from it.
CHECK_RANGE_SQL = """
latest AS (
    SELECT MAX(received_at) AS m
    FROM (SELECT received_at FROM feed_actions UNION ALL SELECT received_at FROM message_actions)),
rng AS (
    SELECT CAST(CAST(m AS DATE) - INTERVAL 14 DAY AS TIMESTAMP) AS lo,
           CAST(m AS DATE) + to_minutes(CAST((hour(m) * 60 + minute(m)) // 15 * 15 AS BIGINT)) AS hi
    FROM latest),
frows AS (SELECT f.* FROM feed_actions f JOIN rng ON f.time >= rng.lo AND f.time < rng.hi),
mrows AS (SELECT m.* FROM message_actions m JOIN rng ON m.time >= rng.lo AND m.time < rng.hi)"""
_CHECK_STEPS_SQL = f"""
WITH {CHECK_RANGE_SQL},
lng AS ({metrics_long_sql("frows", "mrows")}),
cur AS (
    SELECT ts AS c_ts, CAST(ts AS DATE) AS c_date, strftime(ts, '%H:%M') AS c_hm,
           CAST((hour(ts) * 60 + minute(ts)) // 15 AS INTEGER) AS c_slot
    FROM (SELECT MAX(ts) AS ts FROM lng) WHERE ts IS NOT NULL),
curv AS (SELECT l.ts, l.event_date, l.hm, l.metric, l.value FROM lng l JOIN cur ON l.ts = cur.c_ts),
same AS (
    SELECT l.metric, l.ts, l.event_date, l.value
    FROM lng l JOIN cur ON l.hm = cur.c_hm AND l.event_date <> cur.c_date
    WHERE l.value IS NOT NULL),
nslots AS (
    SELECT CAST(k AS INTEGER) AS "offset", CAST(((c_slot + k) % 96 + 96) % 96 AS INTEGER) AS slot
    FROM cur, range(-4, 5) AS t(k)),
nhist AS (
    SELECT l.metric, l.ts, l.event_date, l.hm, l.value
    FROM lng l JOIN nslots s ON l.slot = s.slot JOIN cur ON l.event_date <> cur.c_date
    WHERE l.value IS NOT NULL),
msample AS (
    SELECT c.metric, c.ts, COUNT(s.value) AS n, list_sort(list(s.value) FILTER (WHERE s.value IS NOT NULL)) AS xs
    FROM curv c LEFT JOIN same s ON s.metric = c.metric GROUP BY c.metric, c.ts),
mmean AS (
    SELECT *, CASE WHEN n > 0 THEN list_reduce(xs, lambda a, b: a + b) / n END AS mean FROM msample),
mstd AS (
    SELECT *, CASE WHEN n >= 2 THEN sqrt(list_reduce(list_transform(xs, lambda x: (x - mean) * (x - mean)),
                                                     lambda a, b: a + b) / (n - 1)) END AS std
    FROM mmean),
mband AS (
    SELECT metric, ts, n, mean, std,
           round_even((mean - std - 0.05::DOUBLE * mean) * 10, 0) / 10 + 0.0 AS low,
           round_even((mean + std + 0.05::DOUBLE * mean) * 10, 0) / 10 + 0.0 AS up
    FROM mstd),
isample AS (
    SELECT c.metric, c.ts, COUNT(h.value) AS n, list_sort(list(h.value) FILTER (WHERE h.value IS NOT NULL)) AS xs
    FROM curv c LEFT JOIN nhist h ON h.metric = c.metric GROUP BY c.metric, c.ts),
ipos AS (
    SELECT *, CAST(n - 1 AS DOUBLE) * 0.25 AS h1, CAST(n - 1 AS DOUBLE) * 0.75 AS h3 FROM isample),
iq AS (
    SELECT metric, ts, n,
           CASE WHEN n > 0 THEN xs[CAST(floor(h1) AS BIGINT) + 1] + (h1 - floor(h1))
                * (coalesce(xs[CAST(floor(h1) AS BIGINT) + 2], xs[CAST(floor(h1) AS BIGINT) + 1])
                   - xs[CAST(floor(h1) AS BIGINT) + 1]) END AS q1,
           CASE WHEN n > 0 THEN xs[CAST(floor(h3) AS BIGINT) + 1] + (h3 - floor(h3))
                * (coalesce(xs[CAST(floor(h3) AS BIGINT) + 2], xs[CAST(floor(h3) AS BIGINT) + 1])
                   - xs[CAST(floor(h3) AS BIGINT) + 1]) END AS q3
    FROM ipos),
iband AS (
    SELECT metric, ts, n, q1, q3,
           round_even((q1 - (q3 - q1)) * 10, 0) / 10 + 0.0 AS low,
           round_even((q3 + (q3 - q1)) * 10, 0) / 10 + 0.0 AS up
    FROM iq),
vin AS (
    SELECT c.ts, c.metric, 'mean' AS detector, c.value, b.low, b.up FROM curv c JOIN mband b USING (metric)
    UNION ALL
    SELECT c.ts, c.metric, 'iqr' AS detector, c.value, b.low, b.up FROM curv c JOIN iband b USING (metric)),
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
    SELECT ts, metric, detector, value, low, up,
           CASE WHEN status = 'ok' AND NOT inside THEN CASE WHEN value < low THEN 'lower' ELSE 'upper' END END AS side,
           diff,
           CASE WHEN status = 'ok' THEN CASE WHEN inside THEN 0.0::DOUBLE WHEN bound <> 0 THEN diff / bound END END
               AS deviation,
           coalesce(status = 'ok' AND NOT inside AND (bound = 0 OR diff / nullif(bound, 0) > 0.05::DOUBLE), FALSE)
               AS is_alert,
           status
    FROM vdiff),
votes AS (
    SELECT m.ts, m.metric, m.value, m.is_alert AS m_alert, m.side AS m_side, m.deviation AS m_dev,
           i.is_alert AS i_alert, i.side AS i_side, i.deviation AS i_dev
    FROM verdicts m JOIN verdicts i ON m.metric = i.metric AND m.detector = 'mean' AND i.detector = 'iqr')
"""

LOOKBACK_WINDOW_SQL = _CHECK_STEPS_SQL + "SELECT time, user_id, action FROM frows"
CURRENT_BUCKET_SQL = _CHECK_STEPS_SQL + "SELECT ts, event_date, hm, metric, value FROM curv"
SAME_SLOT_HISTORY_SQL = _CHECK_STEPS_SQL + "SELECT metric, ts, event_date, value FROM same"
NEIGHBOR_SLOTS_SQL = _CHECK_STEPS_SQL + (
    """SELECT "offset", slot, printf('%02d:%02d', slot * 15 // 60, slot * 15 % 60) AS hm FROM nslots"""
)
NEIGHBOR_HISTORY_SQL = _CHECK_STEPS_SQL + "SELECT metric, ts, event_date, hm, value FROM nhist"
MEAN_BAND_SQL = _CHECK_STEPS_SQL + "SELECT metric, ts, n, mean, std, low, up FROM mband"
IQR_BAND_SQL = _CHECK_STEPS_SQL + "SELECT metric, ts, n, q1, q3, low, up FROM iband"
BAND_VERDICTS_SQL = _CHECK_STEPS_SQL + (
    "SELECT ts, metric, detector, value, low, up, side, diff, deviation, is_alert, status FROM verdicts"
)
ALERTS_SQL = _CHECK_STEPS_SQL + """
SELECT ts, metric, value, CASE WHEN i_alert THEN 'iqr' ELSE 'mean' END AS detector,
       CASE WHEN i_alert THEN i_side ELSE m_side END AS side,
       CASE WHEN i_alert THEN i_dev ELSE m_dev END AS deviation,
       CAST(CAST(m_alert AS INTEGER) + CAST(i_alert AS INTEGER) AS INTEGER) AS fired
FROM votes WHERE m_alert OR i_alert
"""
# The check per (os, source, country) slice: the replay steps over the rows in
# range, with each slice's newest bucket as its only target.
SLICE_CURRENT_ALERTS_SQL = replay_steps_sql(
    slice_metrics_long_sql(SLICE_KEYS, "frows", "mrows"), SLICE_KEYS, prelude=CHECK_RANGE_SQL, current_only=True
) + alerts_from_verdicts_sql(SLICE_KEYS)
ALERT_BANDS_SQL = _CHECK_STEPS_SQL + "SELECT ts, metric, detector, low, up FROM verdicts WHERE is_alert"
_CHART_POINTS_SQL = _CHECK_STEPS_SQL + """,
am AS (SELECT DISTINCT v.metric, cur.c_hm FROM verdicts v, cur WHERE v.is_alert),
pts AS (
    SELECT l.metric, l.ts, l.value,
           CAST(ROW_NUMBER() OVER (PARTITION BY l.metric ORDER BY l.ts DESC) AS INTEGER) AS recency
    FROM lng l JOIN am ON l.metric = am.metric AND l.hm = am.c_hm)
"""
CHART_SERIES_SQL = _CHART_POINTS_SQL + "SELECT metric, ts, value, recency FROM pts"
CHART_ENDPOINTS_SQL = _CHART_POINTS_SQL + """
SELECT metric, MIN(ts) AS first_ts, arg_min_null(value, ts) AS first_value,
       MAX(ts) AS last_ts, arg_max_null(value, ts) AS last_value
FROM pts GROUP BY metric
"""


def newest_arrival(spark: SparkSession, data_dir: str) -> dt.datetime:
    """Latest received_at across both logs (a two-value aggregate)."""
    feed = read_feed_actions(spark, data_dir).agg(F.max("received_at").alias("m"))
    msgs = read_message_actions(spark, data_dir).agg(F.max("received_at").alias("m"))
    return feed.unionByName(msgs).agg(F.max("m")).first()[0]


def resolve_as_of(spark: SparkSession, data_dir: str, as_of) -> dt.datetime:
    return parse_moment(as_of) if as_of is not None else newest_arrival(spark, data_dir)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], extra, how: str = "inner") -> DataFrame:
    """Join on slice keys (NULL equals NULL) plus an extra condition; right keys are dropped."""
    r = right.select(*[F.col(k).alias(f"r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = extra(left, r)
    for k in keys:
        cond = cond & left[k].eqNullSafe(r[f"r_{k}"])
    return left.join(r, cond, how).drop(*[f"r_{k}" for k in keys])


class Check:
    """All intermediate tables of one check, built lazily and shared."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        as_of=None,
        settings: DetectorSettings = DetectorSettings(),
        keys: Sequence[str] = (),
        feed: DataFrame | None = None,
        messages: DataFrame | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        self.keys = tuple(keys)
        self.as_of = resolve_as_of(spark, data_dir, as_of)
        self.start, self.end = lookback_range(self.as_of, settings.bucket_minutes, settings.lookback_days)
        self._feed = feed
        self._messages = messages

    # -- inputs -----------------------------------------------------------
    @cached_property
    def feed(self) -> DataFrame:
        src = self._feed if self._feed is not None else read_feed_actions(self.spark, self.data_dir)
        return src.where(in_range("time", self.start, self.end))

    @cached_property
    def messages(self) -> DataFrame:
        src = self._messages if self._messages is not None else read_message_actions(self.spark, self.data_dir)
        return src.where(in_range("time", self.start, self.end))

    # -- metric tables ------------------------------------------------------
    @cached_property
    def wide(self) -> DataFrame:
        # Targets, samples and the current bucket all read the small rolled-up
        # table: compute it once and cut the lineage (reliable checkpoint).
        return shared(rollup.merged_metrics(self.feed, self.messages, self.settings.bucket_minutes, self.keys))

    @cached_property
    def long(self) -> DataFrame:
        return rollup.to_long(self.wide, self.keys)

    @cached_property
    def current_ts(self) -> DataFrame:
        """Newest non-empty bucket per slice (one row per slice)."""
        return self.wide.groupBy(*self.keys).agg(F.max("ts").alias("cur_ts"))

    @cached_property
    def current(self) -> DataFrame:
        """One row per series: the current bucket's value of each metric."""
        return _null_safe_join(
            self.long, self.current_ts, self.keys, lambda l, r: l["ts"] == r["cur_ts"]
        ).drop("cur_ts")

    @cached_property
    def targets(self) -> DataFrame:
        return self.current.withColumn("history_from", F.lit(self.start.date()))

    # -- samples, bands, verdicts ------------------------------------------
    def sample_rows(self) -> DataFrame:
        return scoring.sample_rows(self.long, self.targets, self.keys, self.settings, range_history=True)

    def sample_rows_all(self) -> DataFrame:
        """Sample rows, keeping targets without any sample (NULL h_* columns)."""
        return scoring.sample_rows(self.long, self.targets, self.keys, self.settings, how="left", range_history=True)

    @cached_property
    def scored(self) -> DataFrame:
        return scoring.score(self.long, self.targets, self.keys, self.settings, range_history=True)

    @cached_property
    def alerts(self) -> DataFrame:
        return scoring.alert_rows(self.scored, self.keys)

    def messages_for(self, alerts: DataFrame) -> DataFrame:
        return with_messages(alerts, read_metric_catalog(self.spark, self.data_dir), self.keys)

    def chart_points(self, alerts: DataFrame | None = None) -> DataFrame:
        """Each alert's metric at the alert's time of day on every date of the range."""
        alerted = (alerts if alerts is not None else self.alerts).select(*self.keys, "metric", F.col("hm").alias("a_hm"))
        pts = self._chart_join(alerted)
        w = Window.partitionBy(*self.keys, "metric").orderBy(F.col("ts").desc())
        return pts.withColumn("recency", F.row_number().over(w))

    def _chart_join(self, alerted: DataFrame) -> DataFrame:
        a = alerted.select(*[F.col(k).alias(f"a_{k}") for k in self.keys], F.col("metric").alias("a_metric"), "a_hm")
        cond = (self.long["metric"] == a["a_metric"]) & (self.long["hm"] == a["a_hm"])
        for k in self.keys:
            cond = cond & self.long[k].eqNullSafe(a[f"a_{k}"])
        return self.long.join(a, cond).select(*self.keys, "metric", "ts", "value")


def with_messages(alerts: DataFrame, catalog: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add display_name, time_text, value_text, percent_text and the HTML message, which names the slice if there are keys."""
    names = catalog.select("metric", "display_name", "decimals")
    out = alerts.join(names, "metric", "left").withColumns(
        {
            "display_name": F.coalesce(F.col("display_name"), F.col("metric")),
            "time_text": time_text("ts"),
            "value_text": value_text("value", F.coalesce(F.col("decimals"), F.lit(0))),
            "percent_text": percent_text("deviation"),
        }
    )
    return out.withColumn(
        "message",
        alert_message("display_name", "time_text", "value_text", "detector", "side", "percent_text", keys),
    )


# ---------------------------------------------------------------------------
# Query functions: (spark, data_dir, as_of=None) -> DataFrame
# ---------------------------------------------------------------------------


def lookback_window(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Feed events a check at as_of reads (time, user_id, action)."""
    return Check(spark, data_dir, as_of).feed.select("time", "user_id", "action")


def current_bucket(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The bucket a check at as_of scores, one row per metric with its value."""
    return Check(spark, data_dir, as_of).current.select("ts", "event_date", "hm", "metric", "value")


def same_slot_history(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Mean detector sample: values at the current time of day on the other dates of the range."""
    rows = Check(spark, data_dir, as_of).sample_rows().where(F.col("offset") == 0)
    return rows.select("metric", F.col("h_ts").alias("ts"), F.col("h_date").alias("event_date"), F.col("h_value").alias("value"))


def neighbor_slots(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The nine times of day within an hour of the current bucket, wrapping at midnight."""
    check = Check(spark, data_dir, as_of)
    s = check.settings
    cur = check.wide.agg(F.max("ts").alias("cur_ts")).where(F.col("cur_ts").isNotNull())
    slot = (F.hour("cur_ts") * 60 + F.minute("cur_ts")) / s.bucket_minutes
    return (
        cur.select(
            slot.cast("int").alias("c_slot"),
            F.explode(F.sequence(F.lit(-s.neighbor_radius), F.lit(s.neighbor_radius))).alias("offset"),
        )
        .withColumn("slot", F.pmod(F.col("c_slot") + F.col("offset"), F.lit(s.slots_per_day)).cast("int"))
        .select(F.col("offset").cast("int"), "slot", slot_label("slot", s.bucket_minutes).alias("hm"))
    )


def neighbor_history(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """IQR detector sample: values at the nine neighbouring times of day on the other dates."""
    rows = Check(spark, data_dir, as_of).sample_rows()
    return rows.select(
        "metric",
        F.col("h_ts").alias("ts"),
        F.col("h_date").alias("event_date"),
        F.col("h_hm").alias("hm"),
        F.col("h_value").alias("value"),
    )


def mean_band(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Mean band per metric: mean +/- (std + 5% of mean), rounded to one decimal."""
    scored = Check(spark, data_dir, as_of).scored
    return scored.select(
        "metric", "ts", F.col("mean_n").alias("n"), "mean", "std", F.col("mean_low").alias("low"), F.col("mean_up").alias("up")
    )


def iqr_band(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """IQR band per metric: q1 - iqr to q3 + iqr, rounded to one decimal."""
    scored = Check(spark, data_dir, as_of).scored
    return scored.select(
        "metric", "ts", F.col("iqr_n").alias("n"), "q1", "q3", F.col("iqr_low").alias("low"), F.col("iqr_up").alias("up")
    )


def band_verdicts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Verdict of each metric's current value against both bands."""
    check = Check(spark, data_dir, as_of)
    return scoring.verdict_rows(check.scored).select(
        "ts", "metric", "detector", "value", "low", "up", "side", "diff", "deviation", "is_alert", "status"
    )


def alerts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One row per alerting metric; the IQR detector is reported when it fired."""
    return Check(spark, data_dir, as_of).alerts.select("ts", "metric", "value", "detector", "side", "deviation", "fired")


def alert_bands(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Bands of the detectors that fired, for each alert's chart."""
    return scoring.fired_bands(Check(spark, data_dir, as_of).alerts)


def alert_messages(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Chat text of each alert."""
    check = Check(spark, data_dir, as_of)
    return check.messages_for(check.alerts).select(
        "ts", "metric", "display_name", "time_text", "value_text", "percent_text", "message"
    )


def chart_series(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Chart points of each alert, newest first (recency 1 is the alert bucket)."""
    return Check(spark, data_dir, as_of).chart_points().select("metric", "ts", "value", "recency")


def chart_endpoints(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Oldest and newest point of each alert's chart series."""
    pts = Check(spark, data_dir, as_of).chart_points()
    return pts.groupBy("metric").agg(
        F.min("ts").alias("first_ts"),
        F.min_by("value", "ts").alias("first_value"),
        F.max("ts").alias("last_ts"),
        F.max_by("value", "ts").alias("last_value"),
    )


def slice_current_alerts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The check at as_of run for every (os, source, country) slice at once."""
    check = Check(spark, data_dir, as_of, keys=SLICE_KEYS)
    return check.alerts.select(*SLICE_KEYS, "ts", "metric", "value", "detector", "side", "deviation")


def approx_iqr_band(spark: SparkSession, data_dir: str, as_of=None, accuracy: int = 10000) -> DataFrame:
    """IQR band from sketched quartiles (rank error about n / accuracy) instead of exact ones.

    percentile_approx keeps a bounded-size sketch per group, so this suits many
    series with long histories where exact quantiles would hold every value.
    """
    rows = Check(spark, data_dir, as_of).sample_rows_all()
    q = rows.groupBy("metric").agg(
        F.count("h_value").alias("n"),
        F.percentile_approx("h_value", [0.25, 0.75], accuracy).alias("q"),
    )
    q1, q3 = F.col("q")[0], F.col("q")[1]
    return q.select(
        "metric",
        "n",
        q1.alias("q1"),
        q3.alias("q3"),
        round1(q1 - (q3 - q1)).alias("low"),
        round1(q3 + (q3 - q1)).alias("up"),
    )


def database_metric_extract(
    spark: SparkSession,
    url: str,
    as_of,
    feed_table: str = "feed_actions",
    message_table: str = "message_actions",
    parts: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """The wide metrics of as_of's range, rolled up from logs that live in a relational database.

    Only rows inside the range leave the database (the range predicate runs
    there, in `parts` parallel slices); the roll-up runs on Spark.
    """
    from slotwatch.sources.database import read_time_range

    settings = DetectorSettings()
    start, end = lookback_range(parse_moment(as_of), settings.bucket_minutes, settings.lookback_days)
    feed = read_time_range(spark, url, feed_table, start, end, parts, properties=properties)
    msgs = read_time_range(spark, url, message_table, start, end, parts, properties=properties)
    feed = feed.select("time", "user_id", "action")
    msgs = msgs.select("time", "user_id")
    return rollup.merged_metrics(feed, msgs).select(*rollup.WIDE_COLS)
