"""Jobs against their reference SQL, run by DuckDB over the same Parquet tables.

Each case pairs a job with the SQL that states what it returns. Both run on
the small generated tables and on the odd tables (NULLs, repeated rows,
repeated keys); rows are compared as multisets, doubles to a relative 1e-9.
"""

import math
import os

import duckdb
import pytest

from slotwatch.plans import causes, charts, delivery, drilldown, ingest, metrics, outages, replay, sensitivity, snapshot, weekday
from slotwatch.sources import logs

TABLES = ("feed_actions", "message_actions", "metric_catalog", "alert_log")

CASES = {
    "feed_events": (logs.feed_events, logs.FEED_EVENTS_SQL),
    "message_events": (logs.message_events, logs.MESSAGE_EVENTS_SQL),
    "time_buckets": (metrics.time_buckets, metrics.TIME_BUCKETS_SQL),
    "feed_metrics": (metrics.feed_metrics, metrics.FEED_METRICS_SQL),
    "message_metrics": (metrics.message_metrics, metrics.MESSAGE_METRICS_SQL),
    "merged_metrics": (metrics.merged_metrics, metrics.MERGED_METRICS_SQL),
    "metrics_long": (metrics.metrics_long, metrics.METRICS_LONG_SQL),
    "feed_slice_metrics": (metrics.feed_slice_metrics, metrics.FEED_SLICE_METRICS_SQL),
    "message_slice_metrics": (metrics.message_slice_metrics, metrics.MESSAGE_SLICE_METRICS_SQL),
    "daily_metric_summary": (metrics.daily_metric_summary, metrics.DAILY_METRIC_SUMMARY_SQL),
    "missing_buckets": (metrics.missing_buckets, metrics.MISSING_BUCKETS_SQL),
    "slice_missing_buckets": (outages.slice_missing_buckets, outages.SLICE_MISSING_BUCKETS_SQL),
    "live_chart_table": (charts.live_chart_table, charts.LIVE_CHART_TABLE_SQL),
    "seasonal_profile": (metrics.seasonal_profile, metrics.SEASONAL_PROFILE_SQL),
    "alert_log_dedup": (delivery.alert_log_dedup, delivery.ALERT_LOG_DEDUP_SQL),
    "delivery_latency": (delivery.delivery_latency, delivery.DELIVERY_LATENCY_SQL),
    "alert_log_reconciliation": (delivery.alert_log_reconciliation, delivery.ALERT_LOG_RECONCILIATION_SQL),
    "ingest_quality_report": (ingest.ingest_quality_report, ingest.INGEST_QUALITY_REPORT_SQL),
    "feed_log_ingest": (ingest.feed_log_ingest, ingest.FEED_LOG_INGEST_SQL),
    "message_log_ingest": (ingest.message_log_ingest, ingest.MESSAGE_LOG_INGEST_SQL),
    "ingest_quarantine": (ingest.ingest_quarantine, ingest.INGEST_QUARANTINE_SQL),
    "lookback_window": (snapshot.lookback_window, snapshot.LOOKBACK_WINDOW_SQL),
    "current_bucket": (snapshot.current_bucket, snapshot.CURRENT_BUCKET_SQL),
    "same_slot_history": (snapshot.same_slot_history, snapshot.SAME_SLOT_HISTORY_SQL),
    "neighbor_slots": (snapshot.neighbor_slots, snapshot.NEIGHBOR_SLOTS_SQL),
    "neighbor_history": (snapshot.neighbor_history, snapshot.NEIGHBOR_HISTORY_SQL),
    "mean_band": (snapshot.mean_band, snapshot.MEAN_BAND_SQL),
    "iqr_band": (snapshot.iqr_band, snapshot.IQR_BAND_SQL),
    "band_verdicts": (snapshot.band_verdicts, snapshot.BAND_VERDICTS_SQL),
    "alerts": (snapshot.alerts, snapshot.ALERTS_SQL),
    "slice_current_alerts": (snapshot.slice_current_alerts, snapshot.SLICE_CURRENT_ALERTS_SQL),
    "alert_bands": (snapshot.alert_bands, snapshot.ALERT_BANDS_SQL),
    "chart_series": (snapshot.chart_series, snapshot.CHART_SERIES_SQL),
    "chart_endpoints": (snapshot.chart_endpoints, snapshot.CHART_ENDPOINTS_SQL),
    "verdict_replay": (replay.verdict_replay, replay.VERDICT_REPLAY_SQL),
    "alert_replay": (replay.alert_replay, replay.ALERT_REPLAY_SQL),
    "slice_alert_replay": (replay.slice_alert_replay, replay.SLICE_ALERT_REPLAY_SQL),
    "alert_daily_summary": (replay.alert_daily_summary, replay.ALERT_DAILY_SUMMARY_SQL),
    "detector_agreement": (replay.detector_agreement, replay.DETECTOR_AGREEMENT_SQL),
    "top_alerts_per_day": (replay.top_alerts_per_day, replay.TOP_ALERTS_PER_DAY_SQL),
    "alert_episodes": (replay.alert_episodes, replay.ALERT_EPISODES_SQL),
    "alert_slot_profile": (replay.alert_slot_profile, replay.ALERT_SLOT_PROFILE_SQL),
    "weekday_mean_band": (weekday.weekday_mean_band, weekday.WEEKDAY_MEAN_BAND_SQL),
    "detectable_change": (sensitivity.detectable_change, sensitivity.DETECTABLE_CHANGE_SQL),
    "alert_cause_slices": (causes.alert_cause_slices, causes.ALERT_CAUSE_SLICES_SQL),
    "ctr_alert_drilldown": (drilldown.ctr_alert_drilldown, drilldown.CTR_ALERT_DRILLDOWN_SQL),
    "threshold_sweep": (replay.threshold_sweep, replay.THRESHOLD_SWEEP_SQL),
}

# Checks whose result may rightly be empty (no metric alerts at that moment).
MAY_BE_EMPTY = {"alerts", "alert_bands", "chart_series", "chart_endpoints"}


def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, f"{v:.6e}") if isinstance(v, float) else (2, repr(v)) for v in row
    )


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (math.isnan(a) and math.isnan(b))
    return a == b


def assert_same_rows(got, want):
    assert len(got) == len(want)
    got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(x, y) for x, y in zip(g, w)), (g, w)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, name):
    job, sql = CASES[name]
    df = job(spark, data_dir)
    got = [tuple(r) for r in df.collect()]
    res = duck(data_dir).execute(sql)
    cols = [d[0] for d in res.description]
    want = res.fetchall()
    assert cols == df.columns
    assert got or name in MAY_BE_EMPTY, "the tables should give the job something to return"
    assert_same_rows(got, want)
