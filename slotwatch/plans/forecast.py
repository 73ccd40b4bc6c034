"""The forecast detector: training series, fit, grid, residuals, band and replay.

The forecast band is the 2.5% and 97.5% quantiles of ``draws`` simulated
one-step values ``forecast + sigma * z``. The normal deviates z come from a
Box-Muller transform of uniforms hashed (md5) from seed, series, bucket and
draw number, so a rerun draws the same values. With ten draws the band is
about +-1.4 sigma wide on average, narrower than a nominal 95% interval.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pyspark import cloudpickle

from slotwatch.functions.numeric import interpolated_quantile, round1
from slotwatch.functions.verdicts import verdict_columns
from slotwatch.operators import forecast as smoothing
from slotwatch.operators.forecast import fit_at, forward_pass, grid_pairs, usable_prefix
from slotwatch.operators.detectors import STANDARD, Series, detector
from slotwatch.plans.replay import ALERT_COLS, Replay
from slotwatch.plans.snapshot import Check
from slotwatch.settings import METRICS, DetectorSettings

FIT_SCHEMA = "metric string, n int, alpha double, gamma double, sse double, forecast double, sigma double, status string"
GRID_SCHEMA = "metric string, alpha double, gamma double, sse double, forecast double, sigma double, rank int"
RESIDUAL_SCHEMA = "metric string, ts timestamp_ntz, actual double, predicted double, error double"

# The grouped-map functions below run in Python workers. Ship the smoothing
# kernel with them by value, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(smoothing)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _bucket_grid(bucket_minutes: int, first_col: str = "first", last_col: str = "last") -> F.Column:
    """Every bucket start from first to last (inclusive)."""
    step = F.expr(f"INTERVAL {bucket_minutes} MINUTES")
    return F.explode(F.sequence(F.col(first_col), F.col(last_col), step))


def training_frame(check: Check) -> DataFrame:
    """metric, ts, position, value, is_gap for the regular series ending before the current bucket."""
    bm = check.settings.bucket_minutes
    span = check.wide.agg(F.min("ts").alias("first"), F.max("ts").alias("cur"))
    span = span.withColumn("last", F.timestamp_add("MINUTE", F.lit(-bm), F.col("cur")))
    grid = (
        span.where(F.col("first") <= F.col("last"))
        .select("first", _bucket_grid(bm).alias("ts"))
        .withColumn("metric", F.explode(F.array(*[F.lit(m) for m in METRICS])))
    )
    values = check.long.select("metric", "ts", "value")
    series = grid.join(values, ["metric", "ts"], "left")
    position = (F.timestamp_diff("MINUTE", F.col("first"), F.col("ts")) / bm).cast("int")
    return series.select(
        "metric", "ts", position.alias("position"), "value", F.col("value").isNull().alias("is_gap")
    )


def training_series(spark: SparkSession, data_dir: str, as_of=None, bucket_minutes: int = 15) -> DataFrame:
    """Each metric's regular, ascending training series, gaps marked."""
    return training_frame(Check(spark, data_dir, as_of, DetectorSettings(bucket_minutes=bucket_minutes)))


def _series(pdf: pd.DataFrame) -> np.ndarray:
    pdf = pdf.sort_values("position")
    return pdf["value"].to_numpy(dtype=float, na_value=np.nan)


def _fit_group(m: int):
    alphas, gammas = grid_pairs()

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        metric = pdf["metric"].iloc[0]
        y = _series(pdf)
        n = len(y)
        if n < 2 * m or usable_prefix(y) < n:
            row = dict(metric=metric, n=None, alpha=None, gamma=None, sse=None, forecast=None, sigma=None, status="no_baseline")
            return pd.DataFrame([row])
        pred, sse = forward_pass(y, m)
        j, fc, s, sigma = fit_at(pred, sse, n, m)
        row = dict(metric=metric, n=n, alpha=alphas[j], gamma=gammas[j], sse=s, forecast=fc, sigma=sigma, status="ok")
        return pd.DataFrame([row])

    return fit


def holt_winters_forecast(spark: SparkSession, data_dir: str, as_of=None, bucket_minutes: int = 15) -> DataFrame:
    """Fit per metric on its training series and forecast the current bucket."""
    settings = DetectorSettings(bucket_minutes=bucket_minutes)
    check = Check(spark, data_dir, as_of, settings)
    fits = training_frame(check).groupBy("metric").applyInPandas(_fit_group(settings.slots_per_day), FIT_SCHEMA)
    # A metric without any earlier bucket has no series, but still a row.
    rows = check.current.select("metric").join(fits, "metric", "left")
    return rows.withColumn("status", F.coalesce("status", F.lit("no_baseline"))).select(*fits.columns)


def holt_winters_grid_errors(spark: SparkSession, data_dir: str, as_of=None, bucket_minutes: int = 15) -> DataFrame:
    """sse, forecast and sigma of every grid pair, ranked, for each qualifying metric."""
    settings = DetectorSettings(bucket_minutes=bucket_minutes)
    m = settings.slots_per_day
    alphas, gammas = grid_pairs()

    def grid(pdf: pd.DataFrame) -> pd.DataFrame:
        y = _series(pdf)
        n = len(y)
        if n < 2 * m or usable_prefix(y) < n:
            return pd.DataFrame(columns=["metric", "alpha", "gamma", "sse", "forecast", "sigma", "rank"])
        pred, sse = forward_pass(y, m)
        order = np.lexsort((gammas, alphas, sse[n]))
        rank = np.empty(len(order), dtype=int)
        rank[order] = np.arange(1, len(order) + 1)
        return pd.DataFrame(
            dict(
                metric=pdf["metric"].iloc[0],
                alpha=alphas,
                gamma=gammas,
                sse=sse[n],
                forecast=pred[n],
                sigma=np.sqrt(sse[n] / (n - m)),
                rank=rank.astype("int32"),
            )
        )

    series = training_frame(Check(spark, data_dir, as_of, settings))
    return series.groupBy("metric").applyInPandas(grid, GRID_SCHEMA)


def holt_winters_residuals(spark: SparkSession, data_dir: str, as_of=None, bucket_minutes: int = 15) -> DataFrame:
    """One-step errors of each metric's chosen fit over its training points t >= m."""
    settings = DetectorSettings(bucket_minutes=bucket_minutes)
    m = settings.slots_per_day

    def residuals(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("position")
        y = pdf["value"].to_numpy(dtype=float, na_value=np.nan)
        n = len(y)
        if n < 2 * m or usable_prefix(y) < n:
            return pd.DataFrame(columns=["metric", "ts", "actual", "predicted", "error"])
        pred, sse = forward_pass(y, m)
        j = int(np.argmin(sse[n]))
        predicted = pred[m:n, j]
        return pd.DataFrame(
            dict(metric=pdf["metric"].iloc[0], ts=pdf["ts"].iloc[m:n].to_numpy(), actual=y[m:n], predicted=predicted, error=y[m:n] - predicted)
        )

    series = training_frame(Check(spark, data_dir, as_of, settings))
    return series.groupBy("metric").applyInPandas(residuals, RESIDUAL_SCHEMA)


# ---------------------------------------------------------------------------
# Band from simulated draws
# ---------------------------------------------------------------------------


def _uniform(key, salt: str) -> F.Column:
    """A uniform in (0, 1) from 13 hex digits of md5(key | salt)."""
    digits = F.substring(F.md5(F.concat_ws("|", key, F.lit(salt))), 1, 13)
    return (F.conv(digits, 16, 10).cast("double") + 0.5) / float(16**13)


def with_forecast_band(fits: DataFrame, keys: Sequence[str], draws: int = 10, seed: int = 0) -> DataFrame:
    """Add hw_low and hw_up: 2.5% / 97.5% quantiles of `draws` simulated values per row.

    fits: keys..., metric, ts, forecast, sigma (NULL forecast gives NULL bounds).
    """
    key = F.concat_ws("|", F.lit(str(seed)), *[F.coalesce(F.col(k).cast("string"), F.lit("<null>")) for k in keys], F.col("metric"), F.col("ts").cast("string"), F.col("draw").cast("string"))
    z = F.sqrt(-2.0 * F.log(_uniform(key, "u1"))) * F.cos(2.0 * math.pi * _uniform(key, "u2"))
    drawn = fits.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(draws)))).withColumn(
        "sim", F.col("forecast") + F.col("sigma") * z
    )
    xs = F.sort_array(F.collect_list("sim"))
    return drawn.groupBy(*keys, "metric", "ts").agg(
        round1(interpolated_quantile(xs, 0.025)).alias("hw_low"),
        round1(interpolated_quantile(xs, 0.975)).alias("hw_up"),
    )


def holt_winters_band(spark: SparkSession, data_dir: str, as_of=None, bucket_minutes: int = 15, draws: int = 10, seed: int = 0) -> DataFrame:
    """Forecast band of the current bucket and the usual verdict against it."""
    settings = DetectorSettings(bucket_minutes=bucket_minutes)
    check = Check(spark, data_dir, as_of, settings)
    fits = training_frame(check).groupBy("metric").applyInPandas(_fit_group(settings.slots_per_day), FIT_SCHEMA)
    cur = check.current.select("metric", "ts", "value")
    fits = cur.join(fits.select("metric", "forecast", "sigma"), "metric", "left")
    band = with_forecast_band(fits, (), draws, seed)
    out = cur.join(band, ["metric", "ts"], "left").join(fits.select("metric", "forecast", "sigma"), "metric", "left")
    v = verdict_columns("value", "hw_low", "hw_up", settings.tolerance)
    return out.select(
        "ts",
        "metric",
        F.lit("holt_winters").alias("detector"),
        "value",
        "forecast",
        "sigma",
        F.col("hw_low").alias("low"),
        F.col("hw_up").alias("up"),
        v["side"].alias("side"),
        v["deviation"].alias("deviation"),
        v["is_alert"].alias("is_alert"),
        v["status"].alias("status"),
    )


# ---------------------------------------------------------------------------
# Replay with the forecast detector as a third voter
# ---------------------------------------------------------------------------

def bucket_forecasts(targets: DataFrame, series: Series) -> DataFrame:
    """Forecast and sigma for every row to score, one forward pass per (series, check date).

    The check of bucket ts runs at ts + bucket on date D; its training series
    starts at the first non-empty bucket on or after midnight of D - lookback
    and ends just before ts. All targets of one D share that start, so a group
    (series, D) holds the lookback window plus day D (bounded), and a single
    pass over it gives every target's fit.
    """
    s, own = series.settings, [*series.keys, "metric"]
    bm, m, lb = s.bucket_minutes, s.slots_per_day, s.lookback_days
    check_date = F.to_date(F.timestamp_add("MINUTE", F.lit(bm), F.col("ts")))
    scored = targets.select(*own, "ts", check_date.alias("D"), F.lit(True).alias("is_target"), "value")
    # every bucket serves the checks of the lookback_days + 1 dates that can train on it
    history = series.history.select(
        *own, "ts", "value", F.explode(F.sequence(F.lit(0), F.lit(lb))).alias("lag")
    ).select(*own, "ts", F.date_add(F.to_date("ts"), F.col("lag")).alias("D"), F.lit(False).alias("is_target"), "value")
    rows = history.unionByName(scored)
    names = [*own, "ts", "forecast", "sigma"]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        group, day = pdf[own].iloc[0].tolist(), pd.Timestamp(pdf["D"].iloc[0])
        start = day - pd.Timedelta(days=lb)
        hist = pdf[(~pdf["is_target"]) & (pdf["ts"] >= start)]
        tgt = pdf[pdf["is_target"]]
        out = []
        if hist.empty or tgt.empty:
            return pd.DataFrame(columns=names)
        first = hist["ts"].min()
        last = tgt["ts"].max()
        n_pos = int((last - first) / pd.Timedelta(minutes=bm))
        y = np.full(n_pos, np.nan)
        pos = ((hist["ts"] - first) / pd.Timedelta(minutes=bm)).astype(int).to_numpy()
        keep = pos < n_pos
        y[pos[keep]] = hist["value"].to_numpy(dtype=float, na_value=np.nan)[keep]
        usable = usable_prefix(y)
        pred = sse = None
        if usable >= 2 * m:
            pred, sse = forward_pass(y[:usable], m)
        for ts in tgt["ts"]:
            p = int((ts - first) / pd.Timedelta(minutes=bm))
            if pred is not None and 2 * m <= p <= usable:
                j, fc, _, sigma = fit_at(pred, sse, p, m)
                out.append((*group, ts, fc, sigma))
            else:
                out.append((*group, ts, None, None))
        return pd.DataFrame(out, columns=names)

    schema = targets.select(*own, "ts", F.lit(0.5).alias("forecast"), F.lit(0.5).alias("sigma")).schema
    nullable = StructType([StructField(f.name, f.dataType) for f in schema])
    return rows.groupBy(*own, "D").applyInPandas(fit, nullable)


@detector("holt_winters")
def forecast_band(targets: DataFrame, series: Series) -> DataFrame:
    """The band around each bucket's forecast; NULL where its training series has gaps or is too short."""
    s = series.settings
    drawn = with_forecast_band(bucket_forecasts(targets, series), series.keys, s.draws, s.seed)
    return series.join(targets, drawn.withColumnsRenamed({"hw_low": "low", "hw_up": "up"}))


def holt_winters_alert_replay(
    spark: SparkSession, data_dir: str, start=None, end=None, bucket_minutes: int = 15, draws: int = 10, seed: int = 0
) -> DataFrame:
    """Replay with mean, IQR and forecast detectors; the forecast detector reports first when it fires."""
    settings = DetectorSettings(bucket_minutes=bucket_minutes, draws=draws, seed=seed)
    alerts = Replay(spark, data_dir, start, end, settings, detectors=(*STANDARD, "holt_winters")).alerts
    return alerts.select(*ALERT_COLS, "fired")
