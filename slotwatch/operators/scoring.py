"""Score buckets against their seasonal history: samples, bands, verdicts, vote.

A *target* is a (series, bucket) to score, with the first date its history may
use (``history_from``). Its samples are the series' non-NULL values

* mean sample: at the target's slot,
* IQR sample: at the slots within ``neighbor_radius`` steps, wrapping at midnight,

on the dates from ``history_from`` up to the day before the target's date.

Both samples come from one equi-join. History rows are fanned out to the
``lookback_days`` dates they can serve (``t_date = h_date + lag``) and targets
to their neighbour slots, so the join key is (series, t_date, slot) and its
output is exactly the samples (at most 9 x 14 rows per target): no range
join, no growth with the length of the history. Sample arrays are therefore
bounded by construction, never by the data.

A series is identified by the slice keys plus ``metric``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from slotwatch.functions.buckets import hm_label, slot_of
from slotwatch.functions.numeric import interpolated_quantile, nan_to_null, ordered_mean, ordered_std
from slotwatch.operators import seasonal_kernel
from slotwatch.operators.detectors import STANDARD, Series, with_bands
from slotwatch.operators.seasonal_kernel import score_block
from slotwatch.functions.verdicts import verdict_columns
from slotwatch.settings import DetectorSettings

# The grouped-map kernel runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(seasonal_kernel)


def _series_condition(left: DataFrame, right: DataFrame, keys: Sequence[str], right_prefix: str):
    cond = left["metric"] == right[f"{right_prefix}metric"]
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[f"{right_prefix}{k}"])
    return cond


def sample_rows(
    history: DataFrame,
    targets: DataFrame,
    keys: Sequence[str] = (),
    settings: DetectorSettings = DetectorSettings(),
    how: str = "inner",
    range_history: bool = False,
) -> DataFrame:
    """Every (target, sample value) pair.

    range_history: the history holds only the dates of one check's range (at
    most lookback_days + 1), so targets join it on (series, slot) and the date
    bounds are a filter; each target row meets at most one row per date of
    the range. Otherwise history rows fan out to the lookback_days dates they
    can serve and the date is part of the equi-join key, which keeps the join
    bounded however long the history is.

    history: keys, metric, ts, event_date, hm, slot, value (NULL values are ignored);
    optionally valid_from / valid_to, when a bucket is known in versions valid
    for targets scored in [valid_from, valid_to).
    targets: keys, metric, ts, event_date, slot, history_from (plus any carried columns).
    Output: the target columns, ``offset`` (slot step), and h_ts, h_date, h_hm, h_slot, h_value.
    With how="left" a target without any sample keeps one row with NULL h_* columns per offset.
    """
    slots = settings.slots_per_day
    offsets = settings.neighbor_offsets()
    t = (
        targets.withColumn("offset", F.explode(F.array(*[F.lit(k) for k in offsets])))
        .withColumn("n_slot", F.pmod(F.col("slot") + F.col("offset"), F.lit(slots)))
    )
    versioned = "valid_from" in history.columns
    h = (
        history.where(F.col("value").isNotNull())
        .select(
            *[F.col(k).alias(f"h_{k}") for k in keys],
            *([F.col("valid_from").alias("h_valid_from"), F.col("valid_to").alias("h_valid_to")] if versioned else []),
            F.col("metric").alias("h_metric"),
            F.col("ts").alias("h_ts"),
            F.col("event_date").alias("h_date"),
            F.col("hm").alias("h_hm"),
            F.col("slot").alias("h_slot"),
            F.col("value").alias("h_value"),
        )
    )
    if range_history:
        dates = (h["h_date"] < t["event_date"]) & (
            h["h_date"] >= F.date_sub(t["event_date"], settings.lookback_days)
        )
    else:
        h = h.withColumn("lag_days", F.explode(F.sequence(F.lit(1), F.lit(settings.lookback_days)))).withColumn(
            "h_t_date", F.date_add(F.col("h_date"), F.col("lag_days"))
        )
        if versioned:
            # a version is only needed on dates on which it is valid
            after, until = F.date_add("h_t_date", 1).cast("timestamp_ntz"), F.col("h_t_date").cast("timestamp_ntz")
            h = h.where((F.col("h_valid_from") < after) & (F.col("h_valid_to").isNull() | (F.col("h_valid_to") > until)))
        dates = t["event_date"] == h["h_t_date"]
    cond = (
        _series_condition(t, h, keys, "h_")
        & dates
        & (t["n_slot"] == h["h_slot"])
        & (h["h_date"] >= t["history_from"])
    )
    if versioned:
        # a history bucket known in several versions: use the one current when the target is scored
        cond = cond & (t["ts"] >= h["h_valid_from"]) & (h["h_valid_to"].isNull() | (t["ts"] < h["h_valid_to"]))
    joined = t.join(h, cond, how)
    drop = [f"h_{k}" for k in keys] + ["h_metric", "n_slot"] + ([] if range_history else ["lag_days", "h_t_date"])
    if versioned:
        drop += ["h_valid_from", "h_valid_to"]
    return joined.drop(*drop)


def sample_arrays(
    history: DataFrame,
    targets: DataFrame,
    keys: Sequence[str] = (),
    settings: DetectorSettings = DetectorSettings(),
    carry: Sequence[str] = ("event_date", "hm", "slot", "value"),
    range_history: bool = False,
) -> DataFrame:
    """One row per target with the sample statistics both bands need.

    Each sample is sorted once, inside the aggregate (sort_array, a compiled
    comparator); the statistics then read the sorted arrays by index or with
    short folds.
    """
    rows = sample_rows(history, targets, keys, settings, how="left", range_history=range_history)
    arrays = rows.groupBy(*keys, "metric", "ts", *carry).agg(
        F.sort_array(F.collect_list(F.when(F.col("offset") == 0, F.col("h_value")))).alias("mean_xs"),
        F.sort_array(F.collect_list("h_value")).alias("iqr_xs"),
    )
    return sample_statistics(arrays, keys, carry)


def sample_statistics(arrays: DataFrame, keys: Sequence[str] = (), carry: Sequence[str] = ()) -> DataFrame:
    """mean_n, mean, std, iqr_n, q1, q3 from the sorted sample arrays (each array sorted once)."""
    with_mean = arrays.withColumn("mean", ordered_mean("mean_xs"))
    return with_mean.select(
        *keys,
        "metric",
        "ts",
        *carry,
        F.size("mean_xs").cast("long").alias("mean_n"),
        "mean",
        ordered_std("mean_xs", "mean").alias("std"),
        F.size("iqr_xs").cast("long").alias("iqr_n"),
        interpolated_quantile("iqr_xs", 0.25).alias("q1"),
        interpolated_quantile("iqr_xs", 0.75).alias("q3"),
    )


def with_verdicts(banded: DataFrame, settings: DetectorSettings = DetectorSettings(), detectors: Sequence[str] = STANDARD) -> DataFrame:
    """Add each detector's verdict: <name>_side, _diff, _deviation, _is_alert and _status."""
    for name in detectors:
        cols = verdict_columns("value", f"{name}_low", f"{name}_up", settings.tolerance)
        banded = banded.withColumns({f"{name}_{field}": c for field, c in cols.items()})
    return banded


def score(
    history: DataFrame,
    targets: DataFrame,
    keys: Sequence[str] = (),
    settings: DetectorSettings = DetectorSettings(),
    range_history: bool = False,
) -> DataFrame:
    """Targets with samples, both bands and both verdicts, one row per target."""
    arrays = sample_arrays(history, targets, keys, settings, range_history=range_history)
    return with_verdicts(with_bands(arrays, Series(history, keys, settings)), settings)


def verdict_rows(scored: DataFrame, keys: Sequence[str] = (), detectors: Sequence[str] = STANDARD) -> DataFrame:
    """One row per target and detector."""
    fields = ("low", "up", "side", "diff", "deviation", "is_alert", "status")
    each = [F.struct(F.lit(name).alias("detector"), *[F.col(f"{name}_{f}").alias(f) for f in fields]) for name in detectors]
    return scored.select(
        *keys, "metric", "ts", "event_date", "hm", "value", F.explode(F.array(*each)).alias("v")
    ).select(*keys, "metric", "ts", "event_date", "hm", "value", "v.*")


def alert_rows(scored: DataFrame, keys: Sequence[str] = (), detectors: Sequence[str] = STANDARD) -> DataFrame:
    """The vote: one row per target where any detector alerts.

    The last listed detector that alerts supplies the reported name, side and
    deviation, even if another's deviation is larger. ``fired`` counts the
    detectors that alert, ``fired_names`` lists them.
    """

    def of_last_fired(value: Callable[[str], Column]) -> Column:
        chosen = F
        for name in reversed(detectors):
            chosen = chosen.when(F.col(f"{name}_is_alert"), value(name))
        return chosen

    names = F.array_compact(F.array(*[F.when(F.col(f"{name}_is_alert"), F.lit(name)) for name in detectors]))
    return scored.withColumn("fired_names", names).where(F.size("fired_names") > 0).select(
        *keys,
        "ts",
        "event_date",
        "hm",
        "slot",
        "metric",
        "value",
        of_last_fired(F.lit).alias("detector"),
        of_last_fired(lambda name: F.col(f"{name}_side")).alias("side"),
        of_last_fired(lambda name: F.col(f"{name}_deviation")).alias("deviation"),
        F.size("fired_names").alias("fired"),
        "fired_names",
        *[f"{name}_{field}" for name in detectors for field in ("is_alert", "low", "up")],
    )


def fired_bands(alerts: DataFrame, keys: Sequence[str] = (), detectors: Sequence[str] = STANDARD) -> DataFrame:
    """Bands to draw on each alert's chart: only detectors that fired."""
    each = [F.struct(F.lit(name).alias("detector"), F.col(f"{name}_low").alias("low"), F.col(f"{name}_up").alias("up")) for name in detectors]
    fired = F.filter(F.array(*each), lambda band: F.array_contains("fired_names", band["detector"]))
    return alerts.select(*keys, "ts", "metric", F.explode(fired).alias("b")).select(*keys, "ts", "metric", "b.*")


def grouped_sample_statistics(
    history: DataFrame,
    targets: DataFrame,
    keys: Sequence[str] = (),
    settings: DetectorSettings = DetectorSettings(),
    block_days: int | None = None,
) -> DataFrame:
    """The statistics of sample_arrays, computed per (series, block of check dates) group.

    For scoring every bucket of a period: check dates (date of ts + bucket) are
    cut into blocks of ``block_days`` (twice the lookback by default). Each
    non-NULL history bucket is sent to the blocks holding the ``lookback_days``
    check dates that read it (one or two blocks), targets to the block of
    their own check date, and one grouped-map call scores all targets of a
    (slice, block), metric by metric, from a dates x slots matrix.
    A group holds at most (block_days + lookback_days) x slots_per_day rows per
    metric whatever the data volume, and the shuffle carries each bucket at
    most twice instead of lookback_days times or each target's whole sample.
    Targets need history_from >= check date - lookback_days (true for the replay).
    """
    s = settings
    block = block_days or 2 * s.lookback_days
    check_day = F.unix_date(F.to_date(F.timestamp_add("MINUTE", F.lit(s.bucket_minutes), F.col("ts"))))
    t = targets.select(
        *keys, "metric", "ts", F.unix_date("event_date").alias("day"), "slot", "value",
        F.unix_date("history_from").alias("from_day"), check_day.alias("check_day"), F.lit(1).alias("role"),
    ).withColumn("block", F.floor(F.col("check_day") / block))
    day = F.unix_date("event_date")
    first_block = F.floor((day + 1) / block)
    last_block = F.floor((day + s.lookback_days) / block)
    h = history.where(F.col("value").isNotNull()).select(
        *keys, "metric", "ts", day.alias("day"), "slot", "value",
        F.lit(None).cast("int").alias("from_day"),
        F.lit(None).cast("int").alias("check_day"),
        F.lit(0).alias("role"),
        F.explode(F.sequence(first_block, last_block)).alias("block"),
    )
    rows = h.unionByName(t)
    key_fields = [f for f in targets.schema.fields if f.name in keys]
    schema = StructType(
        [*key_fields]
        + [
            StructField("metric", StringType()),
            StructField("ts", TimestampNTZType()),
            StructField("value", DoubleType()),
            StructField("mean_n", LongType()),
            StructField("mean", DoubleType()),
            StructField("std", DoubleType()),
            StructField("iqr_n", LongType()),
            StructField("q1", DoubleType()),
            StructField("q3", DoubleType()),
        ]
    )
    key_names, slots, lookback, offsets = list(keys), s.slots_per_day, s.lookback_days, s.neighbor_offsets()

    def score_group(pdf):
        return score_block(pdf, key_names, slots, lookback, block, offsets)

    out = rows.groupBy(*keys, "block").applyInPandas(score_group, schema)
    return out.select(
        *keys,
        "metric",
        "ts",
        F.to_date("ts").alias("event_date"),
        hm_label("ts").alias("hm"),
        slot_of("ts", s.bucket_minutes).alias("slot"),
        *[nan_to_null(c).alias(c) for c in ("value",)],
        "mean_n",
        *[nan_to_null(c).alias(c) for c in ("mean", "std")],
        "iqr_n",
        *[nan_to_null(c).alias(c) for c in ("q1", "q3")],
    )
