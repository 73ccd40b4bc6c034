"""Detectors: functions that give each scored bucket the band its value should lie in.

A detector takes the buckets to score, one row per series and bucket, and
returns the same rows with two more columns, ``low`` and ``up`` (NULL: no
band, so no alert). It is registered under a name and from then on can be
listed wherever detectors vote::

    @detector("doubled")
    def doubled(targets, series):
        return targets.withColumns({"low": F.lit(0.0), "up": F.col("mean") * 2})

Rows to score have the slice keys, metric, ts, event_date, slot and value, and
the statistics of the usual samples: mean and std of the same time of day
(``mean_n`` values), q1 and q3 of the times within an hour (``iqr_n`` values). A
detector that needs more reads the whole history from ``series``; it must look
at nothing later than the bucket it judges.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwatch.functions.numeric import round1
from slotwatch.settings import DetectorSettings

STANDARD = ("mean", "iqr")


@dataclass(frozen=True)
class Series:
    """What a detector may read beside the rows to score.

    history: keys, metric, ts, event_date, hm, slot, value of every non-empty bucket.
    """

    history: DataFrame
    keys: Sequence[str] = ()
    settings: DetectorSettings = field(default_factory=DetectorSettings)

    def at_same_time(self, aggregate: Column) -> Column:
        """An aggregate over the values at a bucket's time of day on the earlier dates that its check reads.

        The day's last bucket is checked after midnight, when the oldest date has left the range.
        """
        days = Window.partitionBy(*self.keys, "metric", "slot").orderBy(F.unix_date("event_date"))
        oldest = self.settings.lookback_days
        earlier_in_day = F.col("slot") < self.settings.slots_per_day - 1
        value = F.when(earlier_in_day, aggregate.over(days.rangeBetween(-oldest, -1)))
        return value.otherwise(aggregate.over(days.rangeBetween(1 - oldest, -1))) if oldest > 1 else value

    def join(self, targets: DataFrame, bands: DataFrame) -> DataFrame:
        """Rows to score with `low` and `up` from a table of bands (keys, metric, ts, low, up); NULL keys match."""
        own = [*self.keys, "metric", "ts"]
        renamed = bands.select(*[F.col(c).alias(f"_{c}") for c in own], "low", "up")
        same = F.lit(True)
        for c in own:
            same = same & (targets[c].eqNullSafe(renamed[f"_{c}"]) if c in self.keys else targets[c] == renamed[f"_{c}"])
        return targets.join(renamed, same, "left").drop(*[f"_{c}" for c in own])


Detector = Callable[[DataFrame, Series], DataFrame]
_REGISTERED: dict[str, Detector] = {}


def detector(name: str) -> Callable[[Detector], Detector]:
    """Register a detector under a name; a later one of the same name replaces it."""

    def register(function: Detector) -> Detector:
        _REGISTERED[name] = function
        return function

    return register


def with_bands(targets: DataFrame, series: Series, detectors: Sequence[str] = STANDARD) -> DataFrame:
    """Add `<name>_low` and `<name>_up` for each detector."""
    if len(set(detectors)) < len(detectors):
        raise ValueError("a detector is listed twice")
    unknown = [name for name in detectors if name not in _REGISTERED]
    if unknown:
        raise ValueError(f"unknown detectors {unknown}; registered are {sorted(_REGISTERED)}")
    for name in detectors:
        banded = targets.transform(_REGISTERED[name], series)
        targets = banded.withColumnsRenamed({"low": f"{name}_low", "up": f"{name}_up"})
    return targets


@detector("mean")
def mean_band(targets: DataFrame, series: Series) -> DataFrame:
    """Mean of the same time of day, give or take its deviation and a share of itself; two values at least."""
    mean, std, margin = F.col("mean"), F.col("std"), F.lit(series.settings.mean_margin)
    return targets.withColumns(
        {
            "low": F.when(std.isNotNull(), round1(mean - std - margin * mean)),
            "up": F.when(std.isNotNull(), round1(mean + std + margin * mean)),
        }
    )


@detector("iqr")
def iqr_band(targets: DataFrame, series: Series) -> DataFrame:
    """Quartiles of the times of day within an hour, widened by multiples of their distance; one value is enough."""
    q1, q3, k = F.col("q1"), F.col("q3"), F.lit(series.settings.iqr_multiplier)
    return targets.withColumns({"low": round1(q1 - k * (q3 - q1)), "up": round1(q3 + k * (q3 - q1))})


@detector("extremes")
def extremes_band(targets: DataFrame, series: Series) -> DataFrame:
    """Smallest to greatest value of the same time of day."""
    low, up = (round1(series.at_same_time(f("value"))) for f in (F.min, F.max))
    bands = series.history.select(*series.keys, "metric", "ts", low.alias("low"), up.alias("up"))
    return series.join(targets, bands)
