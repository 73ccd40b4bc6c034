"""Detector parameters and the fixed list of metrics the job scores."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column

# The six product metrics, in the order the wide table holds them.
FEED_METRICS = ("feed_users", "views", "likes", "ctr")
MESSAGE_METRICS = ("msg_users", "sent_msgs")
METRICS = FEED_METRICS + MESSAGE_METRICS

# Count metrics (everything but the ratio).
COUNT_METRICS = ("feed_users", "views", "likes", "msg_users", "sent_msgs")

# Columns that name a slice of users: operating system, acquisition source, country.
SLICE_KEYS = ("os", "source", "country")

MINUTES_PER_DAY = 1440


@dataclass(frozen=True)
class DetectorSettings:
    """Every tunable number of the check, with the defaults the job runs with.

    bucket_minutes  length of a bucket; must divide a day.
    lookback_days   dates of history before the scored date.
    mean_margin     extra width of the mean band, as a fraction of the mean.
    neighbor_radius slots either side of the scored slot in the IQR sample.
    iqr_multiplier  how many interquartile ranges the IQR band extends.
    tolerance       relative distance outside a band needed to alert (strict).
    draws, seed     number and seed of the simulated values behind the forecast band.

    mean_margin, iqr_multiplier and tolerance may be columns of the scored rows, to
    judge the same samples under several settings.
    """

    bucket_minutes: int = 15
    lookback_days: int = 14
    mean_margin: float | Column = 0.05
    neighbor_radius: int = 4
    iqr_multiplier: float | Column = 1.0
    tolerance: float | Column = 0.05
    draws: int = 10
    seed: int = 0

    def __post_init__(self):
        if self.bucket_minutes <= 0 or MINUTES_PER_DAY % self.bucket_minutes:
            raise ValueError("bucket_minutes must divide 1440")
        if self.lookback_days < 1:
            raise ValueError("lookback_days must be at least 1")

    @property
    def slots_per_day(self) -> int:
        return MINUTES_PER_DAY // self.bucket_minutes

    def neighbor_offsets(self) -> list[int]:
        """Slot offsets of the IQR sample; each distinct slot counts once."""
        seen, out = set(), []
        for k in range(-self.neighbor_radius, self.neighbor_radius + 1):
            slot = k % self.slots_per_day
            if slot not in seen:
                seen.add(slot)
                out.append(k)
        return out

    def with_(self, **changes) -> "DetectorSettings":
        return replace(self, **changes)
