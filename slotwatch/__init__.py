"""slotwatch: seasonal anomaly alerts on product metrics, on Spark.

Two event logs (feed actions and messages) are rolled up into 15-minute
metrics, each metric's newest value is compared with what is normal for that
time of day (mean band, interquartile band, optional Holt-Winters forecast),
and alerts with their text and chart data are written to an outbox table.

The same DataFrame operators serve a point-in-time check, a replay over a
period, per-slice checks and Structured Streaming jobs.
"""

from slotwatch.settings import METRICS, DetectorSettings

__all__ = ["METRICS", "DetectorSettings"]
