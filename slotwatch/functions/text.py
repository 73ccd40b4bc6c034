"""Alert text: display names, time labels, values and whole percents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotwatch.functions.numeric import round_half_even


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_text(ts) -> Column:
    """Bucket time as 'dd.MM.yyyy HH:mm'."""
    return F.date_format(_col(ts), "dd.MM.yyyy HH:mm")


def value_text(value, decimals) -> Column:
    """Value rounded half to even to `decimals` places and printed with exactly that many."""
    value, decimals = _col(value), _col(decimals)
    scale = F.pow(F.lit(10.0), decimals.cast("double"))
    rounded = F.rint(value * scale) / scale + F.lit(0.0)
    pattern = F.concat(F.lit("%."), decimals.cast("string"), F.lit("f"))
    return F.when(value.isNotNull(), F.printf(pattern, rounded)).otherwise(F.lit("n/a"))


def percent_text(deviation) -> Column:
    """Deviation as a whole percent, ties to even ('12%' for 0.125); 'n/a' when NULL."""
    deviation = _col(deviation)
    whole = round_half_even(deviation * 100.0).cast("long")
    return F.when(deviation.isNotNull(), F.concat(whole.cast("string"), F.lit("%"))).otherwise(F.lit("n/a"))


def alert_message(display_name, time_txt, value_txt, detector, side, percent_txt, slice_columns=()) -> Column:
    """HTML chat message naming the metric, time, value, detector, side and deviation, and the slice if given.

    A slice value appears as stored; a NULL reads "unknown".
    """
    named = [F.concat(F.lit(f"{c}: "), F.coalesce(_col(c), F.lit("unknown"))) for c in slice_columns]
    where = F.concat(F.lit("\nSlice: "), F.concat_ws(", ", *named)) if named else F.lit("")
    return F.format_string(
        "<b>Metric %s</b>%s\nTime: %s\nCurrent value: %s\nDetector: %s band, %s side\nDeviation: %s",
        _col(display_name),
        where,
        _col(time_txt),
        _col(value_txt),
        _col(detector),
        _col(side),
        _col(percent_txt),
    )
