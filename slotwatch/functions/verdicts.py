"""Judge a value against a band.

A value is inside when low <= round1(value) <= up. Outside, the unrounded
value gives the side and the distance to the nearer bound; the deviation is
that distance over the bound (not over the mean). An alert needs a deviation
strictly above the tolerance; a zero bound makes the ratio undefined, and
such a value alerts with a NULL deviation. A missing value or band never
alerts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotwatch.functions.numeric import round1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def verdict_columns(value="value", low="low", up="up", tolerance=0.05) -> dict[str, Column]:
    """Columns status, side, diff, deviation and is_alert for (value, low, up)."""
    value, low, up = _col(value), _col(low), _col(up)
    status = (
        F.when(value.isNull() | F.isnan(value), F.lit("no_value"))
        .when(low.isNull() | up.isNull(), F.lit("no_baseline"))
        .otherwise(F.lit("ok"))
    )
    ok = status == "ok"
    rounded = round1(value)
    inside = (low <= rounded) & (rounded <= up)
    below = value < low
    outside = ok & ~inside
    side = F.when(outside, F.when(below, F.lit("lower")).otherwise(F.lit("upper")))
    bound = F.when(below, low).otherwise(up)
    diff = F.when(ok, F.when(inside, F.lit(0.0)).when(below, low - value).otherwise(value - up))
    deviation = F.when(ok, F.when(inside, F.lit(0.0)).otherwise(F.try_divide(diff, bound)))
    tol = tolerance if isinstance(tolerance, Column) else F.lit(float(tolerance))
    is_alert = F.coalesce(outside & ((bound == 0.0) | (deviation > tol)), F.lit(False))
    return {
        "side": side,
        "diff": diff,
        "deviation": deviation,
        "is_alert": is_alert,
        "status": status,
    }
