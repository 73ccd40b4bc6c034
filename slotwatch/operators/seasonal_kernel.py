"""Sample statistics of many targets at once, for one series and a block of check dates.

Used by the replay, which scores every bucket: instead of materialising each
target's samples (up to 9 slots x 14 dates = 126 rows per target), each
history bucket is sent to the block(s) of check dates that can read it, and
the targets of one (series, block) are scored together from a small
dates x slots matrix. The arithmetic follows the column expressions in
``slotwatch.functions.numeric`` exactly: ascending sorted samples, sums taken
left to right (cumulative sums), sample standard deviation with n - 1, and
linear-interpolated quartiles.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def _take(sorted_rows: np.ndarray, idx: np.ndarray) -> np.ndarray:
    return np.take_along_axis(sorted_rows, idx[:, None], axis=1)[:, 0]


def _ordered_sums(sorted_rows: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Left-to-right sum of the first n values of each row (NaN past n)."""
    csum = np.cumsum(np.where(np.isnan(sorted_rows), 0.0, sorted_rows), axis=1)
    out = np.full(len(n), np.nan)
    has = n > 0
    out[has] = _take(csum[has], n[has] - 1)
    return out


def _quantile(sorted_rows: np.ndarray, n: np.ndarray, p: float) -> np.ndarray:
    out = np.full(len(n), np.nan)
    has = n > 0
    if not has.any():
        return out
    rows, cnt = sorted_rows[has], n[has]
    h = (cnt - 1).astype(float) * p
    lo = np.floor(h).astype(int)
    hi = np.minimum(lo + 1, cnt - 1)
    x_lo, x_hi = _take(rows, lo), _take(rows, hi)
    out[has] = x_lo + (h - lo) * (x_hi - x_lo)
    return out


def sample_statistics(
    matrix: np.ndarray,
    target_slot: np.ndarray,
    window_start: np.ndarray,
    first_row: np.ndarray,
    end_row: np.ndarray,
    offsets: np.ndarray,
    window: int,
) -> dict[str, np.ndarray]:
    """Statistics of the mean and IQR samples of each target.

    matrix[j, s]: value of history date j (0 = oldest) at slot s, NaN when absent.
    A target reads the ``window`` dates from window_start, of which only rows
    first_row <= j < end_row count, at its own slot (mean) and at
    (slot + offset) mod slots for every offset (IQR).
    """
    slots = matrix.shape[1]
    rows = window_start[:, None] + np.arange(window)[None, :]  # (T, W)
    in_range = (rows >= first_row[:, None]) & (rows < end_row[:, None])

    same = np.where(in_range, matrix[rows, target_slot[:, None]], np.nan)  # (T, W)
    near_slots = (target_slot[:, None] + offsets[None, :]) % slots  # (T, K)
    near = matrix[rows[:, :, None], near_slots[:, None, :]]  # (T, W, K)
    near = np.where(in_range[:, :, None], near, np.nan).reshape(len(target_slot), -1)

    mean_sorted = np.sort(same, axis=1)
    mean_n = np.count_nonzero(~np.isnan(mean_sorted), axis=1)
    mean = _ordered_sums(mean_sorted, mean_n) / np.where(mean_n > 0, mean_n, 1)
    mean[mean_n == 0] = np.nan
    dev = mean_sorted - mean[:, None]
    ss = _ordered_sums(dev * dev, mean_n)
    std = np.where(mean_n >= 2, np.sqrt(ss / np.maximum(mean_n - 1, 1)), np.nan)

    near_sorted = np.sort(near, axis=1)
    iqr_n = np.count_nonzero(~np.isnan(near_sorted), axis=1)
    return {
        "mean_n": mean_n.astype("int64"),
        "mean": mean,
        "std": std,
        "iqr_n": iqr_n.astype("int64"),
        "q1": _quantile(near_sorted, iqr_n, 0.25),
        "q3": _quantile(near_sorted, iqr_n, 0.75),
    }


def score_block(
    pdf: pd.DataFrame, keys: list[str], slots: int, lookback_days: int, block_days: int, offsets: list[int]
) -> pd.DataFrame:
    """Grouped-map body: rows of one (slice, block of check dates), every metric; role 1 marks targets.

    The block holds the check dates [block * block_days, (block + 1) * block_days);
    their history spans lookback_days more dates before it. Dates arrive as day
    numbers (days since the epoch) so that no date objects are converted per row.
    """
    out_cols = [*keys, "metric", "ts", "value", "mean_n", "mean", "std", "iqr_n", "q1", "q3"]
    role = pdf["role"].to_numpy()
    if not (role == 1).any():
        return pd.DataFrame(columns=out_cols)
    metric = pdf["metric"].to_numpy()
    day = pdf["day"].to_numpy().astype(np.int64)
    slot = pdf["slot"].to_numpy().astype(np.int64)
    value = pdf["value"].to_numpy(dtype=float)
    base = int(pdf["block"].iloc[0]) * block_days - lookback_days
    dates = block_days + lookback_days
    offs = np.array(offsets)
    parts = []
    for m in np.unique(metric):
        is_m = metric == m
        hist = is_m & (role == 0)
        tgt = np.flatnonzero(is_m & (role == 1))
        if tgt.size == 0:
            continue
        matrix = np.full((dates, slots), np.nan)
        row = day[hist] - base
        keep = (row >= 0) & (row < dates)
        matrix[row[keep], slot[hist][keep]] = value[hist][keep]
        window_start = pdf["check_day"].to_numpy()[tgt].astype(np.int64) - lookback_days - base
        first_row = np.maximum(pdf["from_day"].to_numpy()[tgt].astype(np.int64) - base, window_start)
        end_row = np.minimum(day[tgt] - base, window_start + lookback_days)
        stats = sample_statistics(matrix, slot[tgt], window_start, first_row, end_row, offs, lookback_days)
        part = pdf.iloc[tgt][[*keys, "metric", "ts", "value"]].reset_index(drop=True)
        for name, values in stats.items():
            part[name] = values
        parts.append(part)
    if not parts:
        return pd.DataFrame(columns=out_cols)
    return pd.concat(parts, ignore_index=True)[out_cols]
