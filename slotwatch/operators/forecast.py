"""Seasonal exponential smoothing (level + multiplicative season, no trend).

Recurrence, with season length m and series y[0..N-1]:

* start: level l = mean of y[0..m-1] (summed in time order), s[i] = y[i] / l for i < m;
* for t = m .. N-1: prediction l * s[t-m]; then
  s[t] = gamma * y[t] / l + (1 - gamma) * s[t-m], then
  l = alpha * y[t] / s[t-m] + (1 - alpha) * l;
* sse = sum over t >= m of (y[t] - prediction)^2; forecast = l * s[N-m];
  sigma = sqrt(sse / (N - m)).

(alpha, gamma) is chosen from a small grid by least sse, ties to the smaller
alpha, then the smaller gamma. A series qualifies only with N >= 2m values,
no gap and every value positive.

One forward pass gives the state after every prefix, so the fit for every
cut-off of a series (as a replay needs) costs no more than one fit. The pass
runs vectorised over the grid with NumPy inside ``applyInPandas``; Spark
groups the series so each group is bounded by the lookback window.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

GRID = (0.1, 0.3, 0.5)


def grid_pairs(grid: Sequence[float] = GRID) -> tuple[np.ndarray, np.ndarray]:
    """All (alpha, gamma) pairs, alpha-major, so argmin picks the tie-break order."""
    alphas = np.array([a for a in grid for _ in grid], dtype=float)
    gammas = np.array([g for _ in grid for g in grid], dtype=float)
    return alphas, gammas


def usable_prefix(y: np.ndarray) -> int:
    """Length of the longest prefix without a gap (NaN) or a non-positive value."""
    bad = ~(y > 0)  # NaN compares false, so gaps count as bad
    idx = np.flatnonzero(bad)
    return int(idx[0]) if idx.size else len(y)


def forward_pass(y: np.ndarray, m: int, grid: Sequence[float] = GRID):
    """Predictions and cumulative sse for every position, for every grid pair.

    y must be positive and gap-free with len(y) >= m. Returns
    pred[p, j]: one-step prediction of position p (p = m .. len(y)), made
    before y[p] is seen (p = len(y) is the forecast past the end);
    sse[p, j]: sum of squared errors over positions m .. p-1.
    """
    alphas, gammas = grid_pairs(grid)
    n = len(y)
    total = 0.0
    for v in y[:m]:
        total += float(v)
    level = np.full(alphas.shape, total / m)
    season = np.empty((n, alphas.size))
    season[:m] = y[:m, None] / level
    pred = np.full((n + 1, alphas.size), np.nan)
    sse = np.zeros((n + 1, alphas.size))
    for t in range(m, n):
        p = level * season[t - m]
        pred[t] = p
        err = y[t] - p
        sse[t + 1] = sse[t] + err * err
        season[t] = gammas * y[t] / level + (1 - gammas) * season[t - m]
        level = alphas * y[t] / season[t - m] + (1 - alphas) * level
    pred[n] = level * season[n - m]
    return pred, sse


class Smoothing:
    """The same recurrence one value at a time, with fixed parameters.

    season holds the last m seasonal factors, or the values themselves during the first season.
    """

    def __init__(self, m: int, alpha: float, gamma: float):
        self.m, self.alpha, self.gamma = m, alpha, gamma
        self.seen, self.level, self.season = 0, 0.0, []

    def take(self, y: float) -> float | None:
        """Add the next positive value; return its forecast from those before, once they span two seasons."""
        t, forecast = self.seen, None
        self.seen += 1
        if t < self.m:
            self.season.append(y)
            self.level += y
            if self.seen == self.m:
                self.level /= self.m
                self.season = [v / self.level for v in self.season]
            return None
        before = self.season[t % self.m]
        if t >= 2 * self.m:
            forecast = self.level * before
        self.season[t % self.m] = self.gamma * y / self.level + (1 - self.gamma) * before
        self.level = self.alpha * y / before + (1 - self.alpha) * self.level
        return forecast


def fit_at(pred: np.ndarray, sse: np.ndarray, n: int, m: int):
    """Chosen pair index, forecast, sse and sigma for the prefix of length n."""
    j = int(np.argmin(sse[n]))
    return j, float(pred[n, j]), float(sse[n, j]), float(np.sqrt(sse[n, j] / (n - m)))
