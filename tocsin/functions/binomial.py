"""How likely a count is by chance: the upper tail of the binomial distribution."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving small arguments up by eight."""
    y = x + 8
    ahead = np.log(np.prod([x + i for i in range(8)], axis=0))
    series = (1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * y * y)) / (y * y)) / (y * y)) / y
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - ahead


def _beta_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The continued fraction of the incomplete beta function, from its front;
    it needs about as many steps as the square root of the larger parameter."""
    tiny = 1e-300
    above = np.ones_like(x)
    below = 1 - (a + b) * x / (a + 1)
    below = 1 / np.where(np.abs(below) < tiny, tiny, below)
    value = below.copy()
    step = 1
    while True:
        even = step * (b - step) * x / ((a + 2 * step - 1) * (a + 2 * step))
        odd = -(a + step) * (a + b + step) * x / ((a + 2 * step) * (a + 2 * step + 1))
        for term in (even, odd):
            below = 1 + term * below
            below = 1 / np.where(np.abs(below) < tiny, tiny, below)
            above = 1 + term / above
            above = np.where(np.abs(above) < tiny, tiny, above)
            change = above * below
            value = value * change
        if not (np.abs(change - 1) > 1e-14).any() or step > 100_000:
            return value
        step += 1


def binomial_tail(n: np.ndarray, k: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Chance that ``n`` draws, each a hit with probability ``p``, give ``k`` or
    more hits; exact to about nine digits from one draw to many millions."""
    n, k, p = (np.asarray(v, dtype=np.float64) for v in (n, k, p))
    chance = np.where((k <= 0) | (p >= 1), 1.0, 0.0)
    open_ = (k > 0) & (k <= n) & (p > 0) & (p < 1)
    if not open_.any():
        return np.where(k > n, 0.0, chance)
    a, b, x = k[open_], (n - k + 1)[open_], p[open_]
    front = np.exp(_log_gamma(a + b) - _log_gamma(a) - _log_gamma(b) + a * np.log(x) + b * np.log1p(-x))
    upper = x < (a + 1) / (a + b + 2)  # where the fraction converges fast; beyond, the other tail does
    fraction = _beta_fraction(np.where(upper, a, b), np.where(upper, b, a), np.where(upper, x, 1 - x))
    chance[open_] = np.where(upper, front * fraction / a, 1 - front * fraction / b)
    return np.where(k > n, 0.0, np.clip(chance, 0.0, 1.0))


def chance_of(hits: Column | str, draws: Column | str, rate: Column | str) -> Column:
    """:func:`binomial_tail` of columns without nulls."""

    @F.arrow_udf("double")
    def tail(n: pa.Array, k: pa.Array, p: pa.Array) -> pa.Array:
        return pa.array(binomial_tail(*(v.to_numpy(zero_copy_only=False) for v in (n, k, p))))

    return tail(draws, hits, rate)
