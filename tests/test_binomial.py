"""The binomial tail against exact sums and known values."""

from __future__ import annotations

from fractions import Fraction
from math import comb

import numpy as np
import pytest

from tocsin.functions.binomial import binomial_tail


def exact(n, k, p):
    p = Fraction(p)
    return float(sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k, n + 1)))


def test_small_counts_match_exact_sums():
    cases = [(n, k, p) for n in (1, 2, 7, 60, 300) for k in {0, 1, n // 3, n // 2, n} for p in (0.001, 0.0625, 0.5, 0.97)]
    got = binomial_tail(*map(np.array, zip(*cases)))
    assert got == pytest.approx([exact(*case) for case in cases], rel=1e-9, abs=1e-12)


def test_edges():
    got = binomial_tail(np.array([5, 5, 5, 5]), np.array([0, 3, 3, 6]), np.array([0.0, 0.0, 1.0, 0.5]))
    assert got.tolist() == [1, 0, 1, 0]
    assert binomial_tail(np.array([]), np.array([]), np.array([])).size == 0


def test_millions_of_draws():
    n = np.array([1_000_001, 50_000_001, 10_000_000])
    got = binomial_tail(n, np.array([500_001, 25_000_001, 1_000_000]), np.array([0.5, 0.5, 0.1]))
    # with an odd number of fair draws, more than half are hits half of the time
    assert got[:2] == pytest.approx([0.5, 0.5], abs=1e-7)
    assert got[2] == pytest.approx(0.5 + 0.5 / np.sqrt(2 * np.pi * 10_000_000 * 0.09), abs=1e-4)
