"""Isotonic calibration against a brute-force solution."""

from __future__ import annotations

import random
from fractions import Fraction

from tocsin.operators.calibration import calibrate, isotonic_calibration, save_calibration


def brute_force(rows):
    """Calibrated value of each score as the largest, over its starts, of the
    smallest mean of labels from there to any later score."""
    scores = sorted({s for s, _ in rows})
    sums = [(sum(y for s, y in rows if s == x), sum(s == x for s, _ in rows)) for x in scores]
    mean = lambda i, j: Fraction(sum(a for a, _ in sums[i : j + 1]), sum(n for _, n in sums[i : j + 1]))
    return {x: max(min(mean(i, j) for j in range(k, len(scores))) for i in range(k + 1)) for k, x in enumerate(scores)}


def test_calibration_matches_brute_force(spark, tmp_path):
    rng = random.Random(2)
    groups = {
        "ties": [(round(rng.random(), 1), int(rng.random() < 0.4)) for _ in range(80)],
        "rising": [(s := rng.random() ** 3, int(rng.random() < s)) for _ in range(45)],
        "example": [(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1)],
        "one": [(7.5, 1)],
    }
    rows = [(g, s, y) for g, pairs in groups.items() for s, y in pairs] + [("one", None, 1), ("no scores", None, 0), ("ties", 0.5, None)]
    table = spark.createDataFrame(rows, "model_name string, score double, label int")
    for ranges in (2, 7, 64):
        got = isotonic_calibration(table, ranges=ranges).collect()
        want = {(g, s): float(v) for g, pairs in groups.items() for s, v in brute_force(pairs).items()}
        assert {(r.model_name, r.score): r.calibrated for r in got} == want

    save_calibration(isotonic_calibration(table), str(tmp_path / "steps"))
    new = spark.createDataFrame([("example", s) for s in (0.0, 0.1, 0.25, 0.9, None)] + [("new", 0.5)], "model_name string, score double")
    found = {(r.model_name, r.score): r.calibrated for r in calibrate(spark, new, str(tmp_path / "steps")).collect()}
    assert found == {("example", 0.0): 0, ("example", 0.1): 0, ("example", 0.25): 0.5, ("example", 0.9): 1, ("example", None): None, ("new", 0.5): None}
