"""Evaluation aggregates checked against brute-force Python on made-up scores.

Scores are rounded to two decimals so ties are common; one model has a null
score, one has a single class, so every null and empty path is exercised.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tocsin.operators import metrics as M
from tocsin.operators.errors import error_examples, length_histogram, outcome_tags


def _make_rows(seed=7):
    rng = random.Random(seed)
    rows = []
    for model, n in (("a", 300), ("b", 200), ("c", 50)):
        for i in range(n):
            label = 1 if rng.random() < 0.3 else 0
            score = round(min(1.0, max(0.0, rng.gauss(0.35 + 0.3 * label, 0.2))), 2)
            rows.append((model, i, label, int(score > 0.5), score))
    # A model whose positives and negatives are all one class.
    rows += [("one_class", i, 0, 0, round(i / 10, 2)) for i in range(10)]
    # A model with a missing score.
    rows += [("with_null", 0, 1, 1, None), ("with_null", 1, 0, 0, 0.3), ("with_null", 2, 1, 0, 0.6)]
    return rows


ROWS = _make_rows()


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(ROWS, "model_name string, comment_id long, label int, prediction int, score double")


def _by_model():
    out = {}
    for m, i, y, p, s in ROWS:
        out.setdefault(m, []).append((i, y, p, s))
    return out


def brute_auc(rows):
    if any(s is None for _, _, _, s in rows):
        return None
    pos = [s for _, y, _, s in rows if y == 1]
    neg = [s for _, y, _, s in rows if y == 0]
    if not pos or not neg:
        return None
    u = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return u / (len(pos) * len(neg))


def brute_roc(rows):
    ys = np.array([y for _, y, _, _ in rows])
    ss = np.array([s for _, _, _, s in rows])
    thr = np.unique(ss)[::-1]
    tps = np.array([ys[ss >= t].sum() for t in thr])
    fps = np.array([(1 - ys[ss >= t]).sum() for t in thr])
    keep = np.r_[True, np.logical_or(np.diff(fps, 2), np.diff(tps, 2)), True]
    pts = [(0, None, 0.0, 0.0)]
    for k, j in enumerate(np.where(keep)[0]):
        pts.append((k + 1, float(thr[j]), fps[j] / fps[-1], tps[j] / tps[-1]))
    return pts


def brute_pr(rows):
    ys = np.array([y for _, y, _, _ in rows])
    ss = np.array([s for _, _, _, s in rows])
    thr = np.unique(ss)
    pts = []
    for k, t in enumerate(thr):
        tp = ys[ss >= t].sum()
        pred = (ss >= t).sum()
        pts.append((k, float(t), tp / pred, tp / ys.sum()))
    pts.append((len(thr), None, 1.0, 0.0))
    return pts


def _r(v):
    return None if v is None else round(float(v), 9)


def test_confusion_and_rates(spark, scored):
    got = {r.model_name: r for r in M.rates(M.confusion_counts(scored)).collect()}
    for m, rows in _by_model().items():
        tn = sum(1 for _, y, p, _ in rows if y == 0 and p == 0)
        fp = sum(1 for _, y, p, _ in rows if y == 0 and p == 1)
        fn = sum(1 for _, y, p, _ in rows if y == 1 and p == 0)
        tp = sum(1 for _, y, p, _ in rows if y == 1 and p == 1)
        r = got[m]
        assert (r.tn, r.fp, r.fn, r.tp) == (tn, fp, fn, tp)
        assert r.precision == pytest.approx(tp / (tp + fp) if tp + fp else 0.0)
        assert r.recall == pytest.approx(tp / (tp + fn) if tp + fn else 0.0)
        assert r.f1 == pytest.approx(2 * tp / (2 * tp + fp + fn) if 2 * tp + fp + fn else 0.0)
        assert r.fpr == pytest.approx(fp / (fp + tn) if fp + tn else 0.0)
        assert r.fnr == pytest.approx(fn / (fn + tp) if fn + tp else 0.0)


def test_rates_zero_denominators(spark):
    df = spark.createDataFrame([("m", 0, 0, 0, 0)], "model_name string, tn long, fp long, fn long, tp long")
    r = M.rates(df).first()
    assert (r.precision, r.recall, r.f1, r.fpr, r.fnr) == (0.0, 0.0, 0.0, 0.0, 0.0)


def test_confusion_keeps_all_four_cells(spark):
    df = spark.createDataFrame([("m", 1, 1, 1, 0.9)], "model_name string, comment_id long, label int, prediction int, score double")
    r = M.confusion_counts(df).first()
    assert (r.tn, r.fp, r.fn, r.tp) == (0, 0, 0, 1)


def test_roc_auc_exact(spark, scored):
    got = {r.model_name: r.roc_auc for r in M.roc_auc(scored).collect()}
    for m, rows in _by_model().items():
        want = brute_auc(rows)
        assert (got[m] is None) == (want is None), m
        if want is not None:
            assert got[m] == pytest.approx(want, abs=1e-12)


def test_approx_auc_within_bound(spark, scored):
    got = {r.model_name: r.roc_auc_approx for r in M.approx_roc_auc(scored, n_bins=1 << 12).collect()}
    for m, rows in _by_model().items():
        want = brute_auc(rows)
        if want is None:
            assert got[m] is None
        else:
            assert got[m] == pytest.approx(want, abs=1e-6)


def test_roc_curve(spark, scored):
    got = {}
    for r in M.roc_curve(scored).collect():
        got.setdefault(r.model_name, []).append((r.point, _r(r.threshold), _r(r.fpr), _r(r.tpr)))
    assert set(got) == {"a", "b", "c"}
    for m in got:
        want = [(k, _r(t), _r(f), _r(tt)) for k, t, f, tt in brute_roc(_by_model()[m])]
        assert sorted(got[m]) == want


def test_area_under_curve_equals_auc(spark, scored):
    auc = {r.model_name: r.roc_auc for r in M.roc_auc(scored).collect()}
    for m in ("a", "b", "c"):
        pts = sorted((r.point, r.fpr, r.tpr) for r in M.roc_curve(scored).filter(F.col("model_name") == m).collect())
        x = [p[1] for p in pts]
        y = [p[2] for p in pts]
        assert np.trapezoid(y, x) == pytest.approx(auc[m], abs=1e-12)


def test_pr_curve(spark, scored):
    got = {}
    for r in M.pr_curve(scored).collect():
        got.setdefault(r.model_name, []).append((r.point, _r(r.threshold), _r(r.precision), _r(r.recall)))
    # A single-class model with positives absent has no curve; null scores none.
    assert set(got) == {"a", "b", "c"}
    for m in got:
        want = [(k, _r(t), _r(p), _r(rc)) for k, t, p, rc in brute_pr(_by_model()[m])]
        assert sorted(got[m], key=lambda x: x[0]) == want


def test_threshold_sweep_and_best(spark, scored):
    grid = M.sweep_thresholds()
    assert len(grid) == 100 and grid[-1] == 0.99 and 0.5 not in grid
    sweep = M.threshold_sweep(scored)
    got = {(r.model_name, r.i): r for r in sweep.collect()}
    models = {m for m, _ in got}
    assert models == {"a", "b", "c", "one_class"}
    for m in models:
        rows = _by_model()[m]
        best = None
        for i, t in enumerate(grid):
            tp = sum(1 for _, y, _, s in rows if s >= t and y == 1)
            fp = sum(1 for _, y, _, s in rows if s >= t and y == 0)
            fn = sum(1 for _, y, _, s in rows if s < t and y == 1)
            tn = sum(1 for _, y, _, s in rows if s < t and y == 0)
            r = got[(m, i)]
            f1 = 2 * tp / (2 * tp + fp + fn) if 2 * tp + fp + fn else 0.0
            assert r.threshold == t
            assert r.precision == pytest.approx(tp / (tp + fp) if tp + fp else 0.0)
            assert r.recall == pytest.approx(tp / (tp + fn) if tp + fn else 0.0)
            assert r.f1 == pytest.approx(f1)
            assert r.fpr == pytest.approx(fp / (fp + tn) if fp + tn else 0.0)
            if best is None or f1 > best[1] + 1e-15:
                best = (i, f1)
        b = M.best_by_f1(sweep).filter(F.col("model_name") == m).first()
        assert b.i == best[0]


def test_error_examples_and_histogram(spark, scored):
    tagged = outcome_tags(scored.withColumn("text", F.repeat(F.lit("x"), F.col("comment_id").cast("int"))))
    ex = error_examples(tagged).collect()
    for m, rows in _by_model().items():
        for outcome, cond in (("False Positive", lambda y, p: p == 1 and y == 0), ("False Negative", lambda y, p: p == 0 and y == 1)):
            n = sum(1 for _, y, p, _ in rows if cond(y, p))
            picked = [r for r in ex if r.model_name == m and r.outcome == outcome]
            assert len(picked) == min(5, n)
            assert sorted(r.rank for r in picked) == list(range(1, len(picked) + 1))
    hist = length_histogram(tagged).collect()
    for m, rows in _by_model().items():
        lengths = {o: [] for o in ("Correct", "False Positive", "False Negative")}
        for i, y, p, _ in rows:
            o = "Correct" if p == y else "False Positive" if p == 1 else "False Negative"
            lengths[o].append(i)
        allv = [v for vs in lengths.values() for v in vs]
        lo, hi = min(allv), max(allv)
        rng = (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)
        for o, vs in lengths.items():
            got = sorted((r["bin"], r["count"], r["density"]) for r in hist if r.model_name == m and r.outcome == o)
            if not vs:
                assert got == []
                continue
            dens, _ = np.histogram(vs, bins=20, range=rng, density=True)
            cnt, _ = np.histogram(vs, bins=20, range=rng)
            assert [g[1] for g in got] == list(cnt)
            assert [g[2] for g in got] == pytest.approx(list(dens))


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 20)), min_size=2, max_size=60))
def test_auc_properties(spark, pairs):
    rows = [("m", i, y, int(s >= 10), s / 20) for i, (y, s) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "model_name string, comment_id long, label int, prediction int, score double")
    auc = M.roc_auc(df).first().roc_auc
    want = brute_auc([(i, y, p, s) for _, i, y, p, s in rows])
    assert (auc is None) == (want is None)
    cm = M.confusion_counts(df).first()
    assert cm.tn + cm.fp + cm.fn + cm.tp == len(rows)
    if want is not None:
        assert auc == pytest.approx(want, abs=1e-12)
        pts = sorted((r.point, r.fpr, r.tpr) for r in M.roc_curve(df).collect())
        assert np.trapezoid([p[2] for p in pts], [p[1] for p in pts]) == pytest.approx(want, abs=1e-12)
