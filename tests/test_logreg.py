"""TF-IDF features and the balanced L2 logistic regression.

The features are recomputed in plain Python and the objective
``C * sum(w * logloss) + ||beta||^2 / 2`` is solved by Newton's method in
NumPy; the Spark fit must reach the same coefficients.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tocsin.operators.features import idf_table, ngram_counts, term_vectors, tfidf_weights, vocabulary
from tocsin.operators.logreg import SparseDesign, TextLogReg, fit_text_logreg, prepare_features

# Made-up vocabulary for generated test comments.
WORDS = ["good", "fine", "thanks", "nice", "day", "idea", "vote", "page", "edit", "source",
         "awful", "stupid", "hate", "rude", "dumb", "ugly", "trash", "über", "naïve", "ok"]


def make_docs(n=160, seed=3):
    rng = random.Random(seed)
    docs = []
    for i in range(n):
        label = 1 if rng.random() < 0.25 else 0
        pool = WORDS[10:] if label else WORDS[:10]
        k = rng.randint(0, 12)
        words = [rng.choice(pool if rng.random() < 0.6 else WORDS) for _ in range(k)]
        if rng.random() < 0.1:
            words.append("a")
        docs.append((i + 1, " ".join(words) + ("!" if rng.random() < 0.3 else ""), label))
    return docs


def py_terms(text):
    toks = re.findall(r"\w{2,}", text.lower())
    return toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]


def py_design(docs, max_features):
    counts = [Counter(py_terms(t)) for _, t, _ in docs]
    total, df = Counter(), Counter()
    for c in counts:
        total.update(c)
        df.update(set(c))
    vocab = sorted(total, key=lambda t: (-total[t], t))[:max_features]
    idx = {t: j for j, t in enumerate(vocab)}
    n = len(docs)
    idf = np.array([math.log((1 + n) / (1 + df[t])) + 1 for t in vocab])
    X = np.zeros((n, len(vocab)))
    for r, c in enumerate(counts):
        for t, k in c.items():
            if t in idx:
                X[r, idx[t]] = k * idf[idx[t]]
        norm = np.linalg.norm(X[r])
        if norm > 0:
            X[r] /= norm
    return vocab, idf, X


def newton(X, y, w, C):
    n, d = X.shape
    A = np.hstack([X, np.ones((n, 1))])
    beta = np.zeros(d + 1)
    pen = np.r_[np.ones(d), 0.0]
    for _ in range(100):
        z = A @ beta
        p = 1 / (1 + np.exp(-z))
        g = C * A.T @ (w * (p - y)) + pen * beta
        H = C * (A.T * (w * p * (1 - p))) @ A + np.diag(pen)
        step = np.linalg.solve(H, g)
        beta -= step
        if np.linalg.norm(step) < 1e-13:
            break
    return beta


@pytest.fixture(scope="module")
def docs_df(spark):
    return spark.createDataFrame(make_docs(), "comment_id long, text string, label int")


def test_vocabulary_idf_and_vectors(spark, docs_df):
    docs = make_docs()
    vocab, idf, X = py_design(docs, 40)
    counts = ngram_counts(docs_df)
    v = vocabulary(counts, 40)
    got_vocab = [r.term for r in v.orderBy("rank").collect()]
    assert got_vocab == vocab
    table = idf_table(v, len(docs))
    got_idf = {r.term: r.idf for r in table.collect()}
    assert [got_idf[t] for t in vocab] == pytest.approx(list(idf))
    weights = tfidf_weights(counts, table, 40).collect()
    idx = {t: j for j, t in enumerate(vocab)}
    dense = np.zeros_like(X)
    for r in weights:
        dense[r.comment_id - 1, idx[r.term]] = r.weight
    assert np.abs(dense - X).max() < 1e-12
    norms = np.linalg.norm(dense, axis=1)
    assert all(abs(x) < 1e-12 or abs(x - 1) < 1e-12 for x in norms)


@pytest.mark.parametrize("C", [0.1, 1.0, 10.0])
def test_fit_matches_newton(spark, docs_df, C):
    docs = make_docs()
    vocab, _, X = py_design(docs, 60)
    y = np.array([l for _, _, l in docs], dtype=float)
    n, n1 = len(y), y.sum()
    w = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    want = newton(X, y, w, C)
    model = fit_text_logreg(docs_df, max_features=60, C=C, tol=1e-8)
    assert model.params["converged"]
    coef = {r.term: r.coefficient for r in model.terms.collect()}
    got = np.array([coef[t] for t in vocab] + [model.intercept])
    assert np.abs(got - want).max() < 1e-6


def test_score_formula_and_round_trip(spark, docs_df, tmp_path):
    model = fit_text_logreg(docs_df, max_features=60, C=1.0)
    # Made-up texts to score: known terms, unknown terms only, empty.
    new = spark.createDataFrame(
        [(1, "stupid ugly trash"), (2, "zzz qqq"), (3, ""), (4, "good day thanks")], "comment_id long, text string"
    )
    s = {r.comment_id: (r.score, r.prediction) for r in model.score(new).collect()}
    base = 1 / (1 + math.exp(-model.intercept))
    assert s[2][0] == pytest.approx(base) and s[3][0] == pytest.approx(base)
    assert s[1][0] > 0.5 and s[1][1] == 1
    assert s[4][0] < 0.5 and s[4][1] == 0
    path = str(tmp_path / "model")
    model.save(path)
    again = TextLogReg.load(spark, path)
    s2 = {r.comment_id: (r.score, r.prediction) for r in again.score(new).collect()}
    assert s2 == s


def test_prepared_features_reused_across_c(spark, docs_df):
    prepared = prepare_features(docs_df, 60, True)
    try:
        a = prepared.fit(C=0.5)
        b = prepared.fit(C=0.5, init=np.concatenate([a.last_fit.coef, [a.last_fit.intercept]]))
    finally:
        prepared.release()
    assert np.abs(a.last_fit.coef - b.last_fit.coef).max() < 1e-5


def test_fits_in_lockstep_equal_separate_fits(spark, docs_df):
    from tocsin.operators.logreg import Problem, prepare_many

    half = docs_df.filter("comment_id <= 90")
    prepared = prepare_many([(docs_df, 60), (half, 30)], True)
    try:
        together = prepared.fit_many([Problem(0, 0.5), Problem(1, 2.0), Problem(0, 4.0)], tol=1e-8)
    finally:
        prepared.release()
    for model, (docs, k, C) in zip(together, [(docs_df, 60, 0.5), (half, 30, 2.0), (docs_df, 60, 4.0)]):
        alone = fit_text_logreg(docs, max_features=k, C=C, tol=1e-8)
        a = {r.term: r.coefficient for r in model.terms.collect()}
        b = {r.term: r.coefficient for r in alone.terms.collect()}
        assert set(a) == set(b)
        assert max(abs(a[t] - b[t]) for t in a) < 1e-6
        assert abs(model.intercept - alone.intercept) < 1e-6


@pytest.mark.parametrize("k", [0, 1, 3, 4, 6, 7, 10, 50])
def test_vocabulary_cut_inside_ties(spark, k):
    # Made-up term counts: totals 5, 3, 3, 3, 2, 2, 1 with ties at several cuts.
    rows = [(1, "e", 5), (1, "c", 2), (2, "c", 1), (1, "b", 3), (3, "a", 3), (2, "d", 3),
            (1, "g", 2), (2, "f", 2), (3, "h", 1)]
    counts = spark.createDataFrame(rows, "comment_id long, term string, count long")
    totals = {}
    for _, t, c in rows:
        totals[t] = totals.get(t, 0) + c
    want = sorted(totals, key=lambda t: (-totals[t], t))[:k]
    got = [r.term for r in vocabulary(counts, k).orderBy("rank").collect()]
    assert got == want


def test_pipeline_stages(spark, docs_df, tmp_path):
    from pyspark.ml import Pipeline

    from tocsin.operators.stages import KeywordFlagger, TfidfLogisticRegression, TfidfLogisticRegressionModel
    from tocsin.sources.lexicon import fallback_lexicon

    est = TfidfLogisticRegression(maxFeatures=60, regC=1.0, predictionCol="lr_prediction")
    flagger = KeywordFlagger(lexicon=fallback_lexicon(spark, "core"), predictionCol="kw_prediction")
    model = Pipeline(stages=[flagger, est]).fit(docs_df)
    out = model.transform(docs_df)
    assert out.count() == docs_df.count()
    assert {"kw_prediction", "lr_prediction", "score"} <= set(out.columns)
    direct = fit_text_logreg(docs_df, max_features=60, C=1.0).score(docs_df)
    a = {r.comment_id: round(r.score, 9) for r in out.collect()}
    b = {r.comment_id: round(r.score, 9) for r in direct.collect()}
    assert a == b
    lr_model = model.stages[1]
    lr_model.save(str(tmp_path / "m"))
    again = TfidfLogisticRegressionModel.load(str(tmp_path / "m"))
    c = {r.comment_id: round(r.score, 9) for r in again.transform(docs_df).collect()}
    assert c == b


def test_driver_gets_one_gradient_however_many_partitions(spark, monkeypatch):
    dim, n = 9000, 64
    data = [(0, i % 2, 1.0, [i, 100 * i], [0.6, 0.8]) for i in range(1, n + 1)]
    rows = spark.createDataFrame(data, "part int, label int, w double, idx array<int>, val array<double>").repartition(8)
    points = {0: (0, np.linspace(-1, 1, dim + 1))}
    sent, collect = [], type(rows).collect

    def watched(frame):
        found = collect(frame)
        sent.append(sum(len(r["grad"]) + len(r["hdiag"]) for r in found if "grad" in r))
        return found

    results = []
    for entries in (10_000, 1):
        design = SparseDesign(rows, {0: dim}, entries_per_partition=entries)
        with monkeypatch.context() as patch:
            patch.setattr(type(rows), "collect", watched)
            results.append(design.evaluate_many(points)[0])
        design.release()
    assert sent == [16 * (dim + 1)] * 2
    for one, many in zip(*results):
        assert many == pytest.approx(one)


def test_terms_are_counted_without_a_shuffle(spark, docs_df):
    """Also for texts without terms and for the vectors made of them."""
    docs = spark.createDataFrame([(1, "good good idea"), (2, None), (3, "a"), (4, "bad, a idea")], "comment_id long, text string")
    counts = ngram_counts(docs)
    assert "Exchange" not in counts._jdf.queryExecution().toString()
    want = [(1, "good", 2), (1, "good good", 1), (1, "good idea", 1), (1, "idea", 1), (4, "bad", 1), (4, "bad idea", 1), (4, "idea", 1)]
    assert sorted(map(tuple, counts.collect())) == want
    terms = spark.createDataFrame([("idea", 0, 3.0), ("good", 1, 2.0)], "term string, idx int, idf double")
    found = {r.comment_id: (r.idx, r.val) for r in term_vectors(docs, terms).collect()}
    assert found == {1: ([0, 1], pytest.approx([0.6, 0.8])), 2: ([], []), 3: ([], []), 4: ([0], [1.0])}


def test_rows_stored_in_one_part_are_dealt_out(spark):
    data = [(0, i % 2, 1.0, [i], [1.0]) for i in range(64)]
    rows = spark.createDataFrame(data, "part int, label int, w double, idx array<int>, val array<double>").coalesce(1)
    design = SparseDesign(rows, {0: 64}, entries_per_partition=1)
    try:
        assert design.n_parts == min(spark.sparkContext.defaultParallelism, 128)
    finally:
        design.release()


def test_driver_gets_one_gradient_from_few_partitions(spark, monkeypatch):
    data = [(0, i % 2, 1.0, [i], [1.0]) for i in range(64)]
    rows = spark.createDataFrame(data, "part int, label int, w double, idx array<int>, val array<double>")
    sent, collect = [], type(rows).collect

    def watched(frame):
        found = collect(frame)
        sent.append(len(found))
        return found

    design = SparseDesign(rows, {0: 64}, entries_per_partition=64)
    with monkeypatch.context() as patch:
        patch.setattr(type(rows), "collect", watched)
        design.evaluate_many({0: (0, np.zeros(65))})
    design.release()
    assert design.n_parts == min(spark.sparkContext.defaultParallelism, 2) and sent == [1]
