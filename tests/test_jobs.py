"""Jobs without a SQL statement, checked against exact or brute-force answers."""

from __future__ import annotations

import json
import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tocsin.functions.text import clean_text
from tocsin.operators import metrics as M
from tocsin.operators.keyword import keyword_predict
from tocsin.plans import comments as C
from tocsin.plans import evaluation as E
from tocsin.plans import experiments as X
from tocsin.plans import neural_jobs as N
from tocsin.plans import training as T
from tocsin.sources.lexicon import load_lexicon
from tocsin.sources.tables import read_comments, read_incoming, read_lexicon_lines


def test_approx_distinct_texts(spark, sf001):
    r = C.approx_distinct_texts(spark, sf001).first()
    raw = read_comments(spark, sf001)
    assert r.n_comments == raw.select("comment_id").distinct().count()
    exact = raw.select(clean_text("comment_text").alias("t")).distinct().count()
    assert abs(r.n_distinct_approx - exact) <= 0.05 * exact


def test_approx_score_quantiles(spark, sf001):
    rows = E.labelled_predictions(spark, sf001).filter(F.col("score").isNotNull()).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.model_name, r.label), []).append(r.score)
    got = E.approx_score_quantiles(spark, sf001).collect()
    assert {(r.model_name, r.label) for r in got} == set(groups)
    for r in got:
        vals = groups[(r.model_name, r.label)]
        below = sum(1 for v in vals if v < r.value) / len(vals)
        upto = sum(1 for v in vals if v <= r.value) / len(vals)
        assert below - 1e-3 <= r.q <= upto + 1e-3 + 1 / len(vals)


def test_approx_frequent_terms_are_exact(spark, sf001):
    got = [(r.rank, r.term, r.total_approx) for r in T.approx_frequent_terms(spark, sf001, k=200).collect()]
    counts = Counter()
    for r in T.comments_corpus(spark, sf001).select("text").collect():
        toks = re.findall(r"\w{2,}", r.text.lower())
        counts.update(toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])])
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:200]
    assert sorted(got) == [(i + 1, t, c) for i, (t, c) in enumerate(want)]


@pytest.fixture(scope="module")
def saved_model(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model") / "text_model")
    table = T.train_and_save_text_model(spark, sf001, out_dir=path)
    return path, {r.term: (r.idf, r.coefficient) for r in table.collect()}


def test_top_weighted_terms(spark, sf001, saved_model):
    path, terms = saved_model
    got = T.top_weighted_terms(spark, sf001, k=20, model_dir=path).collect()
    coef = {t: c for t, (_, c) in terms.items() if t is not None}
    up = sorted(coef, key=lambda t: (-coef[t], t))[:20]
    down = sorted(coef, key=lambda t: (coef[t], t))[:20]
    assert [r.term for r in sorted((r for r in got if r.direction == "toxic"), key=lambda r: r.rank)] == up
    assert [r.term for r in sorted((r for r in got if r.direction == "non_toxic"), key=lambda r: r.rank)] == down


def test_saved_model_scores_match_python(spark, sf001, saved_model):
    path, terms = saved_model
    intercept = terms[None][1]
    got = {r.comment_id: r.score for r in T.score_incoming_with_saved_model(spark, sf001, model_dir=path).collect()}
    latest = (
        read_incoming(spark, sf001)
        .groupBy("comment_id")
        .agg(F.max_by("comment_text", "arrived_at").alias("t"))
        .select("comment_id", clean_text("t").alias("text"))
        .collect()
    )
    assert set(got) == {r.comment_id for r in latest}
    for r in latest:
        toks = re.findall(r"\w{2,}", r.text.lower())
        c = Counter(toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])])
        w = {t: k * terms[t][0] for t, k in c.items() if t in terms}
        norm = math.sqrt(sum(v * v for v in w.values()))
        margin = (sum(v * terms[t][1] for t, v in w.items()) / norm if norm else 0.0) + intercept
        assert got[r.comment_id] == pytest.approx(1 / (1 + math.exp(-margin)), abs=1e-9)


def test_compare_models_keyword_row(spark, sf001):
    got = {r.model: r for r in X.compare_models(spark, sf001).collect()}
    assert set(got) == {"keyword", "tfidf_lr"}
    for r in got.values():
        assert r.tn + r.fp + r.fn + r.tp == r.n_eval
        assert r.train_time_s >= 0 and r.inference_time_s >= 0
    assert got["keyword"].roc_auc is None
    split = X.suite_split(spark, sf001)
    valid = split.filter(F.col("split") == "validation")
    lexicon = load_lexicon(read_lexicon_lines(spark, sf001))
    flagged = keyword_predict(valid, lexicon, "core", "text", "sample_id").withColumn("g", F.lit(1))
    want = M.rates(M.confusion_counts(flagged, ["g"])).first()
    k = got["keyword"]
    assert (k.tn, k.fp, k.fn, k.tp) == (want.tn, want.fp, want.fn, want.tp)
    with pytest.raises(ValueError):
        X.compare_models(spark, sf001, ["keyword", "no_such_model"])


def test_c_sweep_marks_best(spark, sf001):
    rows = X.c_sweep(spark, sf001).collect()
    assert sorted(r.c for r in rows) == sorted(X.C_VALUES)
    best = [r for r in rows if r.best]
    assert len(best) == 1
    top = max(r.f1 for r in rows)
    assert best[0].f1 == top and best[0].c == min(r.c for r in rows if r.f1 == top)


def test_learning_curve_shape(spark, sf001):
    rows = X.learning_curve(spark, sf001).collect()
    kw = {r.f1 for r in rows if r.model == "keyword"}
    assert len(kw) == 1
    sizes_kw = sorted(r.size for r in rows if r.model == "keyword")
    sizes_lr = sorted(r.size for r in rows if r.model == "tfidf_lr")
    assert sizes_kw == sizes_lr and sizes_lr
    n_train = X.suite_split(spark, sf001).filter(F.col("split") == "train").count()
    assert sizes_lr[-1] == n_train


def test_experiment_report_written_rounded(spark, sf001, tmp_path):
    out = str(tmp_path / "report")
    X.write_experiment_report(spark, sf001, out_dir=out)
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    record = json.loads(open(os.path.join(out, files[0])).read())
    assert {r["name"] for r in record["results"]} == {"keyword", "tfidf_lr", "word_odds"}
    for r in record["results"]:
        for v in r["metrics"].values():
            assert v is None or round(v, 4) == v
    assert len(record["hyperparam"]["C_vals"]) == 8 and len(record["hyperparam"]["feat_vals"]) == 5
    assert set(record["curves"]) == set(record["threshold_sweep"]) == {"tfidf_lr", "word_odds"}
    for sw in record["threshold_sweep"].values():
        assert len(sw["threshold"]) == len(sw["f1"]) == 100
    for ex in record["fp_fn"].values():
        assert len(ex["false_positives"]) <= 5 and len(ex["false_negatives"]) <= 5
        assert all(len(t) <= 120 for t in ex["false_positives"] + ex["false_negatives"])


def test_embedding_head_fit(spark, sf001):
    rows = sorted(N.embedding_head_fit(spark, sf001).collect(), key=lambda r: r.step)
    assert [r.step for r in rows] == list(range(1, len(rows) + 1))
    losses = [r.loss for r in rows]
    assert all(b <= a * 1.01 for a, b in zip(losses, losses[1:]))
    assert losses[-1] < math.log(2)
    assert len({r.val_auc for r in rows}) == 1


def test_embedding_head_quality_and_scores(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    assert N.embedding_head_fit(spark, folder).first().val_auc >= 0.78
    scores = [r.score for r in N.embedding_head_score(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).collect()]
    assert scores and all(s is None or 0 <= s <= 1 for s in scores)


def test_word_odds_model_finds_marked_words(spark):
    # Made-up comments: every toxic one holds one of two words.
    rows = [(i, f"some plain talk {i} " + ("grukk" if i % 10 == 0 else "zarf" if i % 15 == 0 else "")) for i in range(600)]
    docs = spark.createDataFrame([(i, t, int("grukk" in t or "zarf" in t)) for i, t in rows], "comment_id long, text string, label int")
    model = X.WordOddsClassifier(buckets=1 << 12).fit(docs)
    odd = spark.createDataFrame([(1, "GRUKK!"), (2, "plain talk"), (3, None)], "comment_id long, text string")
    assert {r.comment_id: r.prediction for r in model.score(odd).collect()} == {1: 1, 2: 0, 3: 0}


def test_baseline_comparison_takes_names_and_models(spark, sf001):
    own = X.make_models(spark, sf001, ["word_odds"])[0]
    own.name = "own"
    rows = {r.model: r for r in X.baseline_comparison(spark, sf001, names=["keyword", "own"], supplied={"own": own}).collect()}
    assert set(rows) == {"keyword", "own"} and rows["own"].roc_auc is not None
    assert rows["own"].n_eval == rows["keyword"].n_eval > 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_keyword_quality_by_length_partitions_corpus(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    bands = sorted(C.keyword_quality_by_length(spark, folder).collect(), key=lambda r: r.band)
    whole = C.keyword_lexicon_comparison(spark, folder).filter(F.col("list_name") == "core").first()
    assert sum(r.n for r in bands) == whole.tn + whole.fp + whole.fn + whole.tp
    for name in ("tn", "fp", "fn", "tp"):
        assert sum(r[name] for r in bands) == whole[name]
    for a, b in zip(bands, bands[1:]):
        assert a.max_length < b.min_length
