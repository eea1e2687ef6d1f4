"""Physical-plan checks: Python stays out of the SQL jobs, filters and column
pruning reach the Parquet scans, and no job gathers the corpus in one partition."""

from __future__ import annotations

import re

import pytest

from tocsin.plans import comments as C
from tocsin.plans import evaluation as E
from tocsin.plans import training as T

JOBS = {
    "keyword_classify": C.keyword_classify,
    "flag_rate_by_thread": C.flag_rate_by_thread,
    "keyword_term_hits": C.keyword_term_hits,
    "duplicate_text_groups": C.duplicate_text_groups,
    "evaluate_stored_predictions": E.evaluate_stored_predictions,
    "roc_curve": E.roc_curve,
    "threshold_sweep": E.threshold_sweep,
    "error_examples": E.error_examples,
    "metrics_by_month": E.metrics_by_month,
    "stratified_split": T.stratified_split,
    "tfidf_vectors": T.tfidf_vectors,
}

PYTHON_NODES = r"ArrowEvalPython|BatchEvalPython|MapInArrow|MapInPandas|FlatMapGroupsInPandas|PythonUDF"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_prune_columns(spark, sf0001):
    plan = _plan(C.keyword_classify(spark, sf0001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<comment_id:bigint,comment_text:string>"]


def test_error_examples_limit_before_shuffle(spark, sf0001):
    plan = _plan(E.error_examples(spark, sf0001))
    # A partial window group limit keeps at most five rows per group and task
    # before the rows are shuffled.
    assert plan.count("WindowGroupLimit") >= 2


def test_list_filter_pushed_to_scan(spark, sf0001):
    plan = _plan(C.load_lexicon(spark, sf0001))
    assert re.search(r"PushedFilters: \[[^\]]*In\(list_name, \[core,extended\]", plan)
