"""Every job that can be stated in SQL is compared with its DuckDB statement.

The statements live beside the jobs in the library. They run over the same
Parquet tables registered as views; results are compared as multisets, with
doubles rounded to 6 places.
"""

from __future__ import annotations

import math
import os

import pytest

from tocsin.plans import comments as C
from tocsin.plans import evaluation as E
from tocsin.plans import moderation as MO
from tocsin.plans import streams as ST
from tocsin.plans import training as T

from conftest import duck_for

PAIRS = {
    "word_bias_audit": (E.word_bias_audit, E.WORD_BIAS_AUDIT_SQL),
    "paired_model_test": (E.paired_model_test, E.PAIRED_MODEL_TEST_SQL),
    "reposts_of_removed_text": (MO.reposts_of_removed_text, MO.REPOSTS_OF_REMOVED_TEXT_SQL),
    "filters_versus_moderators": (MO.filters_versus_moderators, MO.FILTERS_VERSUS_MODERATORS_SQL),
    "comment_edit_history": (MO.comment_edit_history, MO.COMMENT_EDIT_HISTORY_SQL),
    "clean_text": (C.clean_text, C.CLEAN_TEXT_SQL),
    "binary_label": (C.binary_label, C.BINARY_LABEL_SQL),
    "word_tokens": (C.word_tokens, C.WORD_TOKENS_SQL),
    "load_lexicon": (C.load_lexicon, C.LOAD_LEXICON_SQL),
    "keyword_classify": (C.keyword_classify, C.KEYWORD_CLASSIFY_SQL),
    "ingest_labelled_comments": (C.ingest_labelled_comments, C.INGEST_LABELLED_COMMENTS_SQL),
    "ingest_unlabelled_comments": (C.ingest_unlabelled_comments, C.INGEST_UNLABELLED_COMMENTS_SQL),
    "load_text_label_corpus": (C.load_text_label_corpus, C.LOAD_TEXT_LABEL_CORPUS_SQL),
    "label_column_profile": (C.label_column_profile, C.LABEL_COLUMN_PROFILE_SQL),
    "flag_rate_by_thread": (C.flag_rate_by_thread, C.FLAG_RATE_BY_THREAD_SQL),
    "daily_flag_rate": (C.daily_flag_rate, C.DAILY_FLAG_RATE_SQL),
    "keyword_term_hits": (C.keyword_term_hits, C.KEYWORD_TERM_HITS_SQL),
    "keyword_lexicon_comparison": (C.keyword_lexicon_comparison, C.KEYWORD_LEXICON_COMPARISON_SQL),
    "duplicate_text_groups": (C.duplicate_text_groups, C.DUPLICATE_TEXT_GROUPS_SQL),
    "thread_toxicity_trend": (C.thread_toxicity_trend, C.THREAD_TOXICITY_TREND_SQL),
    "incoming_flag_drift": (C.incoming_flag_drift, C.INCOMING_FLAG_DRIFT_SQL),
    "keyword_list_coverage_gaps": (C.keyword_list_coverage_gaps, C.KEYWORD_LIST_COVERAGE_GAPS_SQL),
    "attach_labels": (E.attach_labels, E.ATTACH_LABELS_SQL),
    "outcome_tags": (E.outcome_tags, E.OUTCOME_TAGS_SQL),
    "confusion_matrix": (E.confusion_matrix, E.CONFUSION_MATRIX_SQL),
    "classification_metrics": (E.classification_metrics, E.CLASSIFICATION_METRICS_SQL),
    "roc_auc": (E.roc_auc, E.ROC_AUC_SQL),
    "roc_curve": (E.roc_curve, E.ROC_CURVE_SQL),
    "pr_curve": (E.pr_curve, E.PR_CURVE_SQL),
    "threshold_sweep": (E.threshold_sweep, E.THRESHOLD_SWEEP_SQL),
    "best_threshold_by_f1": (E.best_threshold_by_f1, E.BEST_THRESHOLD_BY_F1_SQL),
    "error_examples": (E.error_examples, E.ERROR_EXAMPLES_SQL),
    "error_length_histogram": (E.error_length_histogram, E.ERROR_LENGTH_HISTOGRAM_SQL),
    "evaluate_stored_predictions": (E.evaluate_stored_predictions, E.EVALUATE_STORED_PREDICTIONS_SQL),
    "metrics_by_month": (E.metrics_by_month, E.METRICS_BY_MONTH_SQL),
    "model_disagreement": (E.model_disagreement, E.MODEL_DISAGREEMENT_SQL),
    "write_comparison_report": (E.write_comparison_report, E.WRITE_COMPARISON_REPORT_SQL),
    "threshold_for_precision": (E.threshold_for_precision, E.THRESHOLD_FOR_PRECISION_SQL),
    "sample_exact": (T.sample_exact, T.SAMPLE_EXACT_SQL),
    "stratified_split": (T.stratified_split, T.STRATIFIED_SPLIT_SQL),
    "class_distribution": (T.class_distribution, T.CLASS_DISTRIBUTION_SQL),
    "train_prefixes": (T.train_prefixes, T.TRAIN_PREFIXES_SQL),
    "class_weights": (T.class_weights, T.CLASS_WEIGHTS_SQL),
    "ngram_counts": (T.ngram_counts, T.NGRAM_COUNTS_SQL),
    "vocabulary": (T.vocabulary, T.VOCABULARY_SQL),
    "idf": (T.idf, T.IDF_SQL),
    "tfidf_vectors": (T.tfidf_vectors, T.TFIDF_VECTORS_SQL),
    "score_incoming_stream": (ST.score_incoming_stream, ST.SCORE_INCOMING_STREAM_SQL),
    "streaming_hourly_flag_counts": (ST.streaming_hourly_flag_counts, ST.STREAMING_HOURLY_FLAG_COUNTS_SQL),
    "streaming_thread_totals": (ST.streaming_thread_totals, ST.STREAMING_THREAD_TOTALS_SQL),
    "upsert_comment_scores": (ST.upsert_comment_scores, ST.UPSERT_COMMENT_SCORES_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


_DUCK = {}


def _duck(folder):
    if folder not in _DUCK:
        _DUCK[folder] = duck_for(folder)
    return _DUCK[folder]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, scale, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    job, sql = PAIRS[name]
    got = _rows(job(spark, folder).collect())
    want = _rows(_duck(folder).execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
