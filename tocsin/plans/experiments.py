"""Model comparisons, parameter sweeps, learning curves and the experiment report.

The experiment suite works on the ready text/label corpus: a seeded sample of
10,000 rows, split 90/10 by class. The command-line comparison works on the
labelled comment export instead. Models are fitted on training rows only and
scored on the validation rows.
"""

from __future__ import annotations

import json
import time
from collections.abc import Sequence


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.operators import metrics as M
from tocsin.operators import sampling as S
from tocsin.operators.classifiers import KeywordClassifier, TfidfLogRegClassifier, WordOddsClassifier, evaluate_models
from tocsin.operators.errors import error_examples, outcome_tags
from tocsin.operators.features import ngram_counts, vocabulary
from tocsin.operators.logreg import Problem, prepare_features, prepare_many, score_many
from tocsin.plans.evaluation import write_metric_records
from tocsin.plans.training import comments_corpus
from tocsin.session import fresh_folder
from tocsin.sources.lexicon import load_lexicon
from tocsin.sources.tables import read_hub_samples, read_lexicon_lines

SEED = 42
SHARE = 0.1
SAMPLE_SIZE = 10_000
C_VALUES = (0.001, 0.01, 0.1, 0.5, 1.0, 5.0, 10.0, 50.0)
VOCAB_SIZES = (1000, 5000, 10000, 20000, 50000)
LEARNING_SIZES = (200, 500, 1000, 2000, 4000, 6000)
BUILT_IN_MODELS = ("keyword", "tfidf_lr")
# The experiment suite adds a third model to the two baselines.
SUITE_MODELS = ("keyword", "tfidf_lr", "word_odds")

ID = "sample_id"


def suite_split(spark: SparkSession, data_dir: str, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """The experiment corpus: ``sample_size`` rows at most, split, text as stored."""
    hub = read_hub_samples(spark, data_dir).select(ID, "text", "label")
    sample = S.sample_exact(hub, sample_size, SEED, ID)
    return S.stratified_split(sample, SHARE, SEED, ID).persist()


def make_models(spark: SparkSession, data_dir: str, names: Sequence[str], supplied: dict | None = None) -> list:
    """Built-in models by name, plus supplied ones; an unknown name fails."""
    supplied = dict(supplied or {})
    out = []
    for name in names:
        if name in supplied:
            out.append(supplied[name])
        elif name == "keyword":
            out.append(KeywordClassifier(load_lexicon(read_lexicon_lines(spark, data_dir)), "core"))
        elif name == "tfidf_lr":
            out.append(TfidfLogRegClassifier(50_000, 1.0, True))
        elif name == "word_odds":
            out.append(WordOddsClassifier())
        else:
            raise ValueError(f"unknown model {name!r}; known: {sorted(set(SUITE_MODELS) | set(supplied))}")
    return out


_REPORT_COLUMNS = ["n_eval", "tn", "fp", "fn", "tp", "precision", "recall", "f1", "fpr", "fnr", "roc_auc",
                   "train_time_s", "inference_time_s"]


def compare_models(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = BUILT_IN_MODELS,
    supplied: dict | None = None,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Fit the named models on the suite's training rows; validation metrics and times."""
    models = make_models(spark, data_dir, names, supplied)
    split = suite_split(spark, data_dir, sample_size)
    try:
        report, _ = evaluate_models(
            models, split.filter(F.col("split") == "train"), split.filter(F.col("split") == "validation"), ID
        )
    finally:
        split.unpersist()
    return report.select("model", *_REPORT_COLUMNS)


def baseline_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    names: Sequence[str] = BUILT_IN_MODELS,
    supplied: dict | None = None,
) -> DataFrame:
    """Compare models on the labelled comments: split, fit the named built-in or
    supplied ones, write one JSON record per model, return the metrics table."""
    corpus_path = fresh_folder(spark, "labelled_corpus")
    comments_corpus(spark, data_dir).write.mode("overwrite").parquet(corpus_path)
    corpus = spark.read.parquet(corpus_path)
    split = S.stratified_split(corpus, SHARE, SEED, "comment_id").persist()
    train = split.filter(F.col("split") == "train")
    valid = split.filter(F.col("split") == "validation")
    n_train, n_eval = train.count(), valid.count()
    models = make_models(spark, data_dir, names, supplied)
    try:
        report, _ = evaluate_models(models, train, valid, "comment_id")
    finally:
        split.unpersist()
    records = report.select(
        F.col("model").alias("name"),
        "train_time_s",
        "inference_time_s",
        F.struct(
            "precision", "recall", "f1",
            F.col("fpr").alias("false_positive_rate"), F.col("fnr").alias("false_negative_rate"), "roc_auc",
        ).alias("metrics"),
    )
    write_metric_records(spark, records, out_dir or fresh_folder(spark, "baseline_results"))
    return report.select(
        "model", F.lit(n_train).cast("long").alias("n_train"), *_REPORT_COLUMNS
    )


def _f1_on(model, valid: DataFrame) -> float:
    scored = model.score(valid.select(ID, "text"), ID).join(valid.select(ID, "label"), ID)
    r = M.rates(M.confusion_counts(scored.withColumn("g", F.lit(1)), ["g"])).first()
    return float(r["f1"]) if r is not None else 0.0


def _f1_of_models(models: list, valid: DataFrame) -> list[float]:
    """Validation F1 of each TF-IDF model, all scored in one job."""
    scored = score_many(models, valid.select(ID, "text"), ID).join(valid.select(ID, "label"), ID)
    f1 = {r["model"]: float(r["f1"]) for r in M.rates(M.confusion_counts(scored, ["model"])).collect()}
    return [f1.get(k, 0.0) for k in range(len(models))]


def _flag_best(rows: list[tuple], key_name: str, spark: SparkSession, key_type: str) -> DataFrame:
    """Mark the row with the largest f1; the smaller key wins ties."""
    best = min(rows, key=lambda r: (-r[1], r[0]))[0] if rows else None
    return spark.createDataFrame(
        [(k, f1, k == best) for k, f1 in rows], f"{key_name} {key_type}, f1 double, best boolean"
    )


def _train_valid(
    spark: SparkSession, data_dir: str, sample_size: int = SAMPLE_SIZE
) -> tuple[DataFrame, DataFrame, DataFrame]:
    split = suite_split(spark, data_dir, sample_size)
    return split, split.filter(F.col("split") == "train"), split.filter(F.col("split") == "validation")


def c_sweep(
    spark: SparkSession, data_dir: str, c_values: Sequence[float] = C_VALUES, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Validation F1 of the TF-IDF model for each C."""
    split, train, valid = _train_valid(spark, data_dir, sample_size)
    try:
        return c_sweep_on(train, valid, c_values)
    finally:
        split.unpersist()


def c_sweep_on(train: DataFrame, valid: DataFrame, c_values: Sequence[float] = C_VALUES) -> DataFrame:
    """``(c, f1, best)`` for each C, fitted on ``train`` and scored on ``valid``.

    The features are built once and every C is fitted in the same optimiser
    passes, so the sweep costs about as many data passes as its slowest fit.
    """
    prepared = prepare_features(train, 50_000, True, ID)
    try:
        cs = [float(c) for c in c_values]
        models = prepared.fit_many([Problem(0, c) for c in cs])
        rows = list(zip(cs, _f1_of_models(models, valid)))
    finally:
        prepared.release()
    return _flag_best(rows, "c", train.sparkSession, "double")


def vocab_size_sweep(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = VOCAB_SIZES, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Validation F1 of the TF-IDF model for each vocabulary size.

    The term counts and one ranking at the largest size are computed once;
    each smaller vocabulary is a cut of that ranking (ties are broken by term,
    so a cut equals the ranking at that size). All sizes share one design
    table and are fitted in the same optimiser passes.
    """
    split, train, valid = _train_valid(spark, data_dir, sample_size)
    try:
        return vocab_size_sweep_on(train, valid, sizes)
    finally:
        split.unpersist()


def vocab_size_sweep_on(train: DataFrame, valid: DataFrame, sizes: Sequence[int] = VOCAB_SIZES) -> DataFrame:
    """``(max_features, f1, best)`` for each size, fitted on ``train``, scored on ``valid``."""
    counts = ngram_counts(train, ID).persist()
    ranked = vocabulary(counts, max(sizes)).persist()
    ks = [int(k) for k in sizes]
    try:
        prepared = prepare_many([(train, k) for k in ks], True, ID, counts=counts, ranked=ranked)
        try:
            models = prepared.fit_many([Problem(i, 1.0) for i in range(len(ks))])
            rows = list(zip(ks, _f1_of_models(models, valid)))
        finally:
            prepared.release()
    finally:
        ranked.unpersist()
        counts.unpersist()
    return _flag_best(rows, "max_features", train.sparkSession, "int")


def learning_curve(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = LEARNING_SIZES, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Validation F1 of the keyword and TF-IDF models on nested training subsets.

    Each subset gets its own vocabulary, idf and class weights; the term
    counts of the training rows are computed once and cut to each subset, and
    all subsets are fitted in the same optimiser passes.
    """
    split, train, valid = _train_valid(spark, data_dir, sample_size)
    try:
        return learning_curve_on(spark, data_dir, train, valid, sizes)
    finally:
        split.unpersist()


def learning_curve_on(spark: SparkSession, data_dir: str, train: DataFrame, valid: DataFrame,
                      sizes: Sequence[int] = LEARNING_SIZES) -> DataFrame:
    """``(model, size, f1)`` on nested subsets of ``train``, scored on ``valid``."""
    prefixes = S.train_prefixes(train.select(ID, "label"), sizes, SEED, ID).persist()
    kept = sorted(r["size"] for r in prefixes.select("size").distinct().collect())
    keyword = make_models(spark, data_dir, ["keyword"])[0]
    kw_f1 = _f1_on(keyword, valid)
    counts = ngram_counts(train, ID).persist()
    try:
        subsets = [(train.join(prefixes.filter(F.col("size") == s).select(ID), ID, "left_semi"), 50_000) for s in kept]
        tfidf_f1 = []
        if subsets:
            prepared = prepare_many(subsets, True, ID, counts=counts)
            try:
                models = prepared.fit_many([Problem(i, 1.0) for i in range(len(kept))])
                tfidf_f1 = _f1_of_models(models, valid)
            finally:
                prepared.release()
    finally:
        counts.unpersist()
        prefixes.unpersist()
    rows = []
    for s, f1 in zip(kept, tfidf_f1):
        rows.append(("keyword", s, kw_f1))
        rows.append(("tfidf_lr", s, f1))
    return spark.createDataFrame(rows, "model string, size int, f1 double")


def _suite_parts(spark: SparkSession, data_dir: str):
    split = suite_split(spark, data_dir)
    train, valid = split.filter(F.col("split") == "train"), split.filter(F.col("split") == "validation")
    models = make_models(spark, data_dir, SUITE_MODELS)
    report, scored = evaluate_models(models, train, valid, ID)
    rows = scored.withColumnRenamed("model", "model_name")
    tagged = outcome_tags(rows)
    sweep = M.threshold_sweep(rows.filter(F.col("score").isNotNull()), ["model_name"])
    return {
        "split": split,
        "report": report,
        "scored": scored,
        "classes": S.class_distribution(split),
        "examples": error_examples(tagged, ["model_name"], id_col=ID),
        "roc": M.roc_curve(rows, ["model_name"]),
        "pr": M.pr_curve(rows, ["model_name"]),
        "sweep": sweep,
        "best_threshold": M.best_by_f1(sweep, ["model_name"]),
        "c_sweep": c_sweep_on(train, valid),
        "vocab_sweep": vocab_size_sweep_on(train, valid),
        "learning": learning_curve_on(spark, data_dir, train, valid),
    }


def experiment_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole suite and write the nested JSON report; returns it flattened
    to one row per model with its metrics, best threshold and times."""
    parts = _suite_parts(spark, data_dir)
    path = out_dir or fresh_folder(spark, "experiment_report")
    try:
        write_report(spark, parts, path)
    finally:
        parts["split"].unpersist()
    best = parts["best_threshold"].select(
        F.col("model_name").alias("model"), F.col("threshold").alias("best_threshold"), F.col("f1").alias("best_f1")
    )
    return parts["report"].join(best, "model", "left").select("model", *_REPORT_COLUMNS, "best_threshold", "best_f1")


def write_experiment_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the suite, write the nested report and return the written record."""
    parts = _suite_parts(spark, data_dir)
    path = out_dir or fresh_folder(spark, "experiment_report")
    try:
        return write_report(spark, parts, path)
    finally:
        parts["split"].unpersist()


def write_report(spark: SparkSession, parts: dict, path: str) -> DataFrame:
    """Write the nested report (values rounded to 4 decimals, inference time to 6).

    Besides results, sweeps, learning curves and error examples it holds each
    scored model's ROC and precision-recall points and its threshold sweep;
    their size is bounded by the validation rows of the fixed-size sample.
    """
    t0 = time.perf_counter()
    rep = parts["report"]
    results = [
        {
            "name": r["model"],
            "train_time": round(r["train_time_s"], 4),
            "infer_time": round(r["inference_time_s"], 6),
            "metrics": {k: (None if r[k] is None else round(float(r[k]), 4))
                        for k in ("precision", "recall", "f1", "roc_auc", "fpr", "fnr")},
        }
        for r in rep.orderBy("model").collect()
    ]
    cs = sorted((r["c"], r["f1"]) for r in parts["c_sweep"].collect())
    vs = sorted((r["max_features"], r["f1"]) for r in parts["vocab_sweep"].collect())
    ablation = {}
    for r in parts["learning"].orderBy("model", "size").collect():
        a = ablation.setdefault(r["model"], {"sizes": [], "f1": []})
        a["sizes"].append(r["size"])
        a["f1"].append(round(r["f1"], 4))
    fp_fn = {}
    for r in parts["examples"].orderBy("model_name", "outcome", "rank").collect():
        e = fp_fn.setdefault(r["model_name"], {"false_positives": [], "false_negatives": []})
        key = "false_positives" if r["outcome"] == "False Positive" else "false_negatives"
        e[key].append(r["excerpt"])
    for name in (x["name"] for x in results):
        fp_fn.setdefault(name, {"false_positives": [], "false_negatives": []})
    classes = {r["split"]: {"n": r["n"], "n_neg": r["n_neg"], "n_pos": r["n_pos"],
                            "toxic_share": round(r["toxic_share"], 4)} for r in parts["classes"].collect()}
    thresholds = {r["model_name"]: {"threshold": round(r["threshold"], 4), "f1": round(r["f1"], 4)}
                  for r in parts["best_threshold"].collect()}
    curves = {}
    for r in parts["roc"].orderBy("model_name", "point").collect():
        c = curves.setdefault(r["model_name"], {"roc_fpr": [], "roc_tpr": [], "pr_precision": [], "pr_recall": []})
        c["roc_fpr"].append(round(r["fpr"], 4))
        c["roc_tpr"].append(round(r["tpr"], 4))
    for r in parts["pr"].orderBy("model_name", "point").collect():
        c = curves.setdefault(r["model_name"], {"roc_fpr": [], "roc_tpr": [], "pr_precision": [], "pr_recall": []})
        c["pr_precision"].append(round(r["precision"], 4))
        c["pr_recall"].append(round(r["recall"], 4))
    sweeps = {}
    for r in parts["sweep"].orderBy("model_name", "i").collect():
        sw = sweeps.setdefault(r["model_name"], {"threshold": [], "f1": []})
        sw["threshold"].append(round(r["threshold"], 4))
        sw["f1"].append(round(r["f1"], 4))
    record = {
        "results": results,
        "curves": curves,
        "threshold_sweep": sweeps,
        "hyperparam": {"C_vals": [c for c, _ in cs], "C_f1": [round(f, 4) for _, f in cs],
                       "feat_vals": [k for k, _ in vs], "feat_f1": [round(f, 4) for _, f in vs]},
        "ablation": ablation,
        "fp_fn": fp_fn,
        "class_distribution": classes,
        "best_threshold": thresholds,
        "report_seconds": round(time.perf_counter() - t0, 4),
    }
    spark.createDataFrame([(json.dumps(record),)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return spark.read.text(path).select(
        F.from_json(
            "value",
            "results array<struct<name string, train_time double, infer_time double, "
            "metrics struct<precision double, recall double, f1 double, roc_auc double, fpr double, fnr double>>>, "
            "hyperparam struct<C_vals array<double>, C_f1 array<double>, feat_vals array<int>, feat_f1 array<double>>, "
            "ablation map<string, struct<sizes array<int>, f1 array<double>>>, "
            "fp_fn map<string, struct<false_positives array<string>, false_negatives array<string>>>, "
            "curves map<string, struct<roc_fpr array<double>, roc_tpr array<double>, "
            "pr_precision array<double>, pr_recall array<double>>>, "
            "threshold_sweep map<string, struct<threshold array<double>, f1 array<double>>>, "
            "class_distribution map<string, struct<n long, n_neg long, n_pos long, toxic_share double>>, "
            "best_threshold map<string, struct<threshold double, f1 double>>, report_seconds double",
        ).alias("r")
    ).select("r.*")
