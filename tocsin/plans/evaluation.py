"""Evaluation of stored model predictions against the human labels.

Predictions are paired with the labelled corpus once (:func:`labelled_predictions`);
every report below is a grouped aggregation over those rows, keyed by
``model_name``, so one job evaluates every stored model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.binomial import chance_of
from tocsin.functions.keys import unix_month
from tocsin.functions.labels import binary_label
from tocsin.functions.text import clean_text, word_tokens
from tocsin.operators import metrics as M
from tocsin.operators.calibration import isotonic_calibration, save_calibration
from tocsin.operators.corpus import attach_labels as pair_with_labels, distinct_comments, labelled_corpus
from tocsin.operators.errors import error_examples as pick_examples, length_histogram, outcome_tags as tag
from tocsin.operators.keyword import keyword_predict
from tocsin.session import fresh_folder
from tocsin.sources.lexicon import load_lexicon
from tocsin.sources.tables import read_comments, read_lexicon_lines, read_model_predictions
from tocsin.plans.sql_text import clean_sql, distinct_comments_sql, flag_sql, label_sql, words_sql

MODEL = ["model_name"]


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct stored prediction with its comment's clean text and label."""
    corpus = labelled_corpus(read_comments(spark, data_dir))
    return pair_with_labels(read_model_predictions(spark, data_dir), corpus)


def labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions whose comment has a label (the evaluation rows)."""
    return attach_labels(spark, data_dir).filter(F.col("label").isNotNull())


_PAIRED_SQL = f"""
(SELECT p.model_name, p.comment_id, c.text, c.label, p.prediction, p.score, c.posted_at
 FROM (SELECT DISTINCT ON (model_name, comment_id) * FROM model_predictions) p
 LEFT JOIN (SELECT comment_id, {clean_sql('comment_text')} AS text, {label_sql()} AS label, posted_at
            FROM {distinct_comments_sql()}) c USING (comment_id))
"""
_EVAL_SQL = f"(SELECT * FROM {_PAIRED_SQL} WHERE label IS NOT NULL)"

ATTACH_LABELS_SQL = f"SELECT model_name, comment_id, text, label, prediction, score FROM {_PAIRED_SQL}"


def outcome_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = tag(labelled_predictions(spark, data_dir))
    return rows.select("model_name", "comment_id", "label", "prediction", "outcome", "length")


OUTCOME_TAGS_SQL = f"""
SELECT model_name, comment_id, label, prediction,
       CASE WHEN prediction = label THEN 'Correct' WHEN prediction = 1 THEN 'False Positive'
            ELSE 'False Negative' END AS outcome,
       length(text)::INTEGER AS length
FROM {_EVAL_SQL}
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion_counts(labelled_predictions(spark, data_dir), MODEL)


_CM_SQL = f"""
(SELECT model_name,
        count(*) FILTER (WHERE label = 0 AND prediction = 0)::BIGINT AS tn,
        count(*) FILTER (WHERE label = 0 AND prediction = 1)::BIGINT AS fp,
        count(*) FILTER (WHERE label = 1 AND prediction = 0)::BIGINT AS fn,
        count(*) FILTER (WHERE label = 1 AND prediction = 1)::BIGINT AS tp,
        count(*)::BIGINT AS n
 FROM {_EVAL_SQL} GROUP BY model_name)
"""
CONFUSION_MATRIX_SQL = f"SELECT model_name, tn, fp, fn, tp FROM {_CM_SQL}"

_RATES_SQL = """
CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1,
CASE WHEN fp + tn > 0 THEN fp / (fp + tn) ELSE 0.0 END AS fpr,
CASE WHEN fn + tp > 0 THEN fn / (fn + tp) ELSE 0.0 END AS fnr
"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    r = M.rates(M.confusion_counts(labelled_predictions(spark, data_dir), MODEL))
    return r.select("model_name", "precision", "recall", "f1", "fpr", "fnr")


CLASSIFICATION_METRICS_SQL = f"SELECT model_name, {_RATES_SQL} FROM {_CM_SQL}"


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_auc(labelled_predictions(spark, data_dir), MODEL)


_AUC_SQL = f"""
(WITH e AS (SELECT * FROM {_EVAL_SQL}),
      t AS (SELECT model_name, count(*) FILTER (WHERE score IS NULL) AS n_null,
                   sum(label) AS n_pos, sum(1 - label) AS n_neg FROM e GROUP BY model_name),
      s AS (SELECT model_name, score, sum(label) AS pos, sum(1 - label) AS neg
            FROM e WHERE score IS NOT NULL GROUP BY model_name, score),
      c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_name ORDER BY score
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_before FROM s),
      u AS (SELECT model_name, sum(pos * (neg_before + 0.5 * neg)) AS u FROM c GROUP BY model_name)
 SELECT t.model_name,
        CASE WHEN n_null = 0 AND n_pos > 0 AND n_neg > 0 THEN u / (n_pos::DOUBLE * n_neg) END AS roc_auc
 FROM t LEFT JOIN u USING (model_name))
"""
ROC_AUC_SQL = f"SELECT * FROM {_AUC_SQL}"


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.approx_roc_auc(labelled_predictions(spark, data_dir), MODEL)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_curve(labelled_predictions(spark, data_dir), MODEL)


ROC_CURVE_SQL = f"""
WITH e AS (SELECT * FROM {_EVAL_SQL}),
     g AS (SELECT model_name, sum(label) AS n_pos, sum(1 - label) AS n_neg FROM e GROUP BY model_name
           HAVING count(*) FILTER (WHERE score IS NULL) = 0 AND sum(label) > 0 AND sum(1 - label) > 0),
     s AS (SELECT model_name, score, sum(label) AS pos, sum(1 - label) AS neg FROM e
           WHERE model_name IN (SELECT model_name FROM g) GROUP BY model_name, score),
     c AS (SELECT model_name, score,
                  sum(pos) OVER w AS tps, sum(neg) OVER w AS fps,
                  row_number() OVER (PARTITION BY model_name ORDER BY score DESC) - 1 AS j,
                  count(*) OVER (PARTITION BY model_name) AS m
           FROM s WINDOW w AS (PARTITION BY model_name ORDER BY score DESC ROWS UNBOUNDED PRECEDING)),
     k AS (SELECT *, lag(fps) OVER o AS fp_prev, lead(fps) OVER o AS fp_next,
                  lag(tps) OVER o AS tp_prev, lead(tps) OVER o AS tp_next
           FROM c WINDOW o AS (PARTITION BY model_name ORDER BY j)),
     kept AS (SELECT * FROM k WHERE j = 0 OR j = m - 1 OR fp_prev - 2 * fps + fp_next <> 0
                                    OR tp_prev - 2 * tps + tp_next <> 0)
SELECT model_name, 0 AS point, NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM g
UNION ALL
SELECT kept.model_name, (row_number() OVER (PARTITION BY kept.model_name ORDER BY score DESC))::INTEGER AS point,
       score AS threshold, fps / n_neg AS fpr, tps / n_pos AS tpr
FROM kept JOIN g USING (model_name)
"""


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.pr_curve(labelled_predictions(spark, data_dir), MODEL)


PR_CURVE_SQL = f"""
WITH e AS (SELECT * FROM {_EVAL_SQL}),
     g AS (SELECT model_name, sum(label) AS n_pos FROM e GROUP BY model_name
           HAVING count(*) FILTER (WHERE score IS NULL) = 0 AND sum(label) > 0),
     s AS (SELECT model_name, score, sum(label) AS pos, count(*) AS n FROM e
           WHERE model_name IN (SELECT model_name FROM g) GROUP BY model_name, score),
     c AS (SELECT model_name, score,
                  sum(pos) OVER w AS tp, sum(n) OVER w AS predicted,
                  (row_number() OVER (PARTITION BY model_name ORDER BY score) - 1)::INTEGER AS point
           FROM s WINDOW w AS (PARTITION BY model_name ORDER BY score DESC ROWS UNBOUNDED PRECEDING))
SELECT model_name, point, score AS threshold, tp / predicted AS precision, tp / n_pos AS recall
FROM c JOIN g USING (model_name)
UNION ALL
SELECT model_name, (count(*))::INTEGER AS point, NULL::DOUBLE, 1.0, 0.0 FROM s GROUP BY model_name
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.threshold_sweep(labelled_predictions(spark, data_dir), MODEL)


_SWEEP_SQL = f"""
(WITH e AS (SELECT * FROM {_EVAL_SQL}),
      g AS (SELECT model_name, sum(label) AS n_pos, sum(1 - label) AS n_neg FROM e GROUP BY model_name
            HAVING count(*) FILTER (WHERE score IS NULL) = 0),
      t AS (SELECT i::INTEGER AS i, CASE WHEN i = 99 THEN 0.99 ELSE i * ((0.99 - 0.01) / 99) + 0.01 END AS threshold
            FROM range(100) r(i)),
      c AS (SELECT g.model_name, t.i, t.threshold, g.n_pos, g.n_neg,
                   count(e.comment_id) FILTER (WHERE e.label = 1) AS tp,
                   count(e.comment_id) FILTER (WHERE e.label = 0) AS fp
            FROM g CROSS JOIN t LEFT JOIN e ON e.model_name = g.model_name AND e.score >= t.threshold
            GROUP BY g.model_name, t.i, t.threshold, g.n_pos, g.n_neg)
 SELECT model_name, i, threshold,
        CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
        CASE WHEN n_pos > 0 THEN tp / n_pos ELSE 0.0 END AS recall,
        CASE WHEN tp + n_pos > 0 THEN 2 * tp / (tp + fp + n_pos) ELSE 0.0 END AS f1,
        CASE WHEN n_neg > 0 THEN fp / n_neg ELSE 0.0 END AS fpr
 FROM c)
"""
THRESHOLD_SWEEP_SQL = f"SELECT * FROM {_SWEEP_SQL}"


def best_threshold_by_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    best = M.best_by_f1(threshold_sweep(spark, data_dir), MODEL)
    return best.select("model_name", "i", "threshold", "f1")


BEST_THRESHOLD_BY_F1_SQL = f"""
SELECT model_name, i, threshold, f1 FROM {_SWEEP_SQL}
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, i) = 1
"""


def error_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return pick_examples(tag(labelled_predictions(spark, data_dir)), MODEL)


ERROR_EXAMPLES_SQL = f"""
SELECT model_name, outcome, rank::INTEGER AS rank, comment_id, substring(text, 1, 120) AS excerpt FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name, outcome
                               ORDER BY md5('42:errors:' || comment_id::VARCHAR), comment_id) AS rank
  FROM (SELECT *, CASE WHEN prediction = 1 AND label = 0 THEN 'False Positive'
                       WHEN prediction = 0 AND label = 1 THEN 'False Negative' END AS outcome
        FROM {_EVAL_SQL})
  WHERE outcome IS NOT NULL)
WHERE rank <= 5
"""


def error_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return length_histogram(tag(labelled_predictions(spark, data_dir)), MODEL)


ERROR_LENGTH_HISTOGRAM_SQL = f"""
WITH e AS (SELECT model_name, length(text) AS len,
                  CASE WHEN prediction = label THEN 'Correct' WHEN prediction = 1 THEN 'False Positive'
                       ELSE 'False Negative' END AS outcome
           FROM {_EVAL_SQL}),
     sp AS (SELECT model_name,
                   CASE WHEN min(len) = max(len) THEN min(len) - 0.5 ELSE min(len)::DOUBLE END AS lo,
                   CASE WHEN min(len) = max(len) THEN max(len) + 0.5 ELSE max(len)::DOUBLE END AS hi
            FROM e GROUP BY model_name),
     w AS (SELECT model_name, lo, (hi - lo) / 20 AS width FROM sp),
     b AS (SELECT e.model_name, e.outcome,
                  least(greatest(floor((len - lo) / width), 0), 19)::INTEGER AS g, len, lo, width FROM e JOIN w USING (model_name)),
     b2 AS (SELECT *, CASE WHEN g > 0 AND len < lo + g * width THEN g - 1 ELSE g END AS g1 FROM b),
     b3 AS (SELECT *, CASE WHEN g1 < 19 AND len >= lo + (g1 + 1) * width THEN g1 + 1 ELSE g1 END AS bin FROM b2),
     cnt AS (SELECT model_name, outcome, bin, count(*) AS n FROM b3 GROUP BY ALL),
     pres AS (SELECT model_name, outcome, count(*) AS n_outcome FROM e GROUP BY ALL),
     fr AS (SELECT p.model_name, p.outcome, p.n_outcome, w.lo, w.width, r.bin::INTEGER AS bin
            FROM pres p JOIN w USING (model_name) CROSS JOIN range(20) r(bin))
SELECT fr.model_name, fr.outcome, fr.bin, lo + fr.bin * width AS bin_start, lo + (fr.bin + 1) * width AS bin_end,
       coalesce(cnt.n, 0)::BIGINT AS count, coalesce(cnt.n, 0) / (n_outcome * width) AS density
FROM fr LEFT JOIN cnt ON cnt.model_name = fr.model_name AND cnt.outcome = fr.outcome AND cnt.bin = fr.bin
"""


def evaluate_stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, rates and exact AUC per stored model, from one set of paired rows."""
    rows = labelled_predictions(spark, data_dir)
    counts = M.rates(
        rows.groupBy("model_name")
        .agg(F.count("*").alias("n"))
        .join(M.confusion_counts(rows, MODEL), MODEL)
    )
    return counts.join(M.roc_auc(rows, MODEL), MODEL).select(
        "model_name", "n", "tn", "fp", "fn", "tp", "precision", "recall", "f1", "fpr", "fnr", "roc_auc"
    )


EVALUATE_STORED_PREDICTIONS_SQL = f"""
SELECT model_name, n, tn, fp, fn, tp, {_RATES_SQL}, a.roc_auc
FROM {_CM_SQL} JOIN {_AUC_SQL} a USING (model_name)
"""


def metrics_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and F1 per model and UTC month of posting."""
    corpus = labelled_corpus(read_comments(spark, data_dir))
    rows = pair_with_labels(read_model_predictions(spark, data_dir), corpus).filter(F.col("label").isNotNull())
    months = corpus.select("comment_id", unix_month(F.col("posted_at")).alias("month"))
    per = M.rates(M.confusion_counts(rows.join(months, "comment_id"), ["model_name", "month"]))
    return per.select("model_name", "month", "tn", "fp", "fn", "tp", "f1")


METRICS_BY_MONTH_SQL = f"""
SELECT model_name, month, tn::BIGINT AS tn, fp::BIGINT AS fp, fn::BIGINT AS fn, tp::BIGINT AS tp,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM (SELECT model_name, date_trunc('month', CAST(timezone('UTC', posted_at) AS DATE))::DATE AS month,
             count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
             count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
      FROM {_EVAL_SQL} GROUP BY ALL)
"""


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments scored by two or more models whose predictions differ."""
    rows = attach_labels(spark, data_dir)
    per = rows.groupBy("comment_id").agg(
        F.count("*").cast("int").alias("n_models"),
        F.sum("prediction").cast("int").alias("n_positive"),
        F.max("label").alias("label"),
    )
    return per.filter(
        (F.col("n_models") >= 2) & (F.col("n_positive") > 0) & (F.col("n_positive") < F.col("n_models"))
    )


MODEL_DISAGREEMENT_SQL = f"""
SELECT comment_id, count(*)::INTEGER AS n_models, sum(prediction)::INTEGER AS n_positive, max(label) AS label
FROM {_PAIRED_SQL} GROUP BY comment_id
HAVING count(*) >= 2 AND sum(prediction) > 0 AND sum(prediction) < count(*)
"""


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.approx_score_quantiles(labelled_predictions(spark, data_dir))


def write_comparison_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One JSON record per stored model with nested metrics, nulls written out.

    Stored predictions have no train or inference time, so both are null.
    Returns the records read back from the written files.
    """
    rows = labelled_predictions(spark, data_dir)
    r = M.rates(M.confusion_counts(rows, MODEL)).join(M.roc_auc(rows, MODEL), MODEL)
    records = r.select(
        F.col("model_name").alias("name"),
        F.lit(None).cast("double").alias("train_time_s"),
        F.lit(None).cast("double").alias("inference_time_s"),
        F.struct(
            "precision",
            "recall",
            "f1",
            F.col("fpr").alias("false_positive_rate"),
            F.col("fnr").alias("false_negative_rate"),
            "roc_auc",
        ).alias("metrics"),
    )
    return write_metric_records(spark, records, out_dir or fresh_folder(spark, "comparison_report"))


METRIC_RECORD_SCHEMA = (
    "name string, train_time_s double, inference_time_s double, "
    "metrics struct<precision: double, recall: double, f1: double, false_positive_rate: double, "
    "false_negative_rate: double, roc_auc: double>"
)


def write_metric_records(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """Write nested metric records as JSON lines (null fields kept) and read them back flat."""
    records.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    back = spark.read.schema(METRIC_RECORD_SCHEMA).json(path)
    return back.select("name", "train_time_s", "inference_time_s", "metrics.*")


WRITE_COMPARISON_REPORT_SQL = f"""
SELECT model_name AS name, NULL::DOUBLE AS train_time_s, NULL::DOUBLE AS inference_time_s,
       precision, recall, f1, fpr AS false_positive_rate, fnr AS false_negative_rate, a.roc_auc
FROM (SELECT model_name, {_RATES_SQL} FROM {_CM_SQL}) JOIN {_AUC_SQL} a USING (model_name)
"""



def threshold_for_precision(spark: SparkSession, data_dir: str, target: float = 0.9) -> DataFrame:
    """Per stored model with scores: the lowest score threshold (predict toxic
    when ``score >= threshold``) whose precision reaches ``target``, with its
    recall; models that never reach it get null threshold and recall.

    Built on the precision-recall points, which come from one table of
    distinct scores per model, so the choice is exact and costs one pass.
    """
    rows = labelled_predictions(spark, data_dir)
    pts = M.pr_curve(rows, MODEL).filter(F.col("threshold").isNotNull())
    ok = pts.filter(F.col("precision") >= F.lit(target))
    best = ok.groupBy("model_name").agg(
        F.min_by(F.struct("threshold", "precision", "recall"), F.col("threshold")).alias("b")
    )
    models = pts.select("model_name").distinct()
    return models.join(best, "model_name", "left").select(
        "model_name",
        F.lit(float(target)).alias("target_precision"),
        F.col("b.threshold").alias("threshold"),
        F.col("b.precision").alias("precision"),
        F.col("b.recall").alias("recall"),
    )


THRESHOLD_FOR_PRECISION_SQL = f"""
WITH e AS (SELECT * FROM {_EVAL_SQL}),
     g AS (SELECT model_name, sum(label) AS n_pos FROM e GROUP BY model_name
           HAVING count(*) FILTER (WHERE score IS NULL) = 0 AND sum(label) > 0),
     s AS (SELECT model_name, score, sum(label) AS pos, count(*) AS n FROM e
           WHERE model_name IN (SELECT model_name FROM g) GROUP BY model_name, score),
     c AS (SELECT model_name, score, sum(pos) OVER w AS tp, sum(n) OVER w AS predicted
           FROM s WINDOW w AS (PARTITION BY model_name ORDER BY score DESC ROWS UNBOUNDED PRECEDING)),
     p AS (SELECT model_name, score AS threshold, tp / predicted AS precision, tp / n_pos AS recall
           FROM c JOIN g USING (model_name)),
     ok AS (SELECT * FROM p WHERE precision >= 0.9 QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY threshold) = 1)
SELECT g.model_name, 0.9::DOUBLE AS target_precision, ok.threshold, ok.precision, ok.recall
FROM g LEFT JOIN ok USING (model_name)
"""


def calibrated_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each stored model's scores as observed toxicity rates, so that one removal
    cut means the same for every model. Saves the calibration for new scores."""
    labels = distinct_comments(comment_labels(spark, data_dir))
    stored = read_model_predictions(spark, data_dir).select("model_name", "comment_id", "score").dropDuplicates(["model_name", "comment_id"])
    path = fresh_folder(spark, "calibrated-scores")
    isotonic_calibration(stored.join(labels, "comment_id")).write.parquet(path)
    calibrated = spark.read.parquet(path)
    save_calibration(calibrated, out_dir or fresh_folder(spark, "calibration"))
    return calibrated


def comment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(comment_id, label)`` of every delivered row, without its text."""
    raw = read_comments(spark, data_dir)
    return raw.select("comment_id", binary_label(raw).alias("label"))


def judged_comments(spark: SparkSession, data_dir: str, **derived: Column) -> DataFrame:
    """``label`` of each comment that has one, and ``verdicts``: every filter that
    judged it, the keyword list among them, with its prediction, by name.

    ``derived`` columns are computed from the cleaned ``text``, which itself is
    not carried along.
    """
    raw = read_comments(spark, data_dir)
    texts = raw.select("comment_id", binary_label(raw).alias("label"), clean_text("comment_text").alias("text"))
    flagged = keyword_predict(texts, load_lexicon(read_lexicon_lines(spark, data_dir), ["core"]))
    flagged = distinct_comments(flagged.withColumns(derived).drop("text"))
    stored = read_model_predictions(spark, data_dir).groupBy("comment_id", F.col("model_name").alias("model")).agg(
        F.max("prediction").alias("prediction")
    )  # copies are equal
    stored = stored.groupBy("comment_id").agg(F.collect_list(F.struct("model", "prediction")).alias("stored"))
    keyword = F.struct(F.lit("keyword").alias("model"), F.col("prediction").cast("int").alias("prediction"))
    verdicts = F.array_sort(F.concat(F.array(keyword), F.coalesce("stored", F.array())))
    return flagged.join(stored, "comment_id", "left").filter("label IS NOT NULL").select("label", verdicts.alias("verdicts"), *derived)


def paired_model_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two filters, the keyword list among them, on the comments that both
    judged: F1 of each, who alone was right how often, and McNemar's test."""
    judged = judged_comments(spark, data_dir)
    pairs = judged.select("label", "verdicts", F.posexplode("verdicts").alias("place", "a"))
    pairs = pairs.select("label", "a", F.explode(F.slice("verdicts", F.col("place") + 2, F.size("verdicts"))).alias("b"))
    y = F.col("label")
    sums = []
    for side in ("a", "b"):
        p = F.col(f"{side}.prediction")
        sums += [F.count_if((p == 1) & (y == 1)).alias(f"tp_{side}"), F.count_if(p != y).alias(f"wrong_{side}")]
    a_right, b_right = F.col("a.prediction") == y, F.col("b.prediction") == y
    counts = pairs.groupBy(F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b")).agg(
        F.count("*").alias("n_common"), *sums, F.count_if(a_right & ~b_right).alias("only_a_right"), F.count_if(b_right & ~a_right).alias("only_b_right")
    )

    def f1(side: str):
        weight = 2 * F.col(f"tp_{side}") + F.col(f"wrong_{side}")
        return F.when(weight > 0, 2 * F.col(f"tp_{side}") / weight).otherwise(0.0).alias(f"f1_{side}")

    one, other = F.col("only_a_right"), F.col("only_b_right")
    statistic = F.when(one + other > 0, (one - other).cast("double") * (one - other) / (one + other)).otherwise(0.0)
    tested = counts.withColumn("statistic", statistic).withColumn("significant", F.col("statistic") > CHI_SQUARE_5_PERCENT)
    return tested.select("model_a", "model_b", "n_common", f1("a"), f1("b"), "only_a_right", "only_b_right", "statistic", "significant")


#: What a chi-square value of one degree of freedom exceeds by chance in 5% of cases.
CHI_SQUARE_5_PERCENT = 3.841459

PAIRED_MODEL_TEST_SQL = f"""
WITH c AS (SELECT comment_id, {label_sql()} AS label, {flag_sql(clean_sql('comment_text'))} AS flag FROM {distinct_comments_sql()}),
     v AS MATERIALIZED (SELECT comment_id, label, 'keyword' AS model, flag AS p FROM c UNION ALL
           SELECT comment_id, label, model_name, prediction
           FROM (SELECT DISTINCT ON (model_name, comment_id) * FROM model_predictions) JOIN c USING (comment_id)),
     n AS (SELECT a.model AS model_a, b.model AS model_b, count(*) AS n_common,
                  2 * count(*) FILTER (WHERE a.p = 1 AND a.label = 1) AS hits_a, count(*) FILTER (WHERE a.p <> a.label) AS wrong_a,
                  2 * count(*) FILTER (WHERE b.p = 1 AND a.label = 1) AS hits_b, count(*) FILTER (WHERE b.p <> a.label) AS wrong_b,
                  count(*) FILTER (WHERE a.p = a.label AND b.p <> a.label) AS x, count(*) FILTER (WHERE a.p <> a.label AND b.p = a.label) AS y
           FROM v a JOIN v b ON a.comment_id = b.comment_id AND a.model < b.model GROUP BY a.model, b.model)
SELECT model_a, model_b, n_common, CASE WHEN hits_a + wrong_a > 0 THEN hits_a / (hits_a + wrong_a) ELSE 0.0 END,
       CASE WHEN hits_b + wrong_b > 0 THEN hits_b / (hits_b + wrong_b) ELSE 0.0 END, x, y,
       CASE WHEN x + y > 0 THEN (x - y) * (x - y) / (x + y) ELSE 0.0 END AS s, s > 3.841459 FROM n
"""


def word_bias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that make a filter flag harmless comments: per filter and word, how
    often comments with it are flagged, and how likely that is by chance.

    A word is ``biased`` if its chance stays below 5% after multiplying it by
    the number of words tried, so rare words don't stand out by luck.
    """
    harmless = judged_comments(spark, data_dir, words=word_tokens("text")).filter("label = 0")
    # the null word stands for every comment, so one pass counts words and totals
    every = F.concat(F.array(F.lit(None).cast("string")), "words")
    found = harmless.select("verdicts", F.explode(every).alias("word")).select("word", F.inline("verdicts"))
    counts = found.groupBy(F.col("model").alias("model_name"), "word").agg(
        F.count("*").alias("n_with"), F.count_if(F.col("prediction") == 1).alias("fp_with")
    )
    path = fresh_folder(spark, "flagged-words")
    counts.write.parquet(path)
    counts = spark.read.parquet(path)
    total = F.col("word").isNull()
    models = counts.groupBy("model_name").agg(
        (F.max(F.when(total, F.col("fp_with"))) / F.max(F.when(total, F.col("n_with")))).alias("fpr_all"),
        F.count("word").alias("n_words"),
    )
    rated = counts.filter(~total).join(F.broadcast(models), "model_name")  # one row per model
    rated = rated.withColumn("chance", chance_of("fp_with", "n_with", "fpr_all"))
    return rated.select(
        "model_name",
        "word",
        "n_with",
        "fp_with",
        (F.col("fp_with") / F.col("n_with")).alias("fpr_with"),
        "fpr_all",
        "chance",
        (F.col("chance") * F.col("n_words") < 0.05).alias("biased"),
    )


WORD_BIAS_AUDIT_SQL = f"""
WITH c AS (SELECT comment_id, {clean_sql('comment_text')} AS text FROM {distinct_comments_sql()} WHERE {label_sql()} = 0),
     v AS MATERIALIZED (SELECT comment_id, 'keyword' AS model_name, {flag_sql('text')} AS p FROM c UNION ALL
           SELECT comment_id, model_name, prediction
           FROM (SELECT DISTINCT ON (model_name, comment_id) * FROM model_predictions) WHERE comment_id IN (SELECT comment_id FROM c)),
     w AS (SELECT comment_id, unnest(list_distinct({words_sql('text')})) AS word FROM c),
     a AS (SELECT model_name, avg(p) AS rate FROM v GROUP BY model_name),
     g AS (SELECT model_name, word, count(*) AS n, sum(p)::BIGINT AS k FROM v JOIN w USING (comment_id) GROUP BY model_name, word),
     i AS (SELECT model_name, word, unnest(range(k, n + 1)) AS hits, n, rate FROM g JOIN a USING (model_name) WHERE k > 0 AND rate < 1),
     t AS (SELECT model_name, word, sum(exp(lgamma(n + 1) - CASE WHEN hits > 0 THEN lgamma(hits + 1) ELSE 0 END
                  - CASE WHEN n > hits THEN lgamma(n - hits + 1) ELSE 0 END + hits * ln(rate) + (n - hits) * ln(1 - rate))) AS tail
           FROM i GROUP BY model_name, word),
     r AS (SELECT model_name, word, n, k, rate, coalesce(tail, 1.0) AS chance FROM g JOIN a USING (model_name) LEFT JOIN t USING (model_name, word))
SELECT model_name, word, n, k, k / n, rate, chance, chance * count(*) OVER (PARTITION BY model_name) < 0.05 FROM r
"""
