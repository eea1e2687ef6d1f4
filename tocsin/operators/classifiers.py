"""Classifiers behind one interface: ``fit(train)`` then ``score(docs)``.

``score`` returns ``(id, prediction, score)``; ``score`` is null for models
that give no probability. Any object with these two methods can take part in
a comparison, so supplied models sit beside the built-in ones.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.text import word_tokens
from tocsin.operators import metrics as M
from tocsin.operators.keyword import keyword_predict
from tocsin.operators.logreg import PreparedFeatures, TextLogReg, prepare_features
from tocsin.session import fresh_folder


class KeywordClassifier:
    """Flags a text when one of its words is in the keyword list; no training."""

    def __init__(self, lexicon: DataFrame, list_name: str = "core", name: str = "keyword"):
        self.lexicon = lexicon
        self.list_name = list_name
        self.name = name

    def fit(self, train: DataFrame, id_col: str = "comment_id", text_col: str = "text", label_col: str = "label"):
        return self

    def score(self, docs: DataFrame, id_col: str = "comment_id", text_col: str = "text") -> DataFrame:
        flagged = keyword_predict(docs.select(id_col, text_col), self.lexicon, self.list_name, text_col, id_col)
        return flagged.select(id_col, "prediction", F.lit(None).cast("double").alias("score"))


class TfidfLogRegClassifier:
    """TF-IDF (unigrams and bigrams) + balanced L2 logistic regression."""

    def __init__(self, max_features: int = 50_000, C: float = 1.0, balanced: bool = True, name: str = "tfidf_lr"):
        self.max_features = max_features
        self.C = C
        self.balanced = balanced
        self.name = name
        self.model: TextLogReg | None = None

    def fit(self, train: DataFrame, id_col: str = "comment_id", text_col: str = "text", label_col: str = "label"):
        prepared: PreparedFeatures = prepare_features(
            train, self.max_features, self.balanced, id_col, text_col, label_col
        )
        try:
            self.model = prepared.fit(C=self.C)
            self.model.terms = self.model.terms.persist()
            self.model.terms.count()
        finally:
            prepared.release()
        return self

    def score(self, docs: DataFrame, id_col: str = "comment_id", text_col: str = "text") -> DataFrame:
        if self.model is None:
            raise RuntimeError("the model is not fitted; call fit() first")
        return self.model.score(docs, id_col, text_col).select(id_col, "prediction", "score")

    def release(self) -> None:
        """Drop the cached term table (the model stays usable, reading it again)."""
        if self.model is not None:
            self.model.terms.unpersist()


class WordOddsClassifier:
    """Naive Bayes over the words that a whole text has and lacks.

    Both classes weigh alike, however rare one is. Words are hashed to ``buckets`` columns; a model is two vectors of that
    length, from one pass over the training rows.
    """

    def __init__(self, buckets: int = 1 << 18, smoothing: float = 1.0, name: str = "word_odds"):
        self.buckets = buckets
        self.smoothing = smoothing
        self.name = name
        self.model: NaiveBayesModel | None = None

    def _hashed(self, docs: DataFrame, text_col: str) -> DataFrame:
        words = docs.withColumn("_words", word_tokens(F.lower(F.coalesce(text_col, F.lit("")))))
        return HashingTF(numFeatures=self.buckets, binary=True, inputCol="_words", outputCol="_terms").transform(words)

    def fit(self, train: DataFrame, id_col: str = "comment_id", text_col: str = "text", label_col: str = "label"):
        shares = {r[label_col]: r["count"] for r in train.groupBy(label_col).count().collect()}
        weight = F.lit(1.0)
        for label, n in shares.items():
            weight = F.when(F.col(label_col) == label, 1.0 / n).otherwise(weight)
        bayes = NaiveBayes(
            featuresCol="_terms", labelCol=label_col, weightCol="_weight", smoothing=self.smoothing, modelType="bernoulli"
        )
        self.model = bayes.fit(self._hashed(train, text_col).withColumn("_weight", weight * sum(shares.values())))
        return self

    def score(self, docs: DataFrame, id_col: str = "comment_id", text_col: str = "text") -> DataFrame:
        """Class and probability of label 1; texts of any length are read whole."""
        if self.model is None:
            raise RuntimeError("the model is not fitted; call fit() first")
        scored = self.model.transform(self._hashed(docs.select(id_col, text_col), text_col))
        return scored.select(
            id_col,
            F.col("prediction").cast("int").alias("prediction"),
            F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0)).alias("score"),
        )


def evaluate_models(
    models: Sequence[object],
    train: DataFrame,
    valid: DataFrame,
    id_col: str = "comment_id",
    text_col: str = "text",
    label_col: str = "label",
) -> tuple[DataFrame, DataFrame]:
    """Fit each model on ``train``, score ``valid`` and report metrics and times.

    Returns ``(report, scored)``: one report row per model (counts, rates, AUC,
    seconds to fit and to score) and the scored validation rows
    ``(model, id, text, label, prediction, score)``. Each model's scored rows
    are written once to the shared folder, so the inference time covers the
    whole scoring job and the results outlive the fitted models.
    """
    spark = train.sparkSession
    folder = fresh_folder(spark, "scored_validation")
    timings = []
    labels = valid.select(id_col, text_col, label_col)
    for k, m in enumerate(models):
        t0 = time.perf_counter()
        m.fit(train, id_col, text_col, label_col)
        t1 = time.perf_counter()
        scored_part = m.score(labels, id_col, text_col).join(labels, id_col).select(
            F.lit(m.name).alias("model"), id_col, text_col, label_col, "prediction", "score"
        )
        scored_part.write.mode("overwrite").parquet(f"{folder}/part={k}")
        t2 = time.perf_counter()
        timings.append((m.name, t1 - t0, t2 - t1))
        release = getattr(m, "release", None)
        if release is not None:
            release()
    # The scored rows are a written table: reports read it, and nothing
    # depends on the fitted models or cached splits any more.
    scored = spark.read.parquet(folder).drop("part")
    times = spark.createDataFrame(timings, "model string, train_time_s double, inference_time_s double")
    rows = scored.withColumnRenamed(label_col, "label")
    counts = M.rates(
        rows.groupBy("model").agg(F.count("*").alias("n_eval")).join(M.confusion_counts(rows, ["model"]), "model")
    )
    report = counts.join(M.roc_auc(rows, ["model"]), "model").join(times, "model")
    return report, scored
