"""The classifiers as ``pyspark.ml`` stages, for use in ML pipelines.

``KeywordFlagger`` is a transformer (no training). ``TfidfLogisticRegression``
is an estimator whose model appends ``score`` and ``prediction`` by joining
the per-document scores back on the id column, so every input row is kept.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.operators.keyword import keyword_predict
from tocsin.operators.logreg import TOLERANCE, TextLogReg, fit_text_logreg


class _TextParams(Params):
    textCol = Param(Params._dummy(), "textCol", "text column", typeConverter=TypeConverters.toString)
    idCol = Param(Params._dummy(), "idCol", "unique row id column", typeConverter=TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "output class column", typeConverter=TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(textCol="text", idCol="comment_id", predictionCol="prediction")


class KeywordFlagger(Transformer, _TextParams):
    """Flags a row when a word of its text is an entry of one keyword list."""

    listName = Param(Params._dummy(), "listName", "keyword list to use", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, lexicon: DataFrame | None = None, listName: str = "core", textCol: str = "text",
                 idCol: str = "comment_id", predictionCol: str = "prediction"):
        super().__init__()
        self._setDefault(listName="core")
        self.lexicon = lexicon
        kwargs = dict(self._input_kwargs)
        kwargs.pop("lexicon", None)
        self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.lexicon is None:
            raise ValueError("KeywordFlagger needs a lexicon of (list_name, word) rows")
        return keyword_predict(
            dataset, self.lexicon, self.getOrDefault("listName"), self.getOrDefault("textCol"),
            self.getOrDefault("idCol"), self.getOrDefault("predictionCol"),
        )


class _LogRegParams(_TextParams):
    labelCol = Param(Params._dummy(), "labelCol", "0/1 label column", typeConverter=TypeConverters.toString)
    maxFeatures = Param(Params._dummy(), "maxFeatures", "vocabulary size", typeConverter=TypeConverters.toInt)
    regC = Param(Params._dummy(), "regC", "inverse regularisation strength C", typeConverter=TypeConverters.toFloat)
    balanced = Param(Params._dummy(), "balanced", "balanced class weights", typeConverter=TypeConverters.toBoolean)
    maxIter = Param(Params._dummy(), "maxIter", "maximum optimiser passes", typeConverter=TypeConverters.toInt)
    tol = Param(Params._dummy(), "tol", "gradient-norm tolerance", typeConverter=TypeConverters.toFloat)
    scoreCol = Param(Params._dummy(), "scoreCol", "toxic probability column", typeConverter=TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(labelCol="label", maxFeatures=50_000, regC=1.0, balanced=True, maxIter=500, tol=TOLERANCE,
                         scoreCol="score")


class TfidfLogisticRegression(Estimator, _LogRegParams):
    """TF-IDF (unigrams and bigrams) and balanced L2 logistic regression."""

    @keyword_only
    def __init__(self, textCol: str = "text", idCol: str = "comment_id", labelCol: str = "label",
                 predictionCol: str = "prediction", scoreCol: str = "score", maxFeatures: int = 50_000,
                 regC: float = 1.0, balanced: bool = True, maxIter: int = 500, tol: float = TOLERANCE):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "TfidfLogisticRegressionModel":
        g = self.getOrDefault
        fitted = fit_text_logreg(
            dataset, g("maxFeatures"), g("regC"), g("balanced"), g("maxIter"), g("tol"),
            g("idCol"), g("textCol"), g("labelCol"),
        )
        model = TfidfLogisticRegressionModel(fitted)
        return self._copyValues(model)


class TfidfLogisticRegressionModel(Model, _LogRegParams):
    """A fitted TF-IDF logistic regression; ``save``/``load`` keep the term table as Parquet."""

    def __init__(self, fitted: TextLogReg | None = None):
        super().__init__()
        self.fitted = fitted

    def _transform(self, dataset: DataFrame) -> DataFrame:
        g = self.getOrDefault
        scores = self.fitted.score(dataset, g("idCol"), g("textCol")).select(
            g("idCol"), F.col("score").alias(g("scoreCol")), F.col("prediction").alias(g("predictionCol"))
        )
        return dataset.join(scores, g("idCol"), "left")

    def save(self, path: str) -> None:
        self.fitted.save(path)

    @classmethod
    def load(cls, path: str, spark=None) -> "TfidfLogisticRegressionModel":
        from pyspark.sql import SparkSession

        spark = spark or SparkSession.getActiveSession()
        return cls(TextLogReg.load(spark, path))
