"""A two-class head on frozen comment embeddings (MLlib logistic regression).

The embeddings are fixed, so only a linear head is trained; MLlib's
L-BFGS runs distributed over the embedding rows, and its objective history
(the mean weighted log loss with no penalty) is the loss per step.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.operators.logreg import balanced_weights


def embedding_rows(embeddings: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Rows with a non-null embedding as ``features`` vectors, with labels if given."""
    rows = embeddings.filter(F.col("embedding").isNotNull()).select(
        "comment_id", array_to_vector(F.col("embedding")).alias("features")
    )
    if labels is not None:
        rows = rows.join(labels.select("comment_id", "label"), "comment_id")
    return rows


def fit_head(train: DataFrame, max_iter: int = 100, tol: float = 1e-9) -> LogisticRegressionModel:
    """Balanced, unpenalised logistic regression on the embedding features."""
    weights = balanced_weights(train)
    wcol = F.coalesce(*[F.when(F.col("label") == c, F.lit(float(w))) for c, w in sorted(weights.items())], F.lit(1.0))
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="w", maxIter=max_iter, tol=tol,
        regParam=0.0, standardization=True, family="binomial",
    )
    return lr.fit(train.withColumn("w", wcol).withColumn("label", F.col("label").cast("double")))


def loss_history(model: LogisticRegressionModel) -> list[float]:
    """Training loss after each optimiser step (the starting point excluded)."""
    hist = list(model.summary.objectiveHistory)
    return hist[1:] if len(hist) > 1 else hist


def score_head(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """``(comment_id, score, prediction)`` with prediction 1 when score > 0.5."""
    out = model.transform(rows.select("comment_id", "features"))
    score = vector_to_array(F.col("probability"))[1]
    return out.select("comment_id", score.alias("score")).withColumn(
        "prediction", (F.col("score") > 0.5).cast("int")
    )
