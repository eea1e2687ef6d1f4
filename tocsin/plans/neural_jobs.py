"""Jobs that train and apply a classifier head on frozen text embeddings."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.operators import metrics as M
from tocsin.operators import sampling as S
from tocsin.operators.embedding_head import embedding_rows, fit_head, loss_history, score_head
from tocsin.plans.training import comments_corpus
from tocsin.session import fresh_folder
from tocsin.sources.tables import read_comment_embeddings

SEED = 42
SHARE = 0.1


def _embedding_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = embedding_rows(read_comment_embeddings(spark, data_dir), comments_corpus(spark, data_dir))
    return S.stratified_split(rows, SHARE, SEED, "comment_id").persist()


def embedding_head_fit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the head on the training rows, save it, report loss per step and validation AUC."""
    split = _embedding_split(spark, data_dir)
    try:
        model = fit_head(split.filter(F.col("split") == "train"))
        model.write().overwrite().save(out_dir or fresh_folder(spark, "embedding_head"))
        valid = split.filter(F.col("split") == "validation")
        scored = score_head(model, valid).join(valid.select("comment_id", "label"), "comment_id")
        auc = M.roc_auc(scored.withColumn("g", F.lit(1)), ["g"]).first()["roc_auc"]
    finally:
        split.unpersist()
    hist = loss_history(model)
    return spark.createDataFrame(
        [(i + 1, float(v), None if auc is None else float(auc)) for i, v in enumerate(hist)],
        "step int, loss double, val_auc double",
    )


def embedding_head_score(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every comment with an embedding using the saved head (fitted first if none given)."""
    if model_dir is None:
        model_dir = fresh_folder(spark, "embedding_head")
        embedding_head_fit(spark, data_dir, model_dir)
    model = LogisticRegressionModel.load(model_dir)
    return score_head(model, embedding_rows(read_comment_embeddings(spark, data_dir)))
