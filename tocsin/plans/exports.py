"""Jobs that start from files alone: CSV exports of comments and a word list.

``train.csv`` holds ``comment_id``, ``comment_text`` and label columns,
``test.csv`` comments without labels. Either may be a folder of CSV files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.labels import binary_label
from tocsin.functions.text import clean_text
from tocsin.operators import sampling as S
from tocsin.operators.classifiers import KeywordClassifier, TfidfLogRegClassifier
from tocsin.plans.training import SEED, SHARE
from tocsin.session import fresh_folder, path_exists
from tocsin.sources.csv_export import read_labelled_csv, read_unlabelled_csv
from tocsin.sources.lexicon import load_lexicon_files

#: Fields that stand for a missing value in comment exports, quoted or not.
MISSING = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def labelled_export(spark: SparkSession, path: str) -> DataFrame:
    """``(comment_id, text, label)`` of a labelled export. Fails if the file or
    its ``toxic`` column is missing."""
    raw = read_labelled_csv(spark, path, MISSING)
    if "toxic" not in raw.columns:
        raise ValueError(f"no 'toxic' column in {path}")
    return raw.select(F.col("comment_id").cast("long"), clean_text("comment_text").alias("text"), binary_label(raw).alias("label"))


def unlabelled_export(spark: SparkSession, path: str) -> DataFrame:
    """``(comment_id, text)`` of an unlabelled export."""
    raw = read_unlabelled_csv(spark, path, MISSING)
    return raw.select(F.col("comment_id").cast("long"), clean_text("comment_text").alias("text"))


def ingest_exports(spark: SparkSession, folder: str, out_dir: str | None = None, share: float = SHARE, seed: int = SEED) -> DataFrame:
    """Clean, label and split the exports of a folder into one written data set.

    ``share`` of the labelled comments become ``validation`` rows, with the class
    shares kept, the others ``train``; comments of ``test.csv``, if it exists, are
    ``test`` rows without a label. Returns ``file, comment_id, text, label, split``.
    """
    path = out_dir or fresh_folder(spark, "exports")
    # Written before it is split, so that the files are parsed once.
    cleaned = fresh_folder(spark, "labelled-export")
    labelled_export(spark, f"{folder}/train.csv").write.parquet(cleaned)
    split = S.stratified_split(spark.read.parquet(cleaned), share, seed, "comment_id")
    rows = split.select(F.lit("train.csv").alias("file"), "comment_id", "text", "label", "split")
    if path_exists(spark, f"{folder}/test.csv"):
        test = unlabelled_export(spark, f"{folder}/test.csv")
        rows = rows.unionByName(test.select("*", F.lit("test.csv").alias("file"), F.lit("test").alias("split")), allowMissingColumns=True)
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def score_export(
    spark: SparkSession,
    train: str,
    test: str,
    word_list: str,
    models: Sequence[str | object] = ("keyword", "tfidf_lr"),
    out_dir: str | None = None,
) -> DataFrame:
    """Fit models on all comments of a labelled export and score an unlabelled one.

    ``models`` holds names, ``keyword`` (the entries of the file ``word_list``, or
    the built-in ones if it is missing) and ``tfidf_lr``, or classifiers with
    ``name``, ``fit`` and ``score``. Writes and returns ``model, comment_id, score,
    prediction``, as CSV with a header.
    """
    known = {
        "keyword": lambda: KeywordClassifier(load_lexicon_files(spark, {"words": word_list}), "words"),
        "tfidf_lr": lambda: TfidfLogRegClassifier(50_000, 1.0, True),
    }
    if unknown := [m for m in models if isinstance(m, str) and m not in known]:
        raise ValueError(f"unknown models {unknown}; known: {sorted(known)}")
    chosen = [known[m]() if isinstance(m, str) else m for m in models]
    cleaned = fresh_folder(spark, "exports-to-score")
    labelled_export(spark, train).write.parquet(f"{cleaned}/train")
    unlabelled_export(spark, test).write.parquet(f"{cleaned}/test")
    labelled, unlabelled = spark.read.parquet(f"{cleaned}/train"), spark.read.parquet(f"{cleaned}/test")
    path = out_dir or fresh_folder(spark, "predictions")
    for n, model in enumerate(chosen):
        model.fit(labelled, "comment_id", "text", "label")
        scored = model.score(unlabelled, "comment_id", "text").select(
            F.lit(model.name).alias("model"), "comment_id", F.col("score").cast("double"), F.col("prediction").cast("int")
        )
        scored.write.option("header", True).mode("append" if n else "overwrite").csv(path)
        if release := getattr(model, "release", None):
            release()
    return spark.read.option("header", True).schema("model string, comment_id long, score double, prediction int").csv(path)
