"""Corpus preparation: de-duplicated comments, clean text, labels, latest versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.labels import binary_label
from tocsin.functions.text import clean_text


def distinct_comments(raw: DataFrame) -> DataFrame:
    """One row per ``comment_id``; repeated deliveries are identical copies.

    Reduce text to what a job needs first: with strings among the columns,
    rows are sorted and shuffled whole; with numbers only, copies collapse in a
    hash aggregate before the shuffle by ``comment_id``.
    """
    return raw.dropDuplicates(["comment_id"])


def labelled_corpus(raw: DataFrame) -> DataFrame:
    """``(comment_id, thread_id, text, label, posted_at)`` from the raw export.

    Text is cleaned (null becomes ''), the six label columns collapse to one
    binary label, and blank or address-only comments are kept with empty text.
    """
    label = binary_label(raw)
    return distinct_comments(raw).select(
        "comment_id",
        "thread_id",
        clean_text("comment_text").alias("text"),
        label.alias("label"),
        "posted_at",
    )


def latest_versions(incoming: DataFrame) -> DataFrame:
    """One row per comment: the version with the latest ``arrived_at``.

    ``max_by`` is a partial aggregate, so a comment's versions are reduced
    map-side before the shuffle; versions with equal ``arrived_at`` are copies.
    """
    best = F.max_by(
        F.struct("thread_id", "comment_text", "posted_at", "arrived_at"), F.col("arrived_at")
    )
    return incoming.groupBy("comment_id").agg(best.alias("v")).select("comment_id", "v.*")


def unlabelled_corpus(incoming: DataFrame) -> DataFrame:
    """Latest cleaned version of each arriving comment, with a null label."""
    return latest_versions(incoming).select(
        "comment_id",
        "thread_id",
        clean_text("comment_text").alias("text"),
        F.lit(None).cast("int").alias("label"),
        "posted_at",
        "arrived_at",
    )


def attach_labels(predictions: DataFrame, corpus: DataFrame) -> DataFrame:
    """Pair each distinct ``(model_name, comment_id)`` prediction with text and label.

    A left join keeps predictions whose comment is unknown (text and label
    null). Both sides are keyed by ``comment_id``, so the join shuffles each
    side once by that key; AQE splits skewed partitions.
    """
    preds = predictions.dropDuplicates(["model_name", "comment_id"]).select(
        "model_name", "comment_id", "prediction", "score"
    )
    return preds.join(corpus.select("comment_id", "text", "label"), "comment_id", "left").select(
        "model_name", "comment_id", "text", "label", "prediction", "score"
    )
