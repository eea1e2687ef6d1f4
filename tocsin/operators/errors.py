"""Error analysis: outcome tags, example excerpts and text-length histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocsin.functions.keys import order_key
from tocsin.functions.text import text_length

OUTCOMES = ("Correct", "False Positive", "False Negative")


def outcome_tags(df: DataFrame) -> DataFrame:
    """Append ``outcome`` and ``length`` (code points of the text, 0 if empty)."""
    y, p = F.col("label"), F.col("prediction")
    outcome = (
        F.when(p == y, F.lit("Correct"))
        .when((p == 1) & (y == 0), F.lit("False Positive"))
        .when((p == 0) & (y == 1), F.lit("False Negative"))
    )
    return df.withColumn("outcome", outcome).withColumn(
        "length", text_length(F.coalesce(F.col("text"), F.lit(""))).cast("int")
    )


def error_examples(
    tagged: DataFrame,
    group_cols: Sequence[str] = ("model_name",),
    k: int = 5,
    excerpt_chars: int = 120,
    seed: int = 42,
    id_col: str = "comment_id",
) -> DataFrame:
    """Up to ``k`` false positives and ``k`` false negatives per group.

    Rows are chosen in a seeded hash order of the id, so the same data gives
    the same rows. ``row_number() <= k`` is planned as a window group limit:
    each map task keeps only its first ``k`` rows per group before the shuffle,
    so a huge error group never lands whole in one task.
    """
    errors = tagged.filter(F.col("outcome").isin("False Positive", "False Negative"))
    key = order_key(id_col, seed, "errors")
    w = Window.partitionBy(*group_cols, "outcome").orderBy(key, F.col(id_col))
    ranked = errors.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        *group_cols,
        "outcome",
        F.col("rank").cast("int").alias("rank"),
        id_col,
        F.substring(F.coalesce(F.col("text"), F.lit("")), 1, excerpt_chars).alias("excerpt"),
    )


def length_histogram(tagged: DataFrame, group_cols: Sequence[str] = ("model_name",), n_bins: int = 20) -> DataFrame:
    """Density of text length per group and outcome over ``n_bins`` shared bins.

    The bins span the group's minimum and maximum length over all outcomes
    (widened by 0.5 each way when equal); each bin is closed on the left and
    the last also on the right. Every bin is returned for each outcome
    present, and ``density = count / (outcome rows * bin width)``.
    """
    group_cols = list(group_cols)
    span = tagged.groupBy(*group_cols).agg(F.min("length").alias("lo0"), F.max("length").alias("hi0"))
    span = span.select(
        *group_cols,
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0").cast("double")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0").cast("double")).alias("hi"),
    ).withColumn("width", (F.col("hi") - F.col("lo")) / n_bins)
    def edge(b):
        return F.col("lo") + b * F.col("width")

    joined = tagged.join(span, group_cols)
    guess = F.least(F.greatest(F.floor((F.col("length") - F.col("lo")) / F.col("width")), F.lit(0)), F.lit(n_bins - 1))
    fixed = F.when((guess > 0) & (F.col("length") < edge(guess)), guess - 1).otherwise(guess)
    fixed = F.when((fixed < n_bins - 1) & (F.col("length") >= edge(fixed + 1)), fixed + 1).otherwise(fixed)
    counts = joined.groupBy(*group_cols, "outcome", fixed.cast("int").alias("bin")).agg(F.count("*").alias("count"))
    present = tagged.groupBy(*group_cols, "outcome").agg(F.count("*").alias("n_outcome"))
    frame = present.join(span, group_cols).select(
        *group_cols, "outcome", "n_outcome", "lo", "width", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin")
    )
    out = frame.join(counts, [*group_cols, "outcome", "bin"], "left").fillna({"count": 0})
    return out.select(
        *group_cols,
        "outcome",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_start"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("bin_end"),
        F.col("count").cast("long").alias("count"),
        (F.col("count") / (F.col("n_outcome") * F.col("width"))).alias("density"),
    )
