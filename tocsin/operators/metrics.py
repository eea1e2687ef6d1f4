"""Classifier evaluation as grouped aggregations.

Inputs are rows of ``(group..., label, prediction[, score])``. Every function
takes grouping columns, so one job evaluates any number of models. Rates are
0.0 on a zero denominator (never null or an ANSI division error).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocsin.operators.cumulative import score_bucket, sums_before
from tocsin.session import shared_dir

# Thresholds of the sweep: 100 evenly spaced values from 0.01 to 0.99, with
# the last one set to exactly 0.99 (0.5 is not among them).
SWEEP_START = 0.01
SWEEP_STOP = 0.99
SWEEP_POINTS = 100


def sweep_thresholds() -> list[float]:
    step = (SWEEP_STOP - SWEEP_START) / (SWEEP_POINTS - 1)
    grid = [i * step + SWEEP_START for i in range(SWEEP_POINTS)]
    grid[-1] = SWEEP_STOP
    return grid


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def confusion_counts(df: DataFrame, group_cols: Sequence[str] = ("model_name",)) -> DataFrame:
    """``tn, fp, fn, tp`` per group; all four always present."""
    y, p = F.col("label"), F.col("prediction")
    return df.groupBy(*group_cols).agg(
        F.count_if((y == 0) & (p == 0)).cast("long").alias("tn"),
        F.count_if((y == 0) & (p == 1)).cast("long").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("long").alias("fn"),
        F.count_if((y == 1) & (p == 1)).cast("long").alias("tp"),
    )


def rates(counts: DataFrame) -> DataFrame:
    """Append precision, recall, f1, fpr and fnr to a table of confusion counts."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return counts.select(
        "*",
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        _ratio(fp, fp + tn).alias("fpr"),
        _ratio(fn, fn + tp).alias("fnr"),
    )


def score_table(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """``(group..., score, n, pos, neg)`` per group and distinct score, null included.

    This is the only pass over the scored rows for AUC and the curves. The
    table has one row per distinct score (ties collapse in the map-side
    partial aggregate) and is written to the checkpoint folder, so every later
    step reads that small table instead of re-running the joins that produced
    the scores.
    """
    table = df.groupBy(*group_cols, "score").agg(
        F.count("*").alias("n"),
        F.sum("label").cast("long").alias("pos"),
        F.sum(1 - F.col("label")).cast("long").alias("neg"),
    )
    shared_dir(df.sparkSession)
    return table.checkpoint(eager=True)


def _table_totals(table: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return table.groupBy(*group_cols).agg(
        F.coalesce(F.sum(F.when(F.col("score").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
        F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("n_neg"),
    )


def _class_totals(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        F.count_if(F.col("score").isNull()).alias("n_null"),
        F.sum("label").cast("long").alias("n_pos"),
        F.sum(1 - F.col("label")).cast("long").alias("n_neg"),
    )


def _auc_or_null(totals: DataFrame, u: DataFrame, group_cols: Sequence[str], out: str) -> DataFrame:
    ok = (F.col("n_null") == 0) & (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return totals.join(u, list(group_cols), "left").select(
        *group_cols,
        F.when(ok, F.col("u") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias(out),
    )


def roc_auc(df: DataFrame, group_cols: Sequence[str] = ("model_name",)) -> DataFrame:
    """Exact ROC AUC per group (ties count one half), or null.

    Null when a group has any null score or only one class. The rank sum uses
    exact running counts over distinct scores (:func:`sums_before`), so no
    task ever sorts a whole model's scores.
    """
    group_cols = list(group_cols)
    table = score_table(df, group_cols)
    counts = table.filter(F.col("score").isNotNull())
    cum = sums_before(counts, group_cols, "score", ["neg"], score_bucket(F.col("score")))
    u = cum.groupBy(*group_cols).agg(
        F.sum(F.col("pos") * (F.col("neg_before") + 0.5 * F.col("neg"))).alias("u")
    )
    return _auc_or_null(_table_totals(table, group_cols), u, group_cols, "roc_auc")


def _cuts_up_to(score: Column, cuts: Column, n_cuts: int) -> Column:
    """How many of the sorted cuts are at most the score, by binary search."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(n_cuts.bit_length()))])

    def step(found: Column, size: Column) -> Column:
        return F.when(F.get(cuts, found + size - 1) <= score, found + size).otherwise(found)

    return F.aggregate(steps, F.lit(0), step)


def approx_roc_auc(df: DataFrame, group_cols: Sequence[str] = ("model_name",), n_bins: int = 1 << 11) -> DataFrame:
    """ROC AUC from scores grouped into about ``n_bins`` bins per group, cut at
    approximate quantiles of its scores, whatever their range.

    Rows sharing a bin count one half, so only pairs of different scores in one
    bin err; a bin holds about ``1 / n_bins`` of a group besides one tied score.
    The bin table is bounded, and so is the running sum over it.
    """
    group_cols = list(group_cols)
    scored = df.filter(F.col("score").isNotNull())
    levels = [i / n_bins for i in range(1, n_bins)]
    cuts = scored.groupBy(*group_cols).agg(F.percentile_approx("score", levels, 10 * n_bins).alias("cuts"))
    binned = (
        scored.join(F.broadcast(cuts), group_cols)  # one row per model
        .groupBy(*group_cols, _cuts_up_to(F.col("score"), F.col("cuts"), n_bins - 1).alias("bin"))
        .agg(F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg"))
    )
    w = Window.partitionBy(*group_cols).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    u = (
        binned.withColumn("neg_before", F.coalesce(F.sum("neg").over(w), F.lit(0)))
        .groupBy(*group_cols)
        .agg(F.sum(F.col("pos") * (F.col("neg_before") + 0.5 * F.col("neg"))).alias("u"))
    )
    return _auc_or_null(_class_totals(df, group_cols), u, group_cols, "roc_auc_approx")


def _scored_groups(totals: DataFrame, need_both: bool) -> DataFrame:
    """Groups without null scores (and, if asked, with both classes)."""
    t = totals.filter((F.col("n_null") == 0) & (F.col("n_pos") > 0))
    if need_both:
        t = t.filter(F.col("n_neg") > 0)
    return t


def _curve_counts(table: DataFrame, group_cols: Sequence[str], descending: bool) -> DataFrame:
    counts = table.filter(F.col("score").isNotNull()).select(*group_cols, "score", "pos", "neg", F.lit(1).alias("one"))
    return sums_before(
        counts, group_cols, "score", ["pos", "neg", "one"], score_bucket(F.col("score")), descending=descending
    )


def roc_curve(df: DataFrame, group_cols: Sequence[str] = ("model_name",)) -> DataFrame:
    """ROC points ``(point, threshold, fpr, tpr)`` per group.

    Distinct scores run from the highest down; a point is kept when it is the
    first or last or when the second difference of the false or true positive
    count is non-zero, and ``(0, 0)`` with a null threshold comes first.
    Neighbours are found by joining on the point index, not by an ordered
    window over the whole model.
    """
    group_cols = list(group_cols)
    table = score_table(df, group_cols)
    groups = _scored_groups(_table_totals(table, group_cols), need_both=True)
    cum = (
        _curve_counts(table.join(groups.select(*group_cols), group_cols, "left_semi"), group_cols, descending=True)
        .select(
            *group_cols,
            "score",
            F.col("one_before").alias("j"),
            (F.col("pos_before") + F.col("pos")).alias("tps"),
            (F.col("neg_before") + F.col("neg")).alias("fps"),
        )
        # Read four times below (sizes, both neighbours, the points); written
        # once so the running sums are not recomputed for each.
        .checkpoint(eager=True)
    )
    sizes = cum.groupBy(*group_cols).agg(F.count("*").alias("m"))
    prev = cum.select(*group_cols, (F.col("j") + 1).alias("j"), F.col("tps").alias("tp_prev"), F.col("fps").alias("fp_prev"))
    nxt = cum.select(*group_cols, (F.col("j") - 1).alias("j"), F.col("tps").alias("tp_next"), F.col("fps").alias("fp_next"))
    nb = cum.join(prev, [*group_cols, "j"], "left").join(nxt, [*group_cols, "j"], "left").join(sizes, group_cols)
    bend = (
        (F.col("fp_prev") - 2 * F.col("fps") + F.col("fp_next") != 0)
        | (F.col("tp_prev") - 2 * F.col("tps") + F.col("tp_next") != 0)
    )
    kept = nb.filter((F.col("j") == 0) | (F.col("j") == F.col("m") - 1) | bend).withColumn("one", F.lit(1))
    numbered = sums_before(
        kept, group_cols, "score", ["one"], score_bucket(F.col("score")), descending=True
    )
    pts = numbered.join(groups, group_cols).select(
        *group_cols,
        (F.col("one_before") + 1).cast("int").alias("point"),
        F.col("score").alias("threshold"),
        (F.col("fps") / F.col("n_neg")).alias("fpr"),
        (F.col("tps") / F.col("n_pos")).alias("tpr"),
    )
    origin = groups.select(
        *group_cols,
        F.lit(0).alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
    )
    return origin.unionByName(pts)


def pr_curve(df: DataFrame, group_cols: Sequence[str] = ("model_name",)) -> DataFrame:
    """Precision-recall points per group by rising threshold, one per distinct
    score (predict positive when ``score >= s``), then a last point with a null
    threshold, precision 1 and recall 0.
    """
    group_cols = list(group_cols)
    table = score_table(df, group_cols)
    groups = _scored_groups(_table_totals(table, group_cols), need_both=False)
    cum = _curve_counts(table.join(groups.select(*group_cols), group_cols, "left_semi"), group_cols, descending=False)
    pts = cum.join(groups, group_cols).select(
        *group_cols,
        F.col("one_before").cast("int").alias("point"),
        F.col("score").alias("threshold"),
        (F.col("n_pos") - F.col("pos_before")).alias("tp"),
        (F.col("n_neg") - F.col("neg_before")).alias("fp"),
        "n_pos",
    ).select(
        *group_cols,
        "point",
        "threshold",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        (F.col("tp") / F.col("n_pos")).alias("recall"),
    )
    sizes = cum.groupBy(*group_cols).agg(F.count("*").cast("int").alias("point"))
    end = sizes.select(
        *group_cols,
        "point",
        F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"),
    )
    return pts.unionByName(end)


def _sweep_cell(score: Column, grid: list[float]) -> Column:
    """Number of thresholds ``<= score`` (0..len(grid)), exact.

    An arithmetic guess is corrected by comparing with the neighbouring grid
    values, so the cost per row is constant.
    """
    n = len(grid)
    step = (grid[-1] - grid[0]) / (n - 1)
    t = F.array(*[F.lit(x) for x in grid])
    guess = F.least(F.greatest(F.floor((score - grid[0]) / step) + 1, F.lit(0)), F.lit(n)).cast("int")
    down = F.when((guess > 0) & (score < F.element_at(t, F.greatest(guess, F.lit(1)))), guess - 1).otherwise(guess)
    return F.when(
        (down < n) & (score >= F.element_at(t, F.least(down + 1, F.lit(n)))), down + 1
    ).otherwise(down)


def threshold_sweep(df: DataFrame, group_cols: Sequence[str] = ("model_name",)) -> DataFrame:
    """Precision, recall, F1 and FPR at each sweep threshold (``score >= t``).

    Distinct scores (from :func:`score_table`) are counted per grid cell (at
    most 101 per group), and the per-threshold counts are suffix sums over that bounded table. All 100 rows are
    returned per group, also where nothing is predicted positive. Groups with
    a null score are left out.
    """
    group_cols = list(group_cols)
    grid = sweep_thresholds()
    n = len(grid)
    table = score_table(df, group_cols)
    groups = _table_totals(table, group_cols).filter(F.col("n_null") == 0)
    cells = (
        table.join(groups.select(*group_cols), group_cols, "left_semi")
        .groupBy(*group_cols, _sweep_cell(F.col("score"), grid).alias("cell"))
        .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    )
    frame = groups.select(*group_cols, "n_pos", "n_neg", F.explode(F.sequence(F.lit(0), F.lit(n))).alias("cell"))
    filled = frame.join(cells, [*group_cols, "cell"], "left").fillna({"pos": 0, "neg": 0})
    suffix = Window.partitionBy(*group_cols).orderBy(F.col("cell").desc()).rowsBetween(Window.unboundedPreceding, 0)
    t = F.array(*[F.lit(x) for x in grid])
    counted = filled.select(
        *group_cols,
        "cell",
        "n_pos",
        "n_neg",
        F.sum("pos").over(suffix).alias("tp"),
        F.sum("neg").over(suffix).alias("fp"),
    ).filter(F.col("cell") >= 1)
    tp, fp = F.col("tp"), F.col("fp")
    fn = F.col("n_pos") - tp
    tn = F.col("n_neg") - fp
    return counted.select(
        *group_cols,
        (F.col("cell") - 1).cast("int").alias("i"),
        F.element_at(t, F.col("cell")).alias("threshold"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        _ratio(fp, fp + tn).alias("fpr"),
    )


def best_by_f1(sweep: DataFrame, group_cols: Sequence[str] = ("model_name",), order_col: str = "i") -> DataFrame:
    """The row with the largest f1 per group; the smallest ``order_col`` wins ties."""
    w = Window.partitionBy(*group_cols).orderBy(F.col("f1").desc(), F.col(order_col).asc())
    return sweep.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


QUANTILE_LEVELS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_score_quantiles(
    df: DataFrame, group_cols: Sequence[str] = ("model_name", "label"), accuracy: int = 10_000
) -> DataFrame:
    """Approximate score quantiles per group (rank error at most n / accuracy).

    ``percentile_approx`` keeps a bounded quantile summary per group and merges
    them, so no group is ever sorted in full.
    """
    qs = F.array(*[F.lit(q) for q in QUANTILE_LEVELS])
    agg = df.filter(F.col("score").isNotNull()).groupBy(*group_cols).agg(
        F.percentile_approx("score", qs, accuracy).alias("values")
    )
    return agg.select(
        *group_cols,
        F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))),
    )
