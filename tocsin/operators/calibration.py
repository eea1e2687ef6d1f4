"""Scores turned into observed probabilities by isotonic regression.

Neighbouring scores whose rates fall are pooled until rates never fall. Pools
never come apart again, so each range of scores is pooled by itself first, and
then the far fewer pools of all ranges together.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def pool_falling_rates(n: Sequence[int], hits: Sequence[int]) -> np.ndarray:
    """The pool number of each entry, in order, such that ``hits / n`` per pool
    rises from pool to pool. Exact for numbers of any size."""
    pools: list[list[int]] = []  # rows, hits, entries
    for rows, found in zip(map(int, n), map(int, hits)):
        pools.append([rows, found, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.repeat(np.arange(len(pools)), [entries for _, _, entries in pools])


def isotonic_calibration(rows: DataFrame, group: str = "model_name", ranges: int = 64) -> DataFrame:
    """``(group, score, n, n_toxic, calibrated)`` for each distinct score of
    ``rows(group, score, label)``.

    ``calibrated`` is the non-decreasing function of the score that is closest to
    the 0/1 labels in squares. Rows without a score or label are left out.
    ``ranges`` of about equally many scores are pooled apart from each other.
    """
    scored = rows.filter("score is not null and label is not null and not isnan(score)").withColumn("score", F.col("score") + 0.0)
    scores = scored.groupBy(group, "score").agg(F.count("*").alias("n"), F.sum("label").cast("long").alias("n_toxic"))
    shares = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    cuts = scores.groupBy(group).agg(F.percentile_approx("score", shares, 1000).alias("cuts"))  # one row per group
    part = F.size(F.filter("cuts", lambda cut: cut < F.col("score")))
    ranged = scores.join(F.broadcast(cuts), group).select(group, "score", "n", "n_toxic", part.alias("part"))
    kind = ranged.schema[group].dataType.simpleString()

    def pooled(one: pd.DataFrame) -> pd.DataFrame:
        one = one.sort_values("score", ignore_index=True)
        return one.assign(pool=pool_falling_rates(one["n"], one["n_toxic"]))

    def merged(pools: pd.DataFrame) -> pd.DataFrame:
        pools = pools.sort_values(["part", "pool"], ignore_index=True)
        final = pools.groupby(pool_falling_rates(pools["n"], pools["n_toxic"]))
        return pools.assign(calibrated=final["n_toxic"].transform("sum") / final["n"].transform("sum"))[[group, "part", "pool", "calibrated"]]

    local = ranged.groupBy(group, "part").applyInPandas(
        pooled, f"{group} {kind}, score double, n long, n_toxic long, part int, pool long"
    )
    pools = local.groupBy(group, "part", "pool").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
    values = pools.groupBy(group).applyInPandas(merged, f"{group} {kind}, part int, pool long, calibrated double")
    return local.join(values, [group, "part", "pool"]).select(group, "score", "n", "n_toxic", "calibrated")


def save_calibration(calibrated: DataFrame, path: str, group: str = "model_name") -> None:
    """Store the steps of each group's calibration: the first score of each value."""
    steps = calibrated.groupBy(group, "calibrated").agg(F.min("score").alias("from_score"))
    steps.write.mode("overwrite").parquet(path)


def calibrate(spark: SparkSession, rows: DataFrame, path: str, group: str = "model_name") -> DataFrame:
    """Add ``calibrated`` to new ``rows(group, score)`` by a stored calibration: the
    value of the closest calibrated score at or below each. Scores below all get
    the lowest value, null scores and unknown groups null."""
    steps = spark.read.parquet(path).groupBy(group).agg(F.array_sort(F.collect_list(F.struct("from_score", "calibrated"))).alias("steps"))
    below = F.filter("steps", lambda step: step["from_score"] <= F.col("score"))
    value = F.coalesce(F.get(below, F.size(below) - 1), F.get("steps", F.lit(0)))["calibrated"]
    return rows.join(steps, group, "left").withColumn("calibrated", F.when(F.col("score").isNotNull(), value)).drop("steps")
