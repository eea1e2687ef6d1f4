"""Mixing sources to target weights by capped water-filling.

Every source gets its weight's share of all words, but at most a set number of
epochs of itself; what capped sources leave over is shared among the others by
weight until no target is above its cap. Documents are then repeated whole
times, plus once more for a seeded part of each source that fills the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts of a source, by seeded hash, in which fractional repetitions are taken.
PARTS = 1024

WORD = r"[^\x20\x09-\x0D]+"


def capped_shares(sizes: Sequence[int], weights: Sequence[float], epochs: float) -> list[float]:
    """Targets that share ``sum(sizes)`` by weight, none above ``epochs`` times
    its size. If all sources are capped the rest stays unshared."""
    targets = [0.0] * len(sizes)
    free = {i for i in range(len(sizes)) if weights[i] > 0}
    left = float(sum(sizes))
    while free:
        weight = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / weight >= epochs * sizes[i]}
        if not full:
            for i in free:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = float(epochs * sizes[i])
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def word_count(text: Column | str) -> Column:
    """Words of a text, separated by ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_sources(
    documents: DataFrame, weights: Sequence[float] = (1.0, 2.0, 3.0), epochs: float = 3.0, seed: int = 42
) -> DataFrame:
    """``documents`` with ``mix_size`` (words), ``mix_source_size`` and
    ``mix_target`` of the row's source, and ``mix_copies``, how often the mix
    takes the row. Needs ``doc_id``, ``text`` and ``source``.

    Sources in code-point order, a null source last, take the weights in turn.
    A row's place in the seeded order depends on its id and text, so reruns
    agree. A source's taken words come within half of one of its ``PARTS``
    parts (or of one document, where a part holds one) of the target. Texts
    without words have size 0 and are repeated as the rest of their source.

    A row per source and part reaches the driver: weights are set per source,
    so sources are as many as people maintain, however large each is.
    """
    spark = documents.sparkSession
    part = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(PARTS)).cast("int")
    words = (
        documents.select("source", part.alias("part"), word_count("text").alias("size"))
        .groupBy("source", "part")
        .agg(F.sum("size").alias("words"))
        .toPandas()
    )
    table = {None if s != s or s is None else s: rows for s, rows in words.groupby("source", dropna=False)}
    names = sorted(table, key=lambda s: (s is None, s or ""))
    sizes = [int(table[name]["words"].sum()) for name in names]
    plan = []
    targets = capped_shares(sizes, [weights[i % len(weights)] for i in range(len(names))], epochs)
    for name, size, target in zip(names, sizes, targets):
        whole = int(target // size) if size else 0
        parts = table[name].sort_values("part")
        taken = np.concatenate([[0], parts["words"].cumsum().to_numpy()])  # words of the first 0, 1, 2, ... parts
        best = int(np.abs(taken - (target - whole * size)).argmin())
        first_left = int(parts["part"].iloc[best]) if best < len(parts) else PARTS
        plan.append((name, size, target, whole, first_left))
    shares = spark.createDataFrame(
        plan, "mix_source string, mix_source_size long, mix_target double, mix_whole int, mix_first_left int"
    )
    return (
        documents.withColumns({"mix_size": word_count("text"), "mix_part": part})
        .join(shares, F.col("source").eqNullSafe(F.col("mix_source")))
        .withColumn("mix_copies", F.col("mix_whole") + (F.col("mix_part") < F.col("mix_first_left")).cast("int"))
        .drop("mix_source", "mix_part", "mix_whole", "mix_first_left")
    )


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: every row as often as ``mix_copies`` says."""
    columns = [c for c in mixed.columns if not c.startswith("mix_")]
    copies = F.array_repeat(F.lit(0), F.col("mix_copies"))
    return mixed.select(*columns, F.explode(copies).alias("mix_copy")).drop("mix_copy")
