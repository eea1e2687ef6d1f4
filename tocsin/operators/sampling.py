"""Exact, seeded samples and splits that do not depend on partitioning.

Every row gets a key (MD5 of seed, salt and id; the id breaks ties) and a
sample or split is "the first k rows in key order". Finding the k-th key is
done without sorting a whole group in one task:

1. count rows per group and key bucket (the first hex digits of the key);
   this is a partial aggregate and yields a small table;
2. a running sum over that table finds the bucket holding the k-th row and
   its position inside the bucket;
3. only the rows of that one bucket are ranked, giving the k-th key.

The k-th keys are a handful of values per group, so membership becomes a
narrow filter ``(key, id) <= threshold`` with literals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocsin.functions.keys import order_key

BUCKET_DIGITS = 5


def _bucket(key: Column) -> Column:
    return F.substring(key, 1, BUCKET_DIGITS)


def bucket_counts(df: DataFrame, group_col: str | None, key_col: str = "_key") -> DataFrame:
    g = [group_col] if group_col else []
    return df.groupBy(*g, _bucket(F.col(key_col)).alias("_b")).agg(F.count("*").alias("_n"))


def kth_keys(
    df: DataFrame,
    quotas: Sequence[tuple[object, int]],
    group_col: str | None,
    id_col: str,
    key_col: str = "_key",
    counts: DataFrame | None = None,
) -> dict[tuple[object, int], tuple[str, int]]:
    """The ``k``-th smallest ``(key, id)`` per ``(group, k)`` quota (k >= 1).

    Quotas larger than their group are absent from the result (the whole group
    qualifies). Only bucket totals and one bucket per quota are examined.
    """
    spark = df.sparkSession
    wanted = [(g, int(k)) for g, k in quotas if int(k) >= 1]
    if not wanted:
        return {}
    counts = counts if counts is not None else bucket_counts(df, group_col, key_col)
    g = [group_col] if group_col else []
    w = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_cum", F.sum("_n").over(w))
    gtype = df.schema[group_col].dataType.simpleString() if group_col else "int"
    q = spark.createDataFrame([(gr if group_col else 0, k) for gr, k in wanted], f"_g {gtype}, _k long")
    cond = (F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_n") < F.col("_k"))
    cum = cum.withColumn("_g", F.col(group_col) if group_col else F.lit(0))
    joined = cum.join(q, "_g")
    cut = joined.filter(cond).select("_g", "_k", "_b", (F.col("_k") - (F.col("_cum") - F.col("_n"))).alias("_r"))
    cuts = cut.collect()
    if not cuts:
        return {}
    # Rows of the boundary buckets only, ranked inside their bucket; only the
    # row at each quota's position reaches the driver.
    gb = [group_col] if group_col else []
    sel = None
    for gr, b in sorted({(c["_g"], c["_b"]) for c in cuts}, key=repr):
        term = _bucket(F.col(key_col)) == F.lit(b)
        if group_col:
            term = term & (F.col(group_col) == F.lit(gr))
        sel = term if sel is None else (sel | term)
    inner = Window.partitionBy(*gb, _bucket(F.col(key_col))).orderBy(F.col(key_col), F.col(id_col))
    pick = None
    for c in cuts:
        term = (F.col("_b") == F.lit(c["_b"])) & (F.col("_rn") == F.lit(int(c["_r"])))
        if group_col:
            term = term & (F.col(group_col) == F.lit(c["_g"]))
        pick = term if pick is None else (pick | term)
    boundary = (
        df.filter(sel)
        .select(*gb, key_col, id_col, _bucket(F.col(key_col)).alias("_b"))
        .withColumn("_rn", F.row_number().over(inner))
        .filter(pick)
        .collect()
    )
    by_pos = {}
    for r in boundary:
        gr = r[group_col] if group_col else 0
        by_pos[(gr, r["_b"], r["_rn"])] = (r[key_col], r[id_col])
    out = {}
    for c in cuts:
        gr = c["_g"]
        out[(gr if group_col else None, c["_k"])] = by_pos[(gr, c["_b"], c["_r"])]
    return out


def _not_after(key_col: str, id_col: str, thr: tuple[str, int]) -> Column:
    k, i = thr
    return (F.col(key_col) < F.lit(k)) | ((F.col(key_col) == F.lit(k)) & (F.col(id_col) <= F.lit(i)))


def sample_exact(df: DataFrame, n: int, seed: int = 42, id_col: str = "sample_id") -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, identical for a seed on any cluster."""
    keyed = df.withColumn("_key", order_key(id_col, seed, "sample"))
    counts = bucket_counts(keyed, None).cache()
    total = counts.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n")).first()["n"]
    if n >= total or n <= 0:
        counts.unpersist()
        return df if n >= total else df.limit(0)
    thr = kth_keys(keyed, [(None, n)], None, id_col, counts=counts)[(None, n)]
    counts.unpersist()
    return keyed.filter(_not_after("_key", id_col, thr)).drop("_key")


def split_quotas(class_sizes: dict[int, int], share: float) -> dict[int, int]:
    """Validation rows per class: ``ceil(share * n)`` in total, each class its
    ``floor(share * n_c)``, leftover places to the largest fractional remainders."""
    small = {c: n for c, n in class_sizes.items() if n < 2}
    if small:
        raise ValueError(f"every class needs at least two rows for a stratified split; got {small}")
    n = sum(class_sizes.values())
    n_val = math.ceil(share * n)
    base = {c: math.floor(share * k) for c, k in class_sizes.items()}
    left = n_val - sum(base.values())
    order = sorted(class_sizes, key=lambda c: (-(share * class_sizes[c] - base[c]), c))
    for c in order[:left]:
        base[c] += 1
    return base


def stratified_split(
    df: DataFrame, share: float = 0.1, seed: int = 42, id_col: str = "comment_id", label_col: str = "label"
) -> DataFrame:
    """Append ``split`` ('train' or 'validation') keeping the class shares.

    Raises ``ValueError`` when a class has fewer than two rows.
    """
    keyed = df.withColumn("_key", order_key(id_col, seed, "split"))
    counts = bucket_counts(keyed, label_col).cache()
    sizes = {r[label_col]: int(r["n"]) for r in counts.groupBy(label_col).agg(F.sum("_n").alias("n")).collect()}
    quotas = split_quotas(sizes, share)
    thr = kth_keys(keyed, list(quotas.items()), label_col, id_col, counts=counts)
    counts.unpersist()
    is_val = F.lit(False)
    for c, k in quotas.items():
        if k <= 0:
            continue
        cls = F.col(label_col) == F.lit(c)
        if (c, k) in thr:
            is_val = is_val | (cls & _not_after("_key", id_col, thr[(c, k)]))
        else:
            is_val = is_val | cls
    return keyed.withColumn("split", F.when(is_val, "validation").otherwise("train")).drop("_key")


def prefix_sizes(m: int, sizes: Sequence[int]) -> list[int]:
    """Listed sizes not above ``m``, plus ``m`` itself, each once, ascending."""
    return sorted({s for s in sizes if s <= m} | {m})


def train_prefixes(
    train: DataFrame,
    sizes: Sequence[int] = (200, 500, 1000, 2000, 4000, 6000),
    seed: int = 42,
    id_col: str = "comment_id",
    label_col: str = "label",
) -> DataFrame:
    """``(size, id, label)`` for the first ``size`` rows of one seeded order.

    Subsets nest. Sizes above the row count are skipped, the full size is
    always included, and a size whose rows hold only one class is dropped.
    """
    keyed = train.withColumn("_key", order_key(id_col, seed, "prefix"))
    counts = bucket_counts(keyed, None).cache()
    m = int(counts.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n")).first()["n"])
    wanted = prefix_sizes(m, sizes) if m > 0 else []
    thr = kth_keys(keyed, [(None, s) for s in wanted if s < m], None, id_col, counts=counts)
    counts.unpersist()
    members = []
    for s in wanted:
        cond = F.lit(True) if s >= m else _not_after("_key", id_col, thr[(None, s)])
        members.append(F.when(cond, F.lit(s)))
    if not members:
        return train.sparkSession.createDataFrame([], f"size int, {id_col} long, {label_col} int")
    exploded = keyed.select(
        F.explode(F.filter(F.array(*members), lambda x: x.isNotNull())).alias("size"), id_col, label_col
    ).withColumn("size", F.col("size").cast("int"))
    both = exploded.groupBy("size").agg(F.min(label_col).alias("lo"), F.max(label_col).alias("hi"))
    keep = [r["size"] for r in both.filter(F.col("lo") != F.col("hi")).collect()]
    return exploded.filter(F.col("size").isin(keep) if keep else F.lit(False))


def class_distribution(split: DataFrame, label_col: str = "label") -> DataFrame:
    """Size, class counts and toxic share per split."""
    y = F.col(label_col)
    return split.groupBy("split").agg(
        F.count("*").alias("n"),
        F.count_if(y == 0).cast("long").alias("n_neg"),
        F.count_if(y == 1).cast("long").alias("n_pos"),
        (F.count_if(y == 1) / F.count("*")).alias("toxic_share"),
    )


def class_weights(df: DataFrame, label_col: str = "label") -> DataFrame:
    """``(label, n_rows, weight)`` with ``weight = n / (2 * n_c)``."""
    per = df.groupBy(label_col).agg(F.count("*").alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return per.select(label_col, "n_rows", (total / (2 * F.col("n_rows"))).alias("weight"))
