"""Moderators' decisions on comments: the one that holds, and precedents.

Of several decisions the latest holds, by ``decided_at``, then ``decision_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DECISION = ["decided_at", "decision_id", "comment_id", "decision"]


def standing_decisions(decisions: DataFrame) -> DataFrame:
    """Per comment: the ``decision`` that holds and when it was ``first_removed``."""
    return decisions.groupBy("comment_id").agg(
        F.max_by("decision", F.struct("decided_at", "decision_id")).alias("decision"),
        F.min(F.when(F.col("decision") == "removed", F.col("decided_at"))).alias("first_removed"),
    )


def _with_latest(events: DataFrame, group: list[str]) -> DataFrame:
    """Add to time-ordered ``events`` the ``latest`` decision up to each, and the
    latest one on ``another`` comment than that."""
    order = Window.partitionBy(*group).orderBy("at", F.col("made").isNotNull(), "made")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    previous = F.last("made", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    changed = F.when(F.col("made.comment_id") != F.col("previous.comment_id"), F.col("previous"))
    return (
        events.withColumn("previous", previous)
        .withColumn("changed", changed)
        .select(
            "*",
            F.last("made", ignorenulls=True).over(so_far).alias("latest"),
            F.last("changed", ignorenulls=True).over(so_far).alias("another"),
        )
        .drop("previous", "changed")
    )


def precedents(posts: DataFrame, decisions: DataFrame, hours: int = 1) -> DataFrame:
    """``(comment_id, precedent)``: the latest earlier decision on another comment
    with an equal key.

    ``posts`` has ``comment_id, key, posted_at``, ``decisions`` has ``key`` beside a
    decision's columns. A struct of these is the precedent; posts without one are
    left out. Time is cut into spans of some ``hours``, so that even a key that a
    third of all posts share spreads over many tasks. What held when a span began
    takes at most two decisions of each earlier span to find.
    """

    def span(at: str) -> Column:
        return F.floor(F.unix_micros(at) / (hours * 3_600_000_000))

    made = decisions.select("key", span("decided_at").alias("span"), F.struct(*_DECISION).alias("made"))
    posts = posts.filter("posted_at is not null").join(decisions.select("key").distinct(), "key", "left_semi")
    posts = posts.select("key", span("posted_at").alias("span"), "comment_id", F.col("posted_at").alias("at"))

    last_ones = made.groupBy("key", "span", "made.comment_id").agg(F.max("made").alias("made"))
    place = F.row_number().over(Window.partitionBy("key", "span").orderBy(F.desc("made")))
    summary = last_ones.withColumn("place", place).filter("place <= 2").select("key", "span", "made", F.col("made.decided_at").alias("at"))
    ends = _with_latest(summary, ["key"]).groupBy("key", "span").agg(F.max_by(F.struct("latest", "another"), F.col("made")).alias("end"))
    spans = posts.select("key", "span").distinct().join(ends, ["key", "span"], "full")
    before = Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("key", "span", F.last("end", ignorenulls=True).over(before).alias("end"))
    carried = carried.select("key", "span", F.explode(F.array("end.another", "end.latest")).alias("made")).filter("made is not null")

    events = posts.unionByName(
        made.unionByName(carried).select("key", "span", F.col("made.decided_at").alias("at"), "made"), allowMissingColumns=True
    )
    found = _with_latest(events, ["key", "span"]).filter("made is null")
    own = F.col("latest.comment_id") == F.col("comment_id")
    return found.select("comment_id", F.when(own, F.col("another")).otherwise(F.col("latest")).alias("precedent")).filter("precedent is not null")
