"""Merge arriving versions into the stored table of scored comments.

The merge is keyed by ``comment_id``: for each comment the version with the
latest time wins, and on equal times the arriving version wins. It is a
single grouped ``max_by`` (a partial aggregate, so a comment's versions are
reduced map-side before the shuffle) and it is idempotent: merging the same
updates again yields the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.labels import binary_label
from tocsin.functions.text import clean_text, word_tokens
from tocsin.operators.corpus import distinct_comments
from tocsin.operators.keyword import flag_column

TABLE_COLUMNS = ["comment_id", "thread_id", "text", "prediction", "label", "version_at", "source"]


def stored_table(raw_comments: DataFrame, entries: list[str]) -> DataFrame:
    """The initial scored table from the labelled export (version time = ingestion)."""
    text = clean_text("comment_text")
    return distinct_comments(raw_comments).select(
        "comment_id",
        "thread_id",
        text.alias("text"),
        flag_column(word_tokens(text), entries).alias("prediction"),
        binary_label(raw_comments).alias("label"),
        F.col("ingested_at").alias("version_at"),
        F.lit("stored").alias("source"),
    )


def update_rows(incoming: DataFrame, entries: list[str]) -> DataFrame:
    """Arriving versions in table form (no label; version time = arrival)."""
    text = clean_text("comment_text")
    return incoming.dropDuplicates(["comment_id", "arrived_at"]).select(
        "comment_id",
        "thread_id",
        text.alias("text"),
        flag_column(word_tokens(text), entries).alias("prediction"),
        F.lit(None).cast("int").alias("label"),
        F.col("arrived_at").alias("version_at"),
        F.lit("incoming").alias("source"),
    )


def merge_scores(table: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per comment of either side: its latest version, updates winning ties.

    The label always comes from the stored export (updates carry none), so a
    comment keeps its label when an edit replaces its text.
    """
    both = table.select(*TABLE_COLUMNS).unionByName(updates.select(*TABLE_COLUMNS))
    rank = F.when(F.col("source") == "incoming", 1).otherwise(0)
    best = F.max_by(
        F.struct("thread_id", "text", "prediction", "version_at", "source"),
        F.struct(F.col("version_at"), rank),
    )
    merged = both.groupBy("comment_id").agg(best.alias("v"), F.max("label").alias("label"))
    return merged.select(
        "comment_id", "v.thread_id", "v.text", "v.prediction", "label", "v.version_at", "v.source"
    )


#: Parts of a stored table, by hash of the comment; a merge rewrites those it touches.
TABLE_PARTS = 64


def merge_into_table(spark: SparkSession, folder: str, updates: DataFrame, parts: int = TABLE_PARTS) -> DataFrame:
    """Merge updates into the scored table kept in ``folder`` and return it.

    The table begins with the first merge. Each merge reads and rewrites only
    the parts that hold an updated comment, from a checkpoint, so it can be
    repeated after a failure; merging the same updates again changes nothing.
    """
    updates = updates.select(*TABLE_COLUMNS).withColumn("part", F.pmod(F.hash("comment_id"), F.lit(parts)))
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        touched = [r.part for r in updates.select("part").distinct().collect()]  # at most `parts`
        stored = spark.read.schema(updates.schema).parquet(folder).filter(F.col("part").isin(touched))
    else:
        stored = updates.limit(0)
    merged = merge_scores(stored, updates).withColumn("part", F.pmod(F.hash("comment_id"), F.lit(parts))).checkpoint()
    (
        merged.repartition("part")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("part")
        .parquet(folder)
    )
    return spark.read.parquet(folder).select(*TABLE_COLUMNS)
