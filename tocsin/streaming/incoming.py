"""Structured Streaming jobs over arriving comments and edits.

* :func:`scored_versions_stream` cleans and keyword-scores every arriving
  version and appends it to a Parquet file sink. The sink's commit log and the
  query checkpoint make the output exactly-once across stops and restarts.
  Exact repeats are dropped however late they arrive: the state keeps one
  small key per version, in RocksDB on the executors' disks.
* :func:`hourly_counts_stream` reads that sink as a stream and keeps counts
  per UTC posting hour in complete mode; its state is one row per hour.
* :func:`thread_totals_stream` keeps the latest version per comment in
  ``applyInPandasWithState`` and turns each change into count and flag deltas
  per thread, which are merged into versioned snapshots of the totals table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tocsin.functions.text import clean_text, word_tokens
from tocsin.operators.keyword import flag_column, list_entries
from tocsin.sources.tables import INCOMING_SCHEMA, table_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

SCORED_SCHEMA = (
    "comment_id long, arrived_at timestamp, thread_id long, posted_at timestamp, text string, prediction int"
)


def incoming_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read arriving comment files (Parquet, declared schema) as a stream."""
    reader = spark.readStream.schema(INCOMING_SCHEMA)
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        # The file source takes folders or glob patterns; a single table file
        # becomes a one-file pattern read relative to its folder.
        folder, name = source.rsplit("/", 1)
        reader = reader.option("basePath", folder or "/")
        source = f"{folder}/{name[:-1]}[{name[-1]}]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def score_versions(stream: DataFrame, entries: list[str]) -> DataFrame:
    """Clean each version's text and add its keyword flag (stateless)."""
    text = clean_text("comment_text")
    return stream.select(
        "comment_id",
        "arrived_at",
        "thread_id",
        "posted_at",
        text.alias("text"),
        flag_column(word_tokens(text), entries).alias("prediction"),
    )


def scored_versions_stream(
    spark: SparkSession,
    source: str,
    lexicon: DataFrame,
    sink: str,
    checkpoint: str,
    list_name: str = "core",
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the scoring stream until all available input is processed."""
    entries = list_entries(lexicon, list_name)
    scored = score_versions(incoming_stream(spark, source, max_files_per_trigger), entries).dropDuplicates(
        ["comment_id", "arrived_at"]
    )
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, ROCKSDB)
    try:
        query = (
            scored.writeStream.format("parquet")
            .option("path", sink)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set(setting, before)
    query.awaitTermination()


def hourly_counts_stream(spark: SparkSession, scored_sink: str, sink: str, checkpoint: str) -> None:
    """Versions and flagged versions per UTC posting hour, from the scored sink."""
    scored = spark.readStream.schema(SCORED_SCHEMA).parquet(scored_sink)
    counts = scored.groupBy(F.window("posted_at", "1 hour").alias("w")).agg(
        F.count("*").alias("n_versions"), F.sum("prediction").cast("long").alias("n_flagged")
    ).select(F.col("w.start").alias("window_start"), "n_versions", "n_flagged")

    def write(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole (small) table each batch.
        batch.write.mode("overwrite").parquet(sink)

    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


DELTA_SCHEMA = "thread_id long, d_comments long, d_flagged long"
STATE_SCHEMA = "arrived_us long, thread_id long, flag int"


def _latest_version_deltas(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Per comment: keep the latest version; emit the change it makes per thread."""
    best = None
    for pdf in batches:
        if pdf.empty:
            continue
        top = pdf.sort_values("arrived_us", kind="stable").iloc[-1]
        if best is None or top["arrived_us"] > best["arrived_us"]:
            best = top
    if best is None:
        return
    old = state.get if state.exists else None
    if old is not None and int(best["arrived_us"]) <= int(old[0]):
        return
    rows = []
    if old is not None:
        rows.append((int(old[1]), -1, -int(old[2])))
    rows.append((int(best["thread_id"]), 1, int(best["prediction"])))
    state.update((int(best["arrived_us"]), int(best["thread_id"]), int(best["prediction"])))
    yield pd.DataFrame(rows, columns=["thread_id", "d_comments", "d_flagged"])


def _snapshot_dirs(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append((int(name[2:]), st.getPath().toString()))
    return sorted(out)


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    dirs = _snapshot_dirs(spark, root)
    return dirs[-1][1] if dirs else None


def thread_totals_stream(
    spark: SparkSession,
    source: str,
    lexicon: DataFrame,
    sink: str,
    checkpoint: str,
    list_name: str = "core",
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep per-thread totals of latest comment versions and their flags.

    Each batch's deltas are summed per thread and added to the previous
    snapshot, written as ``v=<batch id>``; a replayed batch rewrites its own
    snapshot from the same predecessor, so restarts neither lose nor repeat.
    """
    entries = list_entries(lexicon, list_name)
    scored = score_versions(incoming_stream(spark, source, max_files_per_trigger), entries).select(
        "comment_id", "thread_id", F.unix_micros("arrived_at").alias("arrived_us"), "prediction"
    )
    deltas = scored.groupBy("comment_id").applyInPandasWithState(
        _latest_version_deltas, DELTA_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        change = batch.groupBy("thread_id").agg(
            F.sum("d_comments").alias("d_comments"), F.sum("d_flagged").alias("d_flagged")
        )
        earlier = [p for v, p in _snapshot_dirs(spark, sink) if v < batch_id]
        if earlier:
            prev = spark.read.parquet(earlier[-1])
            totals = prev.join(change, "thread_id", "full").select(
                "thread_id",
                (F.coalesce("n_comments", F.lit(0)) + F.coalesce("d_comments", F.lit(0))).alias("n_comments"),
                (F.coalesce("n_flagged", F.lit(0)) + F.coalesce("d_flagged", F.lit(0))).alias("n_flagged"),
            )
        else:
            totals = change.select(
                "thread_id", F.col("d_comments").alias("n_comments"), F.col("d_flagged").alias("n_flagged")
            )
        totals.filter(F.col("n_comments") != 0).write.mode("overwrite").parquet(f"{sink}/v={batch_id:012d}")

    query = (
        deltas.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def incoming_source(data_dir: str) -> str:
    """The arriving-comments table of a data folder, as a stream source path."""
    return table_path(data_dir, "incoming_comments")
